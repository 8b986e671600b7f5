"""Tests for audits and reports on small datasets with hand-computed expected results."""

from collections import Counter
from datetime import date

import pytest

from postlane.operators.skew import OFFSET_BLOCK_BITS
from postlane.queries import audits, loading, reads, reports
from tests.odd_dataset import write_tables
from tests.samples import (
    DAY,
    archive_file,
    time_at,
    to_multiset,
    message,
    post_text,
    served_row,
    source_row,
    streamed_row,
)

# Synthetic message with a truncated JSON payload.
MALFORMED_JSON = '{"index": 1'


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, columns=(), **tables):
        assert to_multiset(
            query(spark, str(write_tables(tmp_path, tables))), *columns
        ) == Counter(expected)

    return assert_query_result


def make_messages(*values):
    return [
        message(offset, value, time_at(hours=offset))
        for offset, value in enumerate(values)
    ]


def make_archive_files(*contents, day=DAY):
    return [
        archive_file(file_index, content, day)
        for file_index, content in enumerate(contents)
    ]


def test_archive_completeness(check):
    check(
        audits.archive_completeness_audit,
        [
            (1, 1, 0, "not_archived"),
            (2, 2, 1, "too_few"),
            (3, 1, 2, "too_many"),
            (4, 1, 1, "equal"),
        ]
        + [(5, 0, 1, "not_on_topic")],
        topic_messages=make_messages(
            *map(post_text, [1, 2, 2, 3, 4, None]), MALFORMED_JSON
        ),
        archive_files=make_archive_files(
            f"{post_text(2)}\n{post_text(3)}",
            f"[{post_text(3)}, {post_text(4)}]",
            post_text(5),
        ),
    )


def test_archive_missing_versions(check):
    edited_post = post_text(1, title="edited")
    moved_post = post_text(2, save_location="/moved")
    check(
        audits.archive_missing_versions,
        [
            (1, 0, 1, time_at(hours=1), 2, edited_post),
            (2, 0, 3, time_at(hours=3), 1, moved_post),
        ],
        topic_messages=make_messages(
            post_text(1), edited_post, edited_post, moved_post, MALFORMED_JSON
        ),
        archive_files=make_archive_files(post_text(1, unknown="ignored"), post_text(2)),
    )


def test_delivery_coverage(check):
    check(
        audits.source_delivery_coverage,
        [("bread", 4, 2, 2, 1, 0.5), (None, 1, 1, 0, 0, 0.0)],
        source_posts=[
            *map(source_row, [1, 1, 2, 3, 4, None]),
            source_row(1, category=None),
        ],
        topic_messages=make_messages(*map(post_text, [1, 1, 2, 8])),
        served_posts=[served_row(2, category="tea"), served_row(3), served_row(9)],
    )


def test_detects_gaps_and_retries_across_offset_block_boundaries(check):
    boundary = 1 << OFFSET_BLOCK_BITS
    partition_0 = [
        (boundary - 2, "a"),
        (boundary - 1, "b"),
        (boundary, "b"),
        (boundary + 3, None),
        (3 * boundary, None),
        (3 * boundary + 1, "b"),
    ]
    partition_1 = [
        message(boundary - 1, "b", partition=1),
        message(boundary, "b", time_at(seconds=1), partition=1),
    ]
    check(
        audits.topic_offset_audit,
        [
            (0, 6, boundary - 2, 3 * boundary + 2, 2, 2 * boundary - 2, 2),
            (1, 2, boundary - 1, boundary + 1, 0, 0, 0),
        ],
        topic_messages=[
            *(message(offset, value) for offset, value in partition_0),
            *partition_1,
        ],
    )


def test_conflicting_ids(check):
    id_pairs = [
        (1, "a"),
        (1, "A"),
        (1, "a"),
        (2, "a"),
        (3, "c"),
        (3, None),
        (None, "c"),
    ]
    check(
        audits.id_conflict_report,
        [
            (1, "a", 2, 2, 2, time_at(), time_at(hours=2)),
            (1, "A", 2, 1, 1, time_at(hours=1), time_at(hours=1)),
            (2, "a", 1, 2, 1, time_at(hours=3), time_at(hours=3)),
        ],
        topic_messages=make_messages(
            *(post_text(index, unique_id=unique_id) for index, unique_id in id_pairs)
        ),
    )


def test_shared_images(check):
    shared_url = "https://images.example/shared.jpg"
    image_urls = {
        4: shared_url,
        2: shared_url,
        3: shared_url.upper(),
        5: "none",
        6: "none",
        7: None,
        8: None,
    }
    served_rows = [
        served_row(index, image_src=url) for index, url in image_urls.items()
    ]
    check(
        audits.shared_image_report,
        [(shared_url, 2, 2, 2), (shared_url, 4, 2, 2)],
        served_posts=served_rows,
    )


def test_field_quality(check):
    missing_fields = [
        "category",
        "unique_id",
        "description",
        "follower_count",
        "tag_list",
        "is_image_or_video",
        "image_src",
    ]
    check(
        audits.field_quality_profile,
        [(DAY, "index", 4, 2, 0, 1, 3), (DAY, "title", 4, 1, 1, 3, 2)]
        + [
            (DAY, name, 4, 4, 0, 0, None)
            for name in (*missing_fields, "downloaded", "save_location")
        ],
        archive_files=make_archive_files(
            '{"index": -12, "title": "a🌿"}\n{"index": -12, "title": "A🌿"}',
            '{"title": " \\t"}',
            MALFORMED_JSON,
            " ",
        ),
    )


def test_message_sizes(check):
    messages = [message(size, "x" * size) for size in range(1, 101)]
    check(
        audits.approx_message_sizes,
        [(DAY, 100, 5050, 100, 50, 95, 99), (date(2022, 7, 6), 1, 2, 2, 2, 2, 2)],
        topic_messages=[
            *messages,
            message(0, None),
            message(200, "é", time_at(milliseconds=-1)),
        ],
    )


def test_day_upsert_changes(check):
    posts = [
        post_text(1, title="old"),
        post_text(1, tag_list="oven,rye,rye"),
        post_text(2, title=None, tag_list="rye"),
    ]
    check(
        loading.day_upsert_changes,
        [(1, "same", (), 2), (2, "update", ("title", "tags"), 1), (3, "insert", (), 1)],
        archive_files=make_archive_files(
            *posts, post_text(3), MALFORMED_JSON, day=date(2022, 7, 15)
        )
        + make_archive_files(post_text(4)),
        served_posts=[served_row(1), served_row(2), served_row(9)],
    )


def test_media_summary(check):
    check(
        reports.category_media_summary,
        [
            ("detail", "bread", "video", 2, 1, 0.5),
            ("detail", "bread", "other", 1, 1, 0.25),
            ("detail", None, "unknown", 1, 0, 0.25),
            ("category", "bread", None, 3, 1, 0.75),
            ("category", None, None, 1, 0, 0.25),
            ("total", None, None, 4, 1, 1.0),
        ],
        served_posts=[
            served_row(1, is_image_or_video="video", image_src="x"),
            served_row(2, is_image_or_video="short-video", image_src="x"),
            served_row(3, is_image_or_video="Video", image_src="x"),
            served_row(4, is_image_or_video=None, image_src=None, category=None),
        ],
    )


def test_top_tags(check):
    check(
        reports.top_tags_per_category,
        [
            ("bread", 1, "k", 2),
            (None, 1, "k", 1),
            *(("bread", rank, tag, 1) for rank, tag in enumerate("Kabcdefgh", 2)),
        ],
        served_posts=[
            served_row(1, tags=list("abcdefghijk")),
            served_row(2, tags=[" k", "k ", "K", "", None]),
            served_row(3, tags=["k"], category=None),
            served_row(4, tags=None, category="tea"),
        ],
    )


def test_current_view_merges_batch_and_stream_layers(check):
    tied_rows = [
        streamed_row(2, time_at(hours=1), title=title, tag_list="b,a,b")
        for title in (None, "a", "a", "B")
    ]
    other_rows = [
        streamed_row(2, title="z"),
        streamed_row(3, title=None, tag_list=None),
        streamed_row(None),
    ]
    check(
        reads.two_layer_current_view,
        [
            (1, "Loaf 1", ("oven", "rye"), None, "batch"),
            (2, "a", ("a", "b"), time_at(hours=1), "stream"),
        ]
        + [(3, None, None, time_at(), "stream")],
        ["site_index", "title", "tags", "time_stamp", "layer"],
        served_posts=[served_row(1), served_row(2)],
        streamed_posts=[*tied_rows, *other_rows],
    )
