"""Tests for queries with no SQL equivalent: estimates, samples, the wire format and the category model."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import pytest

from postlane.plans import categories, profiles
from postlane.queries import archive, audits, intake, reads, reports
from postlane.queries.dataset import Dataset
from postlane.queries.sql_parts import MESSAGE_DAY, TOPIC_POSTS
from postlane.schema import MESSAGE_SCHEMA, POST_SCHEMA, SERVED_POST_SCHEMA
from tests.duck import sql_records
from tests.samples import (
    time_at,
    to_multiset,
    column,
    make_df,
    message,
    records,
    served_row,
)


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def sent(folder):
    return sql_records(
        folder,
        f"WITH {TOPIC_POSTS} SELECT {MESSAGE_DAY} AS day, post_index FROM topic_posts",
    )


def keyed_messages(spark, indexes_by_day):
    pairs = [
        (day, index) for day, indexes in enumerate(indexes_by_day) for index in indexes
    ]
    rows = [
        message(offset, json.dumps({"index": index}), time_at(days=day))
        for offset, (day, index) in enumerate(pairs)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA), [
        {"day": time_at(days=day).date(), "post_index": index} for day, index in pairs
    ]


def assert_distinct_estimates(report, sent):
    assert {row["message_date"]: row["messages"] for row in report} == Counter(
        row["day"] for row in sent
    )
    for row in report:
        cumulative = [
            item
            for item in sent
            if item["day"] <= row["message_date"] and item["post_index"] is not None
        ]
        daily = [item for item in cumulative if item["day"] == row["message_date"]]
        for estimate, items in (
            (row["day_posts"], daily),
            (row["posts_so_far"], cumulative),
        ):
            assert estimate == pytest.approx(
                len({item["post_index"] for item in items}), rel=0.03
            )


def assert_heavy_hitters(report, sent):
    counts = Counter(row["post_index"] for row in sent if row["post_index"] is not None)
    total = counts.total()
    estimates = {row["site_index"]: row["estimated_messages"] for row in report}
    assert {index for index, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for index, estimate in estimates.items():
        assert (
            counts[index] >= 0.004 * total
            and abs(estimate - counts[index]) <= 0.0005 * total
        )


def test_distinct_posts(spark, folder, sent):
    assert_distinct_estimates(
        records(audits.approx_distinct_posts(spark, str(folder))), sent
    )


def test_distinct_estimates_ignore_duplicates_and_order(spark):
    indexes_by_day = [
        [None],
        list(range(40_000)),
        list(range(30_000, 31_000)),
        list(range(35_000, 60_000)),
    ]
    messages_df, sent = keyed_messages(spark, indexes_by_day)
    report = records(profiles.distinct_posts(messages_df.coalesce(1)))
    assert_distinct_estimates(report, sent)
    duplicated_df, _ = keyed_messages(
        spark, [indexes[::-3] + indexes for indexes in indexes_by_day]
    )
    for partitioned_df in (duplicated_df.coalesce(1), duplicated_df.repartition(7)):
        estimates_df = profiles.distinct_posts(partitioned_df).drop("messages")
        assert to_multiset(estimates_df) == to_multiset(
            report, "message_date", "day_posts", "posts_so_far"
        )


def test_heavy_hitters(spark, folder, sent):
    assert_heavy_hitters(
        records(audits.approx_most_repeated_posts(spark, str(folder))), sent
    )


def test_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    indexes = [-1] * 500 + [-2] * 399 + [7] * 30_000 + list(range(100, 69_201))
    random.Random(8).shuffle(indexes)
    messages_df, sent = keyed_messages(spark, [indexes + [None] * 9_000])
    for partitioned_df in (messages_df.coalesce(1), messages_df.repartition(7)):
        assert_heavy_hitters(
            records(profiles.most_repeated_posts(partitioned_df)), sent
        )
    assert profiles.most_repeated_posts(keyed_messages(spark, [[None]])[0]).isEmpty()


def test_wire_encoding(spark, folder):
    posts = records(Dataset(spark, str(folder)).source.toDF(*POST_SCHEMA.names))
    expected = Counter((item["index"], json.dumps(item)) for item in posts)
    assert to_multiset(intake.post_wire_encode(spark, str(folder))) == expected


def test_random_sample_size_is_ten_percent_of_source(spark, folder):
    source_rows = to_multiset(Dataset(spark, str(folder)).source)
    sample_df = reads.source_random_picks(spark, str(folder))
    assert sorted(column(sample_df, "pick_number")) == list(
        range(1, math.ceil(source_rows.total() / 10) + 1)
    )
    assert set(to_multiset(sample_df.drop("pick_number"))) <= set(source_rows)


def test_published_sample_equals_sampled_rows_without_nulls(spark, folder):
    sample_df = reads.source_random_picks(spark, str(folder)).drop("pick_number")
    published = to_multiset(intake.source_sample_publish(spark, str(folder)))
    assert published and published == to_multiset(sample_df.dropna())


def test_each_message_has_unique_record_name(spark, folder, sent):
    names = column(archive.message_archive_ids(spark, str(folder)), "record_name")
    assert len(names) == len(set(names)) == len(sent)


def test_category_prediction_outperforms_majority_class_baseline(spark, folder):
    labeled_rows = [
        row
        for row in records(reports.category_prediction(spark, str(folder)))
        if row["known_category"]
    ]
    assert all(row["site_index"] % 5 == 0 for row in labeled_rows)
    majority_count = Counter(row["known_category"] for row in labeled_rows).most_common(
        1
    )[0][1]
    correct_count = sum(
        row["predicted_category"] == row["known_category"] for row in labeled_rows
    )
    assert correct_count - majority_count > 0.4 * len(labeled_rows)


def test_prediction_reuses_saved_model_and_ignores_known_category(spark, work):
    null_features = {"title": None, "description": None, "tags": None}
    training_rows = [
        served_row(1, category=" Bread", title="rye crust"),
        served_row(2, category="tea", title="green leaves"),
    ]
    inference_rows = [
        served_row(5, category="bread", title="green leaves"),
        served_row(6, category="", title="green leaves"),
        served_row(7, category=None, title="Crust!"),
        served_row(8, category=None, **null_features),
    ]
    first_run = records(
        categories.predict_categories(
            make_df(spark, training_rows + inference_rows, SERVED_POST_SCHEMA),
            work.path("model"),
        )
    )
    predicted = {row["site_index"]: row["predicted_category"] for row in first_run}
    assert predicted.pop(8) in ("bread", "tea") and predicted == {
        5: "tea",
        6: "tea",
        7: "bread",
    }
    assert (
        json.loads(Path(work.path("model"), "accuracy.json").read_text())[
            "held_out_accuracy"
        ]
        == 0
    )
    assert to_multiset(
        categories.predict_categories(
            make_df(spark, inference_rows, SERVED_POST_SCHEMA), work.path("model")
        )
    ) == to_multiset(first_run)


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], None), ([served_row(1)], "bread")],
    ids=["none", "one"],
)
def test_prediction_with_zero_or_one_training_post(spark, work, training, expected):
    served_df = make_df(spark, [*training, served_row(5)], SERVED_POST_SCHEMA)
    assert column(
        categories.predict_categories(served_df, work.path("model")),
        "predicted_category",
    ) == [expected]


def test_model_distinguishes_many_categories_with_shared_terms(spark, work):
    """Each term appears in 128 categories, so all eight terms in a title are needed to identify its category."""
    titles = [
        " ".join(f"w{bit}x{category_id >> bit & 1}" for bit in range(8))
        for category_id in range(256)
    ]
    posts = [
        served_row(
            5 * category_id + offset,
            category=f"kind {category_id}",
            title=title,
            description=None,
            tags=None,
        )
        for category_id, title in enumerate(titles)
        for offset in (0, 1)
    ]
    served_df = make_df(spark, posts, SERVED_POST_SCHEMA)
    model = categories.train(served_df, work.path("model"))
    assert categories.held_out_accuracy(categories.predict(model, served_df)) == 1
    assert model.terms.count() == 256 * 8


def test_prediction_partition_size_stays_bounded_as_input_grows(
    spark, work, monkeypatch
):
    """Each post gets 51 votes: one from each of 50 categories for the shared term, and one for its category's term."""
    monkeypatch.setattr(categories, "VOTES_PER_BATCH", 51 * 50, raising=False)

    def make_posts_df(count, offset):
        labeled_titles = [
            (f"kind {i % 50}", f"shared own{i % 50}") for i in range(count)
        ]
        rows = [
            served_row(
                5 * i + offset,
                category=category,
                title=title,
                description=None,
                tags=None,
            )
            for i, (category, title) in enumerate(labeled_titles)
        ]
        return make_df(spark, rows, SERVED_POST_SCHEMA)

    model = categories.train(make_posts_df(50, 1), work.path("model"))
    for count in (500, 2_000):
        partitions = (
            categories.predict(model, make_posts_df(count, 0)).rdd.glom().collect()
        )
        assert (
            sum(map(len, partitions)) == count and max(map(len, partitions)) <= 2 * 50
        )
        assert all(
            row.predicted_category == row.known_category
            for rows in partitions
            for row in rows
        )


def test_prediction_supports_model_saved_with_vote_arrays(spark, work):
    votes = [("rye", [("tea", 1, 2), ("bread", 9, 2)]), ("green", [("tea", 9, 2)])]
    schema = "term string, votes array<struct<category: string, points: bigint, penalty: bigint>>"
    make_df(spark, votes, schema).write.parquet(f"{work.path('model')}/lists")
    Path(work.path("model"), "accuracy.json").write_text(
        json.dumps({"model": "lists", "commonest": "tea"})
    )
    served_df = make_df(
        spark,
        [served_row(5, title="rye", description=None, tags=None)],
        SERVED_POST_SCHEMA,
    )
    assert column(
        categories.predict_categories(served_df, work.path("model")),
        "predicted_category",
    ) == ["bread"]


def test_model_learns_many_rare_categories_without_degrading_accuracy(
    spark, folder, work
):
    served_df = Dataset(spark, str(folder)).served
    rare_rows = [
        served_row(
            -5 * i - 1,
            category=f"rare {i}",
            title=f"word{i}",
            description=None,
            tags=None,
        )
        for i in range(20_000)
    ]
    unlabeled_rows = [
        row | {"site_index": row["site_index"] - 1, "category": None}
        for row in rare_rows
    ]
    baseline_df = categories.predict_categories(served_df, work.path("plain"))
    augmented_df = categories.predict_categories(
        served_df.union(make_df(spark, rare_rows + unlabeled_rows, SERVED_POST_SCHEMA)),
        work.path("more"),
    )
    assert to_multiset(
        augmented_df.where("site_index < 0"), "predicted_category"
    ) == to_multiset(rare_rows, "category")
    assert (
        categories.held_out_accuracy(augmented_df)
        > categories.held_out_accuracy(baseline_df) - 0.05
    )
