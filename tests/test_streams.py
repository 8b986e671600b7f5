"""Tests for the streaming jobs across multiple micro-batches, including failures and restarts."""

import json
import random
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from postlane.plans.audits import reconcile_daily_counts
from postlane.queries import streams
from postlane.schema import MESSAGE_SCHEMA, REQUEST_SCHEMA, SERVED_POST_SCHEMA
from postlane.sources.archives import FolderArchive, TopicArchive, open_archive
from postlane.sources.file_streams import parquet_stream
from postlane.sources.topics import FolderTopic
from postlane.streaming import append, dedup, flows, monitors, trends, upsert
from postlane.streaming.archiver import archive_topic, read_quarantined_messages
from postlane.streaming.runner import StreamRun, await_all
from tests.duck import sql_records
from tests.faults import (
    INJECTED_FAULT_MESSAGE,
    FailOnceSink,
    run_with_failure_and_recovery,
)
from tests.samples import (
    DAY,
    add_json_files,
    add_parquet,
    archive_file,
    time_at,
    to_multiset,
    column,
    message,
    post,
    post_text,
    records,
    request,
    served_row,
    titles_by_key,
)

# Synthetic message values that cannot be parsed as posts.
MALFORMED_VALUES = [None, b" ", b'{"index": 1', b"\xff"]


def random_messages():
    """Generate three micro-batches over two partitions, with edits, timestamp ties and messages that are weeks late."""
    rng = random.Random(6)

    def random_payload():
        index = rng.choice([7, 7, 7, None, *range(12)])
        tags = rng.choice(["rye,oven", "oven,rye,rye", " Rye ,,b", None])
        title = rng.choice([f"Loaf {index}", None])
        return post_text(
            index, title=title, tag_list=tags, category=rng.choice(["bread", ""])
        )

    def random_timestamp():
        return time_at(
            hours=rng.choice([0, 1, 6, 7, 30, 200, 500]),
            milliseconds=rng.choice([-1, 0, 1]),
        )

    batches = [
        [*MALFORMED_VALUES, "[1]", *(random_payload() for _ in range(25))]
        for _ in range(3)
    ]
    return [
        [
            message(
                batch_id * 10_000 + n * 300, value, random_timestamp(), rng.randrange(2)
            )
            for n, value in enumerate(batch)
        ]
        for batch_id, batch in enumerate(batches)
    ]


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("dataset")
    for messages in random_messages():
        add_parquet(dataset_dir / "topic_messages.parquet", messages)
    add_parquet(
        dataset_dir / "served_posts.parquet",
        [served_row(index) for index in (1, 2, 7, 99)],
        SERVED_POST_SCHEMA,
    )
    return dataset_dir


@pytest.fixture
def topic(spark, dataset):
    return FolderTopic(
        spark, str(dataset / "topic_messages.parquet"), files_per_increment=1
    )


@pytest.fixture
def empty_topic(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(spark, str(tmp_path / "topic"), files_per_increment=1)


@pytest.fixture
def check_recovery(dataset):
    """Return a helper that fails a job's second micro-batch, restarts it and checks it against SQL over the full topic."""

    def assert_recovers(start_query, table, expected_sql):
        sink = FailOnceSink(table, at_load=1)
        run_with_failure_and_recovery(lambda: await_all(start_query(sink)))
        expected = sql_records(dataset, expected_sql)
        assert to_multiset(table.read(), *expected[0]) == to_multiset(expected)

    return assert_recovers


def test_append_cleaned(topic, work, check_recovery):
    check_recovery(
        lambda sink: append.append_cleaned(topic, sink, work.run),
        work.table("t"),
        streams.CLEANED_MESSAGES_SQL,
    )


def test_full_cleaning_routes_each_message_to_exactly_one_sink(
    topic, work, check_recovery
):
    table = work.table("t")
    quarantine = work.table("q")
    check_recovery(
        lambda sink: append.append_fully_cleaned(topic, sink, quarantine, work.run),
        table,
        streams.FULLY_CLEANED_MESSAGES_SQL,
    )
    assert to_multiset(table.read(), "msg_offset") + to_multiset(
        quarantine.read(), "msg_offset"
    ) == to_multiset(topic.read(), "msg_offset")


def test_failure_between_sink_writes_creates_no_duplicates(topic, work):
    table = work.table("t")
    quarantine = FailOnceSink(work.table("q"), at_load=1)
    run_with_failure_and_recovery(
        lambda: await_all(append.append_validated(topic, table, quarantine, work.run))
    )
    assert to_multiset(table.read(), "msg_offset") + to_multiset(
        quarantine.read(), "msg_offset"
    ) == to_multiset(topic.read(), "msg_offset")
    assert to_multiset(quarantine.read(), "msg_offset", "msg_value") <= to_multiset(
        topic.read(), "msg_offset", "msg_value"
    )


def test_append_change_statuses(spark, topic, dataset, work, check_recovery):
    served_df = spark.read.parquet(str(dataset / "served_posts.parquet"))
    check_recovery(
        lambda sink: append.append_change_statuses(topic, served_df, sink, work.run),
        work.table("t"),
        streams.MESSAGE_CHANGE_STATUSES_SQL,
    )


def test_keyed_upsert(topic, dataset, work, check_recovery):
    table = work.keyed_table("t")
    table.create(
        SERVED_POST_SCHEMA, starting_from=str(dataset / "served_posts.parquet")
    )
    check_recovery(
        lambda sink: upsert.upsert_topic(topic, sink, work.table("q"), work.run),
        table,
        streams.TABLE_AFTER_TOPIC_SQL,
    )


def test_hourly_counts(topic, work, check_recovery):
    table = work.keyed_table("t", monitors.HOURLY_KEY)
    check_recovery(
        lambda sink: monitors.count_hourly(topic, sink, work.run),
        table,
        streams.HOURLY_COUNTS_SQL,
    )


def test_trending_tags(topic, work, check_recovery):
    table = work.keyed_table("t", trends.TRENDING_KEY)
    check_recovery(
        lambda sink: trends.rank_trending_tags(topic, sink, work.run),
        table,
        streams.TRENDING_TAGS_SQL,
    )


def test_resent_posts_count_once_and_update_only_new_windows(empty_topic, work):
    for offset, hours in enumerate([0, 1, 6, 0]):
        add_parquet(
            empty_topic.path,
            [message(offset, post_text(tag_list="rye"), time_at(hours=hours))],
        )
    table = work.keyed_table("t", trends.TRENDING_KEY)
    query = trends.rank_trending_tags(empty_topic, table, work.run)
    await_all(query)
    assert to_multiset(table.read(), "window_start", "posts") == {
        (time_at(hours=hours), 1): 1 for hours in range(-18, 7, 6)
    }
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [4, 0, 1, 0]


def test_tag_enters_top_n_with_its_cumulative_count(empty_topic, work):
    for batch_id, tags in enumerate([["rye", "rye", "tea"], ["tea"], ["tea", "oat"]]):
        posts = [
            post_text(batch_id * 10 + i, tag_list=tag) for i, tag in enumerate(tags)
        ]
        add_parquet(
            empty_topic.path,
            [message(batch_id * 10 + i, text) for i, text in enumerate(posts)],
        )
    table = work.keyed_table("t", trends.TRENDING_KEY)
    await_all(trends.rank_trending_tags(empty_topic, table, work.run, size=1))
    assert to_multiset(table.read(), "tag", "posts") == {("tea", 3): 4}


def test_late_messages(topic, work, check_recovery):
    check_recovery(
        lambda sink: monitors.flag_late_messages(topic, sink, work.run),
        work.table("t"),
        streams.LATE_MESSAGES_SQL,
    )


def test_deduplicates_posts_across_restarts(topic, dataset, work):
    table = FailOnceSink(work.table("t"), at_load=1)
    quarantine = work.table("q")
    run_with_failure_and_recovery(
        lambda: await_all(dedup.deduplicate_stream(topic, table, quarantine, work.run))
    )
    assert to_multiset(table.read(), "unique_id") == to_multiset(
        sql_records(dataset, streams.EARLIEST_MESSAGE_PER_ID_SQL), "unique_id"
    )
    assert to_multiset(table.read().drop("unique_id")) <= to_multiset(
        sql_records(dataset, streams.CLEANED_MESSAGES_SQL)
    )
    assert quarantine.read().count() == 3 * (len(MALFORMED_VALUES) + 1)


def add_increments(topic, batches):
    """Write one topic file per micro-batch, each given as a list of (index, event-time minute, title) tuples."""
    for batch_id, posts in enumerate(batches):
        messages = [
            message(
                batch_id * 10 + i,
                post_text(index, title=title),
                time_at(minutes=minute),
                partition=batch_id % 2,
            )
            for i, (index, minute, title) in enumerate(posts)
        ]
        add_parquet(topic.path, messages)


def test_deduplicates_within_horizon_despite_clock_skew_and_partition_lag(
    empty_topic, work
):
    batches = [
        [
            (1, 0, "first"),
            (1, 0, "retry"),
            (1, 59, "repeat"),
            (2, 50, "overtaking"),
            (5, 9_000, "from the future"),
        ],
        [
            (1, 119, "repeat of the repeat"),
            (2, 10, "overtaken"),
            (2, 111, "after a quiet hour"),
        ],
        [],
        [(1, 150, "repeat after an empty increment"), (3, 1_000, "much later")],
        [(1, 151, "repeat on a lagging partition"), (4, -9_000, "very late")],
    ]
    add_increments(empty_topic, batches)
    table = FailOnceSink(work.table("t"), at_load=1)
    run_with_failure_and_recovery(
        lambda: await_all(
            dedup.deduplicate_within_horizon(
                empty_topic, table, work.table("q"), work.run
            )
        )
    )
    expected_titles = [
        "first",
        "overtaking",
        "from the future",
        "after a quiet hour",
        "much later",
        "very late",
    ]
    assert sorted(column(table.read(), "title")) == sorted(expected_titles)


def test_dedup_state_expires_by_processing_time_but_survives_idle_periods(
    spark, empty_topic, work
):
    later_batches = [[(3, 1, "next")], [(1, 2, "repeat")], [(4, 3, "last")]]
    add_increments(
        empty_topic, [[(1, 0, "first"), (2, 9_000, "from the future")], *later_batches]
    )
    table = work.table("t")
    daily_ticks = iter(range(0, 10 * 86_400, 86_400))
    sinks = table, work.table("q")
    await_all(
        dedup.deduplicate_within_horizon(
            empty_topic, *sinks, work.run, min_increments=2, clock=daily_ticks.__next__
        )
    )
    assert sorted(column(table.read(), "title")) == [
        "first",
        "from the future",
        "last",
        "next",
    ]
    assert sorted(column(work.run.memory(spark).read(), "unique_id")) == [
        "id-1",
        "id-4",
    ]


def test_archiver_writes_exactly_once_when_checkpoint_commit_is_missing(
    spark, topic, work
):
    archive = TopicArchive(spark, work.path("archive"))
    await_all(archive_topic(topic, archive, work.run, clock="message"))
    for commit_file in Path(work.run.checkpoint, "commits").glob("*2*"):
        commit_file.unlink()
    await_all(archive_topic(topic, archive, work.run, clock="message"))

    messages = records(topic.read())
    valid_messages = [
        row for row in messages if row["msg_value"] not in MALFORMED_VALUES
    ]
    expected = [
        {"day": row["msg_timestamp"].date(), "line": row["msg_value"].decode()}
        for row in valid_messages
    ]
    assert to_multiset(
        open_archive(spark, archive.root).lines(), "ingest_date", "line"
    ) == to_multiset(expected)
    assert archive.days() == sorted({row["day"] for row in expected})
    assert set(column(archive.files([DAY]), "ingest_date")) == {DAY}
    assert to_multiset(
        read_quarantined_messages(archive), *MESSAGE_SCHEMA.names
    ) == to_multiset(messages) - to_multiset(valid_messages)


def test_archive_partition_read_uses_only_committed_files(
    spark, topic, work, configure
):
    configure("spark.sql.streaming.fileSink.log.compactInterval", "2")
    archive = TopicArchive(spark, work.path("archive"))
    await_all(archive_topic(topic, archive, work.run, clock="message"))
    Path(
        archive.root, f"kind=record/ingest_date={DAY}/left-by-a-stopped-run.txt"
    ).write_text("{}")
    assert (
        to_multiset(archive.records([DAY]))
        == to_multiset(archive.records().where(f"ingest_date = '{DAY}'"))
        != {}
    )
    assert all(f"={DAY}/part-" in file for file in archive.records([DAY]).inputFiles())
    assert archive.lines([DAY - timedelta(days=9)]).isEmpty()


def test_archiver_partitions_by_processing_date_by_default(spark, empty_topic, work):
    add_parquet(empty_topic.path, [message(0, json.dumps(post(), indent=1))])
    archive = TopicArchive(spark, work.path("archive"))
    days = [datetime.now(timezone.utc).date()]
    await_all(archive_topic(empty_topic, archive, work.run))
    (line,) = records(archive.lines())
    assert json.loads(line["line"]) == post() and line["ingest_date"] in (
        *days,
        datetime.now(timezone.utc).date(),
    )


def test_batch_and_stream_layer_counts_reconcile_after_restart(
    spark, topic, dataset, work
):
    archive = TopicArchive(spark, work.path("archive"))
    table = FailOnceSink(work.table("t"), at_load=1)
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        flows.run_archive_and_clean_streams(
            topic,
            archive,
            table,
            StreamRun(work.run.checkpoint, "0 seconds"),
            clock="message",
        )
    assert spark.streams.active == []
    flows.run_archive_and_clean_streams(
        topic, archive, table, work.run, clock="message"
    )
    assert to_multiset(reconcile_daily_counts(archive, table.read())) == to_multiset(
        sql_records(dataset, streams.MESSAGES_PER_LAYER_SQL)
    )


def test_stream_with_trigger_interval_runs_until_stopped(empty_topic, work):
    table = work.table("t")
    query = append.append_cleaned(
        empty_topic, table, StreamRun(work.run.checkpoint, "0 seconds")
    )
    try:
        for offset in range(2):
            add_parquet(empty_topic.path, [message(offset, post_text(offset))])
            deadline = time.monotonic() + 60
            while not (table.exists() and offset in titles_by_key(table)):
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        query.stop()


def test_stream_with_new_checkpoint_is_not_treated_as_replay(empty_topic, work):
    add_parquet(empty_topic.path, [message(0, post_text())])
    table = work.table("t")
    for name in ("one", "another"):
        await_all(append.append_cleaned(empty_topic, table, work.run.stage(name)))
    assert table.read().count() == 2


def test_late_archive_file_does_not_overwrite_newer_rows(spark, work, tmp_path):
    archive = FolderArchive(spark, str(tmp_path))
    table = work.keyed_table("t")
    quarantine = work.table("q")
    late_content = f"{post_text(1, title='old')}\n{post_text(2, title='first line')}\n{post_text(2, title='second line')}"
    for files in (
        [archive_file("a", post_text(1, title="new")), archive_file("b", "{}")],
        [archive_file("z", late_content, DAY + timedelta(days=1), time_at(days=-30))],
    ):
        add_json_files(tmp_path, files)
        await_all(upsert.upsert_archive(archive, table, quarantine, work.run))
    assert titles_by_key(table) == {1: "new", 2: "second line"}
    assert column(quarantine.read(), "line") == ["{}"]


def test_request_pipeline_serves_latest_submission_across_restarts(
    spark, work, tmp_path
):
    table = FailOnceSink(work.keyed_table("t"), at_load=1)
    rejected_table = work.table("refused")
    archive = TopicArchive(spark, work.path("archive"))

    def run_pipeline():
        requests_df = parquet_stream(spark, str(tmp_path), REQUEST_SCHEMA)
        stages = requests_df, work.topic("topic"), archive, table
        flows.run_request_pipeline(
            *stages, rejected_table, work.table("q"), work.run.checkpoint
        )

    def submit(*requests):
        rows = [
            request(request_id, post_text(index, title=title), submitted_at)
            for request_id, index, title, submitted_at in requests
        ]
        add_parquet(tmp_path, rows, REQUEST_SCHEMA)

    submit(
        (1, 1, "newest", time_at(microseconds=2)),
        (20, 2, "greater id", time_at()),
        (3, 3, "old", time_at()),
        (4, 3, None, time_at(days=2)),
    )
    run_pipeline()
    submit(
        (5, 1, "logged late", time_at(microseconds=1)),
        (6, 2, "smaller id", time_at()),
        (7, 3, "edited", time_at(days=1)),
    )
    run_with_failure_and_recovery(run_pipeline)
    assert titles_by_key(table) == {1: "newest", 2: "greater id", 3: "edited"}
    assert (
        archive.records().count(),
        rejected_table.read().count(),
        len(archive.days()),
    ) == (6, 1, 2)
