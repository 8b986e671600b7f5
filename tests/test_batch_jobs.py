"""Tests for the batch jobs against folders of JSON files on disk."""

import json
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlane.operators.ordering import with_positions
from postlane.plans import load, publish, serving, sorting, upkeep
from postlane.plans.reports import TAG_TABLE_KEY, rebuild_tag_table
from postlane.schema import (
    ARCHIVE_FILE_SCHEMA,
    MESSAGE_SCHEMA,
    POST_SCHEMA,
    REQUEST_SCHEMA,
    SERVED_POST_SCHEMA,
    SOURCE_POST_SCHEMA,
    STREAMED_POST_SCHEMA,
)
from postlane.sources.archives import (
    CompactedArchive,
    FolderArchive,
    PackedArchive,
    open_archive,
)
from postlane.sources.locations import open_keyed_sink
from postlane.sources.sinks import LoadId, WriterTaggedSink
from postlane.sources.topics import FolderTopic
from postlane.streaming.runner import await_all
from postlane.streaming.upsert import upsert_topic
from tests.faults import FailOnceSink, run_with_failure_and_recovery
from tests.samples import (
    DAY,
    add_json_files,
    add_parquet,
    archive_file,
    time_at,
    to_multiset,
    column,
    make_df,
    message,
    post,
    post_text,
    records,
    request,
    served_row,
    source_row,
    streamed_row,
    titles_by_key,
)

NEXT_DAY = DAY + timedelta(days=1)
LAST_DAY = DAY + timedelta(days=3)

# The malformed lines are synthetic test data.
FILES = [
    archive_file("a", post_text(1, title="a")),
    archive_file(
        "b",
        f"{post_text(1, title='b1')}\r\n\n{json.dumps([post(1, title='b2'), post(1, title='b3')])}\n",
    ),
    archive_file(
        "c", '{"category": "cut off\r' + post_text(2, title="c", tag_list="b,a,,b")
    ),
    archive_file("d", post_text("3")),
    archive_file("e", " \n\t"),
    archive_file("a", post_text(1, title="next day"), NEXT_DAY),
    archive_file("a", post_text(4, title="last day"), LAST_DAY),
]


@pytest.fixture
def archive(spark, tmp_path):
    add_json_files(tmp_path / "archive", FILES)
    return FolderArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def table(spark, work):
    posts_table = work.keyed_table("posts")
    posts_table.upsert(
        make_df(spark, [served_row(1), served_row(9)], SERVED_POST_SCHEMA)
    )
    return posts_table


def test_load_day_reads_only_its_partition_and_is_idempotent(archive, table, work):
    assert all(f"/{DAY}/" in file for file in archive.lines([DAY]).inputFiles())
    quarantine = work.daily_table("keyless")
    for _ in range(2):
        load.load_day(archive, "2022-07-07", table, quarantine)
        assert titles_by_key(table) == {1: "b3", 2: "c", 9: "Loaf 9"}
        assert sorted(column(quarantine.read(), "line")) == [
            post_text("3"),
            '{"category": "cut off',
        ]
    assert column(table.read().where("site_index = 2"), "tags") == [["", "a", "b"]]


def test_load_day_tolerates_missing_partition_and_corrupt_file(archive, table, work):
    quarantine = work.daily_table("keyless")
    add_json_files(archive.root, [archive_file("junk", b"\xff\x00\xfe", LAST_DAY)])
    for day in ("2022-07-09", LAST_DAY):
        load.load_day(archive, day, table, quarantine)
    assert titles_by_key(table) == {1: "Loaf 1", 4: "last day", 9: "Loaf 9"}
    assert quarantine.read().count() == 1


def test_load_day_keeps_last_record_when_file_is_split_across_tasks(
    spark, table, work, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "9000")
    add_json_files(
        tmp_path,
        [
            archive_file(
                "large",
                "\n".join(
                    post_text(1, title=str(line_number)) for line_number in range(200)
                ),
            )
        ],
    )
    archive = FolderArchive(spark, str(tmp_path))
    assert archive.lines().rdd.getNumPartitions() > 3
    load.load_day(archive, DAY, table, work.daily_table("keyless"))
    assert titles_by_key(table)[1] == "199"


def test_interrupted_backfill_resumes_with_remaining_days(archive, table, work):
    sink = FailOnceSink(table, at_load=1)
    quarantine = work.daily_table("keyless")
    loaded_days_per_run = []
    run_with_failure_and_recovery(
        lambda: loaded_days_per_run.append(
            load.backfill(archive, DAY, "2022-07-31", sink, quarantine, days_per_step=1)
        )
    )
    assert loaded_days_per_run == [[LAST_DAY], []]
    assert titles_by_key(table) == {1: "next day", 2: "c", 4: "last day", 9: "Loaf 9"}
    assert quarantine.read().count() == 2


@pytest.mark.parametrize(
    "last_day", [DAY, LAST_DAY], ids=["earlier range", "wider range"]
)
def test_backfill_of_earlier_days_does_not_overwrite_newer_posts(
    archive, table, work, last_day
):
    sink = FailOnceSink(table, at_load=1)
    quarantine = work.daily_table("keyless")
    load.backfill(archive, NEXT_DAY, NEXT_DAY, sink, quarantine)
    run_with_failure_and_recovery(
        lambda: load.backfill(archive, DAY, last_day, sink, quarantine, days_per_step=1)
    )
    assert titles_by_key(table) == {1: "next day", 2: "c", 9: "Loaf 9"} | (
        {4: "last day"} if last_day == LAST_DAY else {}
    )


def test_source_stream_and_daily_loads_interleave_upserts_into_one_table(
    spark, archive, table, work
):
    topic = work.topic("topic")

    def stream_posts(*events):
        add_parquet(
            topic.path,
            [
                message(offset, post_text(index, title=title), time_at(hours=offset))
                for offset, index, title in events
            ],
        )
        await_all(
            upsert_topic(
                topic, WriterTaggedSink(table, "stream"), work.table("unread"), work.run
            )
        )

    stream_posts(
        (5, 1, "streamed"), (6, 2, "streamed"), (7, 5, "streamed"), (8, 6, "streamed")
    )
    load.load_day(
        archive, DAY, WriterTaggedSink(table, "batch"), work.daily_table("keyless")
    )
    load.load_source(
        make_df(spark, [source_row(6)], SOURCE_POST_SCHEMA),
        WriterTaggedSink(table, "source"),
        work.table("q"),
    )
    stream_posts((1, 2, "late"), (2, 5, "late"))
    assert to_multiset(table.read(), "site_index", "title", "writer") == dict.fromkeys(
        [
            (1, "b3", "batch"),
            (2, "late", "stream"),
            (5, "streamed", "stream"),
            (6, "Loaf 6", "source"),
        ],
        1,
    ) | {(9, "Loaf 9", None): 1}


def test_load_day_tables_creates_one_table_per_day(archive, work):
    for _ in range(2):
        days = [DAY, NEXT_DAY, DAY - timedelta(days=1)]
        tables = load.load_day_tables(
            archive, days, work.path("days"), work.daily_table("keyless"), prefix="day_"
        )
    assert {name: titles_by_key(table) for name, table in tables.items()} == {
        "day_2022_07_06": {},
        "day_2022_07_07": {1: "b3", 2: "c"},
        "day_2022_07_08": {1: "next day"},
    }
    assert all(
        f"/days/{name}/" in file
        for name, table in tables.items()
        for file in table.read().inputFiles()
    )


def test_load_log_records_outcome_per_file(archive, work):
    log_table = work.daily_table("log")
    add_json_files(
        archive.root, [archive_file("f", ""), archive_file("g", "", NEXT_DAY)]
    )
    load.write_load_log(archive, [DAY], log_table)
    outcomes = {
        Path(row["file_path"]).stem: (row["posts"], row["keyed_posts"], row["outcome"])
        for row in records(log_table.read())
    }
    assert outcomes == {
        "a": (1, 1, "loaded"),
        "b": (3, 3, "loaded"),
        "c": (2, 1, "partial"),
        "d": (1, 0, "failed"),
        "e": (0, 0, "empty"),
        "f": (0, 0, "empty"),
    }


def test_compacted_archive_matches_original_and_is_overwritten_per_partition(
    spark, archive, table, work
):
    upkeep.compact_archive(
        archive, None, CompactedArchive(spark, work.path("compacted"))
    )
    compacted = open_archive(spark, work.path("compacted"))
    assert (
        to_multiset(compacted.files()) == to_multiset(archive.files())
        and len(compacted.files().inputFiles()) == 3
    )
    load.load_day(compacted, DAY, table, work.daily_table("keyless"))
    assert titles_by_key(table) == {1: "b3", 2: "c", 9: "Loaf 9"}

    files_before = compacted.files([DAY]).inputFiles()
    add_json_files(archive.root, [archive_file("z", "{}", NEXT_DAY)])
    upkeep.compact_archive(archive, [NEXT_DAY], compacted)
    assert (
        to_multiset(compacted.files()) == to_multiset(archive.files())
        and compacted.files([DAY]).inputFiles() == files_before
    )


def test_compacted_file_count_scales_with_partition_size(
    spark, work, tmp_path, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    for part in range(8):
        add_parquet(
            tmp_path,
            [archive_file(f"{part}-{n}", post_text(n)) for n in range(500)],
            ARCHIVE_FILE_SCHEMA,
        )
    add_parquet(tmp_path, [archive_file("only", "{}", NEXT_DAY)], ARCHIVE_FILE_SCHEMA)
    compacted = CompactedArchive(spark, work.path("compacted"))
    upkeep.compact_archive(PackedArchive(spark, str(tmp_path)), None, compacted)
    assert (
        len(compacted.files([DAY]).inputFiles())
        > len(compacted.files([NEXT_DAY]).inputFiles())
        == 1
    )


def test_republish_archive_publishes_json_objects_and_quarantines_other_lines(
    archive, work
):
    topic = work.topic("topic")
    quarantine = work.table("refused")
    publish.republish_archive(archive, [DAY], topic, quarantine, LoadId("replay"))
    published_titles = [
        json.loads(value)["title"] for value in column(topic.read(), "msg_value")
    ]
    assert sorted(published_titles) == ["Loaf 3", "a", "b1", "c"]
    assert quarantine.read().count() == 2


def test_each_request_is_published_or_quarantined_exactly_once(spark, work):
    bodies = [
        post_text("007", follower_count=12, extra=True),
        post_text(2, title=None),
        None,
    ]
    requests_df = make_df(
        spark,
        [request(request_id, body) for request_id, body in enumerate(bodies)],
        REQUEST_SCHEMA,
    )
    topic = work.topic("topic")
    quarantine = work.table("refused")
    for _ in range(2):
        publish.publish_requests(requests_df, topic, quarantine, LoadId("intake"))
    assert column(topic.read(), "msg_value") == [
        json.dumps(post("007", follower_count="12") | {"index": 7}).encode()
    ]
    assert to_multiset(quarantine.read(), "request_id", "reason") == {
        (1, "missing_field"): 1,
        (2, "not_object"): 1,
    }


def test_publish_error_fails_the_job(spark, work, tmp_path):
    (tmp_path / "file").touch()
    unwritable_topic = FolderTopic(spark, str(tmp_path / "file" / "topic"))
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        publish.publish_source(
            make_df(spark, [source_row()], SOURCE_POST_SCHEMA),
            unwritable_topic,
            work.table("refused"),
            LoadId("w"),
        )


def test_published_messages_get_unique_offsets_across_runs(spark, work):
    topic = work.topic("topic")
    source_df = make_df(
        spark, [source_row(), source_row(), source_row(None)], SOURCE_POST_SCHEMA
    )
    quarantine = work.table("refused")
    for run_name in ("first run", "second/run"):
        publish.publish_source(source_df, topic, quarantine, LoadId(run_name))
    assert (
        list(to_multiset(topic.read(), "msg_partition", "msg_offset").values())
        == [1] * 4
    )
    assert column(quarantine.read(), "bad_fields") == [["index"]] * 2


def test_publish_source_changes_emits_only_inserts_and_updates(spark, table, work):
    unchanged_post_versions = [
        source_row(1, tag_list="oven,rye,oven", save_location="moved"),
        source_row(1, unique_id="", title="old"),
    ]
    rows = [
        *unchanged_post_versions,
        source_row(9, title="edited"),
        source_row(2),
        source_row(2),
        source_row(3, title=None),
    ]
    source_df = make_df(spark, [*rows, source_row(None)], SOURCE_POST_SCHEMA)
    topic = work.topic("topic")
    quarantine = work.table("refused")
    publish.publish_source_changes(
        source_df, table.read(), topic, quarantine, LoadId("w")
    )
    assert sorted(
        json.loads(value)["title"] for value in column(topic.read(), "msg_value")
    ) == ["Loaf 2", "edited"]
    assert to_multiset(quarantine.read(), "index", "bad_fields") == {
        (3, ("title",)): 1,
        (None, ("index",)): 1,
    }


def test_each_invalid_message_is_repaired_or_quarantined_once(spark, work):
    # The malformed messages are synthetic test data.
    values = [
        post_text(1),
        post_text(2, extra=0),
        post_text("3", title=1.5),
        post_text(4.5),
        b"\xff",
        None,
    ]
    messages_df = make_df(
        spark,
        [
            message(offset, value, time_at(hours=offset), partition=2)
            for offset, value in enumerate(values)
        ],
        MESSAGE_SCHEMA,
    )
    topic = work.topic("topic")
    quarantine = work.table("refused")
    for _ in range(2):
        publish.republish_repaired(messages_df, topic, quarantine, LoadId("w"))
    (repaired,) = records(topic.read())
    assert json.loads(repaired["msg_value"]) == post(3, title="1.5")
    assert (repaired["msg_timestamp"], repaired["msg_headers"]) == (
        time_at(hours=2),
        [("repair_of", "2:2")],
    )
    assert to_multiset(quarantine.read(), "msg_offset", "msg_value") == to_multiset(
        records(messages_df)[3:], "msg_offset", "msg_value"
    )
    assert [path.name for path in Path(topic.path).iterdir()] == ["load-w-0"]


def test_load_source_is_idempotent_regardless_of_row_order(spark, table, work):
    versions = [
        source_row(1, unique_id=None, title="z"),
        source_row(1, title="a"),
        source_row(1, title="B"),
    ]
    rows = [*versions, source_row(None)]
    quarantine = work.table("keyless")
    for source_rows in (rows, rows[::-1]):
        load.load_source(
            make_df(spark, source_rows, SOURCE_POST_SCHEMA), table, quarantine
        )
        assert (
            titles_by_key(table) == {1: "a", 9: "Loaf 9"}
            and quarantine.read().count() == 1
        )


def test_sort_archive_writes_rows_in_order_with_all_fields(spark, archive, work):
    sorted_table = work.table("sorted")
    sorting.sort_archive(archive, None, sorted_table)
    rows_in_file_order = [
        row
        for file in sorted(sorted_table.read().inputFiles())
        for row in records(spark.read.parquet(file))
    ]
    expected = [None, "Loaf 3", "a", "b1", "b2", "b3", "next day", "c", "last day"]
    assert [row["title"] for row in rows_in_file_order] == expected and len(
        rows_in_file_order[0]
    ) == len(POST_SCHEMA) + 1
    assert (
        column(with_positions(sorted_table.read()).orderBy("sort_position"), "title")
        == expected
    )


def test_deduplicate_table_accumulates_duplicate_counts_across_runs(spark, work):
    streamed_table = work.table("streamed")
    rows = [streamed_row(1), streamed_row(1), streamed_row(1, time_at(seconds=1))]
    for batch_id in range(2):
        streamed_table.append(
            make_df(spark, rows, STREAMED_POST_SCHEMA), LoadId("replay", batch_id)
        )
        upkeep.deduplicate_table(streamed_table)
    assert sorted(column(streamed_table.read(), "copies")) == [2, 4]


def test_generated_record_ids_are_unique_and_stable_across_reads(spark, work):
    messages_table = work.table("stamped")
    run_dates = [datetime.now(timezone.utc).date()]
    messages_df = make_df(
        spark, [message(offset, "same") for offset in range(200)], MESSAGE_SCHEMA
    ).repartition(4)
    upkeep.store_messages_with_ids(messages_df, messages_table, LoadId("w"))
    run_dates.append(datetime.now(timezone.utc).date())
    rows = records(messages_table.read())
    assert len({row["record_id"] for row in rows}) == 200 and to_multiset(
        rows
    ) == to_multiset(messages_table.read())
    assert rows[0]["archive_day"] in map(str, run_dates)
    for row in rows:
        assert re.fullmatch(
            "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}",
            row["record_id"],
        )
        assert (
            row["record_name"]
            == f"batch/{rows[0]['archive_day']}/{row['record_id']}.json"
        )
        assert row["msg_value"] == b"same"


def test_rebuild_tag_table_overwrites_existing_rows(spark, work):
    tag_table = work.keyed_table("by_tag", TAG_TABLE_KEY)
    for tags in (["old"], [" Rye", "rye ", "", None, "É"]):
        rebuild_tag_table(
            make_df(
                spark,
                [served_row(1, tags=tags), served_row(2, tags=None)],
                SERVED_POST_SCHEMA,
            ),
            tag_table,
        )
    assert to_multiset(tag_table.read(), *TAG_TABLE_KEY) == {("rye", 1): 1, ("É", 1): 1}


def test_serving_allows_queries_and_rejects_ddl_and_dml(spark, table):
    serving.register({"shop": table.read()})
    query = "WITH p AS (SELECT * FROM shop) SELECT site_index AS n FROM p WHERE category = :kind ORDER BY n DESC;"
    assert records(serving.run_query(spark, query, {"kind": "bread"})) == [
        {"n": 9},
        {"n": 1},
    ]
    assert column(serving.preview_posts(spark, "shop", size=1), "site_index") == [1]
    for write_statement in (
        "DROP VIEW shop",
        "WITH p AS (SELECT 1) INSERT INTO shop SELECT * FROM shop",
    ):
        with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
            serving.run_query(spark, write_statement)


def test_catalog_upserts_are_visible_across_sessions_without_rewriting_base_files(
    spark, table
):
    other_session = spark.newSession()
    base_files = set(table.read().inputFiles())
    table.add_to_catalog("listed_posts")
    assert to_multiset(other_session.table("listed_posts"), "title") == {
        ("Loaf 1",): 1,
        ("Loaf 9",): 1,
    }
    for hours, title in [(2, "edited"), (1, "late")]:
        updates_df = make_df(
            spark, [served_row(1, title=title)], SERVED_POST_SCHEMA
        ).withColumn("sent", F.lit(time_at(hours=hours)))
        open_keyed_sink(spark, "catalog://listed_posts").upsert(
            updates_df, newest_by=["sent"]
        )
        assert to_multiset(other_session.table("listed_posts"), "title", "sent") == {
            ("edited", time_at(hours=2)): 1,
            ("Loaf 9", None): 1,
        }
    assert (
        base_files < set(other_session.table("listed_posts").inputFiles())
        and table.unused_folders() == []
    )
    table.compact()
    assert to_multiset(other_session.table("listed_posts")) == to_multiset(table.read())
    spark.sql("DROP VIEW listed_posts")
    assert titles_by_key(table) == {1: "edited", 9: "Loaf 9"}


def test_add_to_catalog_rejects_existing_table_name(spark, table):
    spark.range(1).write.saveAsTable("managed_numbers")
    with pytest.raises(ValueError, match="exists already"):
        table.add_to_catalog("managed_numbers")
