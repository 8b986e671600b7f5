"""Tests for table storage: atomic writes, idempotent writes and upserts."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlane.folders import HadoopDirectory
from postlane.operators.refusal import mark_rejected
from postlane.schema import SERVED_POST_SCHEMA
from postlane.sources.sinks import LoadId
from postlane.sources.tables import KeyedTable, StateTable, Table
from postlane.sources.versions import Version, VersionLog
from tests.samples import (
    DAY,
    add_parquet,
    to_multiset,
    column,
    get_physical_plan,
    make_df,
    served_row,
    titles_by_key,
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, values, "site_index bigint, title string, version int"
    )


def test_append_is_idempotent_per_load_id(work, rows):
    table = work.table("t")
    for load_id in (
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("b", 0),
    ):
        work.table("t").append(rows((load_id.number, load_id.writer)), load_id)
    assert to_multiset(table.read(), "site_index", "title") == {
        (0, "a"): 1,
        (1, "a"): 1,
        (0, "b"): 1,
    }


def test_failed_write_leaves_table_unchanged(work, rows):
    table = work.table("t")
    table.replace(rows((1, "old")))
    error_expr = F.raise_error("made to fail").cast("string")
    failing_df = (
        rows((1, "new"), (2, "new")).repartition(4).withColumn("title", error_expr)
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert titles_by_key(table) == {1: "old"}


def test_uncommitted_rows_are_not_visible(work, rows, monkeypatch):
    table = work.table("t")
    table.append(rows((1, "a")), LoadId("w", 0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopDirectory, "write_note", lambda *_: 1 / 0)
        table.append(rows((2, "b")), LoadId("w", 1))
    assert titles_by_key(table) == {1: "a"}
    table.append(rows((2, "b")), LoadId("w", 1))
    assert titles_by_key(table) == {1: "a", 2: "b"}
    assert len(table.unused_folders()) == 1


def test_reader_keeps_its_snapshot_when_table_is_replaced(work, rows):
    table = work.table("t")
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("title", F.lit("new")))
    assert (column(snapshot_df, "title"), titles_by_key(table)) == (["old"], {1: "new"})


def test_missing_table_raises_and_new_table_is_empty(work):
    table = work.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(SERVED_POST_SCHEMA)
    assert table.read().columns == SERVED_POST_SCHEMA.names and table.read().isEmpty()


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(work, rows):
    table = work.table("t")
    table.append(rows((1, "a")).drop("version"), LoadId("w", 0))
    table.append(rows((2, "b", 5)), LoadId("w", 1))
    with pytest.raises(TypeError):
        table.append(rows((3, "c")).withColumn("title", F.lit(3)), LoadId("w", 2))
    assert to_multiset(table.read()) == {(1, "a", None): 1, (2, "b", 5): 1}


def test_latest_upsert_replaces_entire_row_without_modifying_base_files(
    spark, work, tmp_path
):
    add_parquet(
        tmp_path, [served_row(1), served_row(2), served_row(3)], SERVED_POST_SCHEMA
    )
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}
    table = work.keyed_table("t")
    table.create(SERVED_POST_SCHEMA, starting_from=str(tmp_path))
    table.upsert(
        make_df(
            spark,
            [served_row(2, title="first"), served_row(4, title="new")],
            SERVED_POST_SCHEMA,
        )
    )
    table.upsert(make_df(spark, [served_row(2, title=None)], SERVED_POST_SCHEMA))
    expected = {1: "Loaf 1", 2: None, 3: "Loaf 3", 4: "new"}
    assert titles_by_key(table) == titles_by_key(Table(spark, table.path)) == expected
    table.compact()
    assert (
        titles_by_key(table) == expected
        and table.read().columns == SERVED_POST_SCHEMA.names
    )
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_files


def test_ordered_upsert_keeps_newer_row_after_compaction(work, rows):
    table = work.keyed_table("t")
    table.upsert(rows((1, "unordered"), (2, "unordered")))
    table.upsert(rows((1, "newer", 5)), newest_by=["version"])
    table.compact()
    table.upsert(rows((1, "late", 3), (2, "late", 3)), newest_by=["version"])
    assert titles_by_key(table) == {1: "newer", 2: "late"}
    table.upsert(rows((1, "unordered")))
    assert titles_by_key(table) == {1: "unordered", 2: "late"}


def test_upsert_precedence_is_consistent_across_ordering_columns_and_compactions(
    spark, work
):
    rng = random.Random(3)
    table = work.keyed_table("t")
    latest_by_key = {}
    schema = "site_index bigint, title string, sent int, saved int"
    order_cols = [
        "sent",
        "sent",
        "sent",
        None,
        "sent",
        "saved",
        "saved",
        "sent",
        "sent",
        None,
        "saved",
    ]
    for write_id, order_col in enumerate(order_cols):
        keys = rng.sample(range(60), 20)
        rows = [
            {"site_index": key, "title": str(write_id), order_col: rng.randrange(4)}
            for key in keys
        ]
        table.upsert(
            make_df(spark, rows, schema), newest_by=[order_col] if order_col else []
        )
        for row in rows:
            if not (
                order_col
                and latest_by_key.get(row["site_index"], {}).get(order_col, -1)
                > row[order_col]
            ):
                latest_by_key[row["site_index"]] = row
        if write_id in (4, 8, 10):
            expected = {key: row["title"] for key, row in latest_by_key.items()}
            assert titles_by_key(table) == expected
            table.compact(below_bytes=1 << 20 if write_id == 8 else None)
            assert titles_by_key(table) == expected


@pytest.mark.parametrize("newest_by", [[], ["version"]], ids=["by write", "by version"])
def test_merge_on_read_does_not_shuffle_base_data(
    work, rows, many_tasks, configure, newest_by
):
    table = work.keyed_table("t")
    table.upsert(rows(*[(key, "base", 1) for key in range(5_000)]), newest_by=newest_by)
    for key in range(2):
        table.upsert(rows((key, "changed", 2)), newest_by=newest_by)
    configure("spark.sql.shuffle.partitions", "20")
    result_df = table.read()
    assert len(result_df.collect()) == 5_000
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^,)]+)", get_physical_plan(result_df)
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) == 2


def test_keyed_table_rejects_null_keys_and_mismatched_key_columns(spark, work, rows):
    table = work.keyed_table("t")
    table.upsert(rows((1, "a")))
    with pytest.raises(Exception, match="site_index is null"):
        table.upsert(rows((None, "b")))
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, table.path, ["title"]).upsert(rows((2, "c")))
    assert titles_by_key(table) == {1: "a"}


@pytest.mark.parametrize(
    "keys",
    [[1, None, 2], [1], [None], []],
    ids=["both", "accepted", "refused", "neither"],
)
def test_split_writes_once_and_cleans_up_staging_files(work, rows, keys):
    table = work.table("t")
    quarantine = work.table("q")
    flagged_df = mark_rejected(
        rows(*[(key, "a") for key in keys]), F.col("site_index").isNull(), "title"
    )
    for _ in range(2):
        with table.split(flagged_df) as (accepted, rejected):
            staged_files = accepted.read().inputFiles()
            quarantine.append(rejected, LoadId("w"))
            is_new = not table.exists()
            table.append(accepted, LoadId("w"))
        assert not is_new or table.read().inputFiles() == staged_files
    assert to_multiset(table.read()) == {(key, "a", None): 1 for key in keys if key}
    assert column(quarantine.read(), "title") == ["a"] * keys.count(None)
    assert table.unused_folders() == [] and not list(
        Path(work.path("t")).rglob("label=refused")
    )


def test_state_table_deletes_only_its_own_snapshots(spark, work, rows):
    StateTable(spark, work.path("m")).replace(rows((0, "of an earlier run")))
    state_table = StateTable(spark, work.path("m"))
    for key in range(3):
        state_table.replace(rows((key, "of this run")))
    (unused_dir,) = state_table.unused_folders()
    assert titles_by_key(state_table) == {2: "of this run"} and column(
        spark.read.parquet(unused_dir), "title"
    ) == ["of an earlier run"]


def test_directory_discards_only_names_it_reserved(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    reserved_name = directory.reserve("own-")
    for name in (reserved_name, "foreign"):
        directory.make(name)
    for name in ("foreign", ".", f"{reserved_name}/..", reserved_name):
        directory.discard(name)
    assert directory.names() == ["foreign"]


def test_version_log_returns_latest_version_and_rejects_stale_commits(spark, work):
    directory = HadoopDirectory(spark, work.path("t"))
    for version_number in range(1, 12):
        VersionLog(directory).commit(VersionLog(directory).current())
        assert VersionLog(directory).current().number == version_number
    with pytest.raises(FileExistsError, match="another job"):
        VersionLog(directory).commit(Version(number=5))


@pytest.mark.parametrize("kind", [Table, KeyedTable])
def test_append_does_not_rewrite_data_and_compaction_skips_large_parts(
    spark, work, rows, tmp_path, kind
):
    base_df = rows(*[(key, "base") for key in range(20, 20_000)])
    base_df.write.parquet(str(tmp_path / "base"))
    table = kind(spark, work.path("t"))
    table.create(base_df.schema, starting_from=str(tmp_path / "base"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(40):
        table.append(rows((batch_id % 20, str(batch_id))), LoadId("w", batch_id))
    rows_before = to_multiset(table.read())
    assert base_files < set(table.read().inputFiles()) and table.unused_folders() == []
    assert (
        rows_before.total() == (20_000 if kind is KeyedTable else 20_020)
        and rows_before[19, "39", None] == 1
    )

    table.compact(below_bytes=10_000)
    files = set(table.read().inputFiles())
    assert base_files < files and len({Path(file).parent for file in files}) == 2
    assert to_multiset(table.read()) == rows_before
    assert table.has(LoadId("w", 39)) and not table.has(LoadId("w", 40))


def test_date_partitions_are_overwritten_and_read_independently(spark, work):
    day1, day2, day3 = (DAY + timedelta(days=offset) for offset in range(3))
    table = work.daily_table("t")
    schema = "ingest_date date, title string"
    table.replace_days(
        make_df(spark, [(day1, "a"), (day2, "b"), (day3, "c")], schema), None
    )
    table.replace_days(make_df(spark, [(day2, "new")], schema), [day2, day3])
    work.table("t").compact()
    assert to_multiset(table.read()) == {(day1, "a"): 1, (day2, "new"): 1}
    assert table.days() == [day1, day2]
    assert all(str(day1) in file for file in table.read_days([day1]).inputFiles())
    assert [Path(directory).name for directory in table.unused_folders()] == [
        f"label={day2}",
        f"label={day3}",
    ]
    assert (
        len(work.daily_table("t").release_unused()) == 2
        and table.release_unused() == []
    )
