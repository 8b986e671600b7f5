"""Tests for database tables. JDBC tests use the embedded Derby bundled with Spark, which opens no port."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from postlane.plans.upkeep import export_posts
from postlane.schema import SERVED_POST_SCHEMA
from postlane.sources.databases import JdbcTable
from postlane.sources.locations import open_append_sink, read_rows
from postlane.sources.sinks import LoadId
from postlane.sources.topics import FolderTopic
from postlane.streaming.append import append_cleaned
from postlane.streaming.runner import await_all
from tests.faults import FailOnceSink, run_with_failure_and_recovery
from tests.samples import (
    add_parquet,
    time_at,
    to_multiset,
    make_df,
    message,
    post_text,
    served_row,
    streamed_row,
)


@pytest.fixture
def url(spark, tmp_path):
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def table(spark, url):
    return JdbcTable(spark, url, "posts", {}, connections=4)


@pytest.fixture
def numbers(spark):
    return make_df(
        spark, [(None,), *((number,) for number in range(100))], "index bigint"
    )


def table_names(spark, url):
    user_tables_df = (
        JdbcTable(spark, url, "sys.systables", {}).read().where("TABLETYPE = 'T'")
    )
    return {row.TABLENAME.lower() for row in user_tables_df.collect()}


@pytest.mark.parametrize("table_and_column", ["posts#index", "posts"])
def test_partitioned_read_includes_null_keys(spark, url, numbers, table_and_column):
    open_append_sink(spark, f"{url}#posts").append(numbers, LoadId("w"))
    result_df = read_rows(spark, f"{url}#{table_and_column}")
    assert result_df.rdd.getNumPartitions() > 1
    assert to_multiset(result_df) == to_multiset(numbers)


def test_export_preserves_values_and_is_idempotent(spark, url, table):
    long_text = "é🌿\n" * 20_000
    served_rows = [
        served_row(1, description=long_text),
        served_row(2, tags=None, title=""),
        served_row(3, tags=[], title=None),
    ]
    for _ in range(2):
        export_posts(
            make_df(spark, served_rows, SERVED_POST_SCHEMA), table, LoadId("export")
        )
    assert to_multiset(
        table.read(), "site_index", "title", "description", "tag_list"
    ) == {
        (1, "Loaf 1", long_text, "oven,rye"): 1,
        (2, "", "A plain loaf.", None): 1,
        (3, None, "A plain loaf.", ""): 1,
    }
    assert table_names(spark, url) == {"posts", "postlane_loads"}


def test_task_retry_does_not_duplicate_rows_in_target_table(
    table, numbers, monkeypatch
):
    original_write = JdbcTable._write
    duplicate_writes = []

    def write_with_simulated_retry(self, rows, name, mode="append"):
        original_write(self, rows, name, mode)
        if rows is numbers and not duplicate_writes:
            duplicate_writes.append(original_write(self, rows.limit(3), name))

    monkeypatch.setattr(JdbcTable, "_write", write_with_simulated_retry)
    table.append(numbers, LoadId("w"))
    assert duplicate_writes and to_multiset(table.read()) == to_multiset(numbers)


def test_append_accepts_empty_dataframes(table, numbers):
    empty_dfs = [
        numbers.limit(0),
        numbers.where("index < 0"),
        numbers.repartition(2).where("index < 0").distinct(),
    ]
    for batch_id, df in enumerate(empty_dfs):
        table.append(df, LoadId("w", batch_id))
    assert table.read().isEmpty()


def test_append_rolls_back_on_constraint_violation_and_can_be_retried(
    spark, url, table, numbers
):
    with table._connect() as connection:
        connection.createStatement().execute(
            'CREATE TABLE posts ("index" BIGINT NOT NULL)'
        )
    with pytest.raises(Py4JJavaError):
        table.append(numbers, LoadId("w"))
    assert table.read().isEmpty() and table_names(spark, url) == {
        "posts",
        "postlane_loads",
    }
    table.append(numbers.where(F.col("index").isNotNull()), LoadId("w"))
    assert table.read().count() == 100


def test_restarted_stream_appends_each_message_exactly_once(
    spark, table, work, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_increment=1)
    for offset in range(3):
        add_parquet(
            topic.path,
            [message(offset, post_text(offset), time_at(milliseconds=offset))],
        )
    sink = FailOnceSink(table, at_load=1)
    run_with_failure_and_recovery(
        lambda: await_all(append_cleaned(topic, sink, work.run))
    )
    assert to_multiset(table.read()) == to_multiset(
        [streamed_row(offset, time_at(milliseconds=offset)) for offset in range(3)]
    )


def test_credentials_are_read_from_environment_and_hidden_from_repr(spark, monkeypatch):
    # These are dummy credentials for the test.
    monkeypatch.setenv("POSTLANE_JDBC_USER", "someone")
    monkeypatch.setenv("POSTLANE_JDBC_PASSWORD", "made-up")
    table = JdbcTable(spark, "jdbc:postgresql://db.example/posts", "posts")
    assert table.properties == {"user": "someone", "password": "made-up"}
    assert "made-up" not in repr(table)
