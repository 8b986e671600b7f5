"""Tests for Kafka and Cassandra I/O, using fake data sources with the real connectors' options and schemas."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from postlane.schema import MESSAGE_SCHEMA, SERVED_POST_SCHEMA
from postlane.sources import topics
from postlane.sources.databases import CASSANDRA_FORMAT
from postlane.sources.locations import open_keyed_sink, open_topic
from postlane.sources.sinks import LoadId
from postlane.streaming.append import append_cleaned
from postlane.streaming.runner import await_all
from tests.samples import (
    START,
    time_at,
    to_multiset,
    make_df,
    message,
    post_text,
    records,
    served_row,
)

KAFKA_COLUMNS = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    timestampType int, headers array<struct<key:string,value:binary>>"""
START_MICROS = int(START.timestamp()) * 1_000_000


def register_fake_source(
    spark, source_name, source_schema, source_rows, capture_dir: Path
):
    """Register a data source that serves ``source_rows`` and captures options and written rows in ``capture_dir``."""

    class FakeReader(DataSourceReader):
        def read(self, partition):
            yield from source_rows

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(source_rows[start["offset"] :]), {"offset": len(source_rows)}

        def readBetweenOffsets(self, start, end):
            return iter(source_rows[start["offset"] : end["offset"]])

    class FakeWriter(DataSourceWriter):
        def write(self, iterator):
            for row in iterator:
                row_json = json.dumps(
                    row.asDict(recursive=True), default=lambda value: value.decode()
                )
                (capture_dir / f"{uuid.uuid4().hex}.row").write_text(row_json)
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return source_schema

        def reader(self, schema):
            (capture_dir / "read").write_text(json.dumps(dict(self.options)))
            return FakeReader()

        def simpleStreamReader(self, schema):
            (capture_dir / "stream").write_text(json.dumps(dict(self.options)))
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            (capture_dir / "write").write_text(json.dumps(dict(self.options)))
            return FakeWriter()

    spark.dataSource.register(FakeDataSource)
    return lambda pattern: [
        json.loads(path.read_text()) for path in capture_dir.glob(pattern)
    ]


def test_kafka_records_convert_to_and_from_messages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "kafka_stand_in")
    headers = [
        ("request_id", b"1"),
        ("request_id", b"2"),
        ("sent_at_micros", str(START_MICROS + 7).encode()),
    ]
    kafka_records = [
        (None, b"{}", "posts", 3, 10, time_at(hours=1), 0, None),
        (None, None, "posts", 3, 11, time_at(hours=1), 0, headers),
    ]
    read_captured = register_fake_source(
        spark, "kafka_stand_in", KAFKA_COLUMNS, kafka_records, tmp_path
    )
    spark.conf.set("spark.postlane.topic.kafka.security.protocol", "SSL")
    topic = open_topic(spark, "kafka://broker.example:9092/posts", increment_size=50)
    spark.conf.unset("spark.postlane.topic.kafka.security.protocol")

    message_with_headers = message(11, None, time_at(microseconds=7), partition=3) | {
        "msg_headers": [("request_id", "2")]
    }
    assert records(topic.read()) == [
        message(10, "{}", time_at(hours=1), partition=3) | {"msg_headers": None},
        message_with_headers,
    ]
    assert read_captured("read") == [
        {
            "kafka.bootstrap.servers": "broker.example:9092",
            "kafka.security.protocol": "SSL",
            "subscribe": "posts",
            "startingoffsets": "earliest",
            "includeheaders": "true",
            "maxrecordsperpartition": "250000",
            "maxoffsetspertrigger": "50",
        }
    ]

    topic.publish(
        make_df(spark, [message_with_headers | {"msg_value": b"{}"}], MESSAGE_SCHEMA),
        LoadId("w"),
    )
    assert read_captured("write")[0]["topic"] == "posts"
    expected_headers = [
        {"key": name, "value": value.decode()} for name, value in headers[1:]
    ]
    assert read_captured("*.row") == [{"value": "{}", "headers": expected_headers}]


def test_kafka_stream_is_cleaned_and_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch, work
):
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "kafka_stream_stand_in")
    kafka_records = [
        (
            None,
            post_text(offset).encode(),
            "posts",
            0,
            offset,
            time_at(hours=offset),
            0,
            None,
        )
        for offset in range(3)
    ]
    topic = open_topic(spark, "kafka://broker.example:9092/posts")
    table = work.table("t")
    for num_records in (2, 3):
        read_captured = register_fake_source(
            spark,
            "kafka_stream_stand_in",
            KAFKA_COLUMNS,
            kafka_records[:num_records],
            tmp_path,
        )
        await_all(append_cleaned(topic, table, work.run))
        assert to_multiset(table.read(), "site_index", "time_stamp") == {
            (n, time_at(hours=n)): 1 for n in range(num_records)
        }
    assert (
        read_captured("stream")[0].items()
        >= {"subscribe": "posts", "startingoffsets": "earliest"}.items()
    )


def test_cassandra_upsert_writes_only_table_columns_and_writetime(spark, tmp_path):
    read_captured = register_fake_source(
        spark, CASSANDRA_FORMAT, SERVED_POST_SCHEMA, [], tmp_path
    )
    posts_df = make_df(spark, [served_row(1)], SERVED_POST_SCHEMA).withColumns(
        {"time_stamp": F.lit(START), "msg_offset": F.lit(1)}
    )
    open_keyed_sink(spark, "cassandra://shop/posts").upsert(
        posts_df, newest_by=["time_stamp", "msg_offset"]
    )
    assert read_captured("write") == [
        {"keyspace": "shop", "table": "posts", "writetime": "written_at"}
    ]
    assert read_captured("*.row") == [served_row(1) | {"written_at": START_MICROS}]


@pytest.mark.parametrize("location", ["kafka://broker.example:9092", "kafka:///posts"])
def test_open_topic_rejects_incomplete_kafka_uri(spark, location):
    with pytest.raises(ValueError):
        open_topic(spark, location)
