"""Message topics backed by Kafka, or by a Parquet directory when no broker is available."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postlane.folders import HadoopDirectory
from postlane.operators import refusal
from postlane.schema import MESSAGE_SCHEMA
from postlane.sources.drafts import Draft, stage_accepted_and_rejected
from postlane.sources.file_streams import parquet_stream
from postlane.sources.sinks import LoadId, Rows, Sink

KAFKA_FORMAT = "kafka"

# monotonically_increasing_id stores the per-partition row number in its lower 33 bits.
_OFFSETS_PER_LOAD = 2**33
_TIME_HEADER = "sent_at_micros"

# Without maxRecordsPerPartition, Spark reads each topic partition in a single task regardless of its size.
_KAFKA_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "includeHeaders": "true",
    "maxRecordsPerPartition": "250000",
}


class Topic(Sink, ABC):
    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently on the topic as a DataFrame with ``schema.MESSAGE_SCHEMA``."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""

    @abstractmethod
    def publish(self, messages: Rows, load_id: LoadId) -> None:
        """Publish ``msg_timestamp``, ``msg_value`` and optional ``msg_headers`` without a key. Raise on failure."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to that connector.

    Spark's Kafka sink is at-least-once, so a retried or repeated publish can produce duplicates. It also
    cannot set a record's timestamp, so the event time is published in a header, which takes precedence
    over the record timestamp on read.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self._messages(self.spark.read)

    def stream(self) -> DataFrame:
        return self._messages(self.spark.readStream)

    def publish(self, messages: DataFrame, load_id: LoadId) -> None:
        headers = F.create_map(
            F.lit(_TIME_HEADER), F.unix_micros("msg_timestamp").cast("string")
        )
        if "msg_headers" in messages.columns:
            headers = F.coalesce(F.map_concat("msg_headers", headers), headers)
        records = messages.select(
            F.col("msg_value").alias("value"),
            F.map_entries(headers)
            .cast("array<struct<key:string,value:binary>>")
            .alias("headers"),
        )
        records.write.format(KAFKA_FORMAT).options(
            **self._connection(), topic=self.name
        ).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _messages(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = _KAFKA_READ_OPTIONS | self._connection()
        records = (
            reader.format(KAFKA_FORMAT).options(**options, subscribe=self.name).load()
        )
        records = records.withColumn("headers", _header_map(F.col("headers")))
        sent_at = F.timestamp_micros(F.col("headers")[_TIME_HEADER].try_cast("bigint"))
        return records.select(
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.coalesce(sent_at, "timestamp").alias("msg_timestamp"),
            F.col("value").alias("msg_value"),
            F.map_filter("headers", lambda key, _: key != _TIME_HEADER).alias(
                "msg_headers"
            ),
        )


def _header_map(headers: Column) -> Column:
    """Convert Kafka's header array to a string map, keeping the last value for duplicate keys."""
    keys = F.array_distinct(headers.key)

    def get_last_value(key: Column) -> Column:
        return F.element_at(
            F.filter(headers, lambda header: header.key == key), -1
        ).value.cast("string")

    return F.map_from_arrays(keys, F.transform(keys, get_last_value))


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A Parquet-backed topic, used for topic dumps or to pass messages between jobs without a broker.

    Each load is published exactly once by renaming its fully written staging directory.
    """

    spark: SparkSession
    path: str
    files_per_increment: int | None = None

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def stream(self) -> DataFrame:
        return parquet_stream(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_increment
        )

    @contextmanager
    def split(self, rows: DataFrame) -> Iterator[tuple[Draft, DataFrame]]:
        with HadoopDirectory(self.spark, self.path).temporary(
            "_draft-"
        ) as staging_path:
            accepted, rejected = stage_accepted_and_rejected(
                self._placed(rows), staging_path
            )
            yield accepted, refusal.get_rejections(rejected.read())

    def publish(self, messages: Rows, load_id: LoadId) -> None:
        directory = HadoopDirectory(self.spark, self.path)
        name = f"load-{quote(load_id.writer, safe='')}-{load_id.number}"
        if directory.has(name):
            return
        if isinstance(messages, Draft):
            directory.move_in(messages.path, name)
        else:
            with directory.temporary("_draft-") as staging_path:
                self._placed(messages).write.parquet(staging_path)
                directory.move_in(staging_path, name)
        Draft(self.spark, directory.path_of(name), MESSAGE_SCHEMA).log_as_stored_in(
            self.path
        )

    def _placed(self, messages: DataFrame) -> DataFrame:
        """Assign each message its Spark partition ID and an offset above those of all previous loads."""
        base_offset = (
            len(HadoopDirectory(self.spark, self.path).names()) * _OFFSETS_PER_LOAD
        )
        offset = F.monotonically_increasing_id() % _OFFSETS_PER_LOAD + base_offset
        return messages.withColumns(
            {
                "msg_partition": F.spark_partition_id().cast("bigint"),
                "msg_offset": offset,
            }
        )
