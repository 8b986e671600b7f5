"""The input dataset and scratch workspace for a query."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlane import scratch
from postlane.plans.upkeep import compact_archive
from postlane.schema import (
    REQUEST_SCHEMA,
    SERVED_POST_SCHEMA,
    SOURCE_POST_SCHEMA,
    STREAMED_POST_SCHEMA,
)
from postlane.sources.archives import CompactedArchive, PackedArchive
from postlane.sources.file_streams import parquet_stream
from postlane.sources.tables import DatePartitionedTable, KeyedTable, Table
from postlane.sources.topics import FolderTopic
from postlane.streaming.runner import StreamRun


@dataclass(frozen=True)
class Dataset:
    """A folder with six Parquet files or folders, each named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    @property
    def source(self) -> DataFrame:
        return self._read("source_posts", SOURCE_POST_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        return self._read("post_requests", REQUEST_SCHEMA)

    @property
    def request_stream(self) -> DataFrame:
        return parquet_stream(self.spark, self.path("post_requests"), REQUEST_SCHEMA)

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("topic_messages"))

    @property
    def archive(self) -> PackedArchive:
        return PackedArchive(self.spark, self.path("archive_files"))

    @property
    def served(self) -> DataFrame:
        return self._read("served_posts", SERVED_POST_SCHEMA)

    @property
    def streamed(self) -> DataFrame:
        return self._read("streamed_posts", STREAMED_POST_SCHEMA)


class Workspace:
    """A new folder in the cluster's shared scratch space for the outputs of one query."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = scratch.new_scratch_path(spark)
        self.run = StreamRun(self.path("checkpoint"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def daily_table(self, name: str) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path(name))

    def keyed_table(
        self, name: str, key_columns: Sequence[str] = ("site_index",)
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key_columns)

    def compacted_archive(self, dataset: Dataset) -> CompactedArchive:
        """Create a compacted copy of the dataset's archive in this workspace."""
        archive = CompactedArchive(self.spark, self.path("archive"))
        compact_archive(dataset.archive, None, archive)
        return archive

    def served_table(self, dataset: Dataset) -> KeyedTable:
        """Create a keyed table seeded with the dataset's served posts."""
        table = self.keyed_table("served_posts")
        table.create(SERVED_POST_SCHEMA, starting_from=dataset.path("served_posts"))
        return table

    def streamed_table(self, dataset: Dataset) -> Table:
        """Create an append-only table seeded with the dataset's streamed posts."""
        table = self.table("streamed_posts")
        table.create(STREAMED_POST_SCHEMA, starting_from=dataset.path("streamed_posts"))
        return table
