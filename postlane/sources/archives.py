"""Readers for the four storage formats of the raw JSON archive."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from postlane.folders import HadoopDirectory, resolve_arrow_path
from postlane.functions.text import is_blank
from postlane.operators.decode import split_file_lines
from postlane.schema import ARCHIVE_FILE_SCHEMA
from postlane.sources.file_streams import file_stream, parquet_stream
from postlane.sources.tables import DatePartitionedTable

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_SINK_LOG = "_spark_metadata"

# Ingest dates to read, or None for all dates. Dates with no files are ignored.
Days = Sequence[date] | None


@dataclass(frozen=True)
class Archive(ABC):
    spark: SparkSession
    root: str
    files_per_increment: int | None = None

    @abstractmethod
    def days(self) -> list[date]:
        """Return the archive's ingest dates in ascending order."""

    @abstractmethod
    def files(self, days: Days = None) -> DataFrame:
        """Return one row per file, matching ``schema.ARCHIVE_FILE_SCHEMA``."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream data as it is added to the archive. Use ``lines_of`` to read each micro-batch."""

    def lines(self, days: Days = None) -> DataFrame:
        """Return each non-blank ``line`` with its file path, ingest date, modification time and ``line_order``."""
        return self.lines_of(self.files(days))

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        return split_file_lines(batch_df)


class PackedArchive(Archive):
    """A Parquet archive with one row per archived file."""

    def days(self) -> list[date]:
        return sorted(
            row.ingest_date
            for row in self.files().select("ingest_date").distinct().collect()
        )

    def files(self, days: Days = None) -> DataFrame:
        files_df = self.spark.read.schema(ARCHIVE_FILE_SCHEMA).parquet(self.root)
        return (
            files_df
            if days is None
            else files_df.where(F.col("ingest_date").isin(*days))
        )

    def stream(self) -> DataFrame:
        return parquet_stream(
            self.spark, self.root, ARCHIVE_FILE_SCHEMA, self.files_per_increment
        )


class CompactedArchive(Archive):
    """Output of the compaction job: a date-partitioned table with one row per archived file."""

    @cached_property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.root)

    def days(self) -> list[date]:
        return self.table.days()

    def files(self, days: Days = None) -> DataFrame:
        return self.table.read() if days is None else self.table.read_days(days)

    def stream(self) -> DataFrame:
        raise ValueError(
            "a compacted archive is rewritten day by day and cannot be followed as a stream"
        )


class _TextArchive(Archive):
    """Text files partitioned by date. ``lines`` splits large files across tasks; ``files`` reads each as one row."""

    @abstractmethod
    def _batch_text(self, reader: DataFrameReader, days: Days) -> DataFrame:
        """Read the files for the given dates into ``value`` and ``ingest_date`` columns."""

    @abstractmethod
    def _stream_text(self, reader: DataStreamReader) -> DataFrame:
        """Stream the files for all dates into ``value`` and ``ingest_date`` columns."""

    def files(self, days: Days = None) -> DataFrame:
        text_df = _with_file_metadata(
            self._batch_text(self.spark.read.option("wholetext", "true"), days)
        )
        return text_df.withColumnRenamed("value", "file_content").select(
            *ARCHIVE_FILE_SCHEMA.names
        )

    def lines(self, days: Days = None) -> DataFrame:
        return self.lines_of(
            _with_file_metadata(self._batch_text(self.spark.read, days))
        )

    def stream(self) -> DataFrame:
        return _with_file_metadata(
            self._stream_text(file_stream(self.spark, self.files_per_increment))
        )

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        # A single task reads each file block sequentially, so this ordering is stable across retries.
        line_order = F.struct(
            "file_block_start", F.monotonically_increasing_id().alias("row")
        )
        lines_df = batch_df.withColumn("line_order", line_order).withColumnRenamed(
            "value", "line"
        )
        return lines_df.drop("file_block_start").where(~is_blank(F.col("line")))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path",
        "ingest_date",
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "_metadata.file_block_start",
        "value",
    )


class FolderArchive(_TextArchive):
    """Plain files at ``<root>/<YYYY-MM-DD>/<name>.json``. Only the requested date directories are listed."""

    def days(self) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in HadoopDirectory(self.spark, self.root).names()
            if re.fullmatch(_DATE_PATTERN, name)
        ]

    def files(self, days: Days = None) -> DataFrame:
        return super().files(days).union(self._empty_files(days))

    def _among(self, days: Days) -> list[date]:
        return [day for day in self.days() if days is None or day in days]

    def _empty_files(self, days: Days) -> DataFrame:
        """List zero-byte files, which Spark's readers skip, using one task per date."""
        root = HadoopDirectory(self.spark, self.root).path
        selected_days = self._among(days)
        (filesystem, path), schema = resolve_arrow_path(root), to_arrow_schema(
            ARCHIVE_FILE_SCHEMA
        )

        def list_empty_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for day in (
                selected_days[index]
                for batch in batches
                for index in batch["id"].to_pylist()
            ):
                rows = [
                    dict(
                        zip(
                            schema.names,
                            (
                                quote(f"{root}/{day}/{file.base_name}", ":/@="),
                                day,
                                file.mtime,
                                "",
                            ),
                        )
                    )
                    for file in filesystem.get_file_info(
                        fs.FileSelector(f"{path}/{day}")
                    )
                    if file.size == 0 and re.fullmatch(r"[^_.].*\.json", file.base_name)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

        return self.spark.range(
            len(selected_days), numPartitions=len(selected_days) or 1
        ).mapInArrow(list_empty_files, ARCHIVE_FILE_SCHEMA)

    def _batch_text(self, reader: DataFrameReader, days: Days) -> DataFrame:
        return self._text(reader, [f"{self.root}/{day}" for day in self._among(days)])

    def _stream_text(self, reader: DataStreamReader) -> DataFrame:
        return self._text(reader, f"{self.root}/????-??-??")

    @staticmethod
    def _text(
        reader: DataFrameReader | DataStreamReader, paths: list[str] | str
    ) -> DataFrame:
        text_df = reader.format("text").option("pathGlobFilter", "*.json").load(paths)
        dir_name = F.regexp_extract(
            "_metadata.file_path", f"({_DATE_PATTERN})/[^/]+$", 1
        )
        return text_df.withColumn("ingest_date", dir_name.cast("date"))


class TopicArchive(_TextArchive):
    """What the archiver writes: JSON lines at ``<root>/kind=record/ingest_date=<YYYY-MM-DD>/``.

    Unreadable messages lie beside them under ``kind=quarantine``. Spark's file sink commits both in one
    step and keeps a log of the finished files. Only those are read, since a stopped run leaves others behind.
    """

    RECORD = "record"
    QUARANTINE = "quarantine"
    _LAYOUT = (
        StructType()
        .add("value", "string")
        .add("kind", "string")
        .add("ingest_date", "date")
    )

    def days(self) -> list[date]:
        partition_names = HadoopDirectory(self.spark, self.root).names(
            f"kind={self.RECORD}"
        )
        return [
            date.fromisoformat(name.removeprefix("ingest_date="))
            for name in partition_names
        ]

    def writer(
        self, lines_df: DataFrame, lines_per_file: int = 200_000
    ) -> DataStreamWriter:
        """Build a writer for a stream with ``kind``, ``ingest_date`` and ``value`` columns."""
        writer = lines_df.writeStream.format("text").partitionBy("kind", "ingest_date")
        return writer.options(path=self.root, maxRecordsPerFile=lines_per_file)

    def records(self, days: Days = None) -> DataFrame:
        """Return the archived lines as ``value``, with their ``ingest_date``."""
        return self._text(self.spark.read, self.RECORD, days)

    def quarantined(self, days: Days = None) -> DataFrame:
        """Return the quarantined lines as ``value``, with their ``ingest_date``."""
        return self._text(self.spark.read, self.QUARANTINE, days)

    def _batch_text(self, reader: DataFrameReader, days: Days) -> DataFrame:
        return self._text(reader, self.RECORD, days)

    def _stream_text(self, reader: DataStreamReader) -> DataFrame:
        text_df = reader.schema(self._LAYOUT).text(self.root)
        return text_df.where(F.col("kind") == self.RECORD)

    def _text(self, reader: DataFrameReader, kind: str, days: Days) -> DataFrame:
        text_df = reader.option("basePath", self.root).text(
            self.root if days is None else self._finished(kind, days)
        )
        # An empty archive has no directories from which Spark can infer the partition columns.
        missing_fields = [
            field for field in self._LAYOUT if field.name not in text_df.columns
        ]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return text_df.withColumns(null_columns).where(F.col("kind") == kind)

    def _finished(self, kind: str, days: Sequence[date]) -> list[str]:
        """List committed files for the given dates. Executors filter the sink log, so only matches are collected."""
        directory = HadoopDirectory(self.spark, self.root)
        batch_ids = {
            name: int(name.removesuffix(".compact"))
            for name in directory.names(_SINK_LOG)
        }
        last_compacted_id = max(
            (
                batch_id
                for name, batch_id in batch_ids.items()
                if name.endswith(".compact")
            ),
            default=0,
        )
        log_paths = [
            directory.path_of(f"{_SINK_LOG}/{name}")
            for name, batch_id in batch_ids.items()
            if batch_id >= last_compacted_id
        ]
        path_pattern = re.compile(
            f'(kind={kind}/ingest_date=(?:{"|".join(map(str, days))})/[^/"]+)"'
        )
        # Use the RDD API because DataFrame readers cannot read a sink's metadata log.
        names = (
            self.spark.sparkContext.textFile(",".join(log_paths))
            .flatMap(path_pattern.findall)
            .collect()
            if log_paths
            else []
        )
        return [f"{directory.path}/{name}" for name in names]


def open_archive(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> Archive:
    """Detect the storage format of the archive at ``root`` and open it."""
    directory = HadoopDirectory(spark, root)
    if not directory.has("."):
        raise FileNotFoundError(f"there is no archive at {root}")
    if directory.has(_SINK_LOG):
        archive_cls = TopicArchive
    elif DatePartitionedTable(spark, root).exists():
        archive_cls = CompactedArchive
    elif any(name.endswith(".parquet") for name in directory.names()):
        archive_cls = PackedArchive
    else:
        archive_cls = FolderArchive
    return archive_cls(spark, root, max_files_per_trigger)
