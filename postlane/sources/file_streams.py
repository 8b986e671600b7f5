"""Structured Streaming readers for file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Build a streaming file reader. Without a limit, each micro-batch processes all new files."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all files that arrive anywhere under a directory."""
    return (
        file_stream(spark, max_files_per_trigger)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
