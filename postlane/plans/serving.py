"""Read queries over the serving tables and the source table."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.operators.clean import to_served_rows
from postlane.operators.merge import upsert
from postlane.operators.ordering import row_at_offset
from postlane.operators.pick import last_per_key
from postlane.schema import CONTENT_FIELDS, SERVED_POST_SCHEMA, STREAMED_POST_SCHEMA


def register(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def get_all_posts(spark: SparkSession, table_name: str) -> DataFrame:
    return spark.sql("SELECT * FROM IDENTIFIER(:table)", {"table": table_name})


def get_titles(spark: SparkSession, table_name: str) -> DataFrame:
    return spark.sql(
        "SELECT site_index, category, title FROM IDENTIFIER(:table)",
        {"table": table_name},
    )


def preview_posts(spark: SparkSession, table_name: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` posts, ordered by key so that the preview is deterministic."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) ORDER BY site_index LIMIT :size",
        {"table": table_name, "size": size},
    )


def run_query(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run an ad hoc query against the registered tables, binding ``parameters`` to its ``:name`` markers.

    The statement is wrapped in parentheses, so DDL or DML that would modify or drop a table fails to parse.
    """
    return spark.sql(f"(\n{statement.strip().rstrip(';')}\n)", dict(parameters or {}))


def current_posts(served: DataFrame, streamed: DataFrame) -> DataFrame:
    """Merge the batch and stream layers into one row per post, preferring the latest streamed row."""
    keyed = streamed.select(*STREAMED_POST_SCHEMA.names).where(
        F.col("site_index").isNotNull()
    )
    latest = last_per_key(keyed, ["site_index"], ["time_stamp", *CONTENT_FIELDS])
    updates = to_served_rows(latest, "time_stamp").withColumn("layer", F.lit("stream"))
    return upsert(
        served.select(*SERVED_POST_SCHEMA.names, F.lit("batch").alias("layer")),
        updates,
        ["site_index"],
    )


def get_source_row(source: DataFrame, offset: int) -> DataFrame:
    """Return the source row at a zero-based offset.

    The table is unordered, so rows are sorted by ``post_index`` and then by all other columns.
    """
    return row_at_offset(
        source, ["post_index", *source.drop("post_index").columns], offset
    )
