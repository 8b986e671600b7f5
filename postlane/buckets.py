"""Hash-bucketed, sorted Parquet directories that can be joined on the bucket key without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlane.folders import to_sql_literal


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets on a non-null ``key``, with one sorted file per bucket.

    Spark only reads bucketing metadata from the catalog, so each read or write temporarily registers the directory
    as a table.
    """

    key: tuple[str, ...]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. ``write`` and joins or aggregations by key reuse this shuffle."""
        return df.repartition(self.count, *self.key)

    def write(self, partitioned_df: DataFrame, path: str) -> None:
        """Write a DataFrame partitioned by ``deal`` or ``read`` to a new directory."""
        with _temp_table_name(partitioned_df.sparkSession) as table_name:
            writer = (
                partitioned_df.write.format("parquet")
                .bucketBy(self.count, *self.key)
                .sortBy(*self.key)
            )
            writer.option("path", path).saveAsTable(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with _temp_table_name(spark) as table_name:
            self.add_to_catalog(spark, table_name, path, schema)
            # Spark 4.1 incorrectly assumes that a union of unfiltered columnar scans preserves bucketing. Adding a
            # filter makes that assumption hold.
            return spark.table(table_name).dropna(subset=list(self.key))

    def add_to_catalog(
        self, spark: SparkSession, table_name: str, path: str, schema: StructType
    ) -> None:
        """Register an existing directory as an external table. Dropping the table leaves the files in place."""
        key_columns = ", ".join(f"`{column}`" for column in self.key)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.count} BUCKETS LOCATION {to_sql_literal(path)}"
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"postlane_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
