"""Register stored tables in the Spark catalog so they can be queried by name.

Each name is a view over external tables that point at the stored parts, so publishing a write moves no data. The view
is replaced after each write. Dropping the view or its backing tables does not delete the data files.
"""

import re

from pyspark.sql import SparkSession

from postlane.buckets import BucketSpec
from postlane.folders import HadoopDirectory, to_sql_literal
from postlane.operators.merge import WRITE_COLUMN
from postlane.sources.versions import Version

_PATH_PROPERTY = "postlane.path"


def path_of(spark: SparkSession, name: str) -> str | None:
    """Return the table path behind a catalog name, or None if postlane does not manage that name."""
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
    ).get(_PATH_PROPERTY)


def validate_table_name(spark: SparkSession, name: str, path: str) -> None:
    """Raise ValueError if the name is invalid or already refers to something other than the table at ``path``."""
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"{name!r} is no plain table name")
    if spark.catalog.tableExists(name) and path_of(spark, name) != path:
        raise ValueError(f"{name} exists already and does not show {path}")


def show(spark: SparkSession, table_dir: HadoopDirectory, version: Version) -> None:
    """Point all of the table's catalog views at the given version."""
    for name in version.catalog_names:
        validate_table_name(spark, name, table_dir.path)
        base_table, parts_table = _backing_table_names(
            name, version, version.generation
        )
        paths = [table_dir.path_of(part.folder) for part in version.parts]
        _register_partitions(spark, parts_table, table_dir, version, paths)
        if not version.key or len(paths) < 2:
            query = f"SELECT * EXCEPT ({WRITE_COLUMN}) FROM {parts_table} WHERE {WRITE_COLUMN} < {len(paths)}"
        else:
            if num_buckets := version.parts[0].buckets:
                BucketSpec(tuple(version.key), num_buckets).add_to_catalog(
                    spark, base_table, paths[0], version.schema
                )
            else:
                base_table = f"(SELECT * FROM {parts_table} WHERE {WRITE_COLUMN} = 0)"
            query = version.rows_sql(
                base_table,
                f"(SELECT * FROM {parts_table} WHERE {WRITE_COLUMN} BETWEEN 1 AND {len(paths) - 1})",
            )
        properties_clause = (
            f"TBLPROPERTIES ('{_PATH_PROPERTY}' = {to_sql_literal(table_dir.path)})"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {name} {properties_clause} AS {query}")
        # Keep the previous generation's tables, since queries planned just before this write still use them.
        for table in (
            _backing_table_names(name, version, version.generation - 2)
            if version.generation > 1
            else ()
        ):
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def _backing_table_names(
    name: str, version: Version, generation: int
) -> tuple[str, str]:
    return (
        f"{name}__base_{version.table_id}_{generation}",
        f"{name}__parts_{version.table_id}_{generation}",
    )


def _register_partitions(
    spark: SparkSession,
    table: str,
    table_dir: HadoopDirectory,
    version: Version,
    paths: list[str],
) -> None:
    """Register each part as a partition of an external table, numbered from 0."""
    table_dir.make("_catalog")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({version.schema.toNullable().toDDL()}, {WRITE_COLUMN} INT) USING parquet "
        f"PARTITIONED BY ({WRITE_COLUMN}) LOCATION {to_sql_literal(table_dir.path_of('_catalog'))}"
    )
    existing_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    new_partitions = [
        f"PARTITION ({WRITE_COLUMN} = {index}) LOCATION {to_sql_literal(path)}"
        for index, path in enumerate(paths)
        if f"{WRITE_COLUMN}={index}" not in existing_partitions
    ]
    if new_partitions:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new_partitions)}")
