"""Helpers for querying a dataset directory with DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa


def sql_table(dataset_dir: Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in dataset_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def sql_records(dataset_dir: Path, query: str) -> list[dict]:
    return sql_table(dataset_dir, query).to_pylist()
