"""Sources and sinks for external databases: relational tables over JDBC and keyed tables in Cassandra."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from postlane.scratch import cached
from postlane.sources.sinks import AppendSink, KeyedSink, LoadId

log = logging.getLogger(__name__)

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Maps each JDBC connection property to the environment variable that sets it.
_JDBC_ENV_VARS = {
    "user": "POSTLANE_JDBC_USER",
    "password": "POSTLANE_JDBC_PASSWORD",
    "driver": "POSTLANE_JDBC_CLASS",
}

_LOADS_TABLE = "postlane_loads"
_STAGING_ATTEMPTS = 3


def jdbc_properties() -> dict[str, str]:
    """Read the JDBC credentials and driver class from the environment, omitting any that are unset."""
    return {
        name: os.environ[env_var]
        for name, env_var in _JDBC_ENV_VARS.items()
        if env_var in os.environ
    }


@dataclass(frozen=True)
class JdbcTable(AppendSink):
    """A relational table, read and written with at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=jdbc_properties, repr=False)
    connections: int = 16

    def read(self, partition_column: str | None = None) -> DataFrame:
        """Read the table in parallel by ranges of an integer column (default: the first). Null values are included."""
        reader = self.spark.read.format("jdbc").options(**self._options(self.name))
        if not partition_column:
            schema = reader.load().schema
            partition_column = next(
                (
                    column.name
                    for column in schema
                    if isinstance(column.dataType, IntegralType)
                ),
                None,
            )
        if partition_column:
            lower_bound, upper_bound = self._first_row(
                f"SELECT MIN({{0}}), MAX({{0}}) FROM {self.name}", partition_column
            )
            reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
            )
        return reader.load()

    def append(self, rows: DataFrame, load_id: LoadId) -> None:
        """Append the rows atomically, skipping the write if this load is already committed.

        Spark commits each task independently, so the tasks write to a staging table. A single transaction then
        copies it to the target and records the load in the ``postlane_loads`` table.
        """
        self._write(rows.limit(0), self.name)
        if self._has(load_id):
            return
        with cached(rows):
            expected_count = rows.count()
            for _ in range(_STAGING_ATTEMPTS):
                with self._staging_table(rows) as staging_table:
                    self._write(rows, staging_table)
                    if self._first_row(f"SELECT COUNT(*) FROM {staging_table}") == [
                        expected_count
                    ]:
                        self._commit(staging_table, rows.columns, load_id)
                        log.info("stored %d rows in %s", expected_count, self.name)
                        return
                log.warning(
                    "a task that was run twice doubled rows on their way to %s; staging them again",
                    self.name,
                )
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )

    def _options(self, table: str) -> dict[str, str | int]:
        tuning_options = {
            "numPartitions": self.connections,
            "fetchsize": 10_000,
            "batchsize": 10_000,
        }
        return {"url": self.url, "dbtable": table, **tuning_options, **self.properties}

    def _write(self, rows: DataFrame, table: str, mode: str = "append") -> None:
        rows.write.format("jdbc").options(**self._options(table)).mode(mode).save()

    @contextmanager
    def _staging_table(self, rows: DataFrame) -> Iterator[str]:
        """Create an empty staging table with the schema of ``rows``, yield its name, and drop it on exit."""
        staging_table = f"postlane_staging_{uuid.uuid4().hex}"
        self._write(rows.limit(0), staging_table, "errorifexists")
        try:
            yield staging_table
        finally:
            with self._connect() as connection:
                connection.createStatement().execute(f"DROP TABLE {staging_table}")

    def _connect(self) -> closing:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _first_row(self, query: str, *columns: str) -> list[int]:
        """Format the query with the quoted ``columns`` and return its first row as integers, with nulls as 0."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(
                query.format(*_quote_columns(connection, columns))
            )
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def _has(self, load_id: LoadId) -> bool:
        with self._connect() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {_LOADS_TABLE} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                connection.createStatement().execute(
                    f"CREATE TABLE {_LOADS_TABLE} (target_name VARCHAR(255) NOT NULL, writer VARCHAR(255) NOT NULL,"
                    " load_number BIGINT NOT NULL, PRIMARY KEY (target_name, writer, load_number))"
                )
            query = f"SELECT 1 FROM {_LOADS_TABLE} WHERE target_name = ? AND writer = ? AND load_number = ?"
            return self._about(load_id, connection, query).executeQuery().next()

    def _commit(
        self, staging_table: str, columns: Sequence[str], load_id: LoadId
    ) -> None:
        with self._connect() as connection:
            columns_sql = ", ".join(_quote_columns(connection, columns))
            connection.setAutoCommit(False)
            try:
                self._about(
                    load_id, connection, f"INSERT INTO {_LOADS_TABLE} VALUES (?, ?, ?)"
                ).execute()
                connection.createStatement().execute(
                    f"INSERT INTO {self.name} ({columns_sql}) SELECT {columns_sql} FROM {staging_table}"
                )
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _about(self, load_id: LoadId, connection, sql: str):
        statement = connection.prepareStatement(sql)
        statement.setString(1, self.name)
        statement.setString(2, load_id.writer)
        statement.setLong(3, load_id.number)
        return statement


def _quote_columns(connection, columns: Sequence[str]) -> list[str]:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return [f"{quote}{column}{quote}" for column in columns]


@dataclass(frozen=True)
class CassandraTable(KeyedSink):
    """An existing Cassandra table, where writes are native upserts. Requires the Spark Cassandra Connector.

    Hosts and credentials come from the session's ``spark.cassandra.*`` settings.
    """

    spark: SparkSession
    keyspace: str
    name: str

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(CASSANDRA_FORMAT)
            .options(keyspace=self.keyspace, table=self.name)
            .load()
        )

    def has(self, load_id: LoadId) -> bool:
        """Return False, since loads are not tracked. Upserts are idempotent, so a replay only costs time."""
        return False

    def upsert(
        self, rows: DataFrame, *load_ids: LoadId, newest_by: Sequence[str] = ()
    ) -> None:
        """Upsert the rows, writing only the columns that exist in the target table.

        The first ``newest_by`` column, a timestamp, is used as the write time. Ties follow Cassandra's own rules.
        """
        target_columns = self.read().columns
        columns = [F.col(name) for name in rows.columns if name in target_columns]
        options = {"keyspace": self.keyspace, "table": self.name}
        if newest_by:
            columns.append(F.unix_micros(newest_by[0]).alias("written_at"))
            options["writetime"] = "written_at"
        rows.select(*columns).write.format(CASSANDRA_FORMAT).options(**options).mode(
            "append"
        ).save()
