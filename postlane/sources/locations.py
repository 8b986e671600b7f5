"""Resolve command-line location strings to sources and sinks.

=============================================  ===============================================
``kafka://host:9092[,host:9092]/<topic>``      a Kafka topic
``jdbc:<url>#<table>[#<partition column>]``    a relational table
``cassandra://<keyspace>/<table>``             a Cassandra table
``catalog://<name>``                           a table or view in the Spark catalog
anything else                                  a path on a file system that Spark can access
=============================================  ===============================================
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlane.sources import catalog
from postlane.sources.databases import CassandraTable, JdbcTable
from postlane.sources.sinks import AppendSink, KeyedSink
from postlane.sources.tables import KeyedTable, Table
from postlane.sources.topics import FolderTopic, KafkaTopic, Topic

_KAFKA = "kafka://"
_JDBC = "jdbc:"
_CASSANDRA = "cassandra://"
_CATALOG = "catalog://"

# Session settings with this prefix are passed to the Kafka connector as options.
KAFKA_OPTION_PREFIX = "spark.postlane.topic."


def open_topic(
    spark: SparkSession, location: str, increment_size: int | None = None
) -> Topic:
    """Open a topic. ``increment_size`` caps each micro-batch, in messages for Kafka or files for a directory."""
    if not location.startswith(_KAFKA):
        return FolderTopic(spark, location, increment_size)
    options = {
        name.removeprefix(KAFKA_OPTION_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(KAFKA_OPTION_PREFIX)
    }
    if increment_size:
        options["maxOffsetsPerTrigger"] = str(increment_size)
    return KafkaTopic(spark, *_split_location(location, _KAFKA), options)


def open_append_sink(spark: SparkSession, location: str) -> AppendSink:
    return (
        _jdbc_table(spark, location)[0]
        if location.startswith(_JDBC)
        else Table(spark, location)
    )


def open_keyed_sink(
    spark: SparkSession, location: str, key: Sequence[str] = ("site_index",)
) -> KeyedSink:
    if location.startswith(_CASSANDRA):
        return CassandraTable(spark, *_split_location(location, _CASSANDRA))
    if not location.startswith(_CATALOG):
        return KeyedTable(spark, location, key)
    if not (path := catalog.path_of(spark, location.removeprefix(_CATALOG))):
        raise ValueError(
            f"{location} shows no stored table, so it cannot be written to"
        )
    return KeyedTable(spark, path, key)


def read_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read a database table, a catalog table, any type of stored table, or plain Parquet into a DataFrame."""
    if location.startswith(_CATALOG):
        return spark.table(location.removeprefix(_CATALOG))
    if location.startswith(_JDBC):
        jdbc_table, partition_column = _jdbc_table(spark, location)
        return jdbc_table.read(partition_column)
    if location.startswith(_CASSANDRA):
        return CassandraTable(spark, *_split_location(location, _CASSANDRA)).read()
    stored_table = Table(spark, location)
    return (
        stored_table.read() if stored_table.exists() else spark.read.parquet(location)
    )


def _split_location(location: str, scheme: str) -> tuple[str, str]:
    authority, _, name = location.removeprefix(scheme).partition("/")
    if not authority or not name:
        raise ValueError(f"expected {scheme}<where>/<name>, but got {location}")
    return authority, name


def _jdbc_table(spark: SparkSession, location: str) -> tuple[JdbcTable, str | None]:
    url, _, table_spec = location.partition("#")
    table_name, _, partition_column = table_spec.partition("#")
    if not table_name:
        raise ValueError(
            "a JDBC location must name its table, as in jdbc:<url>#<table>"
        )
    return JdbcTable(spark, url, table_name), partition_column or None
