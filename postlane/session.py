"""Spark session configuration. Resource sizing, storage and connectors are left to the deployment."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing each column's call site takes several JVM calls, which adds overhead to every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let sort-merge joins use the existing sort order of the library's bucketed tables instead of re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state grows with the number of posts, so keep it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(job_name: str) -> SparkSession.Builder:
    return SparkSession.builder.appName(f"postlane {job_name}").config(map=SETTINGS)
