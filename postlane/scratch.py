"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``.

Rows that are stored there survive the loss of any executor. An application's files share one parent
folder, which can be expired once it has ended.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from postlane.folders import HadoopDirectory

Materialiser = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{_application_folder(spark)}/{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a unique scratch path and deletes it on exit."""
    return HadoopDirectory(spark, _application_folder(spark)).temporary("temporary-")


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    return _written_to(new_scratch_path(rows.sparkSession), rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise the DataFrame for the duration of the block and delete its files on exit."""
    with temporary_folder(rows.sparkSession) as path:
        yield _written_to(path, rows)


@contextmanager
def working_tables() -> Iterator[Materialiser]:
    """Yield a function that materialises a job's intermediate results. Their files are deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(stored(rows))


class IterationCheckpointer:
    """Checkpoints an iterative computation in which each iteration depends only on the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = HadoopDirectory(spark, _application_folder(spark))
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise the DataFrame and delete the previous iteration's checkpoint."""
        checkpoint_name = self._folder.reserve("pass-")
        checkpointed_df = _written_to(self._folder.path_of(checkpoint_name), rows)
        if self._latest:
            self._folder.discard(self._latest)
        self._latest = checkpoint_name
        return checkpointed_df


class Shares:
    """A partitioned scratch table that deletes each partition once consumed, freeing disk space for derived data."""

    def __init__(self, spark: SparkSession, share: Column) -> None:
        self._spark, self._share = spark, share
        self._folder = HadoopDirectory(spark, _application_folder(spark))
        self._name = self._folder.reserve("shares-")

    def __enter__(self) -> "Shares":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard(self._name)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append rows and return the table's full contents. Every call must use the same schema."""
        self._schema = rows.schema
        partitioned_df = rows.withColumn("share", self._share)
        return _written_to(
            self._folder.path_of(self._name),
            partitioned_df,
            mode="append",
            partitionBy="share",
        ).drop("share")

    def use_up(self) -> Iterator[DataFrame]:
        """Yield each non-empty partition, deleting its files when the iterator advances."""
        for partition_dir in self._folder.names(self._name):
            relative_path = f"{self._name}/{partition_dir}"
            yield self._spark.read.schema(self._schema).parquet(
                self._folder.path_of(relative_path)
            )
            self._folder.discard(relative_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame on the executors for the duration of the block. Lost partitions are recomputed.

    The cache is populated eagerly so that Spark knows the DataFrame's size when deciding whether to broadcast it.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _written_to(path: str, rows: DataFrame, **layout: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Its shuffle files aren't reused, so clean them up eagerly."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd", **layout
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlane-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/postlane-{sc.applicationId}"
