"""Utilities for mitigating data skew caused by hot keys or topic partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_SALTS = 4096
OFFSET_BLOCK_BITS = 13
BROADCAST_ROWS = 200_000


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count for shuffles that AQE should not coalesce by size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def offset_block() -> Column:
    """Assign a topic partition's consecutive offsets to a ``block``, so offset-ordered work can be parallelized."""
    return F.shiftright("msg_offset", OFFSET_BLOCK_BITS).alias("block")


def _add_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS)).cast("smallint")
    )


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key to avoid skew.

    The salt is a hash of ``salt_cols``, which should vary within a key. Each lookup row is replicated once per
    salt in use, so a rare key costs one copy and a hot key is spread over up to ``NUM_SALTS`` tasks, with no
    sampling or threshold. ``rows`` is read twice, so it should be materialized or cheap to recompute.
    """
    salted = _add_salt(rows, salt_cols)
    replicated_lookup = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(replicated_lookup, [key, "salt"], "left").drop("salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Like ``salted_left_join``, but broadcast a small ``table`` to avoid shuffling ``rows``.

    ``table`` should be narrow and materialized.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, "left")
    return salted_left_join(rows, table, key, salt_cols)


def with_key_totals(
    rows: DataFrame, key: str, salt_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to each row, or nulls for a null key. Uses the same salting as ``salted_left_join``."""
    salted = _add_salt(rows, salt_cols)
    replicated_aggs = (
        salted.groupBy(key)
        .agg(F.collect_set("salt").alias("salt"), *agg_exprs)
        .withColumn("salt", F.explode("salt"))
    )
    return salted.join(replicated_aggs, [key, "salt"], "left").drop("salt")
