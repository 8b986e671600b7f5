"""Global sorting and positional row access without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.operators.skew import get_num_shuffle_partitions
from postlane.scratch import materialise

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33
_PERCENTILE_ACCURACY = 10_000


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add a monotonically increasing ``sort_order`` that preserves the order once materialized."""
    # The source partition ID spreads a large group of ties across tasks. The partition count is fixed because
    # such rows compress so well that AQE would coalesce those partitions again.
    with_partition_id = df.withColumn("came_from", F.spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(
        get_num_shuffle_partitions(df.sparkSession), *order_by, "came_from"
    )
    sorted_df = partitioned.sortWithinPartitions(*order_by)
    return sorted_df.drop("came_from").withColumn(
        "sort_order", F.monotonically_increasing_id()
    )


def with_positions(sorted_df: DataFrame) -> DataFrame:
    """Replace ``sort_order`` in materialized ``sort_rows`` output with a consecutive, 1-based ``sort_position``.

    Collects one count per sort partition to the driver; the rows are not shuffled again.
    """
    partition_id = F.shiftright("sort_order", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_start = F.expr(
        f"array({', '.join(f'{position}L' for position in partition_starts)})"
    )[partition_id]
    position = partition_start + F.col("sort_order").bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn("sort_position", position).drop("sort_order")


def sort_with_positions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's global, 1-based ``sort_position`` according to ``order_by``."""
    return with_positions(materialise(sort_rows(df, order_by)))


def row_at_offset(df: DataFrame, order_by: Sequence[str], offset: int) -> DataFrame:
    """Return the row at a 0-based offset in ascending, nulls-first order, or no rows if the offset is past the end.

    The first ``order_by`` column must be numeric. Its approximate percentiles narrow the search to a small
    range around the offset, and only the rows in that range are sorted.
    """
    if offset < 0:
        raise ValueError(f"the offset must not be negative, but is {offset}")
    leading_col = F.col(order_by[0])
    num_rows, num_non_null = df.agg(F.count("*"), F.count(leading_col)).first()
    num_nulls = num_rows - num_non_null
    if offset >= num_rows:
        range_filter, num_skipped = F.lit(False), num_rows
    elif offset < num_nulls:
        range_filter = leading_col.isNull()
        num_skipped = 0
    else:
        # Percentiles are computed on doubles. Rounding preserves order, so it is safe to compare as doubles too.
        value = leading_col.cast("double")
        quantile = (offset - num_nulls) / num_non_null
        margin = 4 / _PERCENTILE_ACCURACY + 2 / num_non_null
        quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        low, high = df.agg(
            F.percentile_approx(value, quantile_bounds, _PERCENTILE_ACCURACY)
        ).first()[0]
        range_filter = value.between(low, high)
        num_skipped = num_nulls + df.where(value < low).count()
    target_row = sort_with_positions(df.where(range_filter), order_by).where(
        F.col("sort_position") == offset - num_skipped + 1
    )
    return target_row.select(
        F.lit(offset).cast("bigint").alias("row_offset"), *df.columns
    )


def sample_with_replacement(df: DataFrame, num_samples: int, seed: int) -> DataFrame:
    """Sample rows independently and with replacement, numbered from 1 in ``pick_number``.

    Row positions are derived from content, so the sample does not depend on the physical data layout.
    """
    population = sort_with_positions(df, [F.xxhash64(*df.columns), *df.columns])
    position = (
        F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), "id"),
            F.lit(max(population.count(), 1)),
        )
        + 1
    )
    sampled_positions = df.sparkSession.range(1, num_samples + 1).select(
        F.col("id").alias("pick_number"), position.alias("sort_position")
    )
    return sampled_positions.join(population, "sort_position").select(
        "pick_number", *df.columns
    )
