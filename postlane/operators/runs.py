"""Skew-tolerant detection of runs of consecutive rows with equal content (gaps and islands).

A window partitioned by key would send all rows of a hot key to one task. Instead, range boundaries are
spaced evenly over (key, ordering columns), and any key containing a boundary is split into slices. Runs
are found within each slice and then merged across boundaries. All other keys are processed unsplit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postlane.operators.skew import get_num_shuffle_partitions
from postlane.scratch import materialise

MAX_SLICES = 2**16
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 8


def find_content_runs(
    raw_df: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    key: str,
    order_by: Sequence[str],
    content_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of a key's decoded rows with equal ``content_cols``, using null-safe equality.

    Besides the key and content, the output has ``run`` (1-based per key), ``length``, ``start`` (the leading
    ``order_by`` value of the run's first row) and ``end`` (the next run's start, or null). ``order_by`` must
    define a total order, and neither it nor the key may contain nulls. Boundaries come from a sample of the
    raw rows, so the full table is decoded only once; their placement does not affect the result.
    """
    num_slices = min(
        MAX_SLICES, _SLICES_PER_TASK * get_num_shuffle_partitions(raw_df.sparkSession)
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = decode(
        raw_df.sample(min(1.0, sample_size / max(raw_df.count(), 1)), seed=0)
    )
    boundaries = _cuts(sample.select(key, *order_by), num_slices)

    # Safe to broadcast: there are at most as many split keys as slices.
    split_keys = raw_df.sparkSession.range(1).select(
        F.explode(F.array_distinct(boundaries[key])).alias(key)
    )
    decoded_df = decode(raw_df).join(
        F.broadcast(split_keys.withColumn("is_cut", F.lit(True))), key, "left"
    )
    slice_id = F.when(
        F.col("is_cut"),
        _bisect_boundaries(F.struct(key, *order_by), boundaries, num_slices),
    )
    sliced_df = decoded_df.select(
        key,
        *order_by,
        F.struct(*content_cols).alias("content"),
        slice_id.alias("slice")
    )
    partial_runs = materialise(_find_runs_within_slices(sliced_df, key, order_by))

    # A slice holds at most two keys, so the broadcast summary has at most two rows per slice.
    numbered_runs = partial_runs.join(
        F.broadcast(_summarize_slice_boundaries(partial_runs, key)),
        [key, "slice"],
        "left",
    ).withColumns(
        {
            "at_seam": F.col("runs").isNotNull()
            & ((F.col("run") == 1) | (F.col("run") == F.col("runs"))),
            "run": F.col("run") + F.coalesce("runs_before", F.lit(0)),
            "end": F.coalesce("end", "next_start"),
        }
    )
    merged_runs = (
        numbered_runs.where("at_seam")
        .groupBy(key, "run", "content")
        .agg(
            F.min("start").alias("start"),
            F.max_by("end", "slice").alias("end"),
            F.sum("length").alias("length"),
        )
    )
    runs = (
        numbered_runs.where(~F.col("at_seam"))
        .select(*merged_runs.columns)
        .union(merged_runs)
    )
    return runs.select(key, "run", "content.*", "start", "end", "length")


def _cuts(sampled_keys: DataFrame, num_slices: int) -> Column:
    """Return up to ``num_slices`` evenly spaced range boundaries from the sample, as a constant sorted array."""
    sample = sampled_keys.limit(num_slices * _SAMPLES_PER_SLICE)
    boundaries = F.filter(
        F.sort_array(F.collect_list(F.struct("*"))),
        lambda _, index: index % _SAMPLES_PER_SLICE == 0,
    )
    return F.from_json(
        F.lit(sample.select(F.to_json(boundaries)).first()[0]),
        ArrayType(sampled_keys.schema),
    )


def _bisect_boundaries(sort_key: Column, boundaries: Column, num_slices: int) -> Column:
    """Count the boundaries less than or equal to ``sort_key`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(num_slices.bit_length()))]),
        F.lit(0),
        advance,
    )


def _find_runs_within_slices(
    sliced_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key, "slice").orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = sliced_df.withColumns(
        {
            "place": F.row_number().over(window),
            "size": F.count("*").over(unbounded_window),
            "before": F.lag("content").over(window),
        }
    )
    return windowed_df.where(~F.col("content").eqNullSafe(F.col("before"))).select(
        key,
        "slice",
        "content",
        F.row_number().over(window).alias("run"),
        F.col(order_by[0]).alias("start"),
        F.lead(order_by[0]).over(window).alias("end"),
        (
            F.coalesce(F.lead("place").over(window), F.col("size") + 1) - F.col("place")
        ).alias("length"),
    )


def _summarize_slice_boundaries(partial_runs: DataFrame, key: str) -> DataFrame:
    """Return the run count (``runs``), run number offset (``runs_before``) and ``next_start`` per key and slice."""
    summaries = (
        partial_runs.where(F.col("slice").isNotNull())
        .groupBy(key, "slice")
        .agg(
            F.count("*").alias("runs"),
            F.min("start").alias("first_start"),
            F.min_by("content", "run").alias("first_content"),
            F.max_by("content", "run").alias("last_content"),
        )
    )
    window = Window.partitionBy(key).orderBy("slice")
    continues_previous_run = F.col("first_content").eqNullSafe(
        F.lag("last_content").over(window)
    )
    run_counts = summaries.withColumn(
        "new_runs", F.col("runs") - continues_previous_run.cast("int")
    )
    return run_counts.select(
        key,
        "slice",
        "runs",
        (F.sum("new_runs").over(window) - F.col("runs")).alias("runs_before"),
        F.lead("first_start").over(window).alias("next_start"),
    )
