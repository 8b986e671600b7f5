"""Deduplication and top-k selection per key. Rows are reduced map-side, so hot keys do not skew the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlane.schema import CONTENT_FIELDS


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), with the key's row count as ``copies``."""
    return _one_per_key(df, key_cols, order_by, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), with the key's row count as ``copies``."""
    return _one_per_key(df, key_cols, order_by, F.max)


def first_per_id(df: DataFrame, id_col: str, order_by: Sequence[str]) -> DataFrame:
    """Like ``first_per_key``, but keep every row with a null ID. ``order_by`` must define a total order."""
    return _one_per_id(df, id_col, order_by, F.min, within=())


def last_per_id(
    df: DataFrame, id_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Like ``first_per_id``, but keep the last row. The ``within`` columns extend the deduplication key."""
    return _one_per_id(df, id_col, order_by, F.max, within)


def deduplicate_source_rows(source_df: DataFrame) -> DataFrame:
    """Return one source row per non-null index. Rows have no timestamp, so the greatest is kept for determinism."""
    keyed_df = source_df.where(F.col("post_index").isNotNull())
    return last_per_key(
        keyed_df, ["post_index"], ["unique_id", *CONTENT_FIELDS]
    ).select(*source_df.columns)


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``size`` rows per group, with a 1-based rank in ``rank_col``.

    Spark optimizes the rank filter into a group limit that each task applies before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= size)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Structs compare field by field, so putting the ordering columns first makes the row its own sort key.
    value_cols = [name for name in df.columns if name not in key_cols]
    row_struct = F.struct(
        *dict.fromkeys(
            name for name in (*order_by, *value_cols) if name not in key_cols
        )
    )
    aggregated = df.groupBy(*key_cols).agg(
        agg_func(row_struct).alias("chosen"), F.count("*").alias("copies")
    )
    return aggregated.select(
        *key_cols, *[f"chosen.{name}" for name in value_cols], "copies"
    )


def _one_per_id(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    within: Sequence[str],
) -> DataFrame:
    with_surrogate_key = df.withColumn(
        "unmatched", F.when(F.col(id_col).isNull(), F.struct(*order_by))
    )
    return _one_per_key(
        with_surrogate_key, [id_col, *within, "unmatched"], order_by, agg_func
    ).drop("unmatched")
