"""Document keys, and helpers for joining per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.functions.binding import let
from postlane.operators.skew import broadcast_if_small

# Composite key of the document id and a text hash. The hash distinguishes rows whose id is null or reused.
KEY = ("doc_id", "variant")
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z, leaving all other characters unchanged."""

    def to_lower(value: Column) -> Column:
        is_ascii = F.length(value) == F.octet_length(value)
        return F.when(is_ascii, F.lower(value)).otherwise(
            F.translate(value, _CAPITALS, _CAPITALS.lower())
        )

    return let(text, to_lower)


def select_keyed_text(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``KEY`` columns, ``text`` and any additional columns."""
    text = null_to_empty(F.col("text"))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text).alias("variant"),
        text.alias("text"),
        *columns
    )


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` and nest all input columns in a ``row`` struct to avoid collisions with internal columns."""
    return select_keyed_text(docs, F.struct("*").alias("row")).drop("text")


def join_by_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames on ``KEY``, using null-safe equality for ``doc_id``."""
    right = right.withColumnsRenamed(
        {"doc_id": "result_id", "variant": "result_variant"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("result_id")) & (
        F.col("variant") == F.col("result_variant")
    )
    return left.join(right, join_condition, how).drop("result_id", "result_variant")


def anti_join_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``KEY`` is in the materialised ``excluded_keys``.

    Texts are shuffled only if ``excluded_keys`` is too large to broadcast.
    """
    return join_by_key(
        nest_rows_with_key(docs), broadcast_if_small(excluded_keys.select(*KEY)), "anti"
    ).select("row.*")


def deduplicate_by_verdict(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per ``kept`` document. ``verdicts`` is materialised and holds row counts in ``repeats``."""
    has_duplicates = F.col("repeats") > 1
    unique_rows = anti_join_by_key(
        docs, verdicts.where(~F.col("kept") | has_duplicates)
    )
    duplicate_keys = verdicts.where(F.col("kept") & has_duplicates).select(*KEY)
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = join_by_key(
        nest_rows_with_key(docs), broadcast_if_small(duplicate_keys), "semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(list(KEY)).select("row.*"))
