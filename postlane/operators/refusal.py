"""Mark rejected rows for quarantine.

Instead of filtering out rejected rows, jobs tag them with a ``refusal`` struct holding the details to
quarantine and pass them downstream. The input is therefore read and parsed only once, and
``Sink.split`` separates valid and rejected rows at the end of the pipeline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTION_COLUMN = "refusal"


def mark_rejected(
    df: DataFrame, condition: Column, *detail_cols: Column | str
) -> DataFrame:
    """Add a ``refusal`` struct that holds ``detail_cols`` where ``condition`` is true and is null otherwise."""
    return df.withColumn(REJECTION_COLUMN, F.when(condition, F.struct(*detail_cols)))


def is_rejected() -> Column:
    return F.col(REJECTION_COLUMN).isNotNull()


def get_rejections(df: DataFrame) -> DataFrame:
    """Return the rejection details of the rejected rows as top-level columns."""
    return df.where(is_rejected()).select(f"{REJECTION_COLUMN}.*")
