"""Stage rows for multiple destinations in a single Spark job.

Reading and parsing the input dominates the cost of most jobs. A job with multiple outputs therefore writes them in
one pass, each to its own staging directory, which a table can then commit without rewriting the data.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlane.folders import HadoopDirectory
from postlane.operators.refusal import REJECTION_COLUMN, is_rejected

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Draft:
    """Rows staged in a Parquet directory, not yet visible to readers."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def drop(self, *columns: str) -> "Draft":
        """Return a draft over the same files with the given columns removed from its read schema."""
        return replace(
            self,
            schema=StructType(
                [field for field in self.schema if field.name not in columns]
            ),
        )

    def log_as_stored_in(self, target: str) -> None:
        """Log the row count from the Parquet footers. The count is skipped unless INFO logging is enabled."""
        if log.isEnabledFor(logging.INFO):
            log.info("stored %d rows in %s", self.read().count(), target)


def write_staged_outputs(
    df: DataFrame, label: Column, path: str, expected: Iterable[str] = ()
) -> dict[str, Draft]:
    """Stage one draft per ``label`` value under ``path``. Values in ``expected`` get a draft even with no rows."""
    df.withColumn("label", label).write.partitionBy("label").parquet(path)
    staging_dir = HadoopDirectory(df.sparkSession, path)
    for value in expected:
        staging_dir.make(f"label={value}")
    return {
        name.removeprefix("label="): Draft(
            df.sparkSession, staging_dir.path_of(name), df.schema
        )
        for name in staging_dir.names()
    }


def stage_accepted_and_rejected(df: DataFrame, path: str) -> tuple[Draft, Draft]:
    """Split rows on the ``refusal`` column and stage them under ``path`` as accepted and rejected drafts."""
    label = F.when(is_rejected(), "refused").otherwise("accepted")
    drafts = write_staged_outputs(df, label, path, expected=["accepted", "refused"])
    return drafts["accepted"].drop(REJECTION_COLUMN), drafts["refused"]
