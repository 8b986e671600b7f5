"""Maintenance jobs for the archive and the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.functions.tags import join_tags
from postlane.functions.times import utc_day
from postlane.schema import STREAMED_POST_SCHEMA
from postlane.sources.archives import Archive, CompactedArchive, Days
from postlane.sources.sinks import AppendSink, LoadId
from postlane.sources.tables import Table


def compact_archive(archive: Archive, days: Days, target: CompactedArchive) -> None:
    """Compact each day's small files into a few large ones, preserving each file's name, timestamp and content.

    Each date partition is split into files of about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a large
    partition is written by many tasks and a small one produces a single file. The source archive is not modified.
    """
    target.table.replace_days(
        archive.files(days).hint("rebalance", "ingest_date"), days
    )


def store_messages_with_ids(
    messages: DataFrame, table: AppendSink, load_id: LoadId
) -> None:
    """Append each message with a random UUID and the UTC run date, which together form its archive record name."""
    messages_with_ids = (
        messages.drop("msg_headers")
        .withColumn("record_id", F.uuid())
        .withColumn("archive_day", utc_day(F.current_timestamp()).cast("string"))
        .withColumn(
            "record_name",
            F.concat(
                F.lit("batch/"), "archive_day", F.lit("/"), "record_id", F.lit(".json")
            ),
        )
    )
    table.append(messages_with_ids, load_id)


def without_replays(streamed: DataFrame) -> DataFrame:
    """Deduplicate identical rows and count them in ``copies``, summing any counts from a previous run.

    A consumer that restarts from the earliest offset writes such duplicates to an append-only table.
    """
    copies = (
        F.coalesce("copies", F.lit(1)) if "copies" in streamed.columns else F.lit(1)
    )
    return streamed.groupBy(*streamed.drop("copies").columns).agg(
        F.sum(copies).alias("copies")
    )


def deduplicate_table(table: Table) -> None:
    """Remove duplicate rows from a table, committing the result only after it is fully written."""
    table.replace(without_replays(table.read()))


def export_posts(served: DataFrame, target: AppendSink, load_id: LoadId) -> None:
    """Append the keyed table to a sink that has no array type, writing tags as a comma-separated string."""
    columns = [name for name in STREAMED_POST_SCHEMA.names if name != "time_stamp"]
    target.append(
        served.withColumn("tag_list", join_tags(F.col("tags"))).select(*columns),
        load_id,
    )
