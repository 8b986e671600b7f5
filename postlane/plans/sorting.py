"""Jobs that write posts in sorted order. Use ``operators.ordering.with_positions`` to number the output rows.

A global sort scans its input twice: once to sample range boundaries and once to sort the rows. Archived posts
are therefore materialised before sorting, so the archive's many small files are opened and parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.operators.clean import clean_posts, with_serving_names, with_video_flag
from postlane.operators.decode import decode_lines, decode_lines_with_rejections
from postlane.operators.ordering import sort_rows
from postlane.operators.pick import first_per_id
from postlane.operators.refusal import REJECTION_COLUMN, is_rejected
from postlane.schema import ARCHIVE_ORDER, CONTENT_WITH_IDS_SCHEMA, POST_SCHEMA
from postlane.scratch import stored
from postlane.sources.archives import Archive, Days
from postlane.sources.tables import DatePartitionedTable, Table


def sort_archive(archive: Archive, days: Days, table: Table) -> None:
    """Write every archived post with all its fields, sorted by category, index and title."""
    with stored(
        with_serving_names(decode_lines(archive.lines(days)).select(*POST_SCHEMA.names))
    ) as posts:
        table.replace(sort_rows(posts, ["category", "site_index", "title"]))


def sort_videos_first(streamed: DataFrame, table: Table) -> None:
    """Write the rows of the append-only table sorted with videos first, then by index and timestamp."""
    sort_columns = [F.desc("is_video"), "site_index", "time_stamp", "is_image_or_video"]
    table.replace(sort_rows(with_video_flag(streamed), sort_columns))


def clean_archive(
    archive: Archive,
    days: Days,
    table: Table,
    quarantine: DatePartitionedTable,
    braces: str = "strip",
) -> None:
    """Apply all five cleaning steps to the archive.

    Deduplicate by ``unique_id`` and then by index, keeping the first archived post. Remove braces using
    one of the ``BRACE_RULES``, split tags, and write the posts sorted by category with videos first.
    """
    posts = decode_lines_with_rejections(
        archive.lines(days), CONTENT_WITH_IDS_SCHEMA
    ).drop("modified_at")
    # Null out unique_id on rejected posts so they cannot displace a valid post during deduplication.
    posts = posts.withColumn("unique_id", F.when(~is_rejected(), F.col("unique_id")))
    deduped_by_id = first_per_id(posts, "unique_id", ARCHIVE_ORDER).drop(
        "unique_id", "copies"
    )
    deduped_by_index = first_per_id(deduped_by_id, "index", ARCHIVE_ORDER)
    with table.split(
        clean_posts(deduped_by_index, REJECTION_COLUMN, braces=braces)
    ) as (cleaned, rejected):
        quarantine.replace_days(rejected, days)
        table.replace(
            sort_rows(cleaned.read(), ["category", F.desc("is_video"), "site_index"])
        )
