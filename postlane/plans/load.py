"""Batch layer: clean posts from the archive or source database and load them into keyed tables.

A bad file does not fail the job: posts without an index are quarantined and the rest are loaded. The
quarantine is written before the table, so any of these jobs can be retried after an interruption.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.folders import HadoopDirectory
from postlane.functions.post_json import file_indexes
from postlane.functions.times import parse_day
from postlane.operators import refusal
from postlane.operators.clean import (
    SERVED_CONTENT_COLUMNS,
    comparable_content,
    to_served_rows,
)
from postlane.operators.decode import decode_keyed_lines, decode_lines_with_rejections
from postlane.operators.pick import deduplicate_source_rows, last_per_id, last_per_key
from postlane.schema import ARCHIVE_ORDER
from postlane.sources.archives import Archive, Days
from postlane.sources.drafts import write_staged_outputs
from postlane.sources.sinks import KeyedSink, LoadId
from postlane.sources.tables import DatePartitionedTable, KeyedTable, Table

log = logging.getLogger(__name__)


def load_day(
    archive: Archive,
    day: str | date,
    table: KeyedSink,
    quarantine: DatePartitionedTable,
) -> None:
    """Clean and upsert one archived day. The day's latest post for each index replaces the entire stored row."""
    _load_days(archive, [parse_day(day)], table, quarantine)


def backfill(
    archive: Archive,
    first_day: str | date,
    last_day: str | date,
    table: KeyedSink,
    quarantine: DatePartitionedTable,
    days_per_step: int = 7,
) -> list[date]:
    """Load a date range as if day by day, oldest first, and return the newly loaded days.

    The table commits each day's load id with its rows, so a restart loads only pending days. Later days that are
    already loaded are reloaded in the same batch as earlier pending days, so newer posts still take precedence.
    """

    def make_load_id(day: date) -> LoadId:
        return LoadId(f"backfill {day}")

    start_date = parse_day(first_day)
    end_date = parse_day(last_day)
    archived_days = archive.days()
    loaded_days = {
        day
        for day in archived_days
        if day >= start_date and table.has(make_load_id(day))
    }
    pending_days = [
        day
        for day in archived_days
        if start_date <= day <= end_date and day not in loaded_days
    ]
    late_days = [
        day for day in pending_days if day < max(loaded_days, default=date.min)
    ]
    batches = [
        pending_days[start : start + days_per_step]
        for start in range(len(late_days), len(pending_days), days_per_step)
    ]
    if late_days:
        batches.insert(
            0, sorted([*late_days, *(day for day in loaded_days if day > late_days[0])])
        )
    for days in batches:
        _load_days(archive, days, table, quarantine, *map(make_load_id, days))
    return pending_days


def _load_days(
    archive: Archive,
    days: Sequence[date],
    table: KeyedSink,
    quarantine: DatePartitionedTable,
    *load_ids: LoadId,
) -> None:
    latest = last_per_id(
        decode_lines_with_rejections(archive.lines(days)), "index", ARCHIVE_ORDER
    )
    with table.split(
        to_served_rows(latest, "ingest_date", refusal.REJECTION_COLUMN)
    ) as (posts, rejected):
        quarantine.replace_days(rejected, days)
        table.upsert(posts, *load_ids)
    log.info("loaded %s", ", ".join(map(str, days)))


def load_day_tables(
    archive: Archive,
    days: Days,
    folder: str,
    quarantine: DatePartitionedTable,
    prefix: str = "posts_",
) -> dict[str, KeyedTable]:
    """Clean and load each day into its own keyed table, ``<folder>/<prefix>YYYY_MM_DD``. Return the tables by name.

    A single job stages the output for all days, and each day's output is then upserted into its table.
    """
    spark = archive.spark
    days = archive.days() if days is None else sorted(set(days))
    latest = last_per_id(
        decode_lines_with_rejections(archive.lines(days)),
        "index",
        ARCHIVE_ORDER,
        within=["ingest_date"],
    )
    posts = to_served_rows(latest, "ingest_date", refusal.REJECTION_COLUMN)
    label = F.when(refusal.is_rejected(), "refused").otherwise(
        F.col("ingest_date").cast("string")
    )

    parent_dir = HadoopDirectory(spark, folder)
    tables = {}
    with parent_dir.temporary("_drafts-") as staging_path:
        staged_outputs = write_staged_outputs(
            posts, label, staging_path, expected=["refused", *map(str, days)]
        )
        quarantine.replace_days(
            refusal.get_rejections(staged_outputs["refused"].read()), days
        )
        for day in days:
            name = f"{prefix}{day:%Y_%m_%d}"
            tables[name] = KeyedTable(spark, parent_dir.path_of(name), in_buckets=False)
            tables[name].upsert(
                staged_outputs[str(day)].drop("ingest_date", refusal.REJECTION_COLUMN)
            )
    return tables


def load_source(source: DataFrame, table: KeyedSink, quarantine: Table) -> None:
    """Upsert posts from the source database into the keyed table, retaining stored posts missing from the source.

    Both key filters are pushed down to the database, so no row is fetched twice.
    """
    quarantine.replace(
        source.where(F.col("post_index").isNull()).withColumn(
            "reason", F.lit("no_index")
        )
    )
    table.upsert(
        to_served_rows(
            deduplicate_source_rows(source.drop("downloaded", "save_location"))
        )
    )


def preview_day_changes(
    archive: Archive, day: str | date, served: DataFrame
) -> DataFrame:
    """Dry-run ``load_day``, reporting whether each post would be inserted, updated or left unchanged."""
    latest = last_per_key(
        decode_keyed_lines(archive.lines([parse_day(day)])), ["index"], ARCHIVE_ORDER
    )
    incoming = to_served_rows(latest, "copies").select(
        "site_index", "copies", comparable_content().alias("new")
    )
    joined = incoming.join(
        served.select("site_index", comparable_content().alias("old")),
        "site_index",
        "left",
    )

    old, new = F.col("old"), F.col("new")
    changed_columns = [
        F.when(old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in SERVED_CONTENT_COLUMNS
    ]
    change_kind = (
        F.when(old.isNull(), "insert")
        .when(F.size("changed_columns") > 0, "update")
        .otherwise("same")
    )
    return joined.withColumn(
        "changed_columns", F.array_compact(F.array(*changed_columns))
    ).select(
        "site_index",
        change_kind.alias("change_kind"),
        "changed_columns",
        F.col("copies").alias("day_posts"),
    )


def write_load_log(archive: Archive, days: Days, table: DatePartitionedTable) -> None:
    """Record the number of loadable posts and the overall outcome for each archived file."""
    file_counts = (
        archive.files(days)
        .select(
            "file_path",
            "ingest_date",
            file_indexes(F.col("file_content")).alias("indexes"),
        )
        .select(
            "file_path",
            "ingest_date",
            F.size("indexes").cast("bigint").alias("posts"),
            F.size(F.array_compact("indexes")).cast("bigint").alias("keyed_posts"),
        )
    )
    outcome = (
        F.when(F.col("posts") == 0, "empty")
        .when(F.col("keyed_posts") == F.col("posts"), "loaded")
        .when(F.col("keyed_posts") == 0, "failed")
        .otherwise("partial")
    )
    table.replace_days(file_counts.withColumn("outcome", outcome), days)
