"""Purge removed posts and expired files from the tables and the archive.

Each store commits its remaining rows atomically, so an interrupted run loses no data and can be retried. The jobs
return the folders that still contain the purged data. The library never deletes folders from earlier runs: pass
them to your storage retention process to complete the erasure.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.functions.binding import let
from postlane.functions.json_text import array_elements
from postlane.functions.post_json import file_indexes, read_line
from postlane.functions.times import parse_day
from postlane.operators.skew import broadcast_or_salted_join
from postlane.schema import ARCHIVE_FILE_SCHEMA, INDEX_ONLY_SCHEMA
from postlane.scratch import working_tables
from postlane.sources.archives import CompactedArchive
from postlane.sources.tables import Table

# Matches one line, including its line terminator if present.
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?+|\n)|[^\r\n]++"


def purge_removed_posts(
    source: DataFrame, served: Table, streamed: Table, archive: CompactedArchive
) -> list[str]:
    """Delete posts whose index is no longer in the source, and return the folders left to expire.

    Posts without an index are retained. A source with no indexes is treated as a failed read, and nothing is deleted.
    The archive is purged first, so a load between two runs cannot restore a deleted post.
    """
    with working_tables() as materialise:
        source_indexes = materialise(
            source.select(F.col("post_index").alias("site_index")).dropna().distinct()
        )
        if source_indexes.isEmpty():
            return []
        _purge_archive(archive, source_indexes)
        for table in (served, streamed):
            df = table.read()
            removed_indexes = materialise(_find_removed_indexes(df, source_indexes))
            if not removed_indexes.isEmpty():
                flagged = broadcast_or_salted_join(
                    df, removed_indexes, "site_index", df.columns
                )
                table.replace(
                    flagged.where(F.col("is_removed").isNull()).select(*df.columns)
                )
    return [
        folder
        for table in (archive.table, served, streamed)
        for folder in table.release_unused()
    ]


def expire_archive(archive: CompactedArchive, cutoff: str | date) -> list[str]:
    """Drop files ingested before the cutoff, except those containing the latest post for an index.

    Loading the remaining files produces the same keyed table. Only date partitions with expired files are rewritten.
    Return the folders left to expire.
    """
    old_days = [day for day in archive.days() if day < parse_day(cutoff)]
    file_key = F.struct("ingest_date", "file_path")
    latest_files = (
        _indexes_by_file(archive)
        .groupBy("site_index")
        .agg(F.max(file_key).alias("file"))
    )
    with working_tables() as materialise:
        retained_files = materialise(
            latest_files.select("file.*")
            .where(F.col("ingest_date").isin(old_days))
            .distinct()
        )
        if days := _collect_ingest_dates(
            archive.files(old_days).join(retained_files, retained_files.columns, "anti")
        ):
            _overwrite_partitions(
                archive,
                days,
                archive.files(days).join(
                    retained_files, retained_files.columns, "semi"
                ),
            )
    return archive.table.release_unused()


def _purge_archive(archive: CompactedArchive, source_indexes: DataFrame) -> None:
    with working_tables() as materialise:
        posts = materialise(_indexes_by_file(archive))
        removed_posts = broadcast_or_salted_join(
            posts,
            materialise(_find_removed_indexes(posts, source_indexes)),
            "site_index",
            ["file_path"],
        ).where("is_removed")
        affected_files = materialise(
            removed_posts.groupBy("ingest_date", "file_path").agg(
                F.collect_set("site_index").alias("removed")
            )
        )
        if days := _collect_ingest_dates(affected_files):
            content = F.col("file_content")
            is_unaffected = F.col("removed").isNull()
            files = archive.files(days).join(
                affected_files, ["ingest_date", "file_path"], "left"
            )
            purged = F.when(is_unaffected, content).otherwise(
                _remove_posts_from_content(content, F.col("removed"))
            )
            _overwrite_partitions(
                archive,
                days,
                files.withColumn("file_content", purged).where(
                    is_unaffected | (content != "")
                ),
            )


def _indexes_by_file(archive: CompactedArchive) -> DataFrame:
    indexes = F.array_distinct(F.array_compact(file_indexes(F.col("file_content"))))
    return archive.files().select(
        "ingest_date", "file_path", F.explode(indexes).alias("site_index")
    )


def _find_removed_indexes(df: DataFrame, source_indexes: DataFrame) -> DataFrame:
    indexes = df.select("site_index").dropna().distinct()
    return indexes.join(source_indexes, "site_index", "anti").withColumn(
        "is_removed", F.lit(True)
    )


def _collect_ingest_dates(files: DataFrame) -> list[date]:
    return [row.ingest_date for row in files.select("ingest_date").distinct().collect()]


def _overwrite_partitions(
    archive: CompactedArchive, days: list[date], files: DataFrame
) -> None:
    archive.table.replace_days(
        files.select(*ARCHIVE_FILE_SCHEMA.names).hint("rebalance", "ingest_date"), days
    )


def _remove_posts_from_content(content: Column, removed_indexes: Column) -> Column:
    """Remove posts with the given indexes from a file's content, leaving other lines unchanged."""

    def filter_line(line: Column, keep_mask: Column) -> Column:
        retained_posts = F.filter(
            array_elements(line), lambda _, position: keep_mask[position]
        )
        filtered_line = F.concat(
            F.lit("["),
            F.array_join(retained_posts, ","),
            F.lit("]"),
            F.regexp_extract(line, r"[\r\n]+", 0),
        )
        return F.when(~F.array_contains(keep_mask, False), line).when(
            F.array_contains(keep_mask, True), filtered_line
        )

    def build_keep_mask(line: Column) -> Column:
        indexes = read_line(line, INDEX_ONLY_SCHEMA)["index"]
        return F.transform(
            indexes,
            lambda index: index.isNull() | ~F.array_contains(removed_indexes, index),
        )

    lines = F.regexp_extract_all(content, F.lit(_LINE_PATTERN), 0)
    return F.concat_ws(
        "",
        F.transform(
            lines,
            lambda line: let(
                build_keep_mask(line), lambda keep_mask: filter_line(line, keep_mask)
            ),
        ),
    )
