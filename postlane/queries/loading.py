"""Queries that load keyed tables from the archive and the source database."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlane.plans import load, serving
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace
from postlane.schema import ARCHIVE_FILE_SCHEMA, SERVED_POST_SCHEMA
from postlane.sources.sinks import LoadId
from postlane.streaming.runner import await_all
from postlane.streaming.upsert import upsert_archive

_SERVED_WITH_DATE_SCHEMA = StructType(
    [*SERVED_POST_SCHEMA, ARCHIVE_FILE_SCHEMA["ingest_date"]]
)
_ARCHIVE_ORDER_DESC = "file_path DESC, line_number DESC, element DESC"


def batch_clean_day(
    spark: SparkSession, folder: str, day: str = "2022-07-07"
) -> DataFrame:
    """Clean one day of archived posts, upsert them into the keyed table and return the table's rows."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    table = ws.served_table(data)
    load.load_day(data.archive, day, table, ws.daily_table("keyless"))
    return table.read().select(*SERVED_POST_SCHEMA.names)


TABLE_AFTER_DAY_SQL = f"""
WITH {sql.ARCHIVE_POSTS},
winners AS (
    SELECT {sql.SERVED_PROJECTION} FROM archive_posts WHERE ingest_date = DATE '2022-07-07' AND post_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY {_ARCHIVE_ORDER_DESC}) = 1
)
{sql.UPSERTED}
"""


def serving_live_sql(
    spark: SparkSession,
    folder: str,
    days: Sequence[str] = ("2022-07-07", "2022-07-15"),
    name: str | None = None,
) -> DataFrame:
    """Query the keyed table's titles by catalog name from a second session, initially and after each daily load."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    reader_session = spark.newSession()
    table = ws.served_table(data)
    name = name or f"posts_{uuid.uuid4().hex}"
    table.add_to_catalog(name)
    snapshots_table = ws.table("listings")
    for completed_loads, day in enumerate([None, *days]):
        if day:
            load.load_day(data.archive, day, table, ws.daily_table("keyless"))
        snapshot_df = serving.get_titles(reader_session, name).select(
            F.lit(completed_loads).alias("loads_done"), "*"
        )
        snapshots_table.append(snapshot_df, LoadId("analyst", completed_loads))
    return snapshots_table.read()


LISTINGS_BETWEEN_LOADS_SQL = f"""
WITH {sql.ARCHIVE_POSTS},
writes AS (
    SELECT 0 AS load_number, site_index, category, title FROM served_posts
    UNION ALL BY NAME
    SELECT list_position([DATE '2022-07-07', DATE '2022-07-15'], ingest_date) AS load_number,
        post_index AS site_index, category, title, file_path, line_number, element
    FROM archive_posts WHERE post_index IS NOT NULL
)
SELECT loads_done::INT AS loads_done, site_index, category, title
FROM (SELECT *, unnest(range(load_number, 3)) AS loads_done FROM writes)
QUALIFY row_number() OVER (PARTITION BY loads_done, site_index ORDER BY load_number DESC, {_ARCHIVE_ORDER_DESC}) = 1
"""


def batch_backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the keyed table from the entire archive and return each row with its ingest date."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    table = ws.served_table(data)
    load.backfill(data.archive, date.min, date.max, table, ws.daily_table("keyless"))
    return table.read().to(_SERVED_WITH_DATE_SCHEMA)


TABLE_AFTER_ALL_DAYS_SQL = f"""
WITH {sql.ARCHIVE_POSTS},
winners AS (
    SELECT {sql.SERVED_PROJECTION}, ingest_date FROM archive_posts WHERE post_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY ingest_date DESC, {_ARCHIVE_ORDER_DESC}) = 1
)
{sql.UPSERTED}
"""


def batch_day_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load each archived day into its own table, and return their union with a ``table_name`` column."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    tables = load.load_day_tables(
        data.archive, None, ws.path("days"), ws.daily_table("keyless")
    )
    dfs_by_table = {name: table.read() for name, table in tables.items()} or {
        "": data.served.limit(0)
    }
    labeled_dfs = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    ]
    return reduce(DataFrame.union, labeled_dfs)


DAY_TABLES_SQL = f"""
WITH {sql.ARCHIVE_POSTS}
SELECT strftime(ingest_date, 'posts_%Y_%m_%d') AS table_name, {sql.SERVED_PROJECTION}
FROM archive_posts WHERE post_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingest_date, post_index ORDER BY {_ARCHIVE_ORDER_DESC}) = 1
"""


def archive_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream archive files into a keyed table, keeping each post's row from the most recently modified file."""
    ws = Workspace(spark)
    table = ws.keyed_table("posts")
    await_all(
        upsert_archive(
            Dataset(spark, folder).archive, table, ws.table("keyless"), ws.run
        )
    )
    return table.read().select(*SERVED_POST_SCHEMA.names, "modified_at")


LATEST_ARCHIVED_POSTS_SQL = f"""
WITH {sql.ARCHIVE_POSTS}
SELECT {sql.SERVED_PROJECTION}, modified_at FROM archive_posts WHERE post_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY modified_at DESC, {_ARCHIVE_ORDER_DESC}) = 1
"""


def batch_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the load log, which records whether each archive file's posts can be loaded."""
    table = Workspace(spark).daily_table("load_log")
    load.write_load_log(Dataset(spark, folder).archive, None, table)
    return table.read()


FILE_OUTCOMES_SQL = f"""
WITH {sql.ARCHIVE_POSTS}
SELECT file_path, f.ingest_date, count(element) AS posts, count(post_index) AS keyed_posts,
    CASE WHEN posts = 0 THEN 'empty' WHEN keyed_posts = posts THEN 'loaded'
        WHEN keyed_posts = 0 THEN 'failed' ELSE 'partial' END AS outcome
FROM archive_files f LEFT JOIN archive_posts USING (file_path) GROUP BY file_path, f.ingest_date
"""


def day_upsert_changes(
    spark: SparkSession, folder: str, day: str = "2022-07-15"
) -> DataFrame:
    """Preview the inserts and updates that loading a day would apply to the keyed table."""
    data = Dataset(spark, folder)
    return load.preview_day_changes(data.archive, day, data.served)


CHANGES_FOR_DAY_SQL = f"""
WITH {sql.ARCHIVE_POSTS},
winners AS (
    SELECT {sql.SERVED_PROJECTION}, count(*) OVER (PARTITION BY post_index) AS day_posts
    FROM archive_posts WHERE ingest_date = DATE '2022-07-15' AND post_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY {_ARCHIVE_ORDER_DESC}) = 1
),
compared AS (
    SELECT w.site_index, day_posts, s.site_index IS NULL AS is_new, list_filter([
        CASE WHEN w.category IS DISTINCT FROM s.category THEN 'category' END,
        CASE WHEN w.title IS DISTINCT FROM s.title THEN 'title' END,
        CASE WHEN w.description IS DISTINCT FROM s.description THEN 'description' END,
        CASE WHEN w.follower_count IS DISTINCT FROM s.follower_count THEN 'follower_count' END,
        CASE WHEN w.is_image_or_video IS DISTINCT FROM s.is_image_or_video THEN 'is_image_or_video' END,
        CASE WHEN w.image_src IS DISTINCT FROM s.image_src THEN 'image_src' END,
        CASE WHEN w.tags IS DISTINCT FROM list_sort(list_distinct(s.tags)) THEN 'tags' END
    ], lambda name: name IS NOT NULL AND s.site_index IS NOT NULL) AS changed_columns
    FROM winners w LEFT JOIN served_posts s ON w.site_index = s.site_index
)
SELECT site_index,
    CASE WHEN is_new THEN 'insert' WHEN len(changed_columns) > 0 THEN 'update' ELSE 'same' END AS change_kind,
    changed_columns, day_posts
FROM compared
"""


def source_bulk_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entire source table into the keyed table and return the result."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    table = ws.served_table(data)
    load.load_source(data.source, table, ws.table("keyless"))
    return table.read()


TABLE_AFTER_SOURCE_SQL = f"""
WITH {sql.CURRENT_SOURCE_ROWS},
winners AS (SELECT {sql.SERVED_PROJECTION} FROM current_source_rows)
{sql.UPSERTED}
"""
