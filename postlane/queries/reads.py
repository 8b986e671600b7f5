"""Queries that read the serving tables and the source table."""

import math

from pyspark.sql import DataFrame, SparkSession

from postlane.operators.ordering import sample_with_replacement
from postlane.plans import serving, upkeep
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace
from postlane.sources.sinks import LoadId


def serving_full_read(
    spark: SparkSession, folder: str, table: str = "posts"
) -> DataFrame:
    """Register the keyed table under the given name and query all of its rows with SQL."""
    serving.register({table: Dataset(spark, folder).served})
    return serving.get_all_posts(spark, table)


SERVED_POSTS_SQL = f"SELECT {sql.SERVED_COLUMNS} FROM served_posts"


def serving_title_listing(
    spark: SparkSession, folder: str, table: str = "posts"
) -> DataFrame:
    """Query the site index, category and title of every served post with SQL."""
    serving.register({table: Dataset(spark, folder).served})
    return serving.get_titles(spark, table)


SERVED_TITLES_SQL = "SELECT site_index, category, title FROM served_posts"


def serving_preview(
    spark: SparkSession, folder: str, table: str = "posts"
) -> DataFrame:
    """Return the first ten served posts in ascending key order."""
    serving.register({table: Dataset(spark, folder).served})
    return serving.preview_posts(spark, table)


FIRST_SERVED_POSTS_SQL = f"{SERVED_POSTS_SQL} ORDER BY site_index LIMIT 10"

STREAM_ACTIVITY_BY_CATEGORY_SQL = """
SELECT category, count(*) AS posts, count(last_seen) AS posts_on_stream,
    CAST(coalesce(sum(streamed_rows), 0) AS BIGINT) AS streamed_rows, max(last_seen) AS last_seen
FROM served_posts
LEFT JOIN (
    SELECT site_index, count(*) AS streamed_rows, max(time_stamp) AS last_seen FROM streamed_posts GROUP BY site_index
) AS activity USING (site_index)
GROUP BY category
"""


def serving_adhoc_sql(
    spark: SparkSession, folder: str, statement: str = STREAM_ACTIVITY_BY_CATEGORY_SQL
) -> DataFrame:
    """Run ad hoc SQL over ``served_posts`` and ``streamed_posts``. Defaults to stream activity per category."""
    data = Dataset(spark, folder)
    serving.register({"served_posts": data.served, "streamed_posts": data.streamed})
    return serving.run_query(spark, statement)


def two_layer_current_view(
    spark: SparkSession, folder: str, view: str = "current_posts"
) -> DataFrame:
    """Register and query a view with the current row for each post across the batch and stream layers."""
    data = Dataset(spark, folder)
    serving.register({view: serving.current_posts(data.served, data.streamed)})
    return serving.get_all_posts(spark, view)


CURRENT_POSTS_SQL = f"""
WITH winners AS (
    SELECT {sql.SERVED_PROJECTION}, time_stamp
    FROM (SELECT * RENAME (site_index AS post_index) FROM streamed_posts) WHERE post_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY time_stamp DESC, {sql.CONTENT_ORDER_DESC}) = 1
)
SELECT *, CASE WHEN time_stamp IS NULL THEN 'batch' ELSE 'stream' END AS layer FROM ({sql.UPSERTED})
"""


def serving_relational_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the keyed table to a flat relational table and return the exported rows."""
    target = Workspace(spark).table("exported")
    upkeep.export_posts(Dataset(spark, folder).served, target, LoadId("export"))
    return target.read()


FLAT_SERVED_POSTS_SQL = """
SELECT category, site_index, title, description, follower_count,
    CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, ','), '') END AS tag_list,
    is_image_or_video, image_src
FROM served_posts
"""


def source_row_at_offset(
    spark: SparkSession, folder: str, offset: int | None = None
) -> DataFrame:
    """Return the source row at ``offset`` (default: the middle row), ordered by index and then the other columns."""
    source_df = Dataset(spark, folder).source
    return serving.get_source_row(
        source_df, source_df.count() // 2 if offset is None else offset
    )


MIDDLE_SOURCE_ROW_SQL = f"""
SELECT (SELECT count(*) // 2 FROM source_posts) AS row_offset, {sql.POST_COLUMNS}
FROM (
    SELECT post_index, * EXCLUDE (post_index) FROM source_posts
    ORDER BY ALL NULLS FIRST LIMIT 1 OFFSET (SELECT count(*) // 2 FROM source_posts)
)
"""


def source_random_picks(spark: SparkSession, folder: str, seed: int = 100) -> DataFrame:
    """Return a reproducible 10% sample of the source table, with replacement."""
    source_df = Dataset(spark, folder).source
    return sample_with_replacement(source_df, math.ceil(source_df.count() / 10), seed)
