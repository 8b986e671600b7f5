"""Streaming jobs, each run until it has processed all available messages in the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.operators.validate import VALID
from postlane.plans.audits import reconcile_daily_counts
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace
from postlane.schema import SERVED_POST_SCHEMA
from postlane.sources.archives import TopicArchive
from postlane.streaming import append, dedup, monitors, trends
from postlane.streaming.flows import run_archive_and_clean_streams
from postlane.streaming.runner import await_all
from postlane.streaming.upsert import upsert_topic


def stream_clean_append(spark: SparkSession, folder: str) -> DataFrame:
    """Write one cleaned row per message to an append-only table and return its rows."""
    ws = Workspace(spark)
    table = ws.table("posts")
    await_all(append.append_cleaned(Dataset(spark, folder).topic, table, ws.run))
    return table.read()


CLEANED_MESSAGES_SQL = (
    f"WITH {sql.TOPIC_POSTS} SELECT {sql.STREAMED_PROJECTION} FROM topic_posts"
)


def stream_full_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each message that has a post index: strip braces, split tags into an array and flag videos."""
    ws = Workspace(spark)
    table = ws.table("posts")
    await_all(
        append.append_fully_cleaned(
            Dataset(spark, folder).topic, table, ws.table("keyless"), ws.run
        )
    )
    return table.read().select(
        "msg_partition",
        "msg_offset",
        *SERVED_POST_SCHEMA.names,
        "is_video",
        "time_stamp",
    )


FULLY_CLEANED_MESSAGES_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT msg_partition, msg_offset, {sql.FULLY_CLEANED_PROJECTION}, msg_timestamp AS time_stamp
FROM topic_posts WHERE post_index IS NOT NULL
"""


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid posts to a table, quarantine invalid messages and return each message's validation status."""
    ws = Workspace(spark)
    table = ws.table("posts")
    quarantine = ws.table("quarantine")
    await_all(
        append.append_validated(Dataset(spark, folder).topic, table, quarantine, ws.run)
    )
    columns = ["msg_partition", "msg_offset", "msg_timestamp", "status"]
    return (
        table.read()
        .withColumn("status", F.lit(VALID))
        .select(*columns)
        .union(quarantine.read().select(*columns))
    )


MESSAGE_STATUSES_SQL = f"""
WITH {sql.CHECKED_MESSAGES}
SELECT msg_partition, msg_offset, msg_timestamp, status FROM checked_messages
"""


def stream_new_or_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each message as new, changed or unchanged relative to the keyed table."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    table = ws.table("marked")
    await_all(append.append_change_statuses(data.topic, data.served, table, ws.run))
    return table.read()


MESSAGE_CHANGE_STATUSES_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT msg_partition, msg_offset, post_index AS site_index, CASE
    WHEN post_index IS NULL THEN 'no_key' WHEN s.site_index IS NULL THEN 'new'
    WHEN {sql.POST_MATCHES_SERVED} THEN 'unchanged' ELSE 'changed' END AS status
FROM topic_posts p LEFT JOIN served_posts s ON s.site_index = post_index
"""


def stream_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each post's latest message into the keyed table and return the table's rows."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    table = ws.served_table(data)
    await_all(upsert_topic(data.topic, table, ws.table("keyless"), ws.run))
    return table.read().select(*SERVED_POST_SCHEMA.names, "time_stamp")


TABLE_AFTER_TOPIC_SQL = f"""
WITH {sql.TOPIC_POSTS},
winners AS (
    SELECT {sql.SERVED_PROJECTION}, msg_timestamp AS time_stamp FROM topic_posts WHERE post_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_index ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
{sql.UPSERTED}
"""


def topic_to_both_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic to the archive and the append-only table, and reconcile their daily counts."""
    ws = Workspace(spark)
    archive = TopicArchive(spark, ws.path("archive"))
    table = ws.table("posts")
    run_archive_and_clean_streams(
        Dataset(spark, folder).topic, archive, table, ws.run, clock="message"
    )
    return reconcile_daily_counts(archive, table.read())


MESSAGES_PER_LAYER_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT {sql.MESSAGE_DAY} AS message_date, count(doc) AS archived, count(*) - count(doc) AS quarantined,
    count(*) AS appended, count(*) - count(post_index) AS without_index
FROM topic_posts GROUP BY ALL
"""


def stream_dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate posts by ``unique_id``, keeping the earliest message for each ID."""
    ws = Workspace(spark)
    table = ws.table("posts")
    await_all(
        dedup.deduplicate_stream(
            Dataset(spark, folder).topic, table, ws.table("unidentified"), ws.run
        )
    )
    return table.read()


EARLIEST_MESSAGE_PER_ID_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT unique_id, {sql.STREAMED_PROJECTION} FROM topic_posts WHERE unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
"""


def stream_dedup_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate posts, dropping those whose ``unique_id`` was seen in the preceding hour."""
    ws = Workspace(spark)
    table = ws.table("posts")
    await_all(
        dedup.deduplicate_within_horizon(
            Dataset(spark, folder).topic, table, ws.table("unidentified"), ws.run
        )
    )
    return table.read()


MESSAGES_DEDUPLICATED_WITHIN_HOUR_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT unique_id, {sql.STREAMED_PROJECTION} FROM topic_posts WHERE unique_id IS NOT NULL
QUALIFY coalesce(msg_timestamp - INTERVAL 1 HOUR
    > lag(msg_timestamp) OVER (PARTITION BY unique_id ORDER BY msg_timestamp, msg_partition, msg_offset), true)
"""


def stream_category_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, videos and messages without a post index, per hour and category."""
    ws = Workspace(spark)
    table = ws.keyed_table("hourly", monitors.HOURLY_KEY)
    await_all(monitors.count_hourly(Dataset(spark, folder).topic, table, ws.run))
    return table.read().select(
        "hour_start", "category", "messages", "videos", "without_index"
    )


HOURLY_COUNTS_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT time_bucket(INTERVAL 1 HOUR, msg_timestamp) AS hour_start, category, count(*) AS messages,
    count(*) FILTER ({sql.IS_VIDEO}) AS videos, count(*) - count(post_index) AS without_index
FROM topic_posts GROUP BY ALL
"""


def stream_trending_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten tags by distinct post count for each 24-hour window, sliding every six hours."""
    ws = Workspace(spark)
    table = ws.keyed_table("trending", trends.TRENDING_KEY)
    await_all(trends.rank_trending_tags(Dataset(spark, folder).topic, table, ws.run))
    return table.read()


TRENDING_TAGS_SQL = f"""
WITH {sql.TOPIC_POSTS},
tagged AS (
    SELECT post_index, time_bucket(INTERVAL 6 HOUR, msg_timestamp) AS step,
        trim(unnest(string_split(tag_list, ',')), ' ') AS tag
    FROM topic_posts WHERE post_index IS NOT NULL
),
counts AS (
    SELECT window_start, tag, count(DISTINCT post_index) AS posts
    FROM (SELECT *, step - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM tagged) WHERE tag <> '' GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag))::INT AS tag_rank,
    tag, posts
FROM counts QUALIFY tag_rank <= 10
"""


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages more than an hour older than the latest timestamp already seen in their partition."""
    ws = Workspace(spark)
    table = ws.table("late")
    await_all(monitors.flag_late_messages(Dataset(spark, folder).topic, table, ws.run))
    return table.read()


LATE_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, msg_timestamp,
    max(msg_timestamp) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    (epoch_us(newest_before) - epoch_us(msg_timestamp)) // 1000000 AS late_seconds
FROM topic_messages QUALIFY newest_before > msg_timestamp + INTERVAL 1 HOUR
"""
