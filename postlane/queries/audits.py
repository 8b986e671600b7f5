"""Audit and data profiling queries for the pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.plans import audits, identity, profiles
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace


def archive_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each post's record count in the archive with its message count on the topic."""
    dataset = Dataset(spark, folder)
    return audits.archive_completeness(dataset.topic.read(), dataset.archive.lines())


TOPIC_ARCHIVE_RECONCILIATION_SQL = f"""
WITH {sql.TOPIC_POSTS}, {sql.ARCHIVE_POSTS}
SELECT post_index AS site_index, coalesce(sent, 0) AS messages, coalesce(kept, 0) AS archived, CASE
    WHEN kept IS NULL THEN 'not_archived' WHEN sent IS NULL THEN 'not_on_topic'
    WHEN kept < sent THEN 'too_few' WHEN kept > sent THEN 'too_many' ELSE 'equal' END AS status
FROM (SELECT post_index, count(*) AS sent FROM topic_posts GROUP BY ALL)
FULL JOIN (SELECT post_index, count(*) AS kept FROM archive_posts GROUP BY ALL) USING (post_index)
WHERE post_index IS NOT NULL
"""


def archive_missing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first message and the message count for each post version missing from the archive."""
    dataset = Dataset(spark, folder)
    missing = audits.unarchived_versions(dataset.topic.read(), dataset.archive.lines())
    return missing.withColumn("message_text", F.col("msg_value").cast("string")).drop(
        "msg_value"
    )


UNARCHIVED_VERSIONS_SQL = f"""
WITH {sql.TOPIC_POSTS}, {sql.ARCHIVE_POSTS},
sent AS (SELECT *, to_json(struct_pack({sql.POST_COLUMNS}))::VARCHAR AS version FROM topic_posts),
archived AS (SELECT to_json(struct_pack({sql.POST_COLUMNS}))::VARCHAR AS version FROM archive_posts)
SELECT post_index AS site_index, msg_partition, msg_offset, msg_timestamp,
    count(*) OVER (PARTITION BY version) AS messages, decode(msg_value) AS message_text
FROM sent ANTI JOIN archived USING (version) WHERE post_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY version ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
"""


def source_delivery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source posts in each category that have reached the topic and the keyed table."""
    dataset = Dataset(spark, folder)
    return audits.delivery_coverage(
        dataset.source, dataset.topic.read(), dataset.served
    )


DELIVERY_COVERAGE_SQL = f"""
WITH {sql.TOPIC_POSTS},
posts AS (
    SELECT DISTINCT category, post_index, post_index IN (SELECT site_index FROM served_posts) AS is_served,
        post_index IN (SELECT post_index FROM topic_posts WHERE post_index IS NOT NULL) AS is_sent
    FROM source_posts WHERE post_index IS NOT NULL
)
SELECT category, count(*) AS source_count, count(*) FILTER (is_sent) AS on_topic, count(*) FILTER (is_served) AS served,
    count(*) FILTER (NOT is_sent AND NOT is_served) AS in_neither, served / source_count AS served_share
FROM posts GROUP BY category
"""


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the keyed table with the streamed rows, returning a status for each post."""
    dataset = Dataset(spark, folder)
    return audits.reconcile_layers(dataset.served, dataset.streamed)


SERVED_STREAMED_RECONCILIATION_SQL = f"""
WITH posts AS (
    SELECT site_index, count(s.site_index) > 0 AS is_served, count(time_stamp) AS streamed_rows,
        max(time_stamp) AS last_seen, max(time_stamp) FILTER ({sql.POST_MATCHES_SERVED}) AS last_match
    FROM streamed_posts p FULL JOIN served_posts s USING (site_index) WHERE site_index IS NOT NULL GROUP BY site_index
)
SELECT site_index, CASE
    WHEN streamed_rows = 0 THEN 'batch_only' WHEN NOT is_served THEN 'stream_only'
    WHEN last_match = last_seen THEN 'current'
    WHEN last_match < last_seen THEN 'stale' ELSE 'different' END AS status, streamed_rows, last_seen
FROM posts
"""


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset range, gap count and retry count for each topic partition."""
    return audits.offset_audit(Dataset(spark, folder).topic.read())


PARTITION_OFFSETS_SQL = """
WITH steps AS (
    SELECT msg_partition, msg_offset, msg_offset - lag(msg_offset) OVER by_offset - 1 AS skipped,
        msg_timestamp = lag(msg_timestamp) OVER by_offset
            AND msg_value IS NOT DISTINCT FROM lag(msg_value) OVER by_offset AS is_retry
    FROM topic_messages WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS resume_offset,
    count(*) FILTER (skipped > 0) AS gaps, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (is_retry) AS retries
FROM steps GROUP BY msg_partition
"""


def id_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (index, unique ID) pairs on the topic that violate a one-to-one mapping."""
    return identity.id_conflicts(Dataset(spark, folder).topic.read())


CONFLICTING_IDS_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT post_index AS site_index, unique_id, count(*) OVER (PARTITION BY post_index) AS ids_of_index,
    count(*) OVER (PARTITION BY unique_id) AS indexes_of_id,
    count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM topic_posts WHERE post_index IS NOT NULL AND unique_id IS NOT NULL GROUP BY post_index, unique_id
QUALIFY ids_of_index > 1 OR indexes_of_id > 1
"""


def shared_image_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served posts that share an image URL, each with the lowest index that uses it."""
    return identity.shared_images(Dataset(spark, folder).served)


SHARED_IMAGES_SQL = """
SELECT image_src, site_index, min(site_index) OVER of_image AS first_index, count(*) OVER of_image AS posts
FROM served_posts WHERE contains(image_src, '://') WINDOW of_image AS (PARTITION BY image_src) QUALIFY posts > 1
"""


def post_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the version history of every post on the topic."""
    table = Workspace(spark).table("history")
    table.replace(identity.build_version_history(Dataset(spark, folder).topic.read()))
    return table.read()


POST_VERSIONS_SQL = f"""
WITH {sql.TOPIC_POSTS},
changes AS (
    SELECT *, row_number() OVER in_order AS place,
        [{sql.CONTENT_COLUMNS}] IS DISTINCT FROM lag([{sql.CONTENT_COLUMNS}]) OVER in_order AS is_new
    FROM topic_posts WHERE post_index IS NOT NULL
    WINDOW in_order AS (PARTITION BY post_index ORDER BY msg_timestamp, msg_partition, msg_offset)
),
versions AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY post_index ORDER BY place) AS version_number FROM changes
)
SELECT post_index AS site_index, version_number, {sql.CONTENT_COLUMNS}, min(msg_timestamp) AS valid_from,
    lead(min(msg_timestamp)) OVER (PARTITION BY post_index ORDER BY version_number) AS valid_to, count(*) AS messages
FROM versions GROUP BY post_index, version_number, {sql.CONTENT_COLUMNS}
"""


def field_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum length of each post field per ingest date."""
    return profiles.field_quality(Dataset(spark, folder).archive.lines())


FIELD_QUALITY_SQL = rf"""
WITH {sql.ARCHIVE_POSTS},
field_values AS (
    SELECT ingest_date, unnest({sql.FIELD_NAMES}) AS field_name,
        unnest([category, post_index::VARCHAR, unique_id, title, description, follower_count, tag_list,
            is_image_or_video, image_src, downloaded::VARCHAR, save_location]) AS text
    FROM archive_posts
)
SELECT ingest_date, field_name, count(*) AS posts, count(*) - count(text) AS null_count,
    count(*) FILTER (regexp_full_match(text, '[ \t\r\n]*')) AS blank_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length
FROM field_values GROUP BY ALL
"""


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and JSON types observed on the topic."""
    return profiles.schema_drift(Dataset(spark, folder).topic.read())


FIELD_TYPES_SQL = f"""
WITH {sql.TOPIC_POSTS},
fields AS (
    SELECT msg_timestamp, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM topic_posts WHERE json_type(doc) = 'OBJECT'
),
counts AS (
    SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
    FROM fields GROUP BY ALL
)
SELECT *, field_name IN {sql.FIELD_NAMES}
    AND json_type = CASE WHEN field_name IN ('index', 'downloaded') THEN 'number' ELSE 'string' END AS expected
FROM counts
"""


def approx_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct posts on the topic."""
    return profiles.distinct_posts(Dataset(spark, folder).topic.read())


def approx_most_repeated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts that account for at least 0.5% of the topic, with approximate counts."""
    return profiles.most_repeated_posts(Dataset(spark, folder).topic.read())


def approx_message_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily message size percentiles."""
    return profiles.message_sizes(Dataset(spark, folder).topic.read())


MESSAGE_SIZES_SQL = f"""
SELECT message_date, len(sizes) AS messages, list_sum(sizes)::BIGINT AS total_bytes, sizes[-1] AS max_bytes,
    sizes[(messages * 50 + 99) // 100] AS p50_bytes, sizes[(messages * 95 + 99) // 100] AS p95_bytes,
    sizes[(messages * 99 + 99) // 100] AS p99_bytes
FROM (
    SELECT {sql.MESSAGE_DAY} AS message_date, list_sort(list(octet_length(msg_value))) AS sizes
    FROM topic_messages WHERE msg_value IS NOT NULL GROUP BY ALL
)
"""
