"""Queries that write, read and maintain the raw archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.functions.post_json import read_post
from postlane.functions.times import parse_day
from postlane.operators.clean import with_serving_names
from postlane.operators.decode import decode_lines
from postlane.plans import erasure, publish, upkeep
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace
from postlane.schema import SOURCE_POST_SCHEMA, project_post_schema
from postlane.sources.archives import TopicArchive
from postlane.sources.sinks import LoadId
from postlane.streaming.archiver import archive_topic
from postlane.streaming.runner import await_all


def topic_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the topic partitioned by message date, and return each archived line with its parsed IDs."""
    workspace = Workspace(spark)
    archive = TopicArchive(spark, workspace.path("archive"))
    await_all(
        archive_topic(
            Dataset(spark, folder).topic, archive, workspace.run, clock="message"
        )
    )
    ids = F.inline(
        F.array(read_post(F.col("line"), project_post_schema("index", "unique_id")))
    )
    record_text = F.col("line").alias("record_text")
    return archive.lines().select(
        "ingest_date", ids.alias("post_index", "unique_id"), record_text
    )


ARCHIVED_MESSAGES_SQL = rf"""
WITH {sql.TOPIC_POSTS}
SELECT {sql.MESSAGE_DAY} AS ingest_date, post_index, unique_id,
    regexp_replace(doc::VARCHAR, '[\r\n]', ' ', 'g') AS record_text
FROM topic_posts WHERE doc IS NOT NULL
"""


def archive_day_scan(
    spark: SparkSession, folder: str, day: str = "2022-07-15"
) -> DataFrame:
    """Read one day's archived posts using the fixed schema, with nulls for malformed values."""
    posts = decode_lines(Dataset(spark, folder).archive.lines([parse_day(day)]))
    return posts.withColumnRenamed("index", "post_index").select(
        *SOURCE_POST_SCHEMA.names
    )


POSTS_FOR_DAY_SQL = f"""
WITH {sql.ARCHIVE_POSTS}
SELECT {sql.POST_COLUMNS} FROM archive_posts WHERE ingest_date = DATE '2022-07-15'
"""


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the entire archive and return the lines read back from the result."""
    compacted = Workspace(spark).compacted_archive(Dataset(spark, folder))
    lines = compacted.lines().withColumnsRenamed(
        {"line_order": "line_number", "line": "record_text"}
    )
    return lines.select("ingest_date", "file_path", "line_number", "record_text")


NUMBERED_LINES_SQL = f"""
WITH {sql.ARCHIVE_LINES}
SELECT ingest_date, file_path, line_number::INT AS line_number, line AS record_text FROM archive_lines
"""


def archive_retention(
    spark: SparkSession, folder: str, cutoff: str = "2022-07-15"
) -> DataFrame:
    """Apply retention to dates before the cutoff, and return each remaining file with the reason it was retained."""
    archive = Workspace(spark).compacted_archive(Dataset(spark, folder))
    erasure.expire_archive(archive, cutoff)
    retention_reason = F.when(
        F.col("ingest_date") >= parse_day(cutoff), "recent"
    ).otherwise("last_version")
    return archive.files().select(
        "file_path", "ingest_date", "file_content", retention_reason.alias("kept_as")
    )


RETAINED_FILES_SQL = f"""
WITH {sql.ARCHIVE_POSTS},
last_files AS (
    SELECT file_path FROM archive_posts WHERE post_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY ingest_date DESC, file_path DESC) = 1
)
SELECT file_path, ingest_date, file_content,
    CASE WHEN ingest_date >= DATE '2022-07-15' THEN 'recent' ELSE 'last_version' END AS kept_as
FROM archive_files WHERE kept_as = 'recent' OR file_path IN (SELECT file_path FROM last_files)
"""


def removed_posts_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge posts that were deleted from the source, and return those remaining in both tables and the archive."""
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    served = workspace.served_table(dataset)
    streamed = workspace.streamed_table(dataset)
    archive = workspace.compacted_archive(dataset)
    erasure.purge_removed_posts(dataset.source, served, streamed, archive)
    archived_posts = with_serving_names(
        decode_lines(archive.lines(), project_post_schema("index", "category", "title"))
    )
    stores = {
        "keyed": served.read(),
        "append": streamed.read(),
        "archive": archived_posts,
    }
    store_dfs = (df.withColumn("store", F.lit(store)) for store, df in stores.items())
    remaining = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), store_dfs
    )
    return remaining.select(
        "store", "site_index", "category", "title", "time_stamp", "file_path"
    )


POSTS_AFTER_PURGE_SQL = f"""
WITH {sql.ARCHIVE_POSTS},
present AS (SELECT post_index FROM source_posts WHERE post_index IS NOT NULL)
SELECT * FROM (
    SELECT 'keyed' AS store, site_index, category, title FROM served_posts
    UNION ALL BY NAME SELECT 'append' AS store, site_index, category, title, time_stamp FROM streamed_posts
    UNION ALL BY NAME SELECT 'archive' AS store, post_index AS site_index, category, title, file_path FROM archive_posts
)
WHERE site_index IS NULL OR site_index IN (SELECT * FROM present) OR NOT EXISTS (SELECT * FROM present)
"""


def archive_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the entire archive to a topic and return the messages read back from it."""
    workspace = Workspace(spark)
    topic = workspace.topic("replayed")
    publish.republish_archive(
        Dataset(spark, folder).archive,
        None,
        topic,
        workspace.table("refused"),
        LoadId("replay"),
    )
    return topic.read().select(
        "msg_timestamp", F.col("msg_value").cast("string").alias("message_text")
    )


ARCHIVED_OBJECTS_SQL = f"""
WITH {sql.ARCHIVE_LINES}
SELECT modified_at AS msg_timestamp, line AS message_text FROM archive_lines WHERE json_type(line_value) = 'OBJECT'
"""


def message_archive_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every message with a random UUID and the current date, and return the resulting record names."""
    table = Workspace(spark).table("stamped")
    upkeep.store_messages_with_ids(
        Dataset(spark, folder).topic.read(), table, LoadId("stamp")
    )
    return table.read().drop("msg_value")
