"""Queries that validate posts and publish them to a topic."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.functions.wire_format import serialize_post
from postlane.operators.decode import decode_messages
from postlane.plans import publish, serving
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace
from postlane.schema import POST_SCHEMA, SERVED_POST_SCHEMA, SOURCE_POST_SCHEMA
from postlane.sources.archives import TopicArchive
from postlane.sources.sinks import LoadId
from postlane.sources.topics import Topic
from postlane.streaming.flows import run_request_pipeline


def _read_published_posts(topic: Topic) -> DataFrame:
    return decode_messages(topic.read()).withColumnRenamed("index", "post_index")


def intake_validate_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid requests and return each published post with its request ID."""
    ws = Workspace(spark)
    topic = ws.topic("posts")
    publish.publish_requests(
        Dataset(spark, folder).requests, topic, ws.table("refused"), LoadId("intake")
    )
    request_id = F.col("msg_headers")[publish.REQUEST_HEADER].cast("bigint")
    return _read_published_posts(topic).select(
        request_id.alias("request_id"), *SOURCE_POST_SCHEMA.names
    )


PUBLISHED_REQUESTS_SQL = f"""
WITH {sql.CHECKED_REQUESTS}
SELECT request_id, {sql.POST_COLUMNS} FROM checked_requests WHERE len(bad_fields) = 0
"""


def intake_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected requests and return them with the rejection reason and invalid fields."""
    quarantine = Workspace(spark).table("refused")
    quarantine.append(
        publish.get_rejected_requests(Dataset(spark, folder).requests), LoadId("intake")
    )
    return quarantine.read()


REJECTED_REQUESTS_SQL = f"""
WITH {sql.CHECKED_REQUESTS}
SELECT request_id, received_at,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN len(missing_fields) > 0 THEN 'missing_field' ELSE 'wrong_type' END AS reason,
    CASE WHEN json_type(doc) = 'OBJECT' THEN bad_fields ELSE [] END AS bad_fields, body
FROM checked_requests WHERE len(checked_requests.bad_fields) > 0
"""


def source_table_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish source rows with no null fields and return the posts read back from the topic."""
    ws = Workspace(spark)
    topic = ws.topic("posts")
    publish.publish_source(
        Dataset(spark, folder).source, topic, ws.table("refused"), LoadId("source")
    )
    return _read_published_posts(topic).select(*SOURCE_POST_SCHEMA.names)


COMPLETE_SOURCE_ROWS_SQL = (
    f"SELECT {sql.POST_COLUMNS} FROM source_posts WHERE COLUMNS(*) IS NOT NULL"
)


def source_changes_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish source posts that are new or changed relative to the keyed table, and read them back."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    topic = ws.topic("posts")
    publish.publish_source_changes(
        data.source, data.served, topic, ws.table("refused"), LoadId("changes")
    )
    return _read_published_posts(topic).select(*SOURCE_POST_SCHEMA.names)


CHANGED_SOURCE_ROWS_SQL = f"""
WITH {sql.CURRENT_SOURCE_ROWS}
SELECT {sql.POST_COLUMNS} FROM (SELECT * FROM current_source_rows WHERE COLUMNS(*) IS NOT NULL) p
ANTI JOIN served_posts s ON s.site_index = post_index AND {sql.POST_MATCHES_SERVED}
"""


def source_sample_publish(
    spark: SparkSession, folder: str, seed: int = 100
) -> DataFrame:
    """Publish a random 10% sample of the source table and return the posts read back from the topic."""
    source_df = Dataset(spark, folder).source
    ws = Workspace(spark)
    topic = ws.topic("posts")
    publish.publish_sample(
        source_df,
        math.ceil(source_df.count() / 10),
        seed,
        topic,
        ws.table("refused"),
        LoadId("sample"),
    )
    return _read_published_posts(topic).select(*SOURCE_POST_SCHEMA.names)


def mistyped_messages_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Repair messages with wrong field types, republish them and return each with its original partition and offset."""
    ws = Workspace(spark)
    topic = ws.topic("repaired")
    publish.republish_repaired(
        Dataset(spark, folder).topic.read(),
        topic,
        ws.table("refused"),
        LoadId("repair"),
    )
    origin = F.col("msg_headers")[publish.ORIGIN_HEADER].alias("repair_of")
    return _read_published_posts(topic).select(
        origin, "msg_timestamp", *SOURCE_POST_SCHEMA.names
    )


REPAIRED_MESSAGES_SQL = f"""
WITH {sql.CHECKED_MESSAGES},
post_requests AS (
    SELECT msg_partition || ':' || msg_offset AS repair_of, msg_timestamp, doc::VARCHAR AS body
    FROM checked_messages WHERE status = 'wrong_type'
),
{sql.CHECKED_REQUESTS}
SELECT repair_of, msg_timestamp, {sql.POST_COLUMNS} FROM checked_requests WHERE len(bad_fields) = 0
"""


def post_wire_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each source row to the topic's ASCII-only JSON format."""
    posts_df = Dataset(spark, folder).source.withColumn("index", F.col("post_index"))
    return posts_df.select(
        "post_index", serialize_post(F.struct(*POST_SCHEMA.names)).alias("message_text")
    )


def requests_to_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest requests through the topic and archive into the keyed table, then query the table with SQL."""
    data = Dataset(spark, folder)
    ws = Workspace(spark)
    table = ws.served_table(data)
    archive = TopicArchive(spark, ws.path("archive"))
    rejected = ws.table("refused")
    keyless = ws.table("keyless")
    run_request_pipeline(
        data.request_stream,
        ws.topic("posts"),
        archive,
        table,
        rejected,
        keyless,
        ws.run.checkpoint,
    )
    serving.register(
        {"submitted_posts": table.read().select(*SERVED_POST_SCHEMA.names)}
    )
    return serving.get_all_posts(spark, "submitted_posts")


LATEST_SUBMITTED_POSTS_SQL = f"""
WITH {sql.CHECKED_REQUESTS},
winners AS (
    SELECT {sql.SERVED_PROJECTION} FROM checked_requests WHERE len(bad_fields) = 0
    QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY received_at DESC, request_id DESC) = 1
)
{sql.UPSERTED}
"""
