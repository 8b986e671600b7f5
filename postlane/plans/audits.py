"""Audit pipeline stages for lost, duplicated or modified posts.

Stages are compared with a union and group-by, so partial aggregation collapses hot keys before the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlane.functions.text import digest
from postlane.functions.times import utc_day
from postlane.operators.clean import content_digest, to_served_rows
from postlane.operators.decode import (
    decode_keyed_lines,
    keyed_message_posts,
    decode_messages,
)
from postlane.operators.skew import offset_block
from postlane.schema import INDEX_ONLY_SCHEMA, MESSAGE_ORDER, POST_SCHEMA
from postlane.sources.archives import TopicArchive


def _topic_indexes(messages: DataFrame) -> DataFrame:
    return keyed_message_posts(messages, INDEX_ONLY_SCHEMA).select(
        F.col("index").alias("site_index")
    )


def _union_stages(**stages: DataFrame) -> DataFrame:
    """Union all stages, labelling each row with its stage name in ``stage``."""
    labelled_dfs = (df.withColumn("stage", F.lit(name)) for name, df in stages.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def _count_stage_rows(stage: str) -> Column:
    return F.count_if(F.col("stage") == stage).alias(stage)


def archive_completeness(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each post's message count on the topic with its record count in the archive."""
    archived_indexes = decode_keyed_lines(lines, INDEX_ONLY_SCHEMA).select(
        F.col("index").alias("site_index")
    )
    counts = (
        _union_stages(messages=_topic_indexes(messages), archived=archived_indexes)
        .groupBy("site_index")
        .agg(_count_stage_rows("messages"), _count_stage_rows("archived"))
    )
    message_count = F.col("messages")
    archived_count = F.col("archived")
    status = (
        F.when(archived_count == 0, "not_archived")
        .when(message_count == 0, "not_on_topic")
        .when(archived_count < message_count, "too_few")
        .when(archived_count > message_count, "too_many")
        .otherwise("equal")
    )
    return counts.withColumn("status", status)


def unarchived_versions(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the first message of each post version that is on the topic but missing from the archive.

    Two posts are the same version if all eleven fields match. The result includes the topic columns,
    so it can be passed to the archiver to backfill the gaps before the messages expire.
    """
    version = digest(F.to_json(F.struct(*POST_SCHEMA.names))).alias("version")
    message = F.struct(*MESSAGE_ORDER, "msg_value", "index").alias("message")
    topic_versions = (
        decode_messages(messages).dropna(subset="index").select(version, message)
    )
    versions = (
        _union_stages(
            messages=topic_versions,
            archived=decode_keyed_lines(lines, POST_SCHEMA).select(version),
        )
        .groupBy("version")
        .agg(
            _count_stage_rows("messages"),
            _count_stage_rows("archived"),
            F.min("message").alias("first"),
        )
    )
    return versions.where(F.col("archived") == 0).select(
        F.col("first.index").alias("site_index"),
        "first.msg_partition",
        "first.msg_offset",
        "first.msg_timestamp",
        "first.msg_value",
        "messages",
    )


def reconcile_daily_counts(archive: TopicArchive, streamed: DataFrame) -> DataFrame:
    """Compare daily row counts of the archiver and cleaning stream: archived plus quarantined should equal appended.

    The dates align only if the archiver partitions by message timestamp.
    """
    day = F.col("ingest_date").alias("message_date")
    stage_rows = _union_stages(
        archived=archive.records().select(day),
        quarantined=archive.quarantined().select(day),
        appended=streamed.select(
            utc_day(F.col("time_stamp")).alias("message_date"), "site_index"
        ),
    )
    counts = stage_rows.groupBy("message_date").agg(
        _count_stage_rows("archived"),
        _count_stage_rows("quarantined"),
        _count_stage_rows("appended"),
        F.count("site_index").alias("keyed"),
    )
    return counts.withColumn("without_index", F.col("appended") - F.col("keyed")).drop(
        "keyed"
    )


def delivery_coverage(
    source: DataFrame, messages: DataFrame, served: DataFrame
) -> DataFrame:
    """Count the source posts in each category that have reached the topic and the keyed table."""
    posts = (
        source.select("category", F.col("post_index").alias("site_index"))
        .dropna(subset="site_index")
        .distinct()
    )
    delivery_counts = (
        _union_stages(
            messages=_topic_indexes(messages), stored=served.select("site_index")
        )
        .groupBy("site_index")
        .agg(_count_stage_rows("messages"), _count_stage_rows("stored"))
    )
    coverage = (
        posts.join(delivery_counts, "site_index", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("source_count"),
            F.count_if(F.col("messages") > 0).alias("on_topic"),
            F.count_if(F.col("stored") > 0).alias("served"),
            F.count_if(F.col("messages").isNull()).alias("in_neither"),
        )
    )
    return coverage.withColumn("served_share", F.col("served") / F.col("source_count"))


def reconcile_layers(served: DataFrame, streamed: DataFrame) -> DataFrame:
    """Report whether the batch table holds each post's latest streamed version, an earlier one or neither."""
    streamed_posts = to_served_rows(streamed.dropna(subset="site_index"), "time_stamp")
    versions = (
        _union_stages(
            served_rows=served.select("site_index", content_digest().alias("version")),
            streamed_rows=streamed_posts.select(
                "site_index", content_digest().alias("version"), "time_stamp"
            ),
        )
        .groupBy("site_index", "version")
        .agg(
            _count_stage_rows("served_rows"),
            _count_stage_rows("streamed_rows"),
            F.max("time_stamp").alias("last_seen"),
        )
    )
    is_served = F.col("served_rows") > 0
    posts = versions.groupBy("site_index").agg(
        F.bool_or(is_served).alias("is_served"),
        F.sum("streamed_rows").alias("streamed_rows"),
        F.max("last_seen").alias("last_seen"),
        F.max(F.when(is_served, F.col("last_seen"))).alias("last_match"),
    )
    status = (
        F.when(F.col("streamed_rows") == 0, "batch_only")
        .when(~F.col("is_served"), "stream_only")
        .when(F.col("last_match").isNull(), "different")
        .when(F.col("last_match") == F.col("last_seen"), "current")
        .otherwise("stale")
    )
    return posts.select(
        "site_index", status.alias("status"), "streamed_rows", "last_seen"
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report each topic partition's offset range, resume offset, and gaps and retries between consecutive messages.

    A partition can be very large, so messages are compared within offset blocks first, then across block boundaries.
    """
    fingerprint = F.struct("msg_timestamp", digest(F.col("msg_value")).alias("value"))
    message = F.struct(F.col("msg_offset").alias("offset"), fingerprint.alias("sent"))
    single_offset_ranges = messages.select(
        "msg_partition",
        offset_block(),
        message.alias("first"),
        message.alias("last"),
        F.lit(1).alias("messages"),
        F.lit(0).alias("gaps"),
        F.lit(0).alias("retries"),
    )
    partitions = _merge_offset_ranges(
        _merge_offset_ranges(single_offset_ranges, "msg_partition", "block"),
        "msg_partition",
    )
    first_offset = F.col("first.offset")
    resume_offset = F.col("last.offset") + 1
    return partitions.select(
        "msg_partition",
        "messages",
        first_offset.alias("first_offset"),
        resume_offset.alias("resume_offset"),
        "gaps",
        (resume_offset - first_offset - F.col("messages")).alias("missing_offsets"),
        "retries",
    )


def _merge_offset_ranges(ranges: DataFrame, *group_keys: str) -> DataFrame:
    """Merge each group's offset ranges into one, counting gaps and retries at the range boundaries."""
    with_previous = ranges.withColumn(
        "before",
        F.lag("last").over(Window.partitionBy(*group_keys).orderBy("first.offset")),
    )
    return with_previous.groupBy(*group_keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("messages").alias("messages"),
        (
            F.sum("gaps")
            + F.count_if(F.col("first.offset") > F.col("before.offset") + 1)
        ).alias("gaps"),
        (
            F.sum("retries") + F.count_if(F.col("first.sent") == F.col("before.sent"))
        ).alias("retries"),
    )
