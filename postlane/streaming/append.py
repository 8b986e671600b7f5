"""The streaming layer: jobs that append one row to a table for each message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlane.buckets import BucketSpec
from postlane.operators.clean import (
    content_digest,
    clean_posts,
    to_served_rows,
    to_streamed_rows,
)
from postlane.operators.decode import decode_messages, decode_messages_with_rejections
from postlane.operators.refusal import REJECTION_COLUMN, mark_rejected
from postlane.operators.skew import (
    salted_left_join,
    offset_block,
    get_num_shuffle_partitions,
)
from postlane.operators.validate import VALID, validate_messages
from postlane.schema import KEYED_CONTENT_SCHEMA, MESSAGE_ORDER, POST_SCHEMA
from postlane.scratch import cached, new_scratch_path
from postlane.sources.sinks import AppendSink, LoadId
from postlane.sources.topics import Topic
from postlane.streaming.runner import StreamRun


def append_cleaned(topic: Topic, table: AppendSink, run: StreamRun) -> StreamingQuery:
    """Append one cleaned, timestamped row per message. An unparseable message produces a row of nulls."""
    return run.for_each_increment(
        to_streamed_rows(decode_messages(topic.stream(), KEYED_CONTENT_SCHEMA)),
        table.append,
    )


def append_fully_cleaned(
    topic: Topic,
    table: AppendSink,
    quarantine: AppendSink,
    run: StreamRun,
    braces: str = "strip",
) -> StreamingQuery:
    """Append posts with braces removed, tags split into an array and videos flagged. Quarantine keyless messages."""
    passthrough_columns = [
        "time_stamp",
        "msg_partition",
        "msg_offset",
        REJECTION_COLUMN,
    ]
    posts = clean_posts(
        decode_messages_with_rejections(topic.stream()),
        *passthrough_columns,
        braces=braces
    )
    return _append_or_quarantine(posts, table, quarantine, run)


def append_validated(
    topic: Topic, table: AppendSink, quarantine: AppendSink, run: StreamRun
) -> StreamingQuery:
    """Append valid posts to the table and quarantine all other messages with their raw payload and status."""
    validated = mark_rejected(
        validate_messages(topic.stream()),
        F.col("status") != VALID,
        *MESSAGE_ORDER,
        "msg_value",
        "status"
    )
    return _append_or_quarantine(
        validated.select(*MESSAGE_ORDER, *POST_SCHEMA.names, REJECTION_COLUMN),
        table,
        quarantine,
        run,
    )


def _append_or_quarantine(
    stream: DataFrame, table: AppendSink, quarantine: AppendSink, run: StreamRun
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with table.split(batch_df) as (accepted, rejected):
            quarantine.append(rejected, load_id)
            table.append(accepted, load_id)

    return run.for_each_increment(stream, write_batch)


def append_change_statuses(
    topic: Topic, serving_df: DataFrame, table: AppendSink, run: StreamRun
) -> StreamingQuery:
    """Compare each message to a snapshot of the serving table and append its status: no_key, new, changed or unchanged.

    The table's content digests are bucketed once at startup, so the lookup shuffles only the micro-batch's keys.
    """
    spark, digests = topic.spark, serving_df.select(
        "site_index", content_digest().alias("stored")
    )
    bucket_spec = BucketSpec(("site_index",), get_num_shuffle_partitions(spark))
    path = new_scratch_path(spark)
    bucket_spec.write(bucket_spec.deal(digests), path)
    digests = bucket_spec.read(spark, path, digests.schema)
    status = (
        F.when(F.col("site_index").isNull(), "no_key")
        .when(F.col("stored").isNull(), "new")
        .when(F.col("stored") == F.col("sent"), "unchanged")
        .otherwise("changed")
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            batch_keys = bucket_spec.deal(
                batch_df.select("site_index").dropna().distinct()
            )
            matched_digests = batch_keys.hint("shuffle_hash").join(
                digests, "site_index"
            )
            joined = salted_left_join(
                batch_df, matched_digests, "site_index", ["msg_partition", "block"]
            )
            table.append(
                joined.select(
                    "msg_partition", "msg_offset", "site_index", status.alias("status")
                ),
                load_id,
            )

    posts = to_served_rows(
        decode_messages(topic.stream(), KEYED_CONTENT_SCHEMA),
        "msg_partition",
        "msg_offset",
    )
    stream = posts.select(
        "msg_partition",
        "msg_offset",
        offset_block(),
        "site_index",
        content_digest().alias("sent"),
    )
    return run.for_each_increment(stream, write_batch)
