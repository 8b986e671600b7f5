"""Streaming deduplication of posts.

Spark's built-in streaming deduplication shuffles every duplicate of an ID to one task, and with a watermark it
drops late messages. These jobs pre-aggregate duplicates before the shuffle and never drop a post for being late.
"""

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlane.functions.times import time_bucket
from postlane.operators.clean import to_streamed_rows
from postlane.operators.decode import decode_messages, decode_messages_with_rejections
from postlane.operators.refusal import REJECTION_COLUMN
from postlane.schema import (
    CONTENT_WITH_IDS_SCHEMA,
    KEYED_CONTENT_SCHEMA,
    MESSAGE_ORDER,
    STREAMED_POST_SCHEMA,
    project_post_schema,
)
from postlane.sources.sinks import AppendSink, LoadId
from postlane.sources.topics import Topic
from postlane.streaming.runner import StreamRun


def deduplicate_stream(
    topic: Topic, table: AppendSink, quarantine: AppendSink, run: StreamRun
) -> StreamingQuery:
    """Append one post per ``unique_id``, regardless of how late its duplicates arrive.

    Spark's state store holds a message count per ID, computed with partial aggregation. An ID is new if the current
    micro-batch accounts for its entire count. Each micro-batch thus accesses only its own IDs and never reads the table.
    """

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        post = F.when(
            F.col("ever_sent").isNull(),
            F.struct(*MESSAGE_ORDER, *KEYED_CONTENT_SCHEMA.names),
        )
        is_duplicate = (F.max("ever_sent") > F.count(post)).eqNullSafe(True)
        first_posts = batch_df.groupBy("unique_id", REJECTION_COLUMN).agg(
            F.min(post).alias("post"), is_duplicate.alias("is_repeat")
        )
        new_posts = first_posts.where(~F.col("is_repeat")).select(
            "unique_id", "post.*", REJECTION_COLUMN
        )
        with table.split(_select_output_columns(new_posts, REJECTION_COLUMN)) as (
            accepted,
            rejected,
        ):
            quarantine.append(rejected, load_id)
            table.append(accepted, load_id)

    messages = topic.stream()
    post_ids = decode_messages(messages, project_post_schema("unique_id")).dropna(
        subset="unique_id"
    )
    id_counts = post_ids.groupBy("unique_id").agg(F.count("*").alias("ever_sent"))
    stream = _parse_posts_with_ids(messages).unionByName(
        id_counts, allowMissingColumns=True
    )
    return run.for_each_increment(stream, write_batch, output_mode="update")


def deduplicate_within_horizon(
    topic: Topic,
    table: AppendSink,
    quarantine: AppendSink,
    run: StreamRun,
    horizon: timedelta = timedelta(hours=1),
    allowed_lateness: timedelta = timedelta(hours=1),
    min_increments: int = 10,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Append a post unless another message with the same ``unique_id`` was sent within ``horizon`` before it.

    An out-of-order message is also a duplicate if a later one within the horizon was already processed. State expires
    by processing time, so producer clock skew or a partition running ahead cannot evict it early. Entries are retained
    for ``horizon`` plus ``allowed_lateness``, and for at least ``min_increments`` micro-batches so that they survive
    a pause in the stream. State size scales with throughput rather than the age of the stream. A duplicate that
    arrives after its state has expired is emitted.
    """
    state = run.memory(topic.spark)

    def write_batch(messages: DataFrame, load_id: LoadId) -> None:
        now = float(clock())
        arrival_columns = {
            "arrived_at": F.lit(now),
            "increment": F.lit(load_id.number).cast("bigint"),
        }
        is_within_ttl = (
            F.col("arrived_at") >= now - (horizon + allowed_lateness).total_seconds()
        )
        is_recent_batch = F.col("increment") > load_id.number - min_increments
        with state.split(
            _aggregate_occurrences(messages, horizon).withColumns(arrival_columns)
        ) as (staged, rejected):
            incoming = staged.read()
            occurrences = (
                incoming.unionByName(state.read(), allowMissingColumns=True)
                if state.exists()
                else incoming
            )
            quarantine.append(rejected, load_id)
            table.append(
                _select_output_columns(_drop_recent_duplicates(occurrences, horizon)),
                load_id,
            )
            state.replace(
                occurrences.where(is_within_ttl | is_recent_batch).drop("post"), load_id
            )

    return run.for_each_increment(topic.stream(), write_batch)


def _parse_posts_with_ids(messages: DataFrame) -> DataFrame:
    return decode_messages_with_rejections(
        messages, CONTENT_WITH_IDS_SCHEMA, key="unique_id"
    )


def _select_output_columns(posts: DataFrame, *passthrough_columns: str) -> DataFrame:
    return to_streamed_rows(posts, "unique_id", *passthrough_columns).select(
        "unique_id", *STREAMED_POST_SCHEMA.names, *passthrough_columns
    )


def _aggregate_occurrences(messages: DataFrame, horizon: timedelta) -> DataFrame:
    """Aggregate messages by ID and ``horizon``-sized time bucket, within which all but the first are duplicates."""
    return (
        _parse_posts_with_ids(messages)
        .groupBy(
            "unique_id",
            time_bucket(F.col("msg_timestamp"), horizon).alias("slot"),
            REJECTION_COLUMN,
        )
        .agg(
            F.min("msg_timestamp").alias("first_sent"),
            F.max("msg_timestamp").alias("last_sent"),
            F.min(F.struct(*MESSAGE_ORDER, *KEYED_CONTENT_SCHEMA.names)).alias("post"),
        )
        .drop("slot")
    )


def _drop_recent_duplicates(occurrences: DataFrame, horizon: timedelta) -> DataFrame:
    """Return incoming posts that are not duplicates within ``horizon``. Rows from state have a null ``post``."""
    id_window = Window.partitionBy("unique_id").orderBy(
        "first_sent", F.col("post").isNotNull()
    )
    previous_time = F.max("last_sent").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_state_time = F.expr(
        "lead(IF(post IS NULL, first_sent, NULL)) IGNORE NULLS"
    ).over(id_window)
    is_duplicate = (previous_time >= F.col("first_sent") - horizon) | (
        next_state_time <= F.col("first_sent") + horizon
    )
    should_emit = F.col("post").isNotNull() & ~is_duplicate.eqNullSafe(True)
    return (
        occurrences.withColumn("is_passed", should_emit)
        .where("is_passed")
        .select("unique_id", "post.*")
    )
