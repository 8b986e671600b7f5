"""Streaming metrics for a topic. No watermarks are used, because late messages must always be counted."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlane.functions.text import mentions_video
from postlane.functions.times import (
    floor_div,
    to_micros,
    time_bucket_start,
    time_bucket,
)
from postlane.operators.decode import decode_messages
from postlane.operators.skew import offset_block
from postlane.schema import MESSAGE_ORDER, project_post_schema
from postlane.scratch import cached
from postlane.sources.sinks import AppendSink, KeyedSink, LoadId
from postlane.sources.topics import Topic
from postlane.streaming.runner import StreamRun

# Key columns cannot be null, so the nullable category is encoded as a flag and a non-null value.
HOURLY_KEY = ("hour_start", "has_category", "category_key")


def count_hourly(topic: Topic, table: KeyedSink, run: StreamRun) -> StreamingQuery:
    """Upsert message, video and missing-key counts per hour and category into a table keyed by ``HOURLY_KEY``."""
    hour = timedelta(hours=1)
    counts = (
        decode_messages(
            topic.stream(),
            project_post_schema("category", "index", "is_image_or_video"),
        )
        .groupBy(
            time_bucket_start(time_bucket(F.col("msg_timestamp"), hour), hour).alias(
                "hour_start"
            ),
            "category",
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(mentions_video(F.col("is_image_or_video"))).alias("videos"),
            F.count_if(F.col("index").isNull()).alias("without_index"),
        )
        .withColumn("has_category", F.col("category").isNotNull())
        .withColumn("category_key", F.coalesce("category", F.lit("")))
    )
    # Replayed batches are not skipped: upserting totals is idempotent, and Spark commits state only if the rows are read.
    return run.for_each_increment(
        counts, lambda totals, _: table.upsert(totals), output_mode="update"
    )


def flag_late_messages(
    topic: Topic,
    table: AppendSink,
    run: StreamRun,
    tolerance: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append messages that are more than ``tolerance`` behind the latest preceding timestamp in their partition.

    The maximum timestamp per partition is kept in state. Each partition's messages must arrive in offset order.
    """
    state = run.memory(topic.spark)

    def write_batch(messages: DataFrame, load_id: LoadId) -> None:
        with cached(messages):
            block_maxima = messages.groupBy("msg_partition", "block").agg(
                F.max("msg_timestamp").alias("newest")
            )
            if state.exists():
                # State rows have a null block number, so they sort before all blocks in their partition.
                block_maxima = block_maxima.unionByName(
                    state.read(), allowMissingColumns=True
                )
            table.append(
                _find_late_messages(messages, block_maxima, tolerance), load_id
            )
            state.replace(
                block_maxima.groupBy("msg_partition").agg(
                    F.max("newest").alias("newest")
                ),
                load_id,
            )

    return run.for_each_increment(
        topic.stream().select(*MESSAGE_ORDER, offset_block()), write_batch
    )


def _find_late_messages(
    messages: DataFrame, block_maxima: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Find late messages with a running maximum across, then within, offset blocks, so no task gets a whole partition."""
    previous_blocks_max = _max_preceding_time(
        "newest", order="block", group=["msg_partition"]
    )
    within_block_max = _max_preceding_time(
        "msg_timestamp", order="msg_offset", group=["msg_partition", "block"]
    )
    running_maxima = block_maxima.select(
        "msg_partition", "block", previous_blocks_max.alias("carried")
    )
    joined = messages.join(running_maxima, ["msg_partition", "block"]).select(
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        F.greatest("carried", within_block_max).alias("newest_before"),
    )
    lateness_micros = F.unix_micros("newest_before") - F.unix_micros("msg_timestamp")
    return joined.where(lateness_micros > to_micros(tolerance)).withColumn(
        "late_seconds", floor_div(lateness_micros, 1_000_000)
    )


def _max_preceding_time(time_column: str, order: str, group: list[str]) -> Column:
    return F.max(time_column).over(
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
