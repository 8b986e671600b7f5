"""Streaming upserts into a keyed table.

Each micro-batch is deduplicated to one row per post and upserted together with its ordering columns.
A late row therefore never overwrites a newer one, regardless of micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlane.operators.clean import to_served_rows
from postlane.operators.decode import (
    decode_lines_with_rejections,
    decode_messages_with_rejections,
)
from postlane.operators.pick import last_per_id
from postlane.operators.refusal import REJECTION_COLUMN
from postlane.schema import KEYED_CONTENT_SCHEMA, MESSAGE_ORDER, FILE_POSITION_COLUMNS
from postlane.sources.archives import Archive
from postlane.sources.sinks import AppendSink, KeyedSink, LoadId
from postlane.sources.topics import Topic
from postlane.streaming.runner import StreamRun


def upsert_topic(
    topic: Topic, table: KeyedSink, quarantine: AppendSink, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest message for each post. Quarantine keyless messages."""

    def write_batch(messages: DataFrame, load_id: LoadId) -> None:
        latest_posts = last_per_id(
            decode_messages_with_rejections(messages), "index", MESSAGE_ORDER
        )
        _upsert(
            latest_posts,
            ("time_stamp", "msg_partition", "msg_offset"),
            table,
            quarantine,
            load_id,
        )

    return run.for_each_increment(topic.stream(), write_batch)


def upsert_archive(
    archive: Archive,
    table: KeyedSink,
    quarantine: AppendSink,
    run: StreamRun,
    newest_by: Sequence[str] = ("modified_at", "file_path"),
    schema: StructType = KEYED_CONTENT_SCHEMA,
) -> StreamingQuery:
    """Upsert each archive file once, as it arrives. By default, the most recently modified file takes precedence.

    ``newest_by`` can also include record fields, provided they are added to ``schema``.
    """
    order_columns = list(
        dict.fromkeys([*newest_by, "file_path", *FILE_POSITION_COLUMNS])
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        latest_posts = last_per_id(
            decode_lines_with_rejections(archive.lines_of(batch_df), schema),
            "index",
            order_columns,
        )
        _upsert(latest_posts, newest_by, table, quarantine, load_id)

    return run.for_each_increment(archive.stream(), write_batch)


def _upsert(
    latest_posts: DataFrame,
    newest_by: Sequence[str],
    table: KeyedSink,
    quarantine: AppendSink,
    load_id: LoadId,
) -> None:
    with table.split(to_served_rows(latest_posts, *newest_by, REJECTION_COLUMN)) as (
        accepted,
        rejected,
    ):
        quarantine.append(rejected, load_id)
        table.upsert(accepted, load_id, newest_by=newest_by)
