"""Decode messages and archive files into one row per post.

Posts are emitted by a generator function such as ``inline``. Spark cannot push a filter or projection
through one, so each payload is parsed once, however many of its fields are used downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlane.functions.binding import built_once
from postlane.functions.post_json import read_line, read_post
from postlane.functions.text import is_blank, split_lines
from postlane.operators.refusal import REJECTION_COLUMN, mark_rejected
from postlane.schema import (
    ARCHIVE_ORDER,
    KEYED_CONTENT_SCHEMA,
    MESSAGE_ORDER,
    POST_SCHEMA,
)


def decode_messages(messages: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Append the parsed post fields to each message. The fields are null if the value cannot be parsed."""
    return messages.select("*", F.inline(F.array(_parse_message_value(schema))))


def keyed_message_posts(
    messages: DataFrame, schema: StructType = KEYED_CONTENT_SCHEMA
) -> DataFrame:
    """Return the timestamp, position and post fields of messages whose post has a non-null index."""
    return (
        decode_messages(messages, schema)
        .dropna(subset="index")
        .select(*MESSAGE_ORDER, *schema.names)
    )


def decode_messages_with_rejections(
    messages: DataFrame, schema: StructType = KEYED_CONTENT_SCHEMA, key: str = "index"
) -> DataFrame:
    """Return the timestamp, position and post fields of every message.

    Posts with a null ``key`` are marked as rejected, with the raw message value in the rejection details.
    """
    posts = decode_messages(messages, schema)
    validated = mark_rejected(
        posts,
        F.col(key).isNull(),
        *MESSAGE_ORDER,
        "msg_value",
        F.lit(f"no_{key}").alias("reason"),
    )
    return validated.select(*MESSAGE_ORDER, *schema.names, REJECTION_COLUMN)


def split_file_lines(files: DataFrame) -> DataFrame:
    """Split archive files into one row per non-blank ``line``. ``line_order`` is 1-based and counts blank lines."""
    lines = files.select(
        "*",
        F.posexplode(split_lines(F.col("file_content"))).alias("line_order", "line"),
    )
    return (
        lines.drop("file_content")
        .withColumn("line_order", F.col("line_order") + 1)
        .where(~is_blank(F.col("line")))
    )


def decode_lines(lines: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Parse archive lines into one row per post. ``element`` is the post's position within its line."""
    posts = F.posexplode(_parse_archive_line(schema))
    return lines.select("*", posts.alias("element", "post")).select(
        *lines.columns, "element", "post.*"
    )


def decode_keyed_lines(
    lines: DataFrame, schema: StructType = KEYED_CONTENT_SCHEMA
) -> DataFrame:
    """Return the archive position and fields of archived posts with a non-null index."""
    return (
        decode_lines(lines, schema)
        .dropna(subset="index")
        .select(*ARCHIVE_ORDER, *schema.names)
    )


def decode_lines_with_rejections(
    lines: DataFrame, schema: StructType = KEYED_CONTENT_SCHEMA
) -> DataFrame:
    """Return the archive position, file modification time and fields of every archived post.

    Posts with a null index are marked as rejected, with the raw line in the rejection details.
    """
    detail_cols = [
        "ingest_date",
        "file_path",
        "element",
        "line",
        F.lit("no_index").alias("reason"),
    ]
    validated = mark_rejected(
        decode_lines(lines, schema), F.col("index").isNull(), *detail_cols
    )
    return validated.select(
        *ARCHIVE_ORDER, "modified_at", *schema.names, REJECTION_COLUMN
    )


@built_once
def _parse_message_value(schema: StructType) -> Column:
    return read_post(F.col("msg_value"), schema)


@built_once
def _parse_archive_line(schema: StructType) -> Column:
    return read_line(F.col("line"), schema)
