"""Row-level cleaning of posts. These transformations do not shuffle, so they also work on streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.functions.tags import to_tag_set, split_tags
from postlane.functions.text import (
    digest,
    drop_brace_segments,
    mentions_video,
    strip_braces,
)
from postlane.schema import FREE_TEXT_FIELDS, SERVED_POST_SCHEMA, STREAMED_POST_SCHEMA

# Non-key columns of the keyed table.
SERVED_CONTENT_COLUMNS = tuple(
    name for name in SERVED_POST_SCHEMA.names if name != "site_index"
)


def with_serving_names(posts: DataFrame) -> DataFrame:
    """Rename the index and timestamp columns to their serving-table names, which avoid SQL reserved words."""
    return posts.withColumnsRenamed(
        {
            "index": "site_index",
            "post_index": "site_index",
            "msg_timestamp": "time_stamp",
        }
    )


def to_served_rows(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Project posts to the keyed table's schema, with deduplicated tags, followed by ``extra_cols``."""
    tagged = with_serving_names(posts).withColumn(
        "tags", to_tag_set(split_tags(F.col("tag_list")))
    )
    return tagged.select(*SERVED_POST_SCHEMA.names, *extra_cols)


def to_streamed_rows(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Project decoded messages to the append-only table's schema, followed by ``extra_cols``."""
    return with_serving_names(posts).select(*STREAMED_POST_SCHEMA.names, *extra_cols)


def comparable_content() -> Column:
    """Return the keyed table's non-key columns as a struct, with tags normalized to ignore order and duplicates."""
    return F.struct(
        *[
            to_tag_set(F.col(name)).alias(name) if name == "tags" else name
            for name in SERVED_CONTENT_COLUMNS
        ]
    )


def content_digest() -> Column:
    """Hash ``comparable_content`` so that cross-table comparisons shuffle 32 bytes instead of the full post."""
    return digest(F.to_json(comparable_content()))


def without_braces(posts: DataFrame) -> DataFrame:
    """Remove curly braces from the free-text fields and count them in ``braces_removed``."""
    stripped = {name: strip_braces(F.col(name)) for name in FREE_TEXT_FIELDS}
    num_removed = sum(
        F.coalesce(F.octet_length(name) - F.octet_length(text), F.lit(0))
        for name, text in stripped.items()
    )
    return posts.withColumns({**stripped, "braces_removed": num_removed.cast("bigint")})


def without_brace_segments(posts: DataFrame) -> DataFrame:
    """Remove matched curly braces and their contents from the free-text fields."""
    return posts.withColumns(
        {name: drop_brace_segments(F.col(name)) for name in FREE_TEXT_FIELDS}
    )


def with_tag_columns(posts: DataFrame) -> DataFrame:
    """Add the parsed ``tags`` array and its deduplicated form, ``tag_set``."""
    return posts.withColumn("tags", split_tags(F.col("tag_list"))).withColumn(
        "tag_set", to_tag_set(F.col("tags"))
    )


def with_video_flag(posts: DataFrame) -> DataFrame:
    return posts.withColumn("is_video", mentions_video(F.col("is_image_or_video")))


# Supported strategies for removing curly braces.
BRACE_RULES = {"strip": without_braces, "drop": without_brace_segments}


def clean_posts(posts: DataFrame, *extra_cols: str, braces: str = "strip") -> DataFrame:
    """Remove braces, parse tags into an array and flag videos, passing ``extra_cols`` through."""
    cleaned = with_video_flag(
        with_tag_columns(BRACE_RULES[braces](with_serving_names(posts)))
    )
    return cleaned.select(*SERVED_POST_SCHEMA.names, "is_video", *extra_cols)
