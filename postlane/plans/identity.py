"""Deduplicate posts and resolve their identities. Neither ``index`` nor ``unique_id`` is a reliable key on its own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.operators.components import find_connected_components
from postlane.operators.decode import keyed_message_posts, decode_lines, decode_messages
from postlane.operators.pick import first_per_id, first_per_key
from postlane.operators.runs import find_content_runs
from postlane.operators.skew import salted_left_join, with_key_totals
from postlane.schema import (
    ARCHIVE_ORDER,
    CONTENT_FIELDS,
    MESSAGE_ORDER,
    POST_SCHEMA,
    SOURCE_POST_SCHEMA,
    project_post_schema,
)
from postlane.scratch import materialise


def first_by_unique_id(lines: DataFrame) -> DataFrame:
    """Return the first archived post per ``unique_id``, with its date and ``copies``. Keep all posts without an id."""
    first = first_per_id(
        decode_lines(lines).select(*ARCHIVE_ORDER, *POST_SCHEMA.names),
        "unique_id",
        ARCHIVE_ORDER,
    )
    return first.withColumnRenamed("index", "post_index").select(
        *SOURCE_POST_SCHEMA.names, "ingest_date", "copies"
    )


def first_by_index(messages: DataFrame) -> DataFrame:
    """Return the post from the earliest message for each index, with ``first_seen`` and ``copies``."""
    first = first_per_key(
        keyed_message_posts(messages, POST_SCHEMA), ["index"], MESSAGE_ORDER
    )
    renamed = first.withColumnsRenamed(
        {"index": "post_index", "msg_timestamp": "first_seen"}
    )
    return renamed.select(*SOURCE_POST_SCHEMA.names, "first_seen", "copies")


def linked_ids(source: DataFrame) -> DataFrame:
    """Map each id pair to the smallest pair in its connected component, where shared ids link pairs.

    Only indexes that share a ``unique_id`` with another index enter the iterative search, which
    excludes nearly all posts.
    """
    index = F.col("post_index")
    unique_id = F.col("unique_id")
    pairs = (
        source.where(index.isNotNull() | unique_id.isNotNull())
        .groupBy(index, unique_id)
        .count()
    )
    pairs = materialise(
        with_key_totals(
            pairs, "unique_id", ["post_index"], F.min(index).alias("first_index")
        )
    )

    roots = find_connected_components(pairs.select(index, "first_index"))
    pairs_with_root = salted_left_join(
        pairs.withColumn("node", F.coalesce(index, "first_index")),
        roots,
        "node",
        ["unique_id"],
    )
    pairs_with_root = materialise(
        pairs_with_root.select(
            index, unique_id, "count", F.coalesce("root", "node").alias("root")
        )
    )

    grouped = with_key_totals(
        pairs_with_root,
        "root",
        ["post_index", "unique_id"],
        F.min(F.when(index == F.col("root"), unique_id)).alias("root_id"),
        F.sum("count").alias("root_rows"),
    )
    # An id that never occurs with an index has no root and forms its own group.
    return grouped.select(
        index,
        unique_id,
        F.col("root").alias("kept_index"),
        F.when(F.col("root").isNull(), unique_id)
        .otherwise(F.col("root_id"))
        .alias("kept_unique_id"),
        F.coalesce("root_rows", "count").alias("group_rows"),
    )


def id_conflicts(messages: DataFrame) -> DataFrame:
    """Return the id pairs on the topic whose index maps to multiple unique ids, or vice versa."""
    pairs = materialise(
        decode_messages(messages, project_post_schema("index", "unique_id"))
        .dropna(subset=["index", "unique_id"])
        .groupBy(F.col("index").alias("site_index"), "unique_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )

    def find_conflicts(key: str, other_key: str, count_column: str) -> DataFrame:
        return with_key_totals(
            pairs, key, [other_key], F.count("*").alias(count_column)
        ).where(F.col(count_column) > 1)

    by_index = find_conflicts("site_index", "unique_id", "ids_of_index")
    by_id = find_conflicts("unique_id", "site_index", "indexes_of_id")
    return (
        by_index.join(by_id, pairs.columns, "full")
        .fillna(1, ["ids_of_index", "indexes_of_id"])
        .select(
            "site_index",
            "unique_id",
            "ids_of_index",
            "indexes_of_id",
            "messages",
            "first_seen",
            "last_seen",
        )
    )


def shared_images(served: DataFrame) -> DataFrame:
    """Return posts that share an image URL, which identifies reposts that neither id detects.

    Each row includes the image's smallest post index and its number of ``posts``. Placeholder
    values that are not URLs are ignored.
    """
    images = served.where(F.col("image_src").contains("://")).select(
        "image_src", "site_index"
    )
    totals = F.min("site_index").alias("first_index"), F.count("*").alias("posts")
    return with_key_totals(images, "image_src", ["site_index"], *totals).where(
        F.col("posts") > 1
    )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Return every post version with its validity interval (SCD Type 2). Reverting an edit creates a new version."""
    return find_content_runs(
        messages, keyed_message_posts, "index", MESSAGE_ORDER, CONTENT_FIELDS
    ).select(
        F.col("index").alias("site_index"),
        F.col("run").alias("version_number"),
        *CONTENT_FIELDS,
        F.col("start").alias("valid_from"),
        F.col("end").alias("valid_to"),
        F.col("length").alias("messages"),
    )
