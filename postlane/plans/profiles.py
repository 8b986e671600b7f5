"""Profile the data quality, schema and volume of the topic and the archive."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlane.functions.json_text import object_shape, shape_fields
from postlane.functions.text import digest, is_blank
from postlane.functions.times import utc_day
from postlane.functions.wire_format import is_canonical_post
from postlane.operators.decode import decode_lines, decode_messages
from postlane.schema import INDEX_ONLY_SCHEMA, POST_SCHEMA, TEXT

_DIGEST_BYTES = 32
# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# Pre-aggregate sketches into this many groups, so no single task receives a sketch from every other task.
_SKETCH_GROUPS = 128


def field_quality(lines: DataFrame) -> DataFrame:
    """Report null, blank and distinct counts and the maximum length for each ingest date and post field."""
    string_fields = decode_lines(lines).select(
        "ingest_date", *[F.col(name).cast("string") for name in POST_SCHEMA.names]
    )
    value = F.col("value")
    # Hash long values to reduce shuffle size. Values shorter than a digest cannot collide with one and stay unhashed.
    value_key = F.when(
        F.octet_length(value) < _DIGEST_BYTES, value.cast("binary")
    ).otherwise(digest(value))
    value_stats = (
        string_fields.unpivot("ingest_date", POST_SCHEMA.names, "field_name", "value")
        .groupBy("ingest_date", "field_name", value_key.alias("identity"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(is_blank(value)).alias("blanks"),
            F.max(F.length(value)).alias("length"),
        )
    )
    return value_stats.groupBy("ingest_date", "field_name").agg(
        F.sum("posts").alias("posts"),
        F.sum(F.when(F.col("identity").isNull(), F.col("posts")).otherwise(0)).alias(
            "null_count"
        ),
        F.sum("blanks").alias("blank_count"),
        F.count("identity").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types on the topic, and whether they match the post schema."""
    # Canonical posts have the expected fields by definition, so only non-canonical messages are parsed.
    expected = [
        (field.name, "string" if field.dataType == TEXT else "number")
        for field in POST_SCHEMA
    ]
    expected_fields = F.array(
        *[
            _json_field_struct(F.lit(name), F.lit(json_type))
            for name, json_type in expected
        ]
    )
    shape = F.when(
        ~F.col("is_regular"), object_shape(F.col("msg_value").cast("string"))
    )
    shapes = (
        messages.withColumn("is_regular", is_canonical_post(F.col("msg_value")))
        .groupBy("is_regular", shape.alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )
    fields = F.when(F.col("is_regular"), expected_fields).otherwise(
        shape_fields(F.col("shape"))
    )
    return (
        shapes.select("*", F.inline(fields))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "expected",
            F.array_contains(
                expected_fields,
                _json_field_struct(F.col("field_name"), F.col("json_type")),
            ),
        )
    )


def _json_field_struct(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field_name"), json_type.alias("json_type"))


def distinct_posts(messages: DataFrame) -> DataFrame:
    """Return daily message counts with approximate daily and cumulative distinct post counts."""
    daily_sketches = (
        decode_messages(messages, INDEX_ONLY_SCHEMA)
        .groupBy(utc_day(F.col("msg_timestamp")).alias("message_date"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("index", _HLL_BITS).alias("sketch"),
        )
    )
    # A merged sketch is estimated from its registers alone, so a self-union makes it independent of message order.
    daily_sketches = daily_sketches.withColumn(
        "sketch", F.hll_union("sketch", "sketch")
    )
    # This unpartitioned window processes only one small sketch per calendar day.
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.orderBy("message_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.select(
        "message_date",
        "messages",
        F.hll_sketch_estimate("sketch").alias("day_posts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("posts_so_far"),
    )


def most_repeated_posts(messages: DataFrame, share: float = 0.005) -> DataFrame:
    """Find posts that account for at least ``share`` of the keyed messages, using a frequent-items sketch.

    No post below 80% of the threshold is reported, and the count error is less than 10% of the threshold.
    """
    max_items_tracked = math.ceil(50 / share)
    num_candidates = math.ceil(1.25 / share)
    sketches = (
        decode_messages(messages, INDEX_ONLY_SCHEMA)
        .dropna(subset="index")
        .withColumn("sketch_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"approx_top_k_accumulate(index, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant to handle empty input, because Spark cannot combine zero sketches.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("messages").alias("messages"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {num_candidates})"
        ).alias("candidates"),
    )
    return (
        merged.select("messages", F.inline("candidates"))
        .where(F.col("count") >= 0.9 * share * F.col("messages"))
        .select(
            F.col("item").alias("site_index"),
            F.col("count").alias("estimated_messages"),
        )
    )


def message_sizes(messages: DataFrame) -> DataFrame:
    """Return daily message counts with the total, maximum and percentile message sizes in bytes.

    Sizes have low cardinality, so a histogram is as compact as a sketch and gives exact results.
    """
    sizes = messages.dropna(subset="msg_value").select(
        utc_day(F.col("msg_timestamp")).alias("message_date"),
        F.octet_length("msg_value").cast("bigint").alias("size"),
    )
    day_window = Window.partitionBy("message_date")
    histogram = (
        sizes.groupBy("message_date", "size")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(day_window.orderBy("size")),
                "all": F.sum("count").over(day_window),
            }
        )
    )
    return histogram.groupBy("message_date").agg(
        F.sum("count").alias("messages"),
        F.sum(F.col("size") * F.col("count")).alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        *[
            F.min(
                F.when(F.col("up_to") * 100 >= F.col("all") * percentile, F.col("size"))
            ).alias(f"p{percentile}_bytes")
            for percentile in (50, 95, 99)
        ],
    )
