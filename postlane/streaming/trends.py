"""Top tags by distinct post count, over 24-hour windows that slide every 6 hours.

A post counts once per tag and window regardless of duplicates. Late messages must always be counted, so there is
no watermark. Spark's state store tracks the distinct (post, tag, window) combinations and the running counts.
Each micro-batch looks up only its own keys and emits only the counts it updated. Counts never decrease, so a
window's new top tags must come from its previous top tags or those updated counts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlane.functions.tags import split_tags, normalize_tags
from postlane.functions.text import digest
from postlane.functions.times import time_bucket_start, time_bucket
from postlane.operators.decode import decode_messages
from postlane.operators.pick import top_per_group
from postlane.schema import project_post_schema
from postlane.scratch import stored
from postlane.sources.sinks import KeyedSink, LoadId
from postlane.sources.topics import Topic
from postlane.streaming.runner import StreamRun

TRENDING_KEY = ("window_start", "tag_rank")

WINDOW_STEP = timedelta(hours=6)
STEPS_PER_WINDOW = 4
# The first deduplication pass is salted so that no single task receives all duplicates of a post.
_NUM_SALT_BUCKETS = 1024


def rank_trending_tags(
    topic: Topic, table: KeyedSink, run: StreamRun, size: int = 10
) -> StreamingQuery:
    """Upsert the top ``size`` tags for each window into a table keyed by ``TRENDING_KEY``."""
    state = run.memory(topic.spark)

    def write_batch(updated_counts: DataFrame, load_id: LoadId) -> None:
        state.create(updated_counts.schema)
        # Spark commits its state store only if the rows are read, so materialize them even for a replayed batch.
        with stored(
            top_per_group(
                updated_counts, "window", [F.desc("posts"), "tag"], size, "rank"
            ).drop("rank")
        ) as candidates:
            previous_top = state.read()
            is_updated_window = F.col("window").isin(
                [row.window for row in candidates.select("window").distinct().collect()]
            )
            totals = (
                candidates.union(previous_top.where(is_updated_window))
                .groupBy("window", "tag")
                .agg(F.max("posts").alias("posts"))
            )
            ranked = top_per_group(
                totals, "window", [F.desc("posts"), "tag"], size, "tag_rank"
            )
            window_start = time_bucket_start(F.col("window"), WINDOW_STEP).alias(
                "window_start"
            )
            table.upsert(
                ranked.select(window_start, "tag_rank", "tag", "posts"), load_id
            )
            state.replace(
                ranked.drop("tag_rank").union(previous_top.where(~is_updated_window)),
                load_id,
            )

    return run.for_each_increment(
        _count_posts_by_window_and_tag(topic.stream()),
        write_batch,
        output_mode="update",
    )


def _count_posts_by_window_and_tag(messages: DataFrame) -> DataFrame:
    """Count distinct posts per window and tag. Each window is identified by the index of its first time bucket."""
    posts = decode_messages(messages, project_post_schema("index", "tag_list")).dropna(
        subset=["index", "tag_list"]
    )
    salted_posts = posts.select(
        "index",
        "tag_list",
        digest(F.col("tag_list")).alias("tags_digest"),
        time_bucket(F.col("msg_timestamp"), WINDOW_STEP).alias("step"),
        F.pmod(
            F.xxhash64("msg_partition", "msg_offset"), F.lit(_NUM_SALT_BUCKETS)
        ).alias("salt"),
    )
    tag_occurrences = (
        salted_posts.dropDuplicates(["index", "tags_digest", "step", "salt"])
        .select(
            "index",
            "step",
            F.explode(normalize_tags(split_tags(F.col("tag_list")))).alias("tag"),
        )
        .select(
            "index",
            "tag",
            F.explode(F.sequence(F.col("step") - (STEPS_PER_WINDOW - 1), "step")).alias(
                "window"
            ),
        )
    )
    return (
        tag_occurrences.dropDuplicates()
        .groupBy("window", "tag")
        .agg(F.count("*").alias("posts"))
    )
