"""Reports on the categories, tags and follower counts of the served posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.functions.tags import normalize_tags
from postlane.functions.text import follower_number, mentions_video, normalised_label
from postlane.operators.cooccurrence import top_cooccurring_items
from postlane.operators.pick import top_per_group
from postlane.sources.tables import KeyedTable

TAG_TABLE_KEY = ("tag", "site_index")


def media_summary(served: DataFrame) -> DataFrame:
    """Count posts and distinct images by category and media kind, with category subtotals and a grand total."""
    media = F.col("is_image_or_video")
    media_kind = (
        F.when(media.isNull(), "unknown")
        .when(mentions_video(media), "video")
        .otherwise("other")
    )
    level = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("media_kind") == 1, "category")
        .otherwise("detail")
    )
    summary = (
        served.withColumn("media_kind", media_kind)
        .rollup("category", "media_kind")
        .agg(
            level.alias("summary_level"),
            F.count("*").alias("posts"),
            F.count_distinct("image_src").alias("images"),
        )
    )
    share = F.col("posts") / served.select(F.count("*")).scalar()
    return summary.select(
        "summary_level",
        "category",
        "media_kind",
        "posts",
        "images",
        share.alias("post_share"),
    )


def top_tags(served: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` tags in each category by post count."""
    counts = (
        served.select("category", F.explode(normalize_tags(F.col("tags"))).alias("tag"))
        .groupBy("category", "tag")
        .agg(F.count("*").alias("posts"))
    )
    ranked = top_per_group(
        counts, "category", [F.desc("posts"), "tag"], size, "tag_rank"
    )
    return ranked.select("category", "tag_rank", "tag", "posts")


def most_followed(served: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` posts in each category by follower count, excluding unparseable counts."""
    parsed = served.withColumn("followers", follower_number(F.col("follower_count")))
    ranked = top_per_group(
        parsed,
        "category",
        [F.desc_nulls_last("followers"), "site_index"],
        size,
        "post_rank",
    )
    # Filtering before ranking would make Spark parse every follower count twice.
    valid = ranked.dropna(subset="followers")
    return valid.select(
        "category", "post_rank", "site_index", "title", "follower_count", "followers"
    )


def tag_partners(served: DataFrame, size: int = 5) -> DataFrame:
    """Return each tag's top ``size`` co-occurring tags, requiring at least two shared posts.

    ``confidence`` is the fraction of the tag's posts that also have the related tag.
    """
    return top_cooccurring_items(
        served.select(normalize_tags(F.col("tags")).alias("items")), size
    ).select(
        F.col("item").alias("tag"),
        F.col("rank").alias("partner_rank"),
        F.col("partner").alias("related_tag"),
        F.col("shared").alias("shared_posts"),
        (F.col("shared") / F.col("baskets")).alias("confidence"),
    )


def rebuild_tag_table(served: DataFrame, table: KeyedTable) -> None:
    """Overwrite the table of posts by normalised tag. Rows are sorted so that tag lookups can skip most files."""
    tags = F.array_distinct(F.array_compact(F.transform("tags", normalised_label)))
    posts_by_tag = served.select(
        F.explode(tags).alias("tag"), "site_index", "category", "title"
    )
    table.replace(posts_by_tag.orderBy(*TAG_TABLE_KEY))
