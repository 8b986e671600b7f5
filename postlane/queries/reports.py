"""Reports on the served posts."""

from pyspark.sql import DataFrame, SparkSession

from postlane.plans import categories, reports
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace


def category_media_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate served posts by category and media type, with subtotals and a grand total."""
    return reports.media_summary(Dataset(spark, folder).served)


MEDIA_SUMMARY_SQL = f"""
SELECT ['detail', 'category', '', 'total'][grouping(category, media_kind) + 1] AS summary_level, category, media_kind,
    count(*) AS posts, count(DISTINCT image_src) AS images, count(*) / (SELECT count(*) FROM served_posts) AS post_share
FROM (
    SELECT *,
        CASE WHEN is_image_or_video IS NULL THEN 'unknown' WHEN {sql.IS_VIDEO} THEN 'video' ELSE 'other' END
            AS media_kind
    FROM served_posts
)
GROUP BY ROLLUP (category, media_kind) HAVING posts > 0
"""


def top_tags_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent tags in each category."""
    return reports.top_tags(Dataset(spark, folder).served)


TOP_TAGS_SQL = f"""
WITH {sql.SERVED_TAGS}
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag))::INT AS tag_rank,
    tag, count(*) AS posts
FROM served_tags GROUP BY category, tag QUALIFY tag_rank <= 10
"""


def posts_by_tag_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the posts-by-tag lookup table and return its rows."""
    table = Workspace(spark).keyed_table("posts_by_tag", reports.TAG_TABLE_KEY)
    reports.rebuild_tag_table(Dataset(spark, folder).served, table)
    return table.read()


POSTS_BY_TAG_SQL = f"""
WITH {sql.SERVED_TAGS}
SELECT DISTINCT translate(tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag,
    site_index, category, title
FROM served_tags
"""


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five tags that most often co-occur with each tag on a post."""
    return reports.tag_partners(Dataset(spark, folder).served)


TAG_COOCCURRENCE_SQL = f"""
WITH {sql.SERVED_TAGS},
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS posts FROM served_tags)
SELECT a.tag, (row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag))::INT AS partner_rank,
    b.tag AS related_tag, count(*) AS shared_posts, count(*) / a.posts AS confidence
FROM counted a JOIN served_tags b ON a.site_index = b.site_index AND a.tag <> b.tag
GROUP BY a.tag, a.posts, b.tag HAVING count(*) >= 2 QUALIFY partner_rank <= 5
"""


def top_posts_by_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten posts by follower count in each category."""
    return reports.most_followed(Dataset(spark, folder).served)


MOST_FOLLOWED_SQL = r"""
WITH counted AS (
    SELECT *, floor(rtrim(plain, 'km')::DECIMAL(30, 3)
        * CASE plain[-1] WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END)::BIGINT AS followers
    FROM (SELECT *, translate(trim(replace(follower_count, ',', ''), ' '), 'KM', 'km') AS plain FROM served_posts)
    WHERE regexp_full_match(plain, '[0-9]{1,12}(\.[0-9]{1,3})?[km]?')
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY followers DESC, site_index))::INT AS post_rank,
    site_index, title, follower_count, followers
FROM counted QUALIFY post_rank <= 10
"""


def category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a category classifier, and return its predictions for posts outside the training set."""
    return categories.predict_categories(
        Dataset(spark, folder).served, Workspace(spark).path("category_model")
    )
