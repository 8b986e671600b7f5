"""Queries for the cleaning steps: deduplication, brace removal, tag splitting and sorting."""

from pyspark.sql import DataFrame, SparkSession

from postlane.operators import clean
from postlane.operators.ordering import with_positions
from postlane.plans import identity, sorting, upkeep
from postlane.queries import sql_parts as sql
from postlane.queries.dataset import Dataset, Workspace
from postlane.schema import FREE_TEXT_FIELDS, SERVED_POST_SCHEMA


def tag_list_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source row's tags as a list and as a set."""
    return clean.with_tag_columns(Dataset(spark, folder).source).select(
        "post_index", "unique_id", "tags", "tag_set"
    )


TAG_LISTS_SQL = f"""
SELECT post_index, unique_id, string_split(tag_list, ',') AS tags, {sql.TAG_SET} AS tag_set FROM source_posts
"""


def brace_characters_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Strip curly braces from each source row's free-text fields and count how many were removed."""
    stripped = clean.without_braces(Dataset(spark, folder).source)
    return stripped.select(
        "post_index", "unique_id", *FREE_TEXT_FIELDS, "braces_removed"
    )


TEXT_WITHOUT_BRACES_SQL = """
SELECT post_index, unique_id, translate(title, '{}', '') AS title, translate(description, '{}', '') AS description,
    translate(tag_list, '{}', '') AS tag_list,
    len(regexp_extract_all(concat(s.title, s.description, s.tag_list), '[{}]')) AS braces_removed
FROM source_posts s
"""


def brace_segments_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Remove segments enclosed in curly braces from each source row's free-text fields."""
    cleaned = clean.without_brace_segments(Dataset(spark, folder).source)
    return cleaned.select("post_index", "unique_id", *FREE_TEXT_FIELDS)


TEXT_WITHOUT_SEGMENTS_SQL = r"""
WITH RECURSIVE peeled AS (
    SELECT post_index, unique_id, [title, description, tag_list] AS texts, false AS is_done FROM source_posts
    UNION ALL
    SELECT post_index, unique_id, shorter, shorter IS NOT DISTINCT FROM texts
    FROM (SELECT *, list_transform(texts, lambda t: regexp_replace(t, '\{[^{}]*\}', '', 'g')) AS shorter FROM peeled)
    WHERE NOT is_done
)
SELECT post_index, unique_id, texts[1] AS title, texts[2] AS description, texts[3] AS tag_list FROM peeled WHERE is_done
"""


def dedup_by_unique_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first archived post for each unique ID."""
    return identity.first_by_unique_id(Dataset(spark, folder).archive.lines())


FIRST_BY_UNIQUE_ID_SQL = f"""
WITH {sql.ARCHIVE_POSTS}
SELECT {sql.POST_COLUMNS}, ingest_date,
    CASE WHEN unique_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY unique_id) END AS copies
FROM archive_posts
QUALIFY unique_id IS NULL
    OR row_number() OVER (PARTITION BY unique_id ORDER BY ingest_date, file_path, line_number, element) = 1
"""


def dedup_by_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest post on the topic for each index."""
    return identity.first_by_index(Dataset(spark, folder).topic.read())


FIRST_BY_INDEX_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT {sql.POST_COLUMNS}, msg_timestamp AS first_seen, count(*) OVER (PARTITION BY post_index) AS copies
FROM topic_posts WHERE post_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
"""


def dedup_linked_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Map each (index, unique ID) pair in the source to the canonical pair of its connected component."""
    return identity.linked_ids(Dataset(spark, folder).source)


LINKED_IDS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT post_index, unique_id, count(*) AS copies,
        row_number() OVER (ORDER BY post_index NULLS LAST, unique_id NULLS LAST) AS pair
    FROM source_posts WHERE post_index IS NOT NULL OR unique_id IS NOT NULL GROUP BY post_index, unique_id
),
links AS (
    SELECT a.pair, b.pair AS other FROM pairs a JOIN pairs b USING (post_index)
    UNION SELECT a.pair, b.pair FROM pairs a JOIN pairs b USING (unique_id)
),
reached AS (
    SELECT pair, other FROM links
    UNION SELECT reached.pair, links.other FROM reached JOIN links ON reached.other = links.pair
),
kept AS (
    SELECT reached.pair, min(other) AS kept_pair, sum(copies)::BIGINT AS group_rows
    FROM reached JOIN pairs ON other = pairs.pair GROUP BY reached.pair
)
SELECT p.post_index, p.unique_id, k.post_index AS kept_index, k.unique_id AS kept_unique_id, group_rows
FROM pairs p JOIN kept USING (pair) JOIN pairs k ON k.pair = kept_pair
"""


def replay_duplicates_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the append-only table after removing duplicates caused by replays."""
    table = Workspace(spark).streamed_table(Dataset(spark, folder))
    upkeep.deduplicate_table(table)
    return table.read()


DISTINCT_STREAMED_ROWS_SQL = """
SELECT category, site_index, title, description, follower_count, tag_list, is_image_or_video, image_src, time_stamp,
    count(*) AS copies
FROM streamed_posts GROUP BY ALL
"""


def sort_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Write all archived posts sorted by category, and return each post's sort position."""
    table = Workspace(spark).table("sorted")
    sorting.sort_archive(Dataset(spark, folder).archive, None, table)
    return with_positions(table.read()).select(
        "sort_position", "category", "site_index", "title"
    )


POSITIONS_BY_CATEGORY_SQL = f"""
WITH {sql.ARCHIVE_POSTS}
SELECT row_number() OVER (ORDER BY category NULLS FIRST, post_index NULLS FIRST, title NULLS FIRST) AS sort_position,
    category, post_index AS site_index, title
FROM archive_posts
"""


def sort_video_first(spark: SparkSession, folder: str) -> DataFrame:
    """Write the append-only table sorted with videos first, and return each row's sort position."""
    table = Workspace(spark).table("sorted")
    sorting.sort_videos_first(Dataset(spark, folder).streamed, table)
    numbered = with_positions(table.read())
    return numbered.select(
        "sort_position", "is_video", "site_index", "is_image_or_video", "time_stamp"
    )


POSITIONS_VIDEOS_FIRST_SQL = f"""
SELECT row_number() OVER (
        ORDER BY {sql.IS_VIDEO} DESC, site_index NULLS FIRST, time_stamp, is_image_or_video NULLS FIRST
    ) AS sort_position,
    {sql.IS_VIDEO} AS is_video, site_index, is_image_or_video, time_stamp
FROM streamed_posts
"""


def archive_full_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archived posts after all five cleaning steps, and return them with their sort positions."""
    workspace = Workspace(spark)
    table = workspace.table("cleaned")
    sorting.clean_archive(
        Dataset(spark, folder).archive, None, table, workspace.daily_table("keyless")
    )
    return with_positions(table.read()).select(
        "sort_position", *SERVED_POST_SCHEMA.names, "is_video"
    )


CLEANED_ARCHIVE_SQL = f"""
WITH {sql.ARCHIVE_POSTS},
one_per_id AS (
    SELECT * FROM archive_posts WHERE post_index IS NOT NULL
    QUALIFY unique_id IS NULL
        OR row_number() OVER (PARTITION BY unique_id ORDER BY ingest_date, file_path, line_number, element) = 1
),
cleaned AS (
    SELECT {sql.FULLY_CLEANED_PROJECTION} FROM one_per_id
    QUALIFY row_number() OVER (PARTITION BY post_index ORDER BY ingest_date, file_path, line_number, element) = 1
)
SELECT row_number() OVER (ORDER BY category NULLS FIRST, is_video DESC, site_index) AS sort_position, * FROM cleaned
"""
