"""DuckDB SQL fragments shared across queries."""

POST_COLUMNS = """category, post_index, unique_id, title, description, follower_count, tag_list,
    is_image_or_video, image_src, downloaded, save_location"""

CONTENT_COLUMNS = "category, title, description, follower_count, tag_list, is_image_or_video, image_src"

CONTENT_ORDER_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in CONTENT_COLUMNS.split(", ")
)

SERVED_COLUMNS = "category, site_index, title, description, follower_count, is_image_or_video, image_src, tags"

TAG_SET = "list_sort(list_distinct(string_split(tag_list, ',')))"

SERVED_PROJECTION = f"""category, post_index AS site_index, title, description, follower_count,
    is_image_or_video, image_src, {TAG_SET} AS tags"""

STREAMED_PROJECTION = """category, post_index AS site_index, title, description, follower_count, tag_list,
    is_image_or_video, image_src, msg_timestamp AS time_stamp"""

IS_VIDEO = "coalesce(contains(is_image_or_video, 'video'), false)"

FULLY_CLEANED_PROJECTION = f"""category, post_index AS site_index, translate(title, '{{}}', '') AS title,
    translate(description, '{{}}', '') AS description, follower_count, is_image_or_video, image_src,
    string_split(translate(tag_list, '{{}}', ''), ',') AS tags, {IS_VIDEO} AS is_video"""

# Null-safe check that post p has the same content as served row s.
POST_MATCHES_SERVED = f"""
    (p.category, p.title, p.description, p.follower_count, p.is_image_or_video, p.image_src, {TAG_SET})
    IS NOT DISTINCT FROM
    (s.category, s.title, s.description, s.follower_count, s.is_image_or_video, s.image_src,
        list_sort(list_distinct(s.tags)))"""

MESSAGE_DAY = "CAST(msg_timestamp AT TIME ZONE 'UTC' AS DATE)"

FIELD_NAMES = """['category', 'index', 'unique_id', 'title', 'description', 'follower_count', 'tag_list',
    'is_image_or_video', 'image_src', 'downloaded', 'save_location']"""

_TEXT_FIELDS = """doc ->> 'category' AS category, doc ->> 'unique_id' AS unique_id, doc ->> 'title' AS title,
    doc ->> 'description' AS description, doc ->> 'follower_count' AS follower_count, doc ->> 'tag_list' AS tag_list,
    doc ->> 'is_image_or_video' AS is_image_or_video, doc ->> 'image_src' AS image_src,
    doc ->> 'save_location' AS save_location"""

_ALL_FIELDS = f"""{_TEXT_FIELDS},
    CASE WHEN json_type(doc, '$.index') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'index' AS BIGINT) END AS post_index,
    CASE WHEN json_type(doc, '$.downloaded') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'downloaded' AS INT) END
        AS downloaded"""

TOPIC_POSTS = f"""topic_posts AS (
    SELECT *, {_ALL_FIELDS}
    FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS doc FROM topic_messages)
)"""

ARCHIVE_LINES = r"""archive_lines AS (
    SELECT *, TRY_CAST(line AS JSON) AS line_value
    FROM (
        SELECT file_path, ingest_date, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (SELECT *, regexp_split_to_array(file_content, '\r\n|\r|\n') AS lines FROM archive_files)
    )
    WHERE regexp_matches(line, '[^ \t]')
)"""

ARCHIVE_POSTS = f"""{ARCHIVE_LINES},
archive_posts AS (
    SELECT *, {_ALL_FIELDS}
    FROM (
        SELECT *, unnest(docs) AS doc, generate_subscripts(docs, 1) AS element
        FROM (
            SELECT *, CASE
                WHEN json_type(line_value) = 'ARRAY'
                    AND len(list_filter(json_type(line_value, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                THEN json_extract(line_value, '$[*]') ELSE [line_value] END AS docs
            FROM archive_lines
        )
    )
)"""

CHECKED_REQUESTS = f"""checked_requests AS (
    SELECT *, {_TEXT_FIELDS},
        TRY_CAST(doc ->> 'index' AS BIGINT) AS post_index, TRY_CAST(doc ->> 'downloaded' AS INT) AS downloaded,
        list_filter({FIELD_NAMES}, lambda name: (doc ->> name) IS NULL) AS missing_fields,
        list_filter({FIELD_NAMES}, lambda name: NOT coalesce(CASE
            WHEN name NOT IN ('index', 'downloaded')
                THEN json_type(doc, '$.' || name) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            ELSE regexp_full_match(json_extract(doc, name)::VARCHAR, '-?[0-9]+|"[0-9]+"')
                AND CASE name WHEN 'index' THEN post_index ELSE downloaded END IS NOT NULL
            END, false)) AS bad_fields
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM post_requests)
)"""

CHECKED_MESSAGES = rf"""{TOPIC_POSTS},
checked_messages AS (
    SELECT *, CASE
        WHEN msg_value IS NULL OR regexp_full_match(try(decode(msg_value)), '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN len(list_filter({FIELD_NAMES}, lambda name: (doc ->> name) IS NULL)) > 0 THEN 'missing_field'
        WHEN post_index IS NULL OR downloaded IS NULL
            OR len(list_filter({FIELD_NAMES}, lambda name: json_type(doc, '$.' || name) = 'VARCHAR')) < 9
            THEN 'wrong_type'
        ELSE 'valid' END AS status
    FROM topic_posts
)"""

CURRENT_SOURCE_ROWS = f"""current_source_rows AS (
    SELECT * FROM source_posts WHERE post_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_index ORDER BY unique_id DESC NULLS LAST, {CONTENT_ORDER_DESC},
            downloaded DESC NULLS LAST, save_location DESC NULLS LAST
    ) = 1
)"""

SERVED_TAGS = """served_tags AS (
    SELECT DISTINCT site_index, category, title, trim(tag, ' ') AS tag
    FROM (SELECT site_index, category, title, unnest(tags) AS tag FROM served_posts)
    WHERE trim(tag, ' ') <> ''
)"""

# The keyed table after upserting the rows of the "winners" CTE.
UPSERTED = f"""SELECT * FROM winners
UNION ALL BY NAME
SELECT {SERVED_COLUMNS} FROM served_posts ANTI JOIN winners USING (site_index)"""
