"""Schemas for posts at each pipeline stage, from request to serving tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A post's JSON payload, with fields in serialization order.
POST_SCHEMA = _struct(
    category=TEXT,
    index=LongType(),
    unique_id=TEXT,
    title=TEXT,
    description=TEXT,
    follower_count=TEXT,
    tag_list=TEXT,
    is_image_or_video=TEXT,
    image_src=TEXT,
    downloaded=IntegerType(),
    save_location=TEXT,
)

# A post in the source database, where "index" is a reserved word.
SOURCE_POST_SCHEMA = StructType(
    [
        StructField("post_index", field.dataType) if field.name == "index" else field
        for field in POST_SCHEMA
    ]
)

# A row of the batch layer's serving table, keyed by site_index.
SERVED_POST_SCHEMA = _struct(
    category=TEXT,
    site_index=LongType(),
    title=TEXT,
    description=TEXT,
    follower_count=TEXT,
    is_image_or_video=TEXT,
    image_src=TEXT,
    tags=ArrayType(TEXT),
)

# A row of the stream layer's append-only serving table.
STREAMED_POST_SCHEMA = _struct(
    category=TEXT,
    site_index=LongType(),
    title=TEXT,
    description=TEXT,
    follower_count=TEXT,
    tag_list=TEXT,
    is_image_or_video=TEXT,
    image_src=TEXT,
    time_stamp=TimestampType(),
)

REQUEST_SCHEMA = _struct(request_id=LongType(), received_at=TimestampType(), body=TEXT)

MESSAGE_SCHEMA = _struct(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
    msg_value=BinaryType(),
    msg_headers=MapType(TEXT, TEXT),
)

ARCHIVE_FILE_SCHEMA = _struct(
    file_path=TEXT,
    ingest_date=DateType(),
    modified_at=TimestampType(),
    file_content=TEXT,
)

# User-visible fields. Two records of a post that match on all of these are the same version.
CONTENT_FIELDS = (
    "category",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
)

# User-entered fields, which may contain stray curly braces.
FREE_TEXT_FIELDS = ("title", "description", "tag_list")

# Sort keys that define a total order for topic messages and for archived posts.
MESSAGE_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")
FILE_POSITION_COLUMNS = ("line_order", "element")
ARCHIVE_ORDER = ("ingest_date", "file_path", *FILE_POSITION_COLUMNS)


def project_post_schema(*field_names: str) -> StructType:
    """Return the post schema pruned to the given fields, so that jobs can skip decoding the rest."""
    return StructType([POST_SCHEMA[name] for name in field_names])


INDEX_ONLY_SCHEMA = project_post_schema("index")
KEYED_CONTENT_SCHEMA = project_post_schema("index", *CONTENT_FIELDS)
CONTENT_WITH_IDS_SCHEMA = project_post_schema("index", "unique_id", *CONTENT_FIELDS)
