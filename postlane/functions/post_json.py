"""Best-effort parsing of posts from JSON text.

Unknown fields are ignored and missing fields are null. An integer field is null unless it contains an in-range JSON
integer. A non-string value in a text field is returned as JSON text, with numeric literals preserved.
Input that is not a single well-formed UTF-8 JSON object yields a post with all fields null.

Well-typed posts are parsed once, directly into the schema. Only the rest fall back to field-by-field parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from postlane.functions import json_text
from postlane.functions.binding import let
from postlane.functions.text import is_blank, split_lines
from postlane.schema import INDEX_ONLY_SCHEMA, POST_SCHEMA, TEXT


def read_post(value: Column, schema: StructType = POST_SCHEMA) -> Column:
    """Parse a JSON string or binary column into a post struct with the given schema."""
    text = value.cast("string")
    fallback = let(
        json_text.parse_object_members(text, schema.names),
        lambda members: _parse_post_leniently(members, schema),
    )
    return F.coalesce(_parse_well_typed_post(text, schema), fallback)


def read_line(line: Column, schema: StructType = POST_SCHEMA) -> Column:
    """Parse a non-blank archive line into an array of posts: one per element for an array of objects, else one."""
    array_members = F.when(
        line.rlike(r"\A[ \t]*\["), json_text.parse_array_members(line, schema.names)
    )
    objects = F.coalesce(
        array_members, F.array(json_text.parse_object_members(line, schema.names))
    )
    fallback = F.transform(
        objects, lambda members: _parse_post_leniently(members, schema)
    )
    return F.coalesce(
        let(_parse_well_typed_post(line, schema), _wrap_in_array), fallback
    )


def file_indexes(content: Column) -> Column:
    """Extract the index of each post in an archive file's content, with null where there is none."""
    lines = F.filter(split_lines(content), lambda line: ~is_blank(line))
    return F.flatten(
        F.transform(lines, lambda line: read_line(line, INDEX_ONLY_SCHEMA)["index"])
    )


def _parse_well_typed_post(text: Column, schema: StructType) -> Column:
    post = json_text.parse_strictly(text, schema)
    has_text_fields = any(field.dataType == TEXT for field in schema)
    return (
        F.when(~json_text.has_reformatted_number(text), post)
        if has_text_fields
        else post
    )


def _parse_post_leniently(members: Column, schema: StructType) -> Column:
    def parse_field(field: StructField) -> Column:
        value = json_text.get_member(members, field.name)
        if field.dataType == TimestampType():
            return json_text.as_string(value).try_cast(field.dataType)
        return (
            json_text.as_text(value)
            if field.dataType == TEXT
            else json_text.as_integer(value, field.dataType)
        )

    return F.struct(*[parse_field(field).alias(field.name) for field in schema])


def _wrap_in_array(post: Column) -> Column:
    return F.when(post.isNotNull(), F.array(post))
