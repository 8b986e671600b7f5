"""Validate requests, messages and source rows against the eleven required post fields.

Canonical posts in the wire format take a fast path. Only non-canonical payloads are validated field by field.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from postlane.functions import json_text
from postlane.functions.binding import built_once, let
from postlane.functions.text import is_blank
from postlane.functions.wire_format import is_canonical_post, serialize_post
from postlane.schema import POST_SCHEMA, TEXT

VALID = "valid"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a wire-format ``message`` to valid requests, and a ``reason`` and ``bad_fields`` to invalid ones.

    Types are coerced: a text field accepts a number, which is preserved as written, and an integer
    field accepts a string of digits. The reason is not_object, missing_field or wrong_type.
    """
    return requests.select("*", F.inline(F.array(_validate_request())))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed post fields and a validation ``status`` to each message.

    Messages have already passed intake, so types must match exactly. The status is the first match
    among empty, malformed, not_object, missing_field, wrong_type and valid.
    """
    return messages.select("*", F.inline(F.array(_validate_message()))).select(
        *messages.columns, "post.*", "status"
    )


def validate_source_rows(source: DataFrame) -> DataFrame:
    """Convert source rows to posts with a ``message`` if valid, or a ``reason`` and null fields in ``bad_fields``."""
    posts = source.withColumnRenamed("post_index", "index").withColumn(
        "bad_fields", _null_field_names(F.col)
    )
    is_valid = F.size("bad_fields") == 0
    message = F.when(is_valid, serialize_post(F.struct(*POST_SCHEMA.names)))
    return posts.withColumns(
        {"message": message, "reason": F.when(~is_valid, "missing_field")}
    )


@built_once
def _validate_request() -> Column:
    def build_result(message: Column, reason: Column, bad_fields: Column) -> Column:
        return F.struct(
            message.alias("message"),
            reason.alias("reason"),
            bad_fields.alias("bad_fields"),
        )

    def to_result(parsed: Column) -> Column:
        return build_result(
            F.when(parsed.reason.isNull(), serialize_post(parsed.post)),
            parsed.reason,
            parsed.bad_fields,
        )

    body = F.col("body")
    members = json_text.parse_object_members(body, POST_SCHEMA.names)
    validated = let(
        let(members, lambda bound: _validate_fields(bound, _read_with_coercion)),
        to_result,
    )
    return F.when(
        is_canonical_post(body), build_result(body, F.lit(None), F.array())
    ).otherwise(validated)


@built_once
def _validate_message() -> Column:
    value = F.col("msg_value")
    text = value.cast("string")

    def build_result(post: Column, status: Column) -> Column:
        return F.struct(post.alias("post"), status.alias("status"))

    def to_result(parsed: Column) -> Column:
        status = (
            F.when(parsed.reason.isNull(), VALID)
            .when(parsed.reason != "not_object", parsed.reason)
            .when(value.isNull() | is_blank(text), "empty")
            .when(json_text.is_json_value(text), parsed.reason)
            .otherwise("malformed")
        )
        return build_result(parsed.post, status)

    members = json_text.parse_object_members(text, POST_SCHEMA.names)
    validated = let(
        let(members, lambda bound: _validate_fields(bound, _read_strict)), to_result
    )
    return F.when(
        is_canonical_post(value),
        build_result(F.from_json(text, POST_SCHEMA), F.lit(VALID)),
    ).otherwise(validated)


def _validate_fields(
    members: Column, read_field: Callable[[Column, DataType], Column]
) -> Column:
    """Return a struct of the parsed ``post``, the ``bad_fields`` that parse as null, and a ``reason`` if invalid."""

    def get_raw_value(name: str) -> Column:
        return json_text.get_member(members, name)

    def build_result(post: Column, bad_fields: Column) -> Column:
        reason = (
            F.when(members.isNull(), "not_object")
            .when(F.size(bad_fields) == 0, None)
            .when(F.size(_null_field_names(get_raw_value)) > 0, "missing_field")
            .otherwise("wrong_type")
        )
        reported_fields = F.when(members.isNull(), F.array()).otherwise(bad_fields)
        return F.struct(
            post.alias("post"),
            reported_fields.alias("bad_fields"),
            reason.alias("reason"),
        )

    fields = F.struct(
        *[
            read_field(get_raw_value(field.name), field.dataType).alias(field.name)
            for field in POST_SCHEMA
        ]
    )
    return let(
        fields,
        lambda post: let(
            _null_field_names(post.getField),
            lambda bad_fields: build_result(post, bad_fields),
        ),
    )


def _read_strict(value: Column, data_type: DataType) -> Column:
    return (
        json_text.as_string(value)
        if data_type == TEXT
        else json_text.as_integer(value, data_type)
    )


def _read_with_coercion(value: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        coerced = F.when(json_text.is_number(value), value)
    else:
        coerced = F.regexp_extract(
            json_text.as_string(value), r"\A[0-9]+\z", 0
        ).try_cast(data_type)
    return F.coalesce(_read_strict(value, data_type), coerced)


def _null_field_names(get_value: Callable[[str], Column]) -> Column:
    return F.array_compact(
        F.array(
            *[F.when(F.isnull(get_value(name)), name) for name in POST_SCHEMA.names]
        )
    )
