"""Tests for JSON parsing, validation and serialization against a pure Python reference implementation."""

import json
import sys

import pytest
from pyspark.sql import functions as F

from postlane.functions import json_text
from postlane.functions.post_json import read_line
from postlane.functions.wire_format import is_canonical_post, serialize_post
from postlane.operators.decode import decode_messages
from postlane.operators.validate import validate_messages, validate_requests
from postlane.plans.profiles import schema_drift
from postlane.schema import (
    INDEX_ONLY_SCHEMA,
    MESSAGE_SCHEMA,
    POST_SCHEMA,
    REQUEST_SCHEMA,
)
from tests import json_model as model
from tests.samples import (
    to_multiset,
    column,
    make_df,
    message,
    post,
    post_text,
    records,
    request,
    post_text_with_raw_fields,
)

TEXTS = model.edge_case_texts()
# Synthetic test data: invalid UTF-8 bytes, both alone and inside an otherwise valid post.
VALUES = [
    None,
    b"\xff\xfe",
    post_text().encode().replace(b"Loaf", b"Lo\xe9f"),
    *(text.encode() for text in TEXTS),
]


@pytest.fixture(scope="module")
def messages(spark):
    return make_df(
        spark,
        [message(offset, value) for offset, value in enumerate(VALUES)],
        MESSAGE_SCHEMA,
    ).repartition(8)


@pytest.fixture(scope="module")
def texts(spark):
    return make_df(spark, [(text,) for text in TEXTS], "text string").repartition(8)


@pytest.mark.parametrize(
    "schema", [POST_SCHEMA, INDEX_ONLY_SCHEMA], ids=["all fields", "one field"]
)
def test_decode_messages_returns_all_parsable_fields(messages, schema):
    rows = records(decode_messages(messages, schema))
    assert len(rows) == len(VALUES)
    for row in rows:
        expected = model.as_post(model.parse(row["msg_value"]))
        assert [row[name] for name in schema.names] == [
            expected[name] for name in schema.names
        ], row["msg_value"]


def test_nested_values_in_string_fields_become_compact_json(spark):
    values = [post_text(index, tag_list=["a", " b"], title=12) for index in (1, "x")]
    messages_df = make_df(
        spark, [message(0, value) for value in values], MESSAGE_SCHEMA
    )
    assert to_multiset(decode_messages(messages_df), "tag_list", "title") == {
        ('["a"," b"]', "12"): 2
    }


def test_numeric_literals_in_string_fields_are_preserved(spark):
    literals = [
        "1.50",
        "12345678.9",
        "1e400",
        "1234567890.12345678901",
        "-0",
        '[1.50,"2.50",{"a":1E3}]',
    ]
    values = [post_text_with_raw_fields(title=text) for text in literals]
    messages_df = make_df(
        spark, [message(0, value) for value in values], MESSAGE_SCHEMA
    )
    line = F.col("msg_value").cast("string")
    title_cols = [
        read_line(text)[0].title
        for text in (line, F.concat(F.lit("["), line, F.lit("]")))
    ]
    parsed_df = (
        decode_messages(messages_df)
        .select("title", *title_cols)
        .toDF("message", "line", "element")
    )
    assert to_multiset(parsed_df) == {(text,) * 3: 1 for text in literals}


def test_read_line_parses_single_post_or_array(texts):
    for row in records(texts.withColumn("posts", read_line(F.col("text")))):
        assert row["posts"] == model.parse_line_posts(row["text"]), row["text"]


def test_well_formed_json_requires_exactly_one_complete_value(texts):
    text = F.col("text")
    validated_df = texts.withColumns(
        {"any": json_text.is_json_value(text), "object": json_text.is_json_object(text)}
    )
    for row in records(validated_df):
        value = model.parse(row["text"])
        assert (row["any"], row["object"]) == (
            value is not model.MALFORMED,
            isinstance(value, dict),
        ), row["text"]


def test_message_status(messages):
    for row in records(validate_messages(messages)):
        assert row["status"] == model.message_status(row["msg_value"]), row["msg_value"]
        if row["status"] == "valid":
            assert {name: row[name] for name in POST_SCHEMA.names} == model.as_post(
                model.parse(row["msg_value"])
            )


def test_request_validation_coerces_between_numbers_and_numeric_strings(spark):
    requests_df = make_df(
        spark,
        [request(i, body) for i, body in enumerate([None, *TEXTS])],
        REQUEST_SCHEMA,
    )
    for row in records(validate_requests(requests_df.repartition(8))):
        fields, bad_fields, reason = model.check(model.parse(row["body"]), lenient=True)
        assert (row["bad_fields"], row["reason"]) == (bad_fields, reason), row["body"]
        assert row["message"] == (None if reason else json.dumps(fields)), row["body"]


def test_all_parsers_treat_invalid_utf8_as_malformed(spark):
    # Synthetic test data: otherwise well-formed posts with one invalid UTF-8 byte.
    values = [
        post_text(follower_count=count).encode().replace(b"Loaf", b"Lo\xe9f")
        for count in ("1", 1.5)
    ]
    body = F.col("body")
    bodies_df = make_df(spark, [(value,) for value in values], "body binary").select(
        body.cast("string")
    )
    parsed_df = validate_requests(bodies_df).select(
        "reason", json_text.is_json_value(body), read_line(body)["index"]
    )
    assert to_multiset(parsed_df.toDF("reason", "is_value", "indexes")) == {
        ("not_object", False, (None,)): 2
    }


def test_only_valid_wire_format_posts_are_canonical(messages):
    canonical_values = column(
        messages.where(is_canonical_post(F.col("msg_value"))), "msg_value"
    )
    assert (
        post_text().encode() in canonical_values
        and max(map(len, canonical_values)) > 100_000
    )
    for value in canonical_values:
        assert (
            model.message_status(value) == "valid"
            and json.dumps(json.loads(value)).encode() == value
        ), value


def test_schema_drift_counts_each_top_level_field_once_per_message(messages):
    objects = [value for value in map(model.parse, VALUES) if isinstance(value, dict)]
    fields = [
        {"name": name, "type": model.json_type(item)}
        for value in objects
        for name, item in value.items()
    ]
    report = records(schema_drift(messages))
    assert {
        (row["field_name"], row["json_type"]): row["messages"] for row in report
    } == to_multiset(fields)
    assert {
        (row["field_name"], row["json_type"]) for row in report if row["expected"]
    } == {
        (name, "number" if name in model.INTEGER_BITS else "string")
        for name in POST_SCHEMA.names
    }


def test_serialize_post_matches_json_dumps_for_all_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    edge_cases = [
        "",
        "\\u00E9",
        "\\\\u00E9é",
        "\\é",
        '","index":',
        "a,",
        '\\",\\"title\\":',
        "ÉABCDEF",
        "\x7f\\",
    ]
    titles = edge_cases + [
        "".join(characters[start : start + 20_000])
        for start in range(0, len(characters), 20_000)
    ]
    posts = [
        dict.fromkeys(POST_SCHEMA.names),
        post(-(2**63)),
        *(post(category=title, title=title) for title in titles),
    ]
    serialized_df = make_df(spark, posts, POST_SCHEMA).select(
        serialize_post(F.struct(*POST_SCHEMA.names)).alias("text")
    )
    assert column(serialized_df, "text") == [json.dumps(item) for item in posts]
