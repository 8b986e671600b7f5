"""Tests for the text, tag and time functions."""

from datetime import date, datetime, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from postlane.functions.tags import to_tag_set, join_tags, split_tags, normalize_tags
from postlane.functions.text import (
    drop_brace_segments,
    follower_number,
    mentions_video,
    normalised_label,
    split_lines,
    strip_braces,
)
from postlane.functions.times import parse_day, utc_day
from tests.samples import column, make_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, data_type="string"):
        df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert (
            dict(
                zip(
                    cases,
                    column(
                        df.withColumn("result", column_fn(F.col("value"))), "result"
                    ),
                )
            )
            == cases
        )

    return assert_outputs


def remove_braced_segments(text):
    output_chars, open_positions = [], []
    for character in text:
        if character == "}" and open_positions:
            del output_chars[open_positions.pop() :]
            continue
        if character == "{":
            open_positions.append(len(output_chars))
        output_chars.append(character)
    return "".join(output_chars)


def test_drop_brace_segments_matches_reference_on_short_and_deeply_nested_inputs(check):
    texts = [
        "".join(chars)
        for length in range(9)
        for chars in product("{}🌿", repeat=length)
    ]
    texts += ["a {b,\nc} d", "{x" * 3_000 + "y}" * 2_999 + "z", "}{" * 2_000]
    check(
        drop_brace_segments,
        {None: None} | {text: remove_braced_segments(text) for text in texts},
    )


def test_drop_brace_segments_scales_to_250k_nested_braces(check):
    check(
        drop_brace_segments, {"a{" + "{xxxxxxx" * 125_000 + "}" * 125_000 + "z": "a{z"}
    )


def test_strip_braces_preserves_enclosed_text(check):
    check(
        strip_braces,
        {None: None, "{{}": "", "a {b} c": "a b c", "｛wide｝": "｛wide｝"},
    )


def test_tag_parsing_and_normalization(check):
    raw_tags = " a, b,,b,B,"
    check(split_tags, {None: None, "": [""], raw_tags: [" a", " b", "", "b", "B", ""]})
    check(
        lambda text: join_tags(split_tags(text)),
        {None: None, "": "", raw_tags: raw_tags},
    )
    check(
        lambda text: to_tag_set(split_tags(text)),
        {raw_tags: ["", " a", " b", "B", "b"], "🌿,�": ["�", "🌿"]},
    )
    check(
        lambda text: normalize_tags(split_tags(text)),
        {None: None, raw_tags: ["a", "b", "B"], "\ta, ": ["\ta"]},
    )


def test_follower_count_parsing(check):
    valid_cases = {
        "87": 87,
        "1,204": 1204,
        " 15k ": 15_000,
        "7K": 7000,
        "1.1k": 1100,
        "8.2m": 8_200_000,
        "1.999": 1,
    }
    valid_cases["999999999999.999M"] = 999_999_999_999_999_000
    invalid_inputs = [
        None,
        "",
        "-1",
        "hidden",
        "1.",
        ".5k",
        "1.2345k",
        "1 k",
        "12k\n",
        "\t1",
        "٧",
        "1e3",
        "1" * 13,
    ]
    check(follower_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_labels_and_media_types(check):
    check(
        normalised_label,
        {None: None, "  ": None, " CAFÉ-Décor ": "cafÉ-décor", "\tA": "\ta"},
    )
    check(mentions_video, {None: False, "Video": False, "short-video": True})


def test_lines_end_at_lf_cr_or_crlf_only(check):
    check(
        split_lines,
        {
            "": [""],
            "a\r\nb\rc\n\nd\n": ["a", "b", "c", "", "d", ""],
            "a b\x0cc": ["a b\x0cc"],
        },
    )


def test_utc_day_returns_utc_date(check):
    timestamps = [
        datetime(2022, 7, 7),
        datetime(2022, 7, 7, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    check(
        utc_day,
        {ts.replace(tzinfo=timezone.utc): ts.date() for ts in timestamps},
        "timestamp",
    )


def test_parse_day_requires_full_date():
    assert parse_day("2022-07-07") == date(2022, 7, 7)
    with pytest.raises(ValueError):
        parse_day("2022-07")
