"""A pure-Python reference implementation of JSON parsing and validation, with malformed test inputs."""

import json
import random
import re

from tests.samples import post, post_text, post_text_with_raw_fields

FIELDS = list(post())
INTEGER_BITS = {"index": 64, "downloaded": 32}
MALFORMED = object()


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def _reject_constant(constant):
    raise ValueError(constant)


def parse(text):
    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_constant,
        )
    except (ValueError, TypeError):
        return MALFORMED


def json_type(value):
    return {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }.get(type(value), "null")


def _parse_integer(value, field_name, allow_digit_strings=False):
    pattern = (
        "-?[0-9]+"
        if type(value) is RawJsonNumber
        else "[0-9]+" if allow_digit_strings and type(value) is str else None
    )
    limit = 2 ** (INTEGER_BITS[field_name] - 1)
    return (
        int(value)
        if pattern and re.fullmatch(pattern, value) and -limit <= int(value) < limit
        else None
    )


class JsonTextMatcher:
    """A matcher equal to any JSON serialization of the value that preserves its number literals."""

    def __init__(self, value):
        self.value = self._plain(value)

    def _plain(self, value):
        if isinstance(value, dict):
            return {name: self._plain(item) for name, item in value.items()}
        if isinstance(value, list):
            return [self._plain(item) for item in value]
        return (RawJsonNumber, value) if type(value) is RawJsonNumber else value

    def __eq__(self, text):
        return self._plain(parse(text)) == self.value

    def __repr__(self):
        return f"JsonTextOf({self.value!r})"


def as_post(value):
    def parse_field(name, field_value):
        if name in INTEGER_BITS:
            return _parse_integer(field_value, name)
        return (
            field_value
            if field_value is None or type(field_value) is str
            else JsonTextMatcher(field_value)
        )

    return {
        name: parse_field(name, value.get(name) if isinstance(value, dict) else None)
        for name in FIELDS
    }


def parse_line_posts(line):
    value = parse(line)
    is_list_of_objects = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return [as_post(item) for item in (value if is_list_of_objects else [value])]


def check(value, lenient):
    """Validate a JSON value and return its parsed fields, invalid field names and rejection reason."""
    if not isinstance(value, dict):
        return dict.fromkeys(FIELDS), [], "not_object"
    text_types = (str, RawJsonNumber) if lenient else (str,)
    fields = {
        name: value.get(name) if type(value.get(name)) in text_types else None
        for name in FIELDS
    }
    fields |= {
        name: _parse_integer(value.get(name), name, lenient) for name in INTEGER_BITS
    }
    invalid_fields = [name for name in FIELDS if fields[name] is None]
    has_missing_field = any(value.get(name) is None for name in FIELDS)
    return (
        fields,
        invalid_fields,
        (
            "missing_field"
            if has_missing_field
            else "wrong_type" if invalid_fields else None
        ),
    )


def message_status(value: bytes | None):
    if value is None or not value.strip(b" \t\r\n"):
        return "empty"
    return (
        "malformed"
        if parse(value) is MALFORMED
        else check(parse(value), lenient=False)[2] or "valid"
    )


# All test data below is synthetic, and most of it is intentionally invalid.
_VALUES = [
    *(
        "7",
        "-7",
        "0",
        "-0",
        "7.0",
        "7.50",
        "1e3",
        "-1.5E-2",
        "2147483648",
        "9223372036854775807",
    ),
    *(
        "9223372036854775808",
        "-9223372036854775808",
        "007",
        "+7",
        "7.",
        ".5",
        "NaN",
        "Infinity",
        "0x7",
    ),
    *(
        '"7"',
        '"007"',
        '"-7"',
        '" 7"',
        '"7\\n"',
        '"7.0"',
        '"٧"',
        '"99999999999999999999"',
        '""',
        '" "',
        '"null"',
    ),
    *(
        '"a\\"b"',
        '"a\\" b"',
        '"\\\\"',
        '"\\\\\\" "',
        '"\\u0022 x"',
        '"x\\": 1.50"',
        '"é\\u00e9\\ud83c\\udf3f🌿"',
    ),
    *('"{"', '"[1]"', '"true"', '"a\tb"', '"\\q"', "'single'", '"\\u0000"'),
    *(
        "null",
        "true",
        "false",
        "[]",
        "{}",
        '["a", "b"]',
        '[" a\\" ", 1.50]',
        '{"a": {"b": 1, "b": 2}, "index": "x"}',
    ),
]
_VALID_POST_TEXT = post_text()
_TEXTS = [
    _VALID_POST_TEXT,
    *_VALUES,
    *(
        "",
        " ",
        "\t\r\n",
        "hello there",
        "﻿" + _VALID_POST_TEXT,
        f" \t{_VALID_POST_TEXT}\r\n",
        json.dumps(post(), indent=2),
    ),
    *(
        _VALID_POST_TEXT + suffix
        for suffix in (
            " x",
            "}",
            "]",
            "]}",
            ",",
            ',"x":1',
            _VALID_POST_TEXT,
            "," + _VALID_POST_TEXT,
            "\x00",
            "/**/",
        )
    ),
    *(
        _VALID_POST_TEXT + suffix
        for suffix in (
            '],"x":[{}',
            '],"values":[{}',
            ']},"x":{"values":[{}',
            '],"x":null}}',
        )
    ),
    *(
        f"[{_VALID_POST_TEXT}]",
        f" [{_VALID_POST_TEXT}, {post_text('2')}] ",
        f"[{_VALID_POST_TEXT}, null]",
        f"[{_VALID_POST_TEXT}, 5]",
        f"[[{_VALID_POST_TEXT}]]",
    ),
    *(
        f"[{_VALID_POST_TEXT}] x",
        f"[{_VALID_POST_TEXT}],[{_VALID_POST_TEXT}]",
        f"[{_VALID_POST_TEXT},]",
        "[{}, {}]",
        _VALID_POST_TEXT[:-1] + ",}",
        "{1: 2}",
        '{"": 1}',
    ),
    *(
        _VALID_POST_TEXT[:-1] + suffix
        for suffix in (
            ', "index": "x"}',
            ', "index": 5}',
            ', "title": null}',
            ', " title": "padded"}',
        )
    ),
    *(
        _VALID_POST_TEXT.replace('"index"', name)
        for name in ('"Index"', '"\\u0069ndex"', "index")
    ),
    *(
        post_text_with_raw_fields(**{name: value})
        for name in ("index", "downloaded", "title", "extra")
        for value in _VALUES
    ),
    *(post_text_with_raw_fields(**{name: '"x"'}) for name in ("error", "values")),
    '{"title": "cut\n, "index": 3}',
    *(
        post_text(description='long "text" \\ é ' * 5_000, follower_count=count)
        for count in (1.5, "1.5")
    ),
    *(
        post_text_with_raw_fields(title=text)
        for text in (
            '"\\u0041"',
            '"\\u00E9"',
            '"\\/"',
            '"\x7f"',
            '"\\u007f"',
            '"\\u000a"',
        )
    ),
]


def edge_case_texts(num_mutations=3_000):
    """Return hand-picked edge cases, every truncation of one post, and randomly mutated posts."""
    rng = random.Random(1)
    complex_post = post_text_with_raw_fields(
        title='"a \\"b\\" \\\\"', follower_count="1.50", extra='[{"k": null}, true]'
    )
    texts = [*_TEXTS, *(complex_post[:length] for length in range(len(complex_post)))]
    for text in [complex_post] * num_mutations + [post_text(title='a "b" \\ é')] * (
        num_mutations // 3
    ):
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice([*'"\\{}[],: -.01\n', ""])
                + text[position + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts
