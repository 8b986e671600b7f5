"""Strict JSON parsing.

This module works around two cases where ``from_json`` is too permissive:

* It stops after the first value, so ``{"a": 1} junk`` is accepted. To reject trailing content, the input is
  wrapped in an envelope with a final sentinel key that is only reached if nothing follows the value.
* With a string schema, it returns ``7`` for both ``7`` and ``"7"``. Where the type matters, every string is
  prefixed with a space before parsing. The result is an encoded *member*: either a space-prefixed string or the
  JSON text of a non-string value. ``as_string``, ``as_text`` and ``as_integer`` decode members.

``from_json`` also converts decimals to doubles, which turns ``1.50`` into ``1.5`` and loses precision. Members
preserve numeric literals exactly: if the input contains an affected number, all numbers are quoted during parsing.

Input is treated as malformed if it is invalid UTF-8 or exceeds Spark's limits of
1,000 nesting levels or 1,000 digits per number.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from postlane.functions.binding import let
from postlane.schema import TEXT

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Use an unpredictable key so that crafted input cannot close the envelope.
_SENTINEL = secrets.token_hex(8)
_STRING_MARKER = " "
# A member that starts with any other character is a number.
_TYPES_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?!\s*:)'
_UP_TO_REFORMATTED_NUMBER = (
    rf'\A(?:[^"\d-]++|{_STRING}|(?:0|-?[1-9]\d*+)(?![.eE]))*+[\d-]'
)
_UP_TO_NEXT_QUOTED_NUMBER = (
    rf'\G((?:[^"]++|(?="{_STRING_MARKER}){_STRING})*+)"([^"]++)"'
)


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse the text into a single-element array, or null unless it is exactly one value of ``data_type``."""
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"values":['),
        F.try_validate_utf8(text),
        F.lit(f'],"{_SENTINEL}":null}}}}'),
    )
    schema = (
        StructType()
        .add(_SENTINEL, MapType(TEXT, ArrayType(data_type)))
        .add("error", TEXT)
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL]["values"]
        has_sentinel = F.get(F.map_keys(parsed[_SENTINEL]), 1) == _SENTINEL
        return F.when(
            has_sentinel & parsed.error.isNull() & (F.size(values) == 1), values
        )

    return let(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_strictly(text: Column, data_type: StructType | MapType | ArrayType) -> Column:
    """Parse a single JSON object or array, returning null if it is malformed or does not fully match the type."""
    # Skip obviously truncated input, since a failed parse costs as much as ten successful ones.
    closing_bracket = "]" if isinstance(data_type, ArrayType) else "}"
    is_closed = text.endswith(closing_bracket) | text.rlike(
        rf"\{closing_bracket}\s++\z"
    )
    return F.when(is_closed, _parse_single_value(text, data_type)[0])


def is_json_object(text: Column) -> Column:
    return parse_strictly(text, StructType()).isNotNull()


def is_json_value(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON value of any type."""
    # Objects can be validated without copying their content.
    return F.when(text.startswith("{"), is_json_object(text)).otherwise(
        _parse_single_value(text, TEXT).isNotNull()
    )


def _mark_strings(text: Column) -> Column:
    # Whitespace after a closing quote is insignificant, so only escaped quotes need to be restored.
    marked = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_MARKER}'))
    return F.replace(marked, F.lit(f'\\"{_STRING_MARKER}'), F.lit('\\"'))


def has_reformatted_number(text: Column) -> Column:
    """Check whether the JSON text contains a number that ``parse_strictly`` would reformat."""
    return text.rlike(_UP_TO_REFORMATTED_NUMBER)


def _encode_members(text: Column) -> Column:
    marked = _mark_strings(text)
    # Validate first, because regexp_replace would silently repair invalid UTF-8.
    quoted = F.regexp_replace(F.try_validate_utf8(marked), _UP_TO_NEXT_NUMBER, '$1"$2"')
    return F.when(has_reformatted_number(text), quoted).otherwise(marked)


def _build_members_schema(field_names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(_STRING_MARKER + name, TEXT) for name in field_names]
    )


def parse_object_members(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named members of a JSON object for ``get_member``. Return null if the text is not an object."""
    return parse_strictly(_encode_members(text), _build_members_schema(field_names))


def parse_array_members(text: Column, field_names: Sequence[str]) -> Column:
    """Parse each JSON array element as in ``parse_object_members``. Return null unless all elements are objects."""
    return let(
        parse_strictly(
            _encode_members(text), ArrayType(_build_members_schema(field_names))
        ),
        lambda elements: F.when(F.forall(elements, F.isnotnull), elements),
    )


def array_elements(text: Column) -> Column:
    """Return the compact JSON text of each object in a JSON array."""
    return F.transform(parse_strictly(_encode_members(text), ArrayType(TEXT)), as_text)


def get_member(members: Column, name: str) -> Column:
    """Return a member by name, or null if it is missing or JSON null. Duplicate keys resolve to the last value."""
    return members[_STRING_MARKER + name]


def object_shape(text: Column) -> Column:
    """Return a JSON object's shape (keys and type markers) for ``shape_fields``, or null if it is not an object.

    Shapes omit the values, so their cardinality stays low even in large tables.
    """
    return let(
        parse_strictly(_mark_strings(text), MapType(TEXT, TEXT)),
        lambda members: F.zip_with(
            F.map_values(members),
            F.map_keys(members),
            lambda value, name: F.concat(
                F.coalesce(F.substring(value, 1, 1), F.lit("n")), name
            ),
        ),
    )


def shape_fields(shape: Column) -> Column:
    """Return each top-level ``field_name`` and ``json_type`` in a shape. Duplicate keys use the last occurrence."""
    type_names = F.create_map(
        *[F.lit(text) for entry in _TYPES_BY_FIRST_CHARACTER.items() for text in entry]
    )

    def describe_field(names: Column, name: Column) -> Column:
        entry = F.element_at(shape, -F.array_position(names, name).cast("int"))
        json_type = F.coalesce(type_names[F.substring(entry, 1, 1)], F.lit("number"))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    return let(
        F.reverse(F.transform(shape, lambda entry: F.substr(entry, F.lit(3)))),
        lambda names: F.transform(
            F.array_distinct(names), lambda name: describe_field(names, name)
        ),
    )


def is_number(value: Column) -> Column:
    return value.rlike(r"\A[-0-9]")


def as_string(value: Column) -> Column:
    """Decode a string member, returning null for any other JSON type."""
    # Slice as binary to avoid iterating over UTF-8 characters.
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value.cast("binary"), F.lit(2)).cast("string"),
    )


def as_text(value: Column) -> Column:
    """Decode a member to its string value, or to compact JSON text if it is not a string."""
    unquoted = F.regexp_replace(value, _UP_TO_NEXT_QUOTED_NUMBER, "$1$2")
    return F.coalesce(
        as_string(value), F.regexp_replace(unquoted, rf'(?<!\\)"{_STRING_MARKER}', '"')
    )


def as_integer(value: Column, data_type: DataType) -> Column:
    """Decode an integer member, returning null for any other value or if it overflows ``data_type``."""
    return F.when(~value.startswith(_STRING_MARKER), value.try_cast(data_type))
