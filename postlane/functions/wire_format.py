"""The wire format of posts on the topic, which matches the output of Python's ``json.dumps``.

A serialized post is pure ASCII with lower-case escapes. It contains all eleven fields in a fixed
order, with one space after each colon and comma separator.

Most messages are complete posts in exactly this format. Matching them with one regex is much cheaper than
field-by-field validation, so the checks use it as a fast path and fully validate only the remaining messages.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from postlane.schema import POST_SCHEMA, TEXT

# Control characters that have a single-letter JSON escape.
_SHORT_ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}
_PRINTABLE_RUN_OR_HIGH_RUN_OR_CONTROL = r"[ -~]+|[^\x00-~]+|[\x00-\x1f]"

# Characters that need no escaping in a string. Java's regex engine matches an explicit list faster than ranges.
_UNESCAPED = "".join(
    chr(code_point)
    for code_point in range(ord(" "), ord("~") + 1)
    if chr(code_point) not in '"\\'
)
_PLAIN_RUN = f"[{re.escape(_UNESCAPED)}]*"
_ESCAPE = r'\\(?:["\\bfnrt]|u(?!00[0-7])[0-9a-f]{4})'

# Digit counts are capped so that matching integers cannot overflow their type.
_VALUE_PATTERNS = {
    TEXT: f'"{_PLAIN_RUN}(?:{_ESCAPE}{_PLAIN_RUN})*+"',
    LongType(): "(?:0|-?[1-9][0-9]{0,17})",
    IntegerType(): "(?:0|-?[1-9][0-9]{0,8})",
}
_CANONICAL_POST_PATTERN = (
    r"\A\{"
    + ", ".join(
        f'"{field.name}": {_VALUE_PATTERNS[field.dataType]}' for field in POST_SCHEMA
    )
    + r"\}\z"
)


def is_canonical_post(value: Column) -> Column:
    """Return true only if the string or binary value is a valid wire-format post. Rare false negatives are possible."""
    return F.coalesce(value.cast("string").rlike(_CANONICAL_POST_PATTERN), F.lit(False))


def serialize_post(post: Column) -> Column:
    """Serialize a post struct to the wire format. Null fields are written as JSON null."""
    members = F.concat_ws(
        ", ", *[_serialize_field(post[field.name], field) for field in POST_SCHEMA]
    )
    pieces = F.regexp_extract_all(
        members, F.lit(_PRINTABLE_RUN_OR_HIGH_RUN_OR_CONTROL), 0
    )
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(pieces, _escape_non_printable), ""),
        F.lit("}"),
    )


def _serialize_field(value: Column, field: StructField) -> Column:
    if field.dataType == TEXT:
        escaped = F.replace(
            F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')
        )
        value = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.concat(
        F.lit(f'"{field.name}": '), F.coalesce(value.cast("string"), F.lit("null"))
    )


def _escape_non_printable(piece: Column) -> Column:
    short_escapes = F.create_map(
        *[F.lit(text) for entry in _SHORT_ESCAPES.items() for text in entry]
    )
    unicode_escapes = F.regexp_replace(
        F.lower(F.hex(F.encode(piece, "UTF-16BE"))), "....", r"\\u$0"
    )
    is_printable = F.ascii(piece).between(ord(" "), ord("~"))
    return F.when(is_printable, piece).otherwise(
        F.coalesce(short_escapes[piece], unicode_escapes)
    )
