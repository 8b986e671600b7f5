"""Column functions for cleaning and parsing the text fields of a post."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlane.functions.binding import let

_FOLLOWER_COUNT = r"\A([0-9]{1,12}(?:\.[0-9]{1,3})?)([kKmM]?)\z"


def is_blank(text: Column) -> Column:
    """Return whether the text contains only spaces, tabs, CR and LF. Null input returns null."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def split_lines(text: Column) -> Column:
    """Split the text into lines on LF, CR or CRLF."""
    has_line_breaks = text.contains("\n") | text.contains("\r")
    return F.when(has_line_breaks, F.split(text, r"\r\n?|\n")).otherwise(F.array(text))


def normalised_label(text: Column) -> Column:
    """Trim spaces from a category or tag and lower-case A to Z. Return null if the result is empty."""
    label = F.trim(text)
    # For ASCII input, lower is equivalent to translate and much faster.
    is_ascii = F.octet_length(label) == F.length(label)
    translated = F.translate(label, string.ascii_uppercase, string.ascii_lowercase)
    return (
        F.when(label == "", None).when(is_ascii, F.lower(label)).otherwise(translated)
    )


def strip_braces(text: Column) -> Column:
    """Remove curly braces, keeping the text they enclose."""
    return F.replace(F.replace(text, F.lit("{")), F.lit("}"))


def drop_brace_segments(text: Column) -> Column:
    """Remove every matched pair of curly braces and its contents, at any nesting depth.

    Unmatched braces are preserved, so ``{a{b}`` becomes ``{a``.
    """
    # A single regex pass removes the innermost segments, which covers nearly all cases.
    remaining = F.regexp_replace(text, r"\{[^{}]*+\}", "")
    pieces = F.regexp_extract_all(remaining, F.lit(r"[{}]|[^{}]++"), 0)
    is_nested = remaining.rlike(r"\A[^{]*+\{[^}]*+\}")
    return (
        F.when(~text.contains("{"), text)
        .when(is_nested, let(pieces, _join_outside_braces))
        .otherwise(remaining)
    )


def _join_outside_braces(pieces: Column) -> Column:
    """Concatenate the pieces outside all matched braces. Pairs are found by sorting and removed in one pass."""

    def sort_by_depth(positions: Column) -> Column:
        """Sort the braces at the given positions by nesting depth, so that matching braces are adjacent."""

        def get_brace_depths(
            indexed: Column, brace: str, depth_fn: Callable[[Column, Column], Column]
        ) -> Column:
            return F.transform(
                F.filter(indexed, lambda x: pieces[x.place] == brace),
                lambda x, i: F.struct(
                    depth_fn(i, x.before - i).alias("depth"), x.place.alias("place")
                ),
            )

        def get_sorted_depths(indexed: Column) -> Column:
            opening = get_brace_depths(
                indexed, "{", lambda opened, closed: opened - closed + 1
            )
            return F.sort_array(
                F.concat(
                    opening,
                    get_brace_depths(
                        indexed, "}", lambda closed, opened: opened - closed
                    ),
                )
            )

        return let(
            F.transform(
                positions,
                lambda pos, i: F.struct(pos.alias("place"), i.alias("before")),
            ),
            get_sorted_depths,
        )

    def get_matched_positions(braces: Column) -> Column:
        def is_matched(brace: Column, i: Column) -> Column:
            return (
                F.get(
                    braces, F.when(pieces[brace.place] == "{", i + 1).otherwise(i - 1)
                ).depth
                == brace.depth
            )

        return F.sort_array(F.filter(braces, is_matched).place)

    def concat_gaps(boundaries: Column) -> Column:
        def get_gap_text(boundary: Column, i: Column) -> Column:
            return F.when(
                i % 2 == 0,
                F.array_join(
                    F.slice(pieces, boundary + 2, boundaries[i + 1] - boundary - 1), ""
                ),
            )

        return F.concat_ws("", F.transform(boundaries, get_gap_text))

    positions = F.array_compact(
        F.transform(pieces, lambda piece, pos: F.when(piece.isin("{", "}"), pos))
    )
    outermost = F.filter(
        sort_by_depth(let(sort_by_depth(positions), get_matched_positions)),
        lambda x: x.depth == 1,
    ).place
    return let(
        F.concat(F.array(F.lit(-1)), outermost, F.array(F.size(pieces))), concat_gaps
    )


def mentions_video(media_type: Column) -> Column:
    """Return whether the media type contains "video" (case-sensitive). Null input returns false."""
    return F.coalesce(media_type.contains("video"), F.lit(False))


def follower_number(follower_count: Column) -> Column:
    """Parse a count such as ``1,204`` or ``1.1k`` into an exact integer. Return null if it is malformed."""
    cleaned = F.trim(F.replace(follower_count, F.lit(",")))
    amount = F.nullif(F.regexp_extract(cleaned, _FOLLOWER_COUNT, 1), F.lit("")).cast(
        "decimal(15,3)"
    )
    unit = F.regexp_extract(cleaned, _FOLLOWER_COUNT, 2)
    multiplier = (
        F.when(unit.isin("k", "K"), 1_000)
        .when(unit.isin("m", "M"), 1_000_000)
        .otherwise(1)
    )
    return F.floor(amount * multiplier).cast("bigint")


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary value, for use where only equality matters."""
    return F.unhex(F.sha2(value, 256))
