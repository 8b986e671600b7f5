"""PII detection by bootstrapped contextual extraction (Brin, 1998; Agichtein and Gravano, 2000).

Well-formed email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as seeds.
Lexical patterns are built from the words around each *mention*, which is anything that looks like an identifier.
Confidence then propagates through the graph of patterns and values: a pattern is trusted if most of its values are,
and a value if it occurs with a trusted pattern. Trusted patterns detect identifiers that match no known format.

Only DataFrame functions are used, and detection scans the text once without shuffling it. Offsets are zero-based code
point positions with exclusive ends. Null or empty text has no spans. Duplicate texts add no evidence.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.functions.binding import let
from postlane.llm.documents import (
    KEY,
    join_by_key,
    select_keyed_text,
    nest_rows_with_key,
)
from postlane.operators.skew import broadcast_or_salted_join
from postlane.scratch import Materialiser, materialise, working_tables

DISCOVERED_KIND = "identifier"

# Known PII formats. Possessive quantifiers and lookbehinds keep matching linear on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = (*PII_PATTERNS, DISCOVERED_KIND)

# Alphanumeric runs joined by punctuation, or digits joined by spaces, containing at least one digit or @.
_MENTION_PATTERN = (
    r"(?<![\p{L}0-9._%+/-])(?=[\p{L}._%+/-]*+[0-9@]|\([0-9]++\))[+(]?[\p{L}0-9]++"
    r"(?:(?:[@._%+/-]|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))[\p{L}0-9]++)*+"
)
_MENTION_LENGTHS = (7, 254)
_CONTEXT_CHARACTERS = 48
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"
_CUMSUM_CHUNK_SIZE = 128


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern is trusted once it has ``min_support`` distinct scored values and its confidence reaches
    ``min_confidence``. Confidence is the sum of its values' belief scores divided by the number of values plus one.
    Seeds score 1, and other values score ``decay`` times the confidence of their best pattern, so confidence decays
    over the ``rounds``.
    """

    rounds: int = 3
    min_support: int = 5
    min_confidence: float = 0.7
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``KEY`` and PII ``spans`` (``kind``, ``start``, ``end``), sorted by start and then kind.

    Each known format yields its leftmost non-overlapping matches, excluding those that fail validation: IP octets must
    be at most 255, cards need 12 to 19 digits and a valid Luhn checksum, and phone numbers need 9 to 15 digits. Spans
    found by bootstrapping have the kind ``DISCOVERED_KIND``.
    """
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("")
    matches = let(
        text,
        lambda text: F.struct(
            _find_known_spans(text).alias("known"),
            _extract_mentions(text).alias("mentions"),
        ),
    )
    scanned = materialise(
        select_keyed_text(docs).select(*KEY, F.inline(F.array(matches)))
    )
    mentions = scanned.select(*KEY, F.inline("mentions")).withColumn(
        "pattern", F.explode("patterns")
    )
    with working_tables() as store:
        trusted_patterns = _learn_trusted_patterns(mentions, config, store)
        candidates = mentions.where(~F.col("is_seed")).select(
            *KEY, "start", "end", "pattern"
        )
        matched_mentions = broadcast_or_salted_join(
            candidates, trusted_patterns, "pattern", [*KEY, "start"]
        ).where(F.col("confidence").isNotNull())
        spans = F.collect_set(_make_span(DISCOVERED_KIND, F.col("start"), F.col("end")))
        discovered = materialise(
            matched_mentions.groupBy(*KEY).agg(spans.alias("discovered"))
        )

    def label_span(span: Column) -> Column:
        return F.struct(
            F.lit(list(PII_KINDS))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    sorted_spans = F.sort_array(
        F.concat("known", F.coalesce("discovered", F.array().cast(_SPANS_TYPE)))
    )
    joined = join_by_key(scanned.select(*KEY, "known"), discovered, "left")
    return joined.select(*KEY, F.transform(sorted_spans, label_span).alias("spans"))


def mask_spans(docs: DataFrame, pii_spans: DataFrame) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a ``[kind]`` placeholder, preserving all other columns.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """
    text = F.col("row.text")

    def mask_span(acc: Column, span: Column) -> Column:
        segment = F.concat(
            F.substr(text, acc.end + 1, span.start - acc.end),
            F.lit("["),
            span.kind,
            F.lit("]"),
        )
        updated_text = F.when(
            span.start >= acc.end, F.concat(acc.text, segment)
        ).otherwise(acc.text)
        return F.struct(
            updated_text.alias("text"), F.greatest(acc.end, span.end).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    masked = F.aggregate(
        "spans",
        initial,
        mask_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
    joined = join_by_key(
        nest_rows_with_key(docs),
        pii_spans.where(F.size("spans") > 0).distinct(),
        "left",
    )
    return joined.select(
        F.col("row").withField("text", F.coalesce(masked, text)).alias("row")
    ).select("row.*")


def _learn_trusted_patterns(
    mentions: DataFrame, config: BootstrapConfig, store: Materialiser
) -> DataFrame:
    """Return each trusted ``pattern`` and its ``confidence``. Scores never decrease, so a pattern stays trusted."""
    edges = store(mentions.select("pattern", "value", "is_seed").distinct())

    def select_trusted_patterns(scored_edges: DataFrame) -> DataFrame:
        belief = (
            F.when(F.col("is_seed"), 1.0)
            .otherwise(F.col("belief"))
            .cast("decimal(9, 8)")
        )
        confidence = F.sum(belief).cast("double") / (F.count("*") + 1)
        patterns = scored_edges.groupBy("pattern").agg(
            F.count(belief).alias("support"), confidence.alias("confidence")
        )
        is_trusted = (F.col("support") >= config.min_support) & (
            F.col("confidence") >= config.min_confidence
        )
        return store(patterns.where(is_trusted).drop("support"))

    trusted_patterns = select_trusted_patterns(edges.withColumn("belief", F.lit(None)))
    for _ in range(config.rounds - 1):
        trusted_edges = broadcast_or_salted_join(
            edges.where(~F.col("is_seed")), trusted_patterns, "pattern", ["value"]
        ).dropna(subset="confidence")
        beliefs = store(
            trusted_edges.groupBy("value").agg(
                (F.max("confidence") * config.decay).alias("belief")
            )
        )
        trusted_patterns = select_trusted_patterns(
            broadcast_or_salted_join(edges, beliefs, "value", ["pattern"])
        )
    return trusted_patterns


def _make_span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(PII_KINDS.index(kind)).alias("rank"),
        end.alias("end"),
    )


def _find_known_spans(text: Column) -> Column:
    def find_spans(kind: str) -> Column:
        def to_valid_span(
            value: Column, end: Column, _before: Column, _after: Column
        ) -> Column:
            return F.when(
                _passes_check(kind, value), _make_span(kind, end - F.length(value), end)
            )

        return _map_matches(text, PII_PATTERNS[kind], to_valid_span)

    return F.concat(*map(find_spans, PII_PATTERNS))


def _extract_mentions(text: Column) -> Column:
    def build_mention(
        value: Column, end: Column, before: Column, after: Column
    ) -> Column:
        is_seed = F.lit(False)
        for kind, regex in PII_PATTERNS.items():
            is_seed = is_seed | F.when(
                value.rlike(rf"\A{regex}\z"), _passes_check(kind, value)
            ).otherwise(False)
        fields = {
            "value": value,
            "start": end - F.length(value),
            "end": end,
            "is_seed": is_seed,
        }
        fields["patterns"] = _build_context_patterns(before, after)
        mention = F.struct(*(field.alias(name) for name, field in fields.items()))
        return F.when(F.length(value).between(*_MENTION_LENGTHS), mention)

    return _map_matches(text, _MENTION_PATTERN, build_mention)


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two words and both adjacent words, as in ``call _ today``."""
    context_length = F.lit(_CONTEXT_CHARACTERS)

    def extract_words(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

    def build_patterns(preceding: Column) -> Column:
        last = F.get(preceding, 0)
        second_last = F.get(preceding, 1)
        following = F.get(extract_words(F.left(after, context_length)), 0)
        one_word_pattern = F.concat(last, F.lit(" _"))
        two_word_patterns = F.concat(
            second_last, F.lit(" "), one_word_pattern
        ), F.concat(one_word_pattern, F.lit(" "), following)
        return F.array_compact(F.array(one_word_pattern, *two_word_patterns))

    return let(
        F.reverse(extract_words(F.right(before, context_length))), build_patterns
    )


def _passes_check(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda octet: octet.rlike(r"\A0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
        )
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(
            False
        )
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        _array_sum(
            F.transform(
                F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), to_luhn_value
            )
        )
        % 10
        == 0
    )


def _map_matches(
    text: Column, regex: str, map_fn: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Apply ``map_fn(value, end, text_before, text_after)`` to each regex match and return the non-null results.

    Spark has no function for the offsets of all matches, so they are a cumulative sum of match and gap lengths.
    """

    def map_with_offsets(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            let(lengths, _array_cumsum),
            lambda ends: F.transform(
                matches, lambda value, i: map_fn(value, ends[i], gaps[i], gaps[i + 1])
            ),
        )

    def map_if_nonempty(matches: Column) -> Column:
        results = let(
            F.split(text, regex), lambda gaps: map_with_offsets(matches, gaps)
        )
        return F.when(F.size(matches) > 0, F.array_compact(results)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(regex), 0), map_if_nonempty)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _array_cumsum(numbers: Column) -> Column:
    """Compute an array's cumulative sum. Works in small chunks because appending to an array copies it."""

    def cumsum_from(start: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def cumsum_chunks(chunks: Column) -> Column:
        initial_sums = cumsum_from(F.lit(0), F.transform(chunks, _array_sum))
        chunk_cumsums = F.zip_with(
            chunks,
            initial_sums,
            lambda chunk, start: F.slice(
                cumsum_from(start, chunk), 2, _CUMSUM_CHUNK_SIZE
            ),
        )
        return F.flatten(F.array_compact(chunk_cumsums))

    chunk_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CUMSUM_CHUNK_SIZE))
    return let(
        F.transform(
            chunk_starts, lambda pos: F.slice(numbers, pos, _CUMSUM_CHUNK_SIZE)
        ),
        cumsum_chunks,
    )
