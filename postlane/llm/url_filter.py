"""URL filtering with listed rules and with association rules mined from labelled URLs by FP-growth.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased, and the path
continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Such a URL has no tokens, matches
no rule and is allowed. Classification is row by row and needs no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, islice

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.llm.documents import lower_ascii, null_to_empty
from postlane.operators.skew import get_num_shuffle_partitions
from postlane.scratch import Materialiser, working_tables

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[^\x00-\x60\x7B-\x7F]+"
_CANDIDATES_SCHEMA = "tokens string, rarest_part double, is_long boolean, allowed bigint, blocked bigint, urls bigint"
_CANDIDATE_BATCH_SIZE = 1 << 15

# Itemsets that can still be extended into a longer rule, mapped to the number of URLs that contain them.
ExtendableItemsets = dict[tuple[str, ...], float]


@dataclass(frozen=True)
class ListedRule:
    """A rule that applies its verdict to paths starting with ``path`` on the host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MinedRule:
    """An association rule for URLs containing all its tokens. ``support`` counts the labelled matches that agree."""

    verdict: str
    tokens: tuple[str, ...]
    support: int
    confidence: float

    @property
    def precedence(self) -> tuple:
        """Sort key that puts higher confidence first and breaks ties by putting allow before block."""
        return -self.confidence, self.verdict, -self.support, self.tokens


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    ``min_support`` is a fraction of the labelled URLs. ``min_coverage`` is the fraction of a rule's matching URLs that
    must be labelled; it prevents labels from a narrow subset of the web from being generalised to the rest.
    FP-growth enumerates every subset of a frequent URL, so it only gets URLs with up to ``tokens_per_url`` frequent
    tokens. Itemsets in longer URLs are counted level by level; the cutoff does not affect the resulting rules.
    """

    min_support: float = 0.005
    min_examples: int = 20
    min_confidence: float = 0.95
    min_coverage: float = 0.5
    max_rule_tokens: int = 3
    tokens_per_url: int = 8


def extract_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct letter sequences in host, path and query, prefixed by component, as in ``host:casino``."""
    lowered = lower_ascii(null_to_empty(url))

    def extract_tokens(component: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.regexp_extract(lowered, _URL_PARTS_PATTERN, group),
            F.lit(_TOKEN_PATTERN),
            0,
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def match_listed_rules(
    host: Column, path: Column, rules: Sequence[ListedRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Ties go to the first one listed."""
    match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.name))):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        match = F.when(is_match, result).otherwise(match)
    return match


def mine_rules(
    urls: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine rules, sorted by precedence, from a DataFrame with ``url`` and a ``label`` of allow, block or null.

    Rows are deduplicated on both columns. A rule is pruned if a subset of its tokens gives the same verdict with at
    least the same confidence.
    """
    with working_tables() as materialise:
        label = F.when(F.col("label").isin(ALLOW, BLOCK), F.col("label")).alias("label")
        examples = materialise(
            urls.select("url", label)
            .distinct()
            .select(tokenize_url(F.col("url")).alias("tokens"), "label")
        )
        total_labelled = examples.where(F.col("label").isNotNull()).count()
        min_count = max(config.min_examples, config.min_support * total_labelled, 1)
        if total_labelled < min_count:
            return []
        baskets = materialise(_build_baskets(examples, min_count, config))
        mined = [
            *_mine_short_url_rules(baskets, min_count, config),
            *_mine_long_url_rules(baskets, min_count, config, materialise),
        ]
        candidates = list({rule.tokens: rule for rule in mined}.values())
        counts = _count_matches(examples, candidates)

    rules = []
    for rule_idx, rule in enumerate(candidates):
        support = counts[rule_idx, rule.verdict]
        num_labelled = counts[rule_idx, ALLOW] + counts[rule_idx, BLOCK]
        is_covered = num_labelled >= config.min_coverage * (
            num_labelled + counts[rule_idx, None]
        )
        if is_covered and support >= max(
            min_count, config.min_confidence * num_labelled
        ):
            rules.append(
                replace(rule, support=support, confidence=support / num_labelled)
            )
    return sorted(_drop_implied_rules(rules), key=lambda rule: rule.precedence)


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add ``host``, ``path``, the listed ``rule``, the ``mined_rule`` and the ``verdict`` to a DataFrame with ``url``.

    A matching listed rule takes precedence, then the first matching mined rule; otherwise the URL is allowed.
    Existing columns with these names are overwritten.
    """
    index = _InvertedIndex(mined_rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def find_first_match(baskets: pa.Array) -> pa.Array:
        rule_idx = pa.array(
            [
                min(index.matches(tokens), default=None)
                for tokens in baskets.to_pylist()
            ],
            pa.int32(),
        )
        return pa.StructArray.from_arrays(
            [index.names.take(rule_idx), index.verdicts.take(rule_idx)],
            ["rule", "verdict"],
        )

    url = F.col("url")
    listed_match = match_listed_rules(F.col("host"), F.col("path"), listed_rules)
    mined_match = find_first_match(tokenize_url(url))
    verdict = F.coalesce(listed_match["verdict"], mined_match["verdict"], F.lit(ALLOW))
    parsed = pages.withColumns({"host": extract_host(url), "path": path_of(url)})
    return parsed.withColumns(
        {
            "rule": listed_match["rule"],
            "mined_rule": mined_match["rule"],
            "verdict": verdict,
        }
    )


class _InvertedIndex:
    """Indexes each rule by whichever of its tokens occurs in the fewest rules."""

    def __init__(self, rules: Sequence[MinedRule]) -> None:
        self.names = pa.array([" & ".join(rule.tokens) for rule in rules], pa.string())
        self.verdicts = pa.array([rule.verdict for rule in rules], pa.string())
        token_counts = Counter(token for rule in rules for token in rule.tokens)
        self._postings = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            self._postings[min(rule.tokens, key=token_counts.get)].append(
                (rule_idx, frozenset(rule.tokens))
            )

    def matches(self, tokens: list[str]) -> list[int]:
        """Return the indices of the rules whose tokens are all in ``tokens``."""
        token_set = set(tokens)
        return [
            idx
            for token in token_set
            for idx, required in self._postings.get(token, ())
            if required <= token_set
        ]


def _count_matches(examples: DataFrame, rules: Sequence[MinedRule]) -> Counter:
    """Count matching URLs by rule index and label."""
    index = _InvertedIndex(rules)

    @F.arrow_udf("array<int>")
    def find_matches(baskets: pa.Array) -> pa.Array:
        return pa.array(map(index.matches, baskets.to_pylist()), pa.list_(pa.int32()))

    matches = (
        examples.select(F.explode(find_matches("tokens")).alias("rule"), "label")
        .groupBy("rule", "label")
        .count()
    )
    return Counter(
        {(rule_idx, label): num_urls for rule_idx, label, num_urls in matches.collect()}
    )


def _build_baskets(
    examples: DataFrame, min_count: float, config: MiningConfig
) -> DataFrame:
    """Return each URL's ``label``, its sorted frequent ``tokens`` and an ``is_long`` flag."""
    is_labelled = F.col("label").isNotNull()
    token_counts = (
        examples.where(is_labelled)
        .select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
    )
    frequent = {
        row.token for row in token_counts.where(F.col("count") >= min_count).collect()
    }

    @F.arrow_udf("array<string>")
    def keep_frequent_tokens(baskets: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(frequent.intersection(tokens)) for tokens in baskets.to_pylist()],
            pa.list_(pa.string()),
        )

    baskets = examples.select(keep_frequent_tokens("tokens").alias("tokens"), "label")
    return baskets.withColumn(
        "is_long", is_labelled & (F.size("tokens") > config.tokens_per_url)
    )


def _mine_short_url_rules(
    baskets: DataFrame, min_count: float, config: MiningConfig
) -> list[MinedRule]:
    """Mine rules from the short URLs with FP-growth. This finds all rules whose tokens never co-occur in a long URL."""
    items = baskets.where("label IS NOT NULL AND NOT is_long").selectExpr(
        "array_append(tokens, label) AS items"
    )
    if (total := items.count()) < min_count:
        return []
    itemsets = FPGrowth(minSupport=(min_count - 0.5) / total).fit(items).freqItemsets
    labels = F.lit([ALLOW, BLOCK])
    split_itemsets = itemsets.select(
        F.sort_array(F.array_except("items", labels)).alias("tokens"),
        F.get(F.array_intersect("items", labels), 0).alias("verdict"),
        "freq",
    )
    majority_verdict = F.max(
        F.when(F.col("verdict").isNotNull(), F.struct("freq", "verdict"))
    ).alias("best")
    candidates = split_itemsets.where(
        F.size("tokens").between(1, config.max_rule_tokens)
    )
    totals = candidates.groupBy("tokens").agg(
        F.max("freq").alias("urls"), majority_verdict
    )
    rules = totals.selectExpr(
        "best.verdict", "tokens", "best.freq", "best.freq / urls AS confidence"
    )
    rows = rules.where(F.col("confidence") >= config.min_confidence).collect()
    return [
        MinedRule(verdict, tuple(tokens), support, confidence)
        for verdict, tokens, support, confidence in rows
    ]


def _mine_long_url_rules(
    baskets: DataFrame,
    min_count: float,
    config: MiningConfig,
    materialise: Materialiser,
) -> Iterator[MinedRule]:
    """Mine the rules whose tokens co-occur in some long URL, counting level by level (Apriori) over all URLs.

    An itemset is extended unless every rule derived from it would be pruned anyway: if it lacks support, if it is
    already a rule with 100% confidence, or if it matches the same URLs as one of its subsets.
    """
    if baskets.where("is_long").isEmpty():
        return
    label, num_allowed, num_blocked, num_urls = map(
        F.col, ("label", "allowed", "blocked", "urls")
    )
    basket_counts = baskets.groupBy("tokens").agg(
        F.max("is_long").alias("is_long"),
        F.count_if(label == ALLOW).alias("allowed"),
        F.count_if(label == BLOCK).alias("blocked"),
        F.count("*").alias("urls"),
    )
    basket_counts = materialise(
        basket_counts.repartition(get_num_shuffle_partitions(baskets.sparkSession))
    )
    sums = [F.sum(name).alias(name) for name in ("allowed", "blocked", "urls")]
    support = F.greatest(num_allowed, num_blocked)
    num_labelled = num_allowed + num_blocked
    majority_verdict = F.when(num_allowed > num_blocked, ALLOW).otherwise(BLOCK)
    is_rule = (support >= config.min_confidence * num_labelled) & (
        num_labelled >= config.min_coverage * num_urls
    )

    extendable = {(): math.inf}
    for size in range(1, config.max_rule_tokens + 1):
        candidates = basket_counts.mapInArrow(
            partial(_generate_candidates, size=size, extendable=extendable),
            _CANDIDATES_SCHEMA,
        )
        totals = candidates.groupBy("tokens", "rarest_part").agg(
            F.max("is_long").alias("is_long"), *sums
        )
        itemsets = materialise(
            totals.where(
                F.col("is_long")
                & (support >= min_count)
                & (num_urls < F.col("rarest_part"))
            )
        )
        rules = (
            itemsets.where(is_rule)
            .select(majority_verdict, "tokens", support, support / num_labelled)
            .collect()
        )
        yield from (
            MinedRule(verdict, tuple(tokens.split(" ")), *metrics)
            for verdict, tokens, *metrics in rules
        )
        frontier = itemsets.where(~is_rule | (support < num_labelled))
        if size == config.max_rule_tokens or not (
            frontier_rows := frontier.select("tokens", "urls").collect()
        ):
            return
        extendable = extendable | {
            tuple(row.tokens.split(" ")): float(row.urls) for row in frontier_rows
        }


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], size: int, extendable: ExtendableItemsets
) -> Iterator[pa.RecordBatch]:
    """Emit a row with a basket's counts for each of its candidate itemsets. Batches stay bounded for any basket size."""
    for batch in batches:
        candidates = (
            (row, *candidate)
            for row, tokens in enumerate(batch["tokens"].to_pylist())
            for candidate in _extend_itemsets(tokens, size, extendable)
        )
        counts = batch.drop_columns("tokens")
        while chunk := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            rows, tokens, min_subset_counts = map(pa.array, zip(*chunk))
            yield counts.take(rows).add_column(0, "tokens", tokens).add_column(
                1, "rarest_part", min_subset_counts
            )


def _extend_itemsets(
    tokens: list[str],
    size: int,
    extendable: ExtendableItemsets,
    prefix: tuple[str, ...] = (),
) -> Iterator[tuple[str, float]]:
    """Yield each itemset whose subsets are all extendable, space-separated, with the URL count of its rarest subset."""
    if len(prefix) + 1 < size:
        tokens = [token for token in tokens if (*prefix, token) in extendable]
        for i, token in enumerate(tokens):
            yield from _extend_itemsets(
                tokens[i + 1 :], size, extendable, (*prefix, token)
            )
        return
    for token in tokens:
        if min_subset_count := min(
            extendable.get(subset, 0)
            for subset in combinations((*prefix, token), size - 1)
        ):
            yield " ".join((*prefix, token)), min_subset_count


def _drop_implied_rules(rules: list[MinedRule]) -> list[MinedRule]:
    confidence = {(rule.verdict, rule.tokens): rule.confidence for rule in rules}

    def is_implied(rule: MinedRule) -> bool:
        subsets = (
            subset
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
        return any(
            confidence.get((rule.verdict, subset), 0) >= rule.confidence
            for subset in subsets
        )

    return [rule for rule in rules if not is_implied(rule)]
