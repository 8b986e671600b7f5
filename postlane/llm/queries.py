"""Queries that run each corpus operator on a directory of tables with its production settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each as ``<name>.parquet``. Every query returns one row per input row,
with digests in place of texts and lists. Queries expressible in SQL are followed by their DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.decontamination import find_benchmark_hits
from postlane.llm.documents import KEY, join_by_key, select_keyed_text, lower_ascii
from postlane.llm.exact_dedup import find_exact_duplicate_groups
from postlane.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from postlane.llm.language_model import fit_and_score
from postlane.llm.line_dedup import drop_common_lines
from postlane.llm.mixing import CorpusMix, MixConfig, assign_cyclic_weights
from postlane.llm.personal_data import DISCOVERED_KIND, PII_PATTERNS, find_personal_data
from postlane.llm.quality import fit_quality
from postlane.llm.toxicity import ToxicityModel, fit_toxicity
from postlane.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    extract_host,
    classify_urls,
    match_listed_rules,
    mine_rules,
    path_of,
)

URL_RULES = (
    ListedRule(ALLOW, "com"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)

# Holdout split for each model, as (number of folds, held-out fold).
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (7, 2)

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+')"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int, held_out_fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to string, maps to the held-out fold. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold,
        F.lit(True),
    )


def _predict(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and a digest of each cleaned text."""
    cleaned = drop_common_lines(
        read_table(spark, folder, "documents"), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


TEXTS_WITHOUT_COMMON_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split),
keys AS (SELECT *, regexp_replace({_LOWERED_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
marked AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keys)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates, linking documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(words=4, percent=85)
    )
    exploded = groups.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
    return exploded.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 4], ' ')
                                  FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM split),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def build_production_mix(docs: DataFrame) -> CorpusMix:
    return CorpusMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a mix 1.5 times the size of the corpus."""
    return build_production_mix(read_table(spark, folder, "documents")).allocation()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(*QUALITY_FOLD)
    labels = (
        read_table(spark, folder, "labels")
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    return _predict(docs, held_out, fit_quality(docs, labels).score("text"))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the training folds. Negative labels are only used to estimate the class prior."""
    is_training = ~is_held_out(*TOXICITY_FOLD)
    labels = read_table(spark, folder, "labels").where(is_training)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(
        read_table(spark, folder, "documents").where(is_training),
        labels.where("toxic = 1"),
        prior,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = train_toxicity_model(spark, folder).score("text")
    return _predict(
        read_table(spark, folder, "documents"), is_held_out(*TOXICITY_FOLD), score
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. The listed rules supply the labels for mining rules that classify the other pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    url = F.col("url")
    labelled = pages.withColumn(
        "label",
        match_listed_rules(extract_host(url), path_of(url), URL_RULES)["verdict"],
    )
    classified = classify_urls(pages, URL_RULES, mine_rules(labelled))
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    hits = find_benchmark_hits(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        window=10,
    )
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_HITS_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM items WHERE width > 0),
widths AS (SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM docs),
runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM widths),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: counts by kind, a digest of the known-pattern spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    known_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, PII_PATTERNS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models fitted on the training folds."""
    model, scores = fit_and_score(
        read_table(spark, folder, "documents"), ~is_held_out(*LANGUAGE_FOLD)
    )
    held_out = (~F.col("is_training")).alias("held_out")
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    docs = read_table(spark, folder, "documents")
    digests = select_keyed_text(docs).select(
        *KEY, F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    )
    return join_by_key(digests, find_exact_duplicate_groups(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_SQL} AS lowered FROM documents) WINDOW same AS (PARTITION BY lowered)
"""
