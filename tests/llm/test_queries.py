"""Tests for the corpus queries and pipeline against a snapshot, synthetic cases and empty tables."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from postlane.llm import queries
from postlane.llm.language_model import SmoothingConfig
from tests.duck import sql_records, sql_table
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    DOCUMENT_SCHEMA,
    edge_case_rows,
    random_text,
)
from tests.llm.test_language_model import ReferenceLanguageModel
from tests.llm.test_personal_data import expected_pattern_spans
from tests.samples import add_parquet, to_multiset, get_physical_plan, records

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}
REFERENCE_SQL_BY_QUERY = {
    queries.line_dedup: queries.TEXTS_WITHOUT_COMMON_LINES_SQL,
    queries.jaccard_join: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.decontamination: queries.BENCHMARK_HITS_SQL,
    queries.exact_dedup: queries.EXACT_GROUPS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.source_mix,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.personal_data,
    queries.language_model_scores,
    corpus_pipeline.run,
]


def write_tables(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        add_parquet(
            folder / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(schema)
        )
    return str(folder)


def assign_fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in sql_records(folder, "SELECT * FROM documents")
    }


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    result_df = query(spark, str(folder))
    expected = sql_table(folder, REFERENCE_SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected.to_pylist())


@pytest.mark.parametrize("query", [*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_predicts_true_labels_when_held_out_labels_are_flipped(
    spark, data_root, tmp_path, query, label, folds, held_out
):
    labels = sql_records(data_root / "sf0.1", "SELECT * FROM labels")
    flipped_labels = [
        row | {label: 1 - row[label]} if assign_fold(row, folds) == held_out else row
        for row in labels
    ]
    add_parquet(
        tmp_path / "labels.parquet",
        flipped_labels,
        StructType.fromDDL(SCHEMAS["labels"]),
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    result_df = query(spark, str(tmp_path))
    assert "Exchange" not in get_physical_plan(result_df)
    predictions = {row["doc_id"]: row for row in records(result_df)}
    assert all(
        row["held_out"] == (assign_fold(row, folds) == held_out)
        for row in predictions.values()
    )
    confusion_matrix = Counter(
        (row[label], predictions[row["doc_id"]]["predicted"])
        for row in labels
        if assign_fold(row, folds) == held_out
    )
    assert (
        confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    )


def test_pii_spans_are_counted_and_hashed(spark, folder, texts):
    for row in records(queries.personal_data(spark, str(folder))):
        spans = expected_pattern_spans(texts[row["doc_id"]])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("identifier")
            )
            == serialized_spans
        )
        assert +Counter(
            {pii_type: row[f"n_{pii_type}"] for pii_type in queries.PII_PATTERNS}
        ) == Counter(pii_type for pii_type, _, _ in spans)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, folder, texts
):
    rows = records(queries.language_model_scores(spark, str(folder)))
    reference_model = ReferenceLanguageModel(
        [texts[row["doc_id"]] for row in rows if assign_fold(row, 7) != 2],
        SmoothingConfig(),
    )
    held_out_rows = [row for row in rows if row["held_out"]]
    assert len(rows) == len(texts)
    assert {(assign_fold(row, 7), row["train_tokens"]) for row in held_out_rows} == {
        (2, reference_model.seen[()])
    }
    for row in held_out_rows:
        reference_model.check(row, texts[row["doc_id"]])
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )


def test_url_verdicts_match_listed_rules_and_source_mix_reaches_target_size(
    spark, folder
):
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for rule, verdict in to_multiset(
        queries.url_verdicts(spark, str(folder)), "rule", "verdict"
    ):
        assert (
            verdict == verdict_by_rule[rule]
            if rule
            else verdict in verdict_by_rule.values()
        )
    sampled_size, input_size = (
        queries.source_mix(spark, str(folder))
        .agg(F.sum("taken"), F.sum("size"))
        .first()
    )
    assert sampled_size / input_size == pytest.approx(1.5, rel=0.01)


def test_pipeline_removes_duplicate_toxic_and_contaminated_docs_and_keeps_clean_docs(
    spark, tmp_path
):
    rng = random.Random(0)
    clean_docs = {doc_id: random_text(rng, 120) for doc_id in range(100, 400)}
    benchmark_text = random_text(rng, 30, 10**6)
    # "zork" is a synthetic placeholder for abusive language.
    toxic_docs = {
        doc_id: random_text(rng, 120) + " zork" * 3 for doc_id in range(400, 460)
    }
    injected_docs = {
        1: clean_docs[100].upper(),
        500: clean_docs[101] + " edited",
        501: f"{random_text(rng, 99)} {benchmark_text}",
    }
    rows = [
        *clean_docs.items(),
        *toxic_docs.items(),
        *injected_docs.items(),
        *(row for row in edge_case_rows() if len(row[1] or "") < 999),
    ]
    folder = write_tables(
        tmp_path,
        documents=[(*row, "web", *COLLIDING_COLUMNS) for row in rows],
        labels=[
            (doc_id, 1, int(doc_id in toxic_docs))
            for doc_id in [*clean_docs, *toxic_docs][::2]
        ],
        benchmark=[(1, benchmark_text)],
    )
    mix_df = corpus_pipeline.run(spark, folder)
    assert mix_df.columns == [*re.findall(r"(\w+) \w+", DOCUMENT_SCHEMA), "epoch"]
    doc_counts = to_multiset(mix_df.where("doc_id BETWEEN 0 AND 999"), "doc_id", "text")
    assert set(doc_counts) == set(clean_docs.items()) and set(doc_counts.values()) == {
        1,
        2,
    }
    assert set(to_multiset(mix_df, "doc_id", "text", "epoch").values()) == {1}
