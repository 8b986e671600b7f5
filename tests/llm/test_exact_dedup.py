"""Tests for exact deduplication, checked against grouping by full text in plain Python."""

from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from postlane.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tests.llm.corpus import make_documents_df, ascii_lowercase, edge_case_rows
from tests.samples import to_multiset, column, records


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lowercase(text)].append(doc_id)
    return [(ids, max(set(ids) - {None}, default=None)) for ids in groups.values()]


def check(spark, rows, block_bytes):
    results = records(
        find_exact_duplicate_groups(make_documents_df(spark, rows), block_bytes)
    )
    actual = to_multiset(
        [row for row in results for _ in range(row["repeats"])],
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert actual == Counter(
        (doc_id, keep_id, len(ids))
        for ids, keep_id in expected_duplicate_groups(rows)
        for doc_id in ids
    )
    assert Counter(row["doc_id"] for row in results if row["kept"]) == Counter(
        keep_id for _, keep_id in expected_duplicate_groups(rows)
    )


@pytest.mark.parametrize(
    "hashes_collide", [False, True], ids=["sound hashes", "colliding hashes"]
)
def test_distinct_texts_are_not_grouped(
    spark, many_tasks, configure, monkeypatch, hashes_collide
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: (F.hash(*columns) % 2).cast("bigint")
        )
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("aAbé", repeat=length)
    ]
    check(spark, list(enumerate(texts)), block_bytes=2)


def test_groups_edge_case_rows(spark):
    check(spark, edge_case_rows(), block_bytes=40_000)


def test_keeps_one_complete_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "A"),
            (2, "a"),
            (2, "a"),
            (3, None),
            (None, ""),
            (4, "b"),
            (4, "c"),
            (None, "d"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df
    ) <= to_multiset(docs_df)
    assert Counter(column(deduplicated_df, "text")) == Counter(
        ["a", None, "b", "c", "d"]
    )
