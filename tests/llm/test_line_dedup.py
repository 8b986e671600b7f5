"""Tests for line-level deduplication, checked against document frequencies computed in plain Python."""

import random
from collections import Counter
from pathlib import Path

import pytest

from postlane.llm.documents import WHITESPACE
from postlane.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from postlane.operators import skew
from tests.llm.corpus import make_documents_df, ascii_lowercase, edge_case_rows
from tests.samples import to_multiset, get_physical_plan


def expected_line_dedup(rows, min_documents):
    def normalise(line):
        return ascii_lowercase(line).strip(WHITESPACE)

    distinct_docs = {(doc_id, text or "") for doc_id, text in rows}
    doc_frequencies = Counter(
        key
        for _, text in distinct_docs
        for key in set(map(normalise, text.split("\n"))) - {""}
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_frequencies[normalise(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_drops_common_lines_from_all_documents(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    lines = [
        "Menu",
        " menu\r",
        "\x0bMENU\t",
        "É",
        "é",
        " menu",
        "",
        " ",
        *(f"line {n}" for n in range(60)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(8))))
        for doc_id in range(60)
    ]
    rows += [
        *edge_case_rows(),
        (100, "only here\n" * 20),
        (101, "menu\nown\n" * 20_000),
    ]
    expected = Counter(expected_line_dedup(rows, 3))
    assert (
        to_multiset(drop_common_lines(make_documents_df(spark, rows), min_documents=3))
        == expected
    )


def test_index_compacts_by_level_and_resumes_after_restart(spark, work, many_tasks):
    def make_line_hashes(batch):
        return hash_lines(
            make_documents_df(
                spark, [(batch, f"footer\nline {batch}\nline {batch // 3}")]
            )
        )

    index = LineIndex(spark, work.path("index"), min_documents=2, fan_in=2)
    assert index.common().isEmpty()
    for batch in (0, 1, 1, 2):
        index.add(f"day {batch}", make_line_hashes(batch))
    assert [run.level for run in index.runs] == [1, 0] and len(
        list(Path(work.path("index")).glob("run-*"))
    ) == 2

    reopened = LineIndex(spark, work.path("index"), min_documents=2, fan_in=2)
    undecided_df = reopened.undecided(make_line_hashes(3))
    assert (
        get_physical_plan(undecided_df).count("SortMergeJoin LeftAnti")
        == get_physical_plan(undecided_df).count("Bucketed: true")
        == 2
    )
    assert undecided_df.count() == 2
    reopened.add("day 3", make_line_hashes(3))
    assert [run.level for run in reopened.runs] == [
        2
    ] and reopened.common().count() == 3
    with pytest.raises(ValueError, match="counts up to 2"):
        LineIndex(spark, work.path("index"), min_documents=5)
