"""Tests for corpus mixing: per-source targets and sampling."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postlane.llm.mixing import CorpusMix, MixConfig, assign_cyclic_weights
from postlane.operators import skew
from tests.llm.corpus import make_documents_df, edge_case_rows, tokenise
from tests.samples import to_multiset, make_df, records


def weights(spark, **weight_by_source):
    return make_df(
        spark, list(weight_by_source.items()), "source string, weight double"
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark,
        [(0, "", source) for source in ("b", None, "B", "é", "", "b", "a10", "a2")],
    )
    expected = {"": 5, "B": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == expected


def test_redistributes_excess_from_capped_sources_and_meets_targets_within_tolerance(
    spark, monkeypatch, many_tasks
):
    doc_counts = {"a": 10, "b": 130, "c": 400, "d": 400, "unlisted": 60}
    rows = [
        (n, "w " * (5 + 10 * (n % 2)), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    weights_df = weights(spark, a=5, b=1, c=2, d=1)
    config = MixConfig(volume=1.2)
    allocation = records(
        CorpusMix(make_documents_df(spark, rows), weights_df, config).allocation()
    )
    sampled_words = defaultdict(int)
    for row in allocation:
        sampled_words[row["source_size"], round(row["target"])] += row["taken"]
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
    assert set(sampled_words) == {
        (100, 200),
        (1300, 2600),
        (4000, 6133),
        (4000, 3067),
        (600, 0),
    }
    assert all(
        abs(word_count - target) <= 8
        for (_, target), word_count in sampled_words.items()
    )

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert to_multiset(
        CorpusMix(make_documents_df(spark, rows[::-1]), weights_df, config).allocation()
    ) == to_multiset(allocation)


def test_sample_is_prefix_of_pareto_order(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        [(doc_id, "w " * rng.choice([1, 2, 3, 40]), "a") for doc_id in range(2_000)],
    )
    hash_by_id = dict(
        docs_df.select(
            "doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 12)
        ).collect()
    )
    rows = records(
        CorpusMix(
            docs_df,
            weights(spark, a=1),
            MixConfig(volume=0.3, length_damping=1, seed=7),
        ).allocation()
    )

    def pareto_rank(row):
        uniform = hash_by_id[row["doc_id"]] / 2**52
        return (
            uniform
            / (1 - uniform)
            * max(row["size"] * len(rows) / row["source_size"], 1)
        )

    remaining_words = rows[0]["target"]
    for row in sorted(rows, key=pareto_rank):
        assert row["copies"] == (remaining_words >= row["size"] / 2)
        remaining_words -= row["size"]
    sampled_by_size = Counter(row["size"] for row in rows if row["copies"])
    assert 0 < sampled_by_size[40] < 0.7 * sampled_by_size[1]


def test_edge_case_rows_are_emitted_intact_once_per_epoch(spark):
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), (1, " ", "without words")]
    ).withColumn("epoch", F.lit("replaced"))
    mix = CorpusMix(docs_df, assign_cyclic_weights(docs_df, [1]), MixConfig(volume=5))
    assert to_multiset(mix.allocation(), "doc_id", "taken") == Counter(
        (doc_id, 2 * len(tokenise(text)))
        for doc_id, text in [*edge_case_rows(), (1, " ")]
    )
    expected = [
        row | {"epoch": epoch}
        for row in records(docs_df)
        if tokenise(row["text"])
        for epoch in (1, 2)
    ]
    assert mix.rows().columns == docs_df.columns and to_multiset(
        mix.rows()
    ) == to_multiset(expected)
