"""Tests for near-duplicate detection, checked against an all-pairs comparison in plain Python."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from postlane.llm import jaccard_join
from postlane.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from postlane.operators import skew
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text, tokenise
from tests.samples import to_multiset, column


def shingle_set(text, width):
    words = tokenise(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(rows, similarity):
    doc_counts = Counter((doc_id, text or "") for doc_id, text in rows)
    shingles = {doc: shingle_set(doc[1], similarity.words) for doc in doc_counts}
    groups = {doc: {doc} for doc in doc_counts}
    for left, right in combinations(doc_counts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    component_ids = {
        doc: min({doc_id for doc_id, _ in group} - {None}, default=None)
        for doc, group in groups.items()
    }
    return Counter(
        (doc[0], doc_counts[doc], len(shingles[doc]), component_ids[doc])
        for doc in doc_counts
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), 10**6
        ).split()
    return " ".join(words)


def make_near_duplicates(rng):
    """Generate near duplicates above and below any threshold, a chain of cumulative edits, and templated texts."""
    texts = []
    for length in (3, 8, 20, 60, 60, 200):
        base_text = random_text(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(2 + length // 12))
            for _ in range(25)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    template = random_text(rng, 50)
    texts += [f"{template} {random_text(rng, rng.randrange(25))}" for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(5, 80, block_rows=4),
        SimilarityConfig(1, 60, block_shingles=200),
        SimilarityConfig(2, 100),
    ],
    ids=["one block", "few rows a block", "few shingles a block", "equal sets"],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", similarity.block_rows)
    rows = make_near_duplicates(random.Random(similarity.words)) + edge_case_rows()
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), similarity)
    assert to_multiset(
        groups_df, "doc_id", "repeats", "n_shingles", "component_id"
    ) == brute_force(rows, similarity)


def test_each_similar_pair_of_distinct_shingle_sets_is_returned_once(spark):
    rows = make_near_duplicates(random.Random(9)) + [(-1, None)]
    edges_df, nodes_df = find_similar_pairs(
        make_documents_df(spark, rows),
        SimilarityConfig(words=3, percent=70, block_rows=8),
    )
    shingles = {
        node: shingle_set(dict(rows)[doc_id], 3)
        for doc_id, node in to_multiset(nodes_df, "doc_id", "node")
    }
    pairs = [
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    ]
    assert nodes_df.count() == len(rows) > len(shingles) == len(set(shingles.values()))
    assert to_multiset(edges_df) == {
        (a, b, overlap / union): 1
        for a, b, overlap, union in pairs
        if 100 * overlap >= 70 * union
    }


def test_pair_exactly_at_threshold_is_deduplicated_to_one_complete_row(spark):
    def make_text(prefix, length):
        return " ".join(f"{prefix}{i}" for i in range(length))

    rows = [
        (2, make_text("a", 100)),
        (1, make_text("a", 85)),
        (1, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    docs_df = make_documents_df(spark, [*rows, (5, None), (6, None)])
    deduplicated_df = drop_near_duplicates(
        docs_df, SimilarityConfig(words=1, percent=85)
    )
    assert deduplicated_df.columns == docs_df.columns and sorted(
        column(deduplicated_df, "doc_id")
    ) == [1, 3, 4, 5, 6]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = random_text(random.Random(0), 150)
    pair_counts = []
    original_product = jaccard_join._product

    def spy_product(candidates_df, *args):
        side_counts = to_multiset(candidates_df, "is_left", "is_right")
        pair_counts.append(
            (side_counts[True, False] + side_counts[True, True])
            * (side_counts[False, True] + side_counts[True, True])
        )
        return original_product(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_product", spy_product)
    groups_df = find_near_duplicate_groups(
        make_documents_df(
            spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(3_000)]
        )
    )
    assert (
        to_multiset(groups_df, "component_id") == {(0,): 3_000}
        and sum(pair_counts) < 2 * 3_000
    )


@pytest.mark.parametrize("percent", [1, 50, 85, 100])
def test_prefixes_meet_minimum_overlap_even_if_all_rare_shingles_differ(percent):
    similarity = SimilarityConfig(percent=percent)
    left_sizes, right_sizes = (
        sizes.ravel() for sizes in np.meshgrid(np.arange(1, 400), np.arange(1, 400))
    )
    overlap = -(-percent * (left_sizes + right_sizes) // (100 + percent))
    prefix_overlap = np.minimum(
        *(
            similarity.prefix_size(size) - (size - overlap)
            for size in (left_sizes, right_sizes)
        )
    )
    assert (
        (prefix_overlap >= similarity.least_shared(left_sizes))
        | (overlap > np.minimum(left_sizes, right_sizes))
    ).all()
    assert (similarity.least_shared(left_sizes) >= 1).all() and (
        similarity.prefix_size(left_sizes) <= left_sizes
    ).all()
