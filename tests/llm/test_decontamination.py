"""Tests for benchmark decontamination, checked against a brute-force sliding-window search in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from postlane.llm import decontamination
from postlane.llm.decontamination import (
    SHARD_BYTES,
    find_benchmark_hits,
    drop_contaminated,
)
from postlane.llm.hash_set import BloomFilter
from postlane.llm.words import Words
from postlane.operators import skew
from tests.llm.corpus import (
    make_documents_df,
    ascii_lowercase,
    edge_case_rows,
    random_text,
)
from tests.samples import to_multiset, column, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string, words int"


def brute_force(rows, items, window):
    def split_words(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in (
                start
                for start in range(len(words) - width + 1)
                if words[start : start + width] in item_ids_by_ngram
            ):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids_by_ngram[words[start : start + width]]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def make_examples():
    rng = random.Random(0)
    items = [
        (item_id, random_text(rng, length, 10**5))
        for item_id, length in enumerate([1, 2, 3, 9, 10, 11] + [30] * 7)
    ]
    items += [
        (9, "É 🌿 under a used id"),
        (100, items[8][1]),
        items[7],
        (None, "no id"),
        (20, None),
        (21, "?!"),
    ]
    items.append((22, "la " * 500))
    rows = [
        (1000, "La, " * 3_000),
        (1001, "la " * 9),
        (1002, "la " * 9),
        (1003, "É_🌿 UNDER a\nused id, no id"),
    ]
    for doc_id in range(200):
        words = (rng.choice(items)[1] or "").split()
        passage = rng.choice([" ", ", ", "-"]).join(
            words[rng.randrange(3) :][: rng.randrange(8, 14)]
        )
        prefix, suffix = (random_text(rng, rng.randrange(3)) for _ in range(2))
        rows.append((doc_id, f"{prefix} {passage.title()} {suffix}"))
    return rows + [rows[3], (None, rows[3][1]), *edge_case_rows()], items


@pytest.mark.parametrize(
    ("window", "share_bytes"),
    [(10, SHARD_BYTES), (10, 1_500), (2, SHARD_BYTES), (2, 100)],
)
def test_hits_match_brute_force_with_one_or_many_shards(spark, window, share_bytes):
    rows, items = make_examples()
    hits_df = find_benchmark_hits(
        make_documents_df(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        window,
        share_bytes,
    )
    assert to_multiset(hits_df.drop("variant")) == Counter(
        brute_force(rows, items, window)
    )


@pytest.mark.parametrize("share_bytes", [SHARD_BYTES, 1_500])
def test_hash_collisions_cause_no_false_positives(spark, monkeypatch, share_bytes):
    monkeypatch.setattr(
        Words, "hashes", lambda words: words.lengths.astype(np.uint64) % np.uint64(2)
    )
    rows, items = make_examples()
    hits_df = find_benchmark_hits(
        make_documents_df(spark, rows[:100]),
        make_df(spark, items, BENCHMARK_SCHEMA),
        share_bytes=share_bytes,
    )
    assert to_multiset(hits_df.drop("variant")) == Counter(
        brute_force(rows[:100], items, 10)
    )


def test_corpus_is_scanned_twice_regardless_of_shard_count(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    rows, items = make_examples()
    rows += [(doc_id, f"{doc_id} {items[8][1]}") for doc_id in range(2_000, 2_300)]
    docs_df = make_documents_df(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    hits_df = find_benchmark_hits(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        make_df(spark, items, BENCHMARK_SCHEMA),
        share_bytes=300,
    )
    assert to_multiset(hits_df.drop("variant")) == Counter(brute_force(rows, items, 10))
    assert rows_read.value == 2 * len(rows)


def test_common_short_items_do_not_fan_out_documents_to_every_shard(spark, monkeypatch):
    rng = random.Random(0)
    routed_ids = []
    original_hits_by_tile = decontamination._hits_by_tile

    def spy_hits_by_tile(docs_df, items_df, routes_df, window):
        routed_ids.extend(column(routes_df, "doc_id"))
        return original_hits_by_tile(docs_df, items_df, routes_df, window)

    monkeypatch.setattr(decontamination, "_hits_by_tile", spy_hits_by_tile)
    words = [f"word{i}" for i in range(30)]
    items = list(enumerate(words + [random_text(rng, 30, 10**6) for _ in range(50)]))
    rows = [(doc_id, " ".join(words)) for doc_id in range(40)]
    hits_df = find_benchmark_hits(
        make_documents_df(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        share_bytes=500,
    )
    assert to_multiset(hits_df.drop("variant")) == Counter(brute_force(rows, items, 10))
    assert sorted(routed_ids) == list(range(40))


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a secret")]), ([(1, "some text"), (2, None)], [(1, "?!?!?!")])],
    ids=["no documents", "no windows"],
)
def test_sharded_search_handles_no_documents_or_no_ngrams(spark, rows, items):
    hits_df = find_benchmark_hits(
        make_documents_df(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        share_bytes=2,
    )
    assert to_multiset(hits_df.drop("variant")) == Counter(brute_force(rows, items, 10))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    members_df = make_df(
        spark, zip(hashes[:8_000].view(np.int64).tolist()), "hash bigint"
    )
    matched_indices = BloomFilter(members_df).passing(hashes)
    assert (
        matched_indices[:8_000].tolist() == list(range(8_000))
        and len(matched_indices) < 8_000 + 92_000 / 150
    )


@pytest.mark.parametrize(
    ("items", "kept_ids"), [([(1, "a secret")], [2, 2, 3]), ([], [1, 1, 2, 2, 3])]
)
def test_drops_only_contaminated_rows(spark, items, kept_ids):
    docs_df = make_documents_df(
        spark, [(1, "A secret!"), (2, "a secretary")] * 2 + [(3, None)]
    )
    filtered_df = drop_contaminated(docs_df, make_df(spark, items, BENCHMARK_SCHEMA))
    assert (
        filtered_df.columns == docs_df.columns
        and sorted(column(filtered_df, "doc_id")) == kept_ids
    )
