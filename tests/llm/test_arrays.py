"""Tests for the executor-side helpers, checked against plain Python."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from postlane.llm.arrays import coalesce_batches, searchsorted_rows, sort_keys
from postlane.llm.elias_fano import PackedNumbers, RisingNumbers, Trie
from postlane.llm.hash_set import HashSet
from postlane.llm.packets import compress, decompress, pack, unpack, unpack_in_chunks
from postlane.llm.shingle_sets import ShingleSets, spanning_forest
from postlane.llm.words import LETTERS_AND_DIGITS, NOT_WHITESPACE, Words
from tests.llm.corpus import ascii_lowercase, edge_case_rows, random_text


@pytest.mark.parametrize(
    ("alphabet", "word"),
    [
        (NOT_WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["between white space", "letters and digits"],
)
def test_tokens_match_regex_and_hash_without_collisions(alphabet, word):
    similar_words = " ".join(
        "a" * length + suffix for length in range(26) for suffix in ("", "b", "\0")
    )
    texts = [text for _, text in edge_case_rows()] + [
        "".join(f"a{chr(code_point)}" for code_point in range(300)),
        similar_words,
    ]
    words = Words.of(pa.array(["left out", *texts])[1:], alphabet)
    tokens = [token.decode() for token in words.spellings().to_pylist()]
    expected = [re.findall(word, ascii_lowercase(text)) for text in texts]
    assert [tokens[start:stop] for start, stop in pairwise(words.bounds)] == expected
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_coalesces_small_batches_until_target_size():
    batches = [
        pa.record_batch({"size": np.full(size, size)}) for size in (2, 0, 3, 9, 1, 0)
    ]
    assert [
        table["size"].to_pylist() for table in coalesce_batches(iter(batches), 4)
    ] == [[2, 2, 3, 3, 3], [9] * 9, [1]]
    assert list(coalesce_batches(iter(batches[1:2]), 4)) == []


def test_pack_unpack_round_trip():
    records = np.array(
        [[0, 127], [128, 2**63 - 1], *([2**bits - 1, 2**bits] for bits in range(63))]
    )
    packets = pack(records, np.array([0, 0, 2, 65]))
    unpacked, offsets = unpack(packets, 2)
    assert unpacked.tolist() == records.tolist() and offsets.tolist() == [0, 0, 2, 65]
    assert (
        unpack(packets[2:], 2)[0].tolist() == records[2:].tolist()
        and len(unpack(packets[:1], 2)[0]) == 0
    )


@pytest.mark.parametrize(
    ("rows", "top"), [(0, 1), (9, 1), (50_000, 300), (50_000, 2**63)]
)
def test_compression_and_chunked_unpack_round_trip(rows, top):
    records = np.random.default_rng(0).integers(top, size=(rows, 3))
    offsets = np.arange(11) * rows // 10
    assert np.array_equal(decompress(compress(records.T)), records.T)
    unpacked, unpacked_offsets = unpack_in_chunks(pack(records, offsets), 3)
    assert np.array_equal(unpacked, records) and np.array_equal(
        unpacked_offsets, offsets
    )


@pytest.mark.parametrize("step", [1, 2**37])
def test_sorts_and_searches_rows_even_if_composite_key_overflows(step):
    rows = np.random.default_rng(0).integers(6, size=(500, 4)) * step
    assert rows[np.argsort(sort_keys(*rows.T))].tolist() == sorted(rows.tolist())
    unique_rows = np.unique(rows, axis=0)
    assert (
        unique_rows[searchsorted_rows(unique_rows.T, rows.T)].tolist() == rows.tolist()
    )


@pytest.mark.parametrize("top", [1, 50, 10**4, 2**55])
def test_elias_fano_supports_random_access_and_successor_queries(top):
    rng = np.random.default_rng(top)
    values = np.sort(
        np.append(rng.integers(top, size=700), rng.integers(min(top, 40), size=300))
    )
    encoded = RisingNumbers.of(values)
    targets = np.concatenate([values, values + 1, rng.integers(3 * top, size=500)])
    assert (
        encoded[np.arange(1000)].tolist()
        == PackedNumbers.of(values)[np.arange(1000)].tolist()
        == values.tolist()
    )
    assert (
        encoded.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )
    assert 8 * (len(encoded.low.data) + len(encoded.high.data)) <= 1000 * (
        2.2 + max(np.log2(top / 1000), 0)
    )


def test_saved_trie_loads_zero_copy_and_matches_exactly_its_ngrams(tmp_path):
    rng = np.random.default_rng(0)
    windows = rng.integers(12, size=(3_000, 3))
    ngrams = [np.unique(windows[:100, :order], axis=0) for order in (1, 2, 3)]
    Trie.of([(level, level.sum(axis=1, keepdims=True)) for level in ngrams]).save(
        f"file:{tmp_path}/a trie"
    )
    allocated = pa.total_allocated_bytes()
    trie = Trie.open(f"file://{tmp_path}/a trie")
    assert pa.total_allocated_bytes() <= allocated
    for order, (rows, (values,)) in enumerate(trie.walk(windows), 1):
        stored_ngrams = set(map(tuple, ngrams[order - 1]))
        assert rows.tolist() == [
            row
            for row, window in enumerate(windows)
            if tuple(window[:order]) in stored_ngrams
        ]
        assert values.tolist() == windows[rows, :order].sum(axis=1).tolist()


def test_block_overlaps_count_rare_and_frequent_shingles():
    rng = random.Random(0)
    texts = [random_text(rng, rng.randrange(60)) for _ in range(100)]
    shingle_sets = ShingleSets.of(pa.array(texts), 2)
    expected_sets = [set(pairwise(text.split())) or set(text.split()) for text in texts]
    overlaps = shingle_sets.take(np.arange(70)).overlaps(
        shingle_sets.take(np.arange(40, 100))
    )
    assert overlaps.tolist() == [
        [len(left & right) for right in expected_sets[40:]]
        for left in expected_sets[:70]
    ]


def test_spanning_forest_has_n_minus_one_edges_per_component():
    nodes = np.random.default_rng(0).permutation(60)
    edges = np.array(
        [
            *pairwise(nodes[:40]),
            *((src, dst) for src in nodes[40:55] for dst in nodes[40:55]),
        ]
    )
    forest = spanning_forest(edges[:, 0], edges[:, 1], 60)
    assert (
        len(forest) == 39 + 14
        and set(forest) >= set(range(39))
        and set(edges[forest].ravel()) == set(nodes[:55])
    )


@pytest.mark.parametrize("members", [[], [0, 5, 2**64 - 1]])
def test_hash_set_finds_only_its_members(members):
    queries = [5, 6, 2**64 - 2, 2**64 - 1, 0]
    query_indices, member_indices = HashSet(np.array(members, np.uint64)).find(
        np.array(queries, np.uint64)
    )
    assert (
        [queries[i] for i in query_indices]
        == [members[i] for i in member_indices]
        == [n for n in queries if n in members]
    )
