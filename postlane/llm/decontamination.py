"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

A *window* is a run of consecutive words in a benchmark item, or the whole item if it is shorter. A document can only
contain a window if it has all of the window's shingles, so with shingles ordered by frequency the prefix filter needs
only the rarest one. The first pass counts the benchmark's shingles in the corpus. The second joins each document to
the prefixes, prunes candidates by length and position, and verifies the rest word by word. Hashes are only used to
generate candidates, so the result is exact.

A small benchmark is broadcast, which avoids shuffling the corpus. A large one is sharded (the ``share`` column), and
each document is routed to the shards with a candidate window, where the same two passes run. In both cases the
corpus is scanned twice.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Null texts have no words,
and items without words match nothing. Rows with the same ``item_id`` are treated as one item. An item with a null id
contributes to ``hit_words`` but not to ``item_ids``.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
    split_by_bytes,
)
from postlane.llm.documents import KEY, join_by_key, select_keyed_text, anti_join_by_key
from postlane.llm.hash_set import BloomFilter, HashSet
from postlane.llm.words import LETTERS_AND_DIGITS, Words, gram_hashes, shingles
from postlane.operators.skew import (
    broadcast_or_salted_join,
    broadcast_if_small,
    salted_left_join,
)
from postlane.scratch import Materialiser, materialise, working_tables

SHARD_BYTES = 8 << 20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1 << 19
_HITS_SCHEMA = "doc_id bigint, variant bigint, n_words bigint, hit_words array<bigint>, item_ids array<string>"


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    share_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``KEY``, ``n_words``, matched word positions (``hit_words``) and matching ``item_ids``.

    Both arrays are sorted, the ids as strings. The benchmark needs ``item_id`` and ``text`` columns, and is broadcast
    only if its text is smaller than ``share_bytes``. That threshold bounds task memory and never affects the result.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    is_short = F.regexp_count("text", F.lit(_WORD)) < window
    byte_counts = Counter(
        dict(items.groupBy(is_short).agg(F.sum(F.octet_length("text"))).collect())
    )
    if byte_counts.total() < share_bytes:
        return _find_hits_map_side(select_keyed_text(docs), items, window)

    # One- or two-word items can match most documents. Sharding short items separately limits document fan-out.
    num_shards = F.when(is_short, byte_counts[True] // share_bytes + 1).otherwise(
        byte_counts[False] // share_bytes + 1
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), num_shards) * 2 + is_short.cast(
        "int"
    )
    with working_tables() as materialiser:
        items = materialiser(items.withColumn("share", shard_id))
        word_counts, routes = _count_words_and_route_to_shards(
            select_keyed_text(docs), items, window, materialiser
        )
        routes = materialiser(_assign_tiles(routes, share_bytes // 2 + 1, materialiser))
        return materialise(
            _merge_shard_hits(
                word_counts,
                _hits_by_tile(select_keyed_text(docs), items, routes, window),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    contaminated = find_benchmark_hits(docs, benchmark, window).where(
        F.size("hit_words") > 0
    )
    return anti_join_by_key(docs, materialise(contaminated.select(*KEY).distinct()))


def _find_hits_map_side(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index = _WindowIndex(items.toArrow(), window)
    partial_counts = docs.select("text").mapInArrow(
        partial(_count, index=index), "shingle bigint, count bigint"
    )
    counts = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    index.post_under_rarest(counts["shingle"].to_numpy(), counts["count"].to_numpy())
    return docs.mapInArrow(partial(_match_batches, index=index), _HITS_SCHEMA)


def _count_words_and_route_to_shards(
    docs: DataFrame, items: DataFrame, window: int, materialiser: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``n_words``, and the (document, shard) pairs that have a window hash in common."""
    hashed = items.mapInArrow(
        partial(_hash_windows, window=window),
        "share bigint, length bigint, hash bigint",
    )
    windows = materialiser(
        hashed.groupBy("hash").agg(
            *(F.collect_set(name).alias(name) for name in ("share", "length"))
        )
    )
    lengths = windows.select(F.explode("length")).distinct().toArrow()[0].to_pylist()
    prefilter = partial(
        _prefilter_windows, known=BloomFilter(windows), lengths=lengths or [window]
    )
    candidates = docs.mapInArrow(
        prefilter, "doc_id bigint, variant bigint, n_words bigint, hashes array<bigint>"
    )
    candidates = materialiser(
        candidates.withColumn("hashes", F.array_distinct("hashes"))
    )
    joined = salted_left_join(
        candidates.select(*KEY, "n_words", F.explode("hashes").alias("hash")),
        windows,
        "hash",
        KEY,
    )
    return candidates.drop("hashes"), materialiser(
        joined.select(*KEY, "n_words", F.explode("share").alias("share")).distinct()
    )


def _assign_tiles(
    visits: DataFrame, words_per_tile: int, materialiser: Materialiser
) -> DataFrame:
    """Hash-partition each shard's documents into tiles of about ``words_per_tile`` words to avoid skew."""
    tile_counts = materialiser(
        visits.groupBy("share").agg(
            F.ceil(F.sum("n_words") / words_per_tile).alias("tiles")
        )
    )
    tile_id = F.pmod(F.xxhash64(*KEY), F.col("tiles")).alias("tile")
    return broadcast_or_salted_join(visits, tile_counts, "share", KEY).select(
        *KEY, "share", tile_id
    )


def _hits_by_tile(
    docs: DataFrame, items: DataFrame, visits: DataFrame, window: int
) -> DataFrame:
    routed_docs = join_by_key(docs, broadcast_if_small(visits)).dropDuplicates(
        [*KEY, "share"]
    )
    replicated_items = items.join(
        visits.select("share", F.col("tile").alias("copy")).distinct(), "share"
    )
    tiles = routed_docs.groupBy("share", "tile").cogroup(
        replicated_items.groupBy("share", "copy")
    )
    return tiles.applyInArrow(
        lambda tile_docs, shard: _match_tile(tile_docs, _WindowIndex(shard, window)),
        _HITS_SCHEMA,
    )


def _merge_shard_hits(word_counts: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge each document's hits (at most one row per shard) and left join them to ``word_counts``."""
    column_types = {"hit_words": "array<bigint>", "item_ids": "array<string>"}
    merge_exprs = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in column_types
    )
    fill_exprs = {
        name: F.coalesce(name, F.array().cast(data_type))
        for name, data_type in column_types.items()
    }
    return join_by_key(
        word_counts, hits.groupBy(*KEY).agg(*merge_exprs), "left"
    ).withColumns(fill_exprs)


class _WindowIndex:
    """Inverted index of distinct benchmark windows and their source items, keyed by each window's rarest shingle."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        self.spellings = words.spellings()
        self.item_ids = pc.unique(items["item_id"]).drop_null().sort().cast(pa.string())
        self._width = min(_SHINGLE_WORDS, window)
        self._widths = np.unique(
            np.minimum(words.counts[words.counts > 0], self._width)
        ).tolist()
        hashes, shingle_offsets = shingles(words, self._width)
        self.shingles = HashSet(hashes)
        self._shingle_at = self.shingles.find(hashes)[1]

        windows_per_item = np.maximum(words.counts - window + 1, words.counts > 0)
        item_idx = offsets_to_parent_indices(lengths_to_offsets(windows_per_item))
        positions = concat_ranges(0, windows_per_item)
        starts = words.bounds[item_idx] + positions
        lengths = np.minimum(words.counts[item_idx], window)
        word_ids = np.append(
            pc.dictionary_encode(self.spellings).indices.to_numpy(), np.int32(-1)
        )
        word_columns = {
            f"word_{step}": word_ids[np.where(step < lengths, starts + step, -1)]
            for step in range(window)
        }
        owners = pc.index_in(items["item_id"], self.item_ids).take(item_idx)
        table = pa.table(
            word_columns | {"number": np.arange(len(item_idx)), "owner": owners}
        )
        distinct_windows = table.group_by(list(word_columns)).aggregate(
            [("number", "min"), ("owner", "distinct")]
        )
        first_idx = distinct_windows["number_min"].to_numpy()
        self.starts = starts[first_idx]
        self.lengths = lengths[first_idx]
        self.owners = distinct_windows["owner_distinct"].combine_chunks()
        self._first_shingles = (shingle_offsets[item_idx] + positions)[first_idx]

    def post_under_rarest(self, shingle_ids: np.ndarray, counts: np.ndarray) -> None:
        """Build posting lists keyed by each window's rarest shingle, given the corpus counts of ``shingle_ids``."""
        frequency = np.bincount(self._shingle_at, minlength=len(self.shingles.members))
        frequency[shingle_ids] += counts
        frequency_at = frequency[self._shingle_at]
        max_offsets = np.maximum(self.lengths - self._width, 0)
        self._offsets = np.zeros_like(max_offsets)
        for step in range(1, max_offsets.max(initial=0) + 1):
            offsets = np.minimum(step, max_offsets)
            is_rarer = (
                frequency_at[self._first_shingles + offsets]
                < frequency_at[self._first_shingles + self._offsets]
            )
            self._offsets[is_rarer] = offsets[is_rarer]
        prefixes = self._shingle_at[self._first_shingles + self._offsets]
        self._postings = np.argsort(prefixes)
        self._posting_bounds = lengths_to_offsets(
            np.bincount(prefixes, minlength=len(frequency))
        )

    def sightings(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions and shingle ids of shingle hash matches, which may include false positives."""
        hashes = words.hashes()
        matches = [
            self.shingles.find(gram_hashes(hashes, width))
            for width in self._widths or [1]
        ]
        positions, shingle_ids = zip(*matches)
        return np.concatenate(positions), np.concatenate(shingle_ids)

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the document index, start position and window index of every exact match, in bounded chunks."""
        positions, shingle_ids = self.sightings(words)
        posting_starts = self._posting_bounds[shingle_ids]
        posting_counts = self._posting_bounds[shingle_ids + 1] - posting_starts
        tokens = words.spellings() if posting_counts.any() else self.spellings[:0]
        for chunk in split_by_weight(posting_counts, _CANDIDATE_BATCH_SIZE):
            window_idx = self._postings[
                concat_ranges(posting_starts[chunk], posting_counts[chunk])
            ]
            position = np.repeat(positions[chunk], posting_counts[chunk])
            doc_idx = np.searchsorted(words.bounds, position, "right") - 1
            start = position - self._offsets[window_idx]
            lengths = self.lengths[window_idx]
            candidates = np.flatnonzero(
                (start >= words.bounds[doc_idx])
                & (start + lengths <= words.bounds[doc_idx + 1])
            )
            for step in range(lengths.max(initial=0)):
                offsets = np.minimum(step, lengths[candidates] - 1)
                expected = self.spellings.take(
                    self.starts[window_idx[candidates]] + offsets
                )
                candidates = candidates[
                    pc.equal(
                        tokens.take(start[candidates] + offsets), expected
                    ).to_numpy(zero_copy_only=False)
                ]
            yield doc_idx[candidates], start[candidates], window_idx[candidates]


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            words = Words.of(batch["text"][chunk], LETTERS_AND_DIGITS)
            hashes, offsets = shingles(words, window)
            item_idx = offsets_to_parent_indices(offsets)
            columns = [
                batch["share"][chunk].take(item_idx),
                np.minimum(words.counts, window)[item_idx],
                hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, ["share", "length", "hash"])


def _prefilter_windows(
    batches: Iterator[pa.RecordBatch], known: BloomFilter, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count and the n-gram hashes that pass the Bloom filter of benchmark windows."""
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            words = Words.of(batch["text"][chunk], LETTERS_AND_DIGITS)
            hashes_by_length = map(partial(gram_hashes, words.hashes()), lengths)
            candidates = [
                (starts := known.passing(hashes), hashes[starts])
                for hashes in hashes_by_length
            ]
            positions, hashes = map(np.concatenate, zip(*candidates))
            order = np.argsort(positions)
            hashes_per_doc = to_list_array(
                hashes[order].view(np.int64),
                np.searchsorted(positions[order], words.bounds),
            )
            columns = {name: batch[name][chunk] for name in KEY}
            yield pa.record_batch(
                columns | {"n_words": words.counts, "hashes": hashes_per_doc}
            )


def _match_tile(docs: pa.Table, index: _WindowIndex) -> pa.Table:
    (counts,) = _count(docs.to_batches(), index)
    index.post_under_rarest(counts["shingle"].to_numpy(), counts["count"].to_numpy())
    return pa.Table.from_batches(_match_batches(docs.to_batches(), index))


def _count(
    batches: Iterator[pa.RecordBatch], index: _WindowIndex
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(index.shingles.members), np.int64)
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            np.add.at(
                counts,
                index.sightings(Words.of(batch["text"][chunk], LETTERS_AND_DIGITS))[1],
                1,
            )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"shingle": seen_ids, "count": counts[seen_ids]})


def _match_batches(
    batches: Iterator[pa.RecordBatch], index: _WindowIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            words = Words.of(batch["text"][chunk], LETTERS_AND_DIGITS)
            is_hit = np.zeros(len(words.starts), bool)
            doc_item_pairs = np.empty(0, np.int64)
            for doc_idx, start, window_idx in index.occurrences(words):
                is_hit[concat_ranges(start, index.lengths[window_idx])] = True
                doc_window_pairs = np.unique(doc_idx << 32 | window_idx)
                owners = index.owners.take(doc_window_pairs & 0xFFFFFFFF)
                pair_doc_idx = (doc_window_pairs >> 32)[
                    owners.value_parent_indices().to_numpy()
                ]
                doc_item_pairs = np.union1d(
                    doc_item_pairs, pair_doc_idx << 32 | owners.flatten().to_numpy()
                )
            hits = np.flatnonzero(is_hit)
            hit_offsets = np.searchsorted(hits, words.bounds)
            pair_offsets = np.searchsorted(
                doc_item_pairs >> 32, np.arange(len(words.bounds))
            )
            columns = {name: batch[name][chunk] for name in KEY} | {
                "n_words": words.counts
            }
            columns["hit_words"] = to_list_array(
                hits - words.bounds[offsets_to_parent_indices(hit_offsets)], hit_offsets
            )
            columns["item_ids"] = to_list_array(
                index.item_ids.take(doc_item_pairs & 0xFFFFFFFF), pair_offsets
            )
            yield pa.record_batch(columns)
