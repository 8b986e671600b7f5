"""Encode a corpus as blocks of word IDs, using a vocabulary stored as a distributed table.

Documents are tokenized on whitespace and ASCII-lowercased, and each gets one boundary token. Each block of documents
is dictionary-encoded. Only the dictionaries are aggregated and joined with the vocabulary, so even the most frequent
word costs one entry per block. Words are hash-partitioned into bins, with one shuffled row per block and bin.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    split_by_bytes,
)
from postlane.llm.packets import (
    group_by_destination,
    compress,
    decompress,
    pack,
    unpack,
)
from postlane.llm.words import NOT_WHITESPACE, Words
from postlane.operators.ordering import sort_with_positions
from postlane.scratch import stored

UNKNOWN, BOUNDARY = 0, 1
BLOCK_BYTES = 8 << 20
WORDS_PER_BIN = 1 << 18

_BLOCK_SCHEMA = "block bigint, doc_id array<bigint>, is_training array<boolean>, n_tokens array<bigint>, tokens binary"


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary table (``word``, ``hash``, ``count``, ``id``) with its total token and distinct word counts.

    The boundary token is the empty string and comes first. The remaining IDs are assigned by descending frequency.
    """

    words: DataFrame
    tokens: int
    size: int

    @property
    def smoothed_tokens(self) -> int:
        """The total token count after add-one smoothing, including the unknown word."""
        return self.tokens + self.size + 1


def split_into_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents into one row per block, with ``tokens`` indexing a ``words`` dictionary of size ``n_words``.

    ``counts`` holds each word's frequency in the training documents. A null ``is_training`` is treated as false.
    """
    flagged_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        is_training.eqNullSafe(True).alias("is_training"),
        "text",
    )
    output_schema = f"{_BLOCK_SCHEMA}, n_words bigint, words binary, counts binary"
    return flagged_docs.mapInArrow(
        partial(_tokenize_batches, limit=block_bytes), output_schema
    )


def build_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Build a vocabulary from the training documents in materialized ``split_into_blocks`` output."""
    binned_words = _partition_words_by_bin(blocks, _compute_num_bins(blocks)).select(
        "bin", "words", "counts"
    )
    with stored(
        binned_words.groupBy("bin").applyInArrow(
            _count_words, "word binary, hash bigint, count bigint"
        )
    ) as counts:
        words = sort_with_positions(
            counts, [F.length("word") > 0, F.desc("count"), "word"]
        )
    num_tokens, vocab_size = words.agg(F.sum("count"), F.count("*")).first()
    return Vocabulary(
        words.withColumnRenamed("sort_position", "id"), num_tokens or 0, vocab_size
    )


def with_word_ids(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Map the ``tokens`` of materialized blocks to vocabulary IDs.

    Also adds each document's in-vocabulary token count (``n_known``) and its unigram log probability with
    add-one smoothing (``base_score``).
    """
    num_bins = _compute_num_bins(blocks, vocabulary.size)
    requests_by_bin = (
        _partition_words_by_bin(blocks, num_bins).drop("counts").groupBy("bin")
    )
    vocab_by_bin = vocabulary.words.select(
        (F.col("hash") % num_bins).alias("bin"), "word", "id", "count"
    ).groupBy("bin")
    lookup_results = requests_by_bin.cogroup(vocab_by_bin).applyInArrow(
        _lookup_word_ids, "asker bigint, packet binary"
    )
    smoothed_tokens = vocabulary.smoothed_tokens

    def encode_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        word_indices = get_block_tokens(block)
        lengths = get_per_text_values(block, "n_tokens")
        ids = np.full(word_indices.max() + 1, UNKNOWN)
        counts = np.zeros(word_indices.max() + 1)
        matched_indices, *matched_values = unpack(
            packets["packet"].combine_chunks(), 3
        )[0].T
        ids[matched_indices], counts[matched_indices] = matched_values
        tokens = ids[word_indices]
        doc_starts = lengths_to_offsets(lengths)[:-1]
        n_known = np.add.reduceat(tokens != UNKNOWN, doc_starts, dtype=np.int64)
        base_scores = np.add.reduceat(
            np.log10((counts + 1) / smoothed_tokens)[word_indices], doc_starts
        )
        columns = {name: block[name] for name in block.column_names} | {
            "tokens": _compress_tokens(tokens)
        }
        return pa.table(
            columns
            | {
                "n_known": _to_single_list_array(n_known),
                "base_score": _to_single_list_array(base_scores),
            }
        )

    cogrouped = (
        blocks.drop("n_words", "words", "counts")
        .groupBy("block")
        .cogroup(lookup_results.groupBy("asker"))
    )
    return cogrouped.applyInArrow(
        encode_block,
        f"{_BLOCK_SCHEMA}, n_known array<bigint>, base_score array<double>",
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(row_index, 1))
        for batch in batches
        for row_index in range(len(batch))
    )


def get_block_tokens(block: pa.Table) -> np.ndarray:
    """Return a block's tokens. Each document starts with a boundary token, which also ends the previous document."""
    return _decompress_numbers(block["tokens"])


def get_per_text_values(block: pa.Table, column: str) -> np.ndarray:
    return block[column][0].values.to_numpy(zero_copy_only=False)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for block_slice in split_by_bytes(batch["text"], limit):
            docs = batch[block_slice]
            chunks = [
                Words.of(docs["text"][chunk], NOT_WHITESPACE)
                for chunk in split_by_bytes(docs["text"])
            ]
            words = pa.concat_arrays(
                [pa.array([b""]), *(chunk.spellings() for chunk in chunks)]
            )
            encoded = pc.dictionary_encode(words)
            lengths = np.concatenate([chunk.counts for chunk in chunks])
            word_indices = np.insert(
                encoded.indices.to_numpy()[1:], lengths_to_offsets(lengths)[:-1], 0
            )
            is_training = np.repeat(
                docs["is_training"].to_numpy(zero_copy_only=False), lengths + 1
            )
            block = {
                "block": pa.array([next(block_ids)]),
                "doc_id": _to_single_list_array(docs["doc_id"]),
                "is_training": _to_single_list_array(docs["is_training"]),
                "n_tokens": _to_single_list_array(lengths + 1),
                "tokens": _compress_tokens(word_indices),
                "n_words": pa.array([len(encoded.dictionary)]),
                "words": pc.binary_join(
                    _to_single_list_array(encoded.dictionary), b" "
                ),
                "counts": _compress_tokens(
                    np.bincount(
                        word_indices[is_training], minlength=len(encoded.dictionary)
                    )
                ),
            }
            yield pa.record_batch(block)


def _compute_num_bins(blocks: DataFrame, vocab_size: int = 0) -> int:
    """Return the number of bins needed for the block dictionaries and the vocabulary, to bound per-task memory."""
    return (
        (blocks.agg(F.sum("n_words")).first()[0] or 0) + vocab_size
    ) // WORDS_PER_BIN + 1


def _partition_words_by_bin(blocks: DataFrame, num_bins: int) -> DataFrame:
    """Hash-partition each block's dictionary into one row per ``bin``.

    Each row holds the block ID (``asker``), the ``words``, their dictionary indices (``slots``) and their ``counts``.
    """

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = _split_words(block["words"])
            word_indices, offsets, bin_ids = group_by_destination(
                _hash_words(words) % num_bins
            )
            columns = {
                "bin": bin_ids,
                "asker": np.full(len(bin_ids), block["block"][0].as_py()),
                "words": pc.binary_join(
                    to_list_array(words.take(word_indices), offsets), b" "
                ),
                "slots": pack(word_indices[:, None], offsets),
                "counts": pack(
                    _decompress_numbers(block["counts"])[word_indices, None], offsets
                ),
            }
            yield pa.record_batch(columns)

    output_schema = (
        "bin bigint, asker bigint, words binary, slots binary, counts binary"
    )
    return blocks.select("block", "words", "counts").mapInArrow(
        partition_words, output_schema
    )


def _count_words(seen: pa.Table) -> pa.Table:
    encoded = pc.dictionary_encode(_split_words(seen["words"]))
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals,
        encoded.indices.to_numpy(),
        unpack(seen["counts"].combine_chunks(), 1)[0].ravel(),
    )
    word_counts = pa.table(
        {
            "word": encoded.dictionary,
            "hash": _hash_words(encoded.dictionary),
            "count": totals,
        }
    )
    return word_counts.filter(totals > 0)


def _lookup_word_ids(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Return one packet per requesting block with the dictionary index, ID and count of each in-vocabulary word."""
    vocab_indices = (
        pc.index_in(_split_words(asked["words"]), known["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    word_indices, offsets = unpack(asked["slots"].combine_chunks(), 1)
    matches = np.flatnonzero(vocab_indices >= 0)
    results = np.column_stack(
        [
            word_indices[matches],
            *(
                known[name].to_numpy()[vocab_indices[matches]]
                for name in ("id", "count")
            ),
        ]
    )
    return pa.table(
        {
            "asker": asked["asker"],
            "packet": pack(results, np.searchsorted(matches, offsets)),
        }
    )


def _split_words(joined_words: pa.ChunkedArray) -> pa.Array:
    return pc.split_pattern(joined_words.combine_chunks(), b" ").flatten()


def _hash_words(word_array: pa.Array) -> np.ndarray:
    """Return 32-bit hashes for bin assignment only. Words within a bin are compared by value."""
    data, offsets = to_byte_buffer(word_array)
    words = Words(
        np.pad(data, (0, 8)),
        offsets[:-1],
        np.diff(offsets),
        np.array([0, len(word_array)]),
    )
    return (words.hashes() >> np.uint64(32)).view(np.int64)


def _decompress_numbers(packet: pa.ChunkedArray) -> np.ndarray:
    return decompress(packet[0].as_py())[0]


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def _compress_tokens(tokens: np.ndarray) -> pa.Array:
    return pa.array([compress(tokens[None])])
