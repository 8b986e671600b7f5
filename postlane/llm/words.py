"""Vectorized tokenization, lowercasing and hashing of text batches, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlane.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    sliding_uint64_view,
    concat_ranges,
    scramble,
)

# Lookup tables that flag the UTF-8 bytes belonging to a word. Both include all non-ASCII characters.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts backed by a single byte buffer.

    Word ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``, and ``bounds`` holds the word offsets of the texts.
    ``data`` holds each text, ASCII-lowercased and followed by a space.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        delimited_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_offsets = to_byte_buffer(pc.ascii_lower(delimited_texts))
        padded = data.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(b"\0" + padded.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        return cls(
            np.frombuffer(padded, np.uint8),
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as byte strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        return from_byte_buffer(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes of each word, at most eight, packed into an integer."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = scramble(
            self.heads(8) + self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        tail_chunks = sliding_uint64_view(self.data)[
            self.starts[word_indices] + offsets
        ]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - offsets, 8)
        ]
        tail_chunks = scramble(
            tail_chunks
            + hashes[word_indices]
            + offsets.view(np.uint64) * _HASH_MULTIPLIER
        )
        hashes[long_word_indices] = np.add.reduceat(
            tail_chunks, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each position. A text's last n-grams extend past its end."""
    ngrams = hashes.copy()
    for shift in range(1, width):
        ngrams *= _HASH_MULTIPLIER
        ngrams[:-shift] += hashes[shift:]
    return ngrams


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words, with per-text offsets.

    A text shorter than ``width`` yields one shingle, or none if it has no words.
    """
    hashes = words.hashes()
    counts = words.counts
    text_starts = words.bounds[:-1]
    ngrams = gram_hashes(hashes, width)
    for num_words in range(1, width):
        short_starts = text_starts[counts == num_words]
        ngrams[short_starts] = gram_hashes(
            hashes[(short_starts[:, None] + np.arange(num_words)).ravel()], num_words
        )[::num_words]
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return ngrams[concat_ranges(text_starts, shingle_counts)], lengths_to_offsets(
        shingle_counts
    )
