"""Sparse representation and block multiplication of the document-by-shingle incidence matrix."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from postlane.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
    run_start_mask,
)
from postlane.llm.words import NOT_WHITESPACE, Words, shingles

# Use dense multiplication for columns that contribute to at least 1 / _DENSE_THRESHOLD of the output cells.
_DENSE_THRESHOLD = 64
_DENSE_COLUMN_BATCH_SIZE = 2048
_PRODUCT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """A binary matrix in CSR layout. The sorted nonzero columns of row ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        hashes, offsets = shingles(Words.of(texts, NOT_WHITESPACE), width)
        sort_segments(hashes, offsets)
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][np.diff(offsets) > 0]] = True
        return cls(
            hashes[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> "ShingleSets":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[rows], sizes)],
            lengths_to_offsets(sizes),
        )

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Multiply this matrix by the transpose of ``other`` to count the shared shingles for each pair of rows."""
        unique_hashes, columns = np.unique(
            np.concatenate([self.hashes, other.hashes]), return_inverse=True
        )
        left = _ColumnMajorBlock(
            columns[: len(self.hashes)], self.bounds, len(unique_hashes)
        )
        right = _ColumnMajorBlock(
            columns[len(self.hashes) :], other.bounds, len(unique_hashes)
        )
        counts = np.zeros((left.rows, right.rows), np.int64)
        pairs_per_column = left.heights * right.heights
        is_dense = pairs_per_column * _DENSE_THRESHOLD >= counts.size

        dense_columns = np.flatnonzero(is_dense)
        for start in range(0, len(dense_columns), _DENSE_COLUMN_BATCH_SIZE):
            column_batch = dense_columns[start : start + _DENSE_COLUMN_BATCH_SIZE]
            counts += (left.dense(column_batch) @ right.dense(column_batch).T).astype(
                np.int64
            )

        sparse_columns = np.flatnonzero(~is_dense & (pairs_per_column > 0))
        for chunk in split_by_weight(
            pairs_per_column[sparse_columns], _PRODUCT_BATCH_SIZE
        ):
            column_batch = sparse_columns[chunk]
            entry_columns = np.repeat(column_batch, left.heights[column_batch])
            flat_indices = np.repeat(
                left.entries(column_batch), right.heights[entry_columns]
            ) * right.rows + right.entries(entry_columns)
            counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                counts.shape
            )
        return counts


class _ColumnMajorBlock:
    """A matrix block in compressed sparse column (CSC) layout."""

    def __init__(
        self, columns: np.ndarray, row_offsets: np.ndarray, width: int
    ) -> None:
        self.rows = len(row_offsets) - 1
        self.heights = np.bincount(columns, minlength=width)
        self._firsts = lengths_to_offsets(self.heights)
        self._entries = offsets_to_parent_indices(row_offsets)[np.argsort(columns)]

    def entries(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries, concatenated in the order of ``columns``."""
        return self._entries[
            concat_ranges(self._firsts[columns], self.heights[columns])
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.rows, len(columns)), np.float32)
        matrix[
            self.entries(columns),
            np.repeat(np.arange(len(columns)), self.heights[columns]),
        ] = 1
        return matrix


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def spanning_forest(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the edge indices of a spanning forest, which has at most ``num_nodes - 1`` edges."""
    roots = np.arange(num_nodes)
    edges = np.arange(len(src))
    forest_edges = [np.empty(0, np.int64)]
    while len(edges := edges[roots[src[edges]] != roots[dst[edges]]]):
        low, high = np.sort([roots[src[edges]], roots[dst[edges]]], axis=0)
        order = np.argsort(high * num_nodes + low)
        merge_indices = order[run_start_mask(high[order])]
        forest_edges.append(edges[merge_indices])
        roots[high[merge_indices]] = low[merge_indices]
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.concatenate(forest_edges)
