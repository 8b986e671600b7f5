"""One shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level ``n`` stores the n-grams in sorted order. Its *pointers* give the offset of the first child of each node in the
previous level. Its *words* store each n-gram's last word plus the last value of the preceding sibling group, which
makes the whole level monotonic. A child is then found by a successor search relative to its context.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from postlane.folders import resolve_arrow_path
from postlane.llm.arrays import (
    lengths_to_offsets,
    searchsorted_rows,
    run_offsets,
    run_start_mask,
    sort_keys,
)


@dataclass(frozen=True)
class PackedNumbers:
    """Bit-packed integers of ``width`` bits each (at most 63), read in place from aligned 64-bit blocks."""

    data: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> "PackedNumbers":
        width = int(values.max(initial=0)).bit_length() if width is None else width
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return cls(np.append(_pack_aligned_bits(bits), np.zeros(8, np.uint8)), width)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(positions), np.int64)
        blocks = self.data.view("<u8")
        bit_positions = positions * self.width
        block_idx = bit_positions >> 6
        bit_offsets = (bit_positions & 63).view(np.uint64)
        values = blocks.take(block_idx)
        high_bits = blocks[1:].take(block_idx)
        values >>= bit_offsets
        high_bits <<= 64 - bit_offsets
        values |= high_bits
        values &= (1 << self.width) - 1
        return values.view(np.int64)


def _pack_aligned_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits and pad to a multiple of eight bytes, which also keeps subsequent data in a file aligned."""
    data = np.packbits(bits, bitorder="little")
    return np.pad(data, (0, -len(data) % 8))


@dataclass(frozen=True)
class RisingNumbers:
    """An Elias-Fano encoded non-decreasing sequence, with low bits stored verbatim and high bits in unary."""

    low: PackedNumbers
    high: PackedNumbers

    @classmethod
    def of(cls, values: np.ndarray) -> "RisingNumbers":
        width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
        bits = np.zeros(len(values) + (values[-1] >> width) + 2, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        return cls(
            PackedNumbers.of(values, width), PackedNumbers(_pack_aligned_bits(bits), 1)
        )

    @cached_property
    def _high_parts(self) -> np.ndarray:
        """The high part of each value, decoded as the number of zero bits before its set bit."""
        high_parts = np.flatnonzero(
            np.unpackbits(self.high.data, bitorder="little").view(bool)
        )
        high_parts -= np.arange(len(high_parts))
        return high_parts

    @cached_property
    def _firsts(self) -> np.ndarray:
        """The start offset of each high part's bucket, up to two past the largest high part."""
        return lengths_to_offsets(
            np.bincount(self._high_parts, minlength=self._high_parts[-1] + 2)
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._high_parts.take(positions) << self.low.width | self.low[positions]

    def successors(
        self, targets: np.ndarray, bounds: tuple[np.ndarray, np.ndarray] | None = None
    ) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none.

        If ``bounds`` is given, results are clamped to that inclusive (min, max) range of positions.
        """
        bucket_offsets = self._firsts
        high = np.minimum(targets >> self.low.width, len(bucket_offsets) - 2)
        low = targets & (1 << self.low.width) - 1
        positions = bucket_offsets.take(high)
        end = bucket_offsets[1:].take(high)
        if bounds:
            positions = np.clip(positions, *bounds)
            end = np.clip(end, *bounds)
        remaining = end - positions
        active = np.flatnonzero(remaining > 0)
        start = positions[active]
        remaining = remaining[active]
        low = low[active]
        while len(active):
            half = remaining >> 1
            is_below = self.low[start + half] < low
            start = start + is_below * (remaining - half)
            remaining = half
            # Extra iterations do not affect finished searches, so remove them only once they are the majority.
            if 2 * np.count_nonzero(remaining) < len(remaining):
                positions[active] = start
                unfinished = np.flatnonzero(remaining > 0)
                active = active[unfinished]
                start = start[unfinished]
                remaining = remaining[unfinished]
                low = low[unfinished]
        return positions


@dataclass(frozen=True)
class TrieLevel:
    """One trie level. ``words`` has a leading zero, so node ``i`` is at ``i + 1``. ``values`` are per-node columns."""

    pointers: RisingNumbers
    words: RisingNumbers
    values: Sequence[PackedNumbers]

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        nodes = np.full(len(parents), -1)
        begin = self.pointers[parents]
        end = self.pointers[parents + 1]
        non_leaf_idx = np.flatnonzero(end > begin)
        begin = begin[non_leaf_idx]
        end = end[non_leaf_idx]
        targets = self.words[begin] + words[non_leaf_idx] + 1
        positions = self.words.successors(targets, (begin + 1, end))
        nodes[non_leaf_idx] = np.where(
            self.words[positions] == targets, positions - 1, -1
        )
        return nodes


@dataclass(frozen=True)
class Trie:
    levels: Sequence[TrieLevel]

    @classmethod
    def of(cls, tables: Sequence[tuple[np.ndarray, np.ndarray]]) -> "Trie":
        """Build a trie from one (n-grams, values) matrix pair per order. Every n-gram's context must be present."""
        levels, contexts = [], np.empty((0, 1), np.int64)
        for grams, values in tables:
            parents = (
                searchsorted_rows(contexts, grams.T[:-1])
                if levels
                else np.zeros(len(grams), np.int64)
            )
            sort_idx = np.argsort(sort_keys(parents, grams[:, -1]), kind="stable")
            pointers = lengths_to_offsets(
                np.bincount(parents, minlength=contexts.shape[1])
            )
            contexts = grams.T.take(sort_idx, axis=1)
            words = contexts[-1] + 1
            sibling_offsets = run_offsets(parents[sort_idx])
            words += np.repeat(
                lengths_to_offsets(words[sibling_offsets[1:] - 1])[:-1],
                np.diff(sibling_offsets),
            )
            columns = [PackedNumbers.of(column[sort_idx]) for column in values.T]
            levels.append(
                TrieLevel(
                    RisingNumbers.of(pointers),
                    RisingNumbers.of(np.append(0, words)),
                    columns,
                )
            )
        return cls(levels)

    def walk(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each level, yield the row indices of ``windows`` whose prefix it contains, and those n-grams' values.

        Adjacent rows with a common prefix share one lookup, so traversal is much faster for sorted windows.
        """
        rows = np.arange(len(windows))
        nodes = np.zeros(len(windows), np.int64)
        for depth, level in enumerate(self.levels):
            words = windows[:, depth][rows]
            is_run_start = run_start_mask(nodes, words)
            run_starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            children = level.children(nodes[run_starts], words[run_starts])
            is_matched = children >= 0
            matched_idx = np.flatnonzero(is_matched[run_ids])
            matched_nodes, node_idx = (
                children[is_matched],
                (np.cumsum(is_matched) - 1)[run_ids[matched_idx]],
            )
            rows = rows[matched_idx]
            nodes = matched_nodes[node_idx]
            yield rows, [column[matched_nodes][node_idx] for column in level.values]

    def save(self, location: str) -> None:
        """Write the trie to an Arrow file atomically, so that task retries are safe."""
        filesystem, path = resolve_arrow_path(location)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        schema = pa.schema({"data": pa.large_binary(), "width": pa.int64()})
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, schema
        ) as writer:
            for level in self.levels:
                parts = [
                    level.pointers.low,
                    level.pointers.high,
                    level.words.low,
                    level.words.high,
                    *level.values,
                ]
                rows = [
                    {"data": part.data.tobytes(), "width": part.width} for part in parts
                ]
                writer.write_batch(pa.RecordBatch.from_pylist(rows, schema))
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, location: str) -> "Trie":
        """Load a trie, memory-mapping the file if it is on a mounted file system and reading it otherwise."""
        filesystem, path = resolve_arrow_path(location)
        reader = pa.ipc.open_file(filesystem.open_input_file(path))
        levels = []
        for depth in range(reader.num_record_batches):
            rows = zip(*reader.get_batch(depth).columns)
            parts = [
                PackedNumbers(np.frombuffer(data.as_buffer(), np.uint8), width.as_py())
                for data, width in rows
            ]
            levels.append(
                TrieLevel(
                    RisingNumbers(*parts[:2]), RisingNumbers(*parts[2:4]), parts[4:]
                )
            )
        return cls(levels)
