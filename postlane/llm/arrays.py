"""Small numpy and Arrow helpers for tasks.

Lists of unequal length are held as one flat array and its *bounds*: list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the list that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before them in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sort_keys(*columns: np.ndarray) -> np.ndarray:
    """A number for each row of some columns of ids. The numbers compare as the rows do."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * size >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= size
        keys += column
    return keys


def searchsorted_rows(known: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Where each sought row stands among the sorted known rows. Both are given column by column."""
    keys = sort_keys(*np.concatenate([known, sought], axis=1))
    return np.searchsorted(keys[: known.shape[1]], keys[known.shape[1] :])


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cuts a sequence into pieces that weigh at most ``limit`` plus their last element."""
    cuts = run_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(cuts.tolist()))


def split_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cuts texts or byte strings into pieces of about ``limit`` bytes, which bounds a task's working memory."""
    return split_by_weight(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 16, limit
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Puts small batches together, into tables of at most ``limit`` rows plus their last batch."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= limit:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or byte strings without nulls, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(bounds, np.int32), flat)


def downcast_ints(numbers: np.ndarray) -> np.ndarray:
    """Numbers that are not negative, in 32 bits if they fit."""
    return numbers.astype(np.int32) if numbers.max(initial=0) < 1 << 31 else numbers


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose element ``i`` is the little-endian number in ``data[i:i + 8]``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def scramble(numbers: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a bijection on 64-bit numbers in which every bit depends on all others."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))
