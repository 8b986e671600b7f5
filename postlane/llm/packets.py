"""Compact binary encoding for shuffling many small integers.

One Spark row per token would take several times the space of the text. Instead, each task sends all its records
for a destination as a single *packet* of variable-length integers (varints), with seven payload bits per byte.
"""

import numpy as np
import pyarrow as pa

from postlane.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    downcast_ints,
    split_by_weight,
    run_offsets,
    split_by_bytes,
)

_CHUNK_RECORDS = 1 << 15
_CHUNK_BYTES = 1 << 17
_SHORT_NUMBER_BYTES = 4


def pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a matrix of non-negative integers as one packet per group of rows delimited by ``offsets``."""
    offset_chunks = (
        offsets[groups.start : groups.stop + 1]
        for groups in split_by_weight(np.diff(offsets), _CHUNK_RECORDS)
    )
    packets = [
        _pack(records[chunk[0] : chunk[-1]], chunk - chunk[0])
        for chunk in offset_chunks
    ]
    return pa.chunked_array(packets, pa.binary()).combine_chunks()


def _pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    values = records.ravel()
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    # The last byte of a varint holds its least significant bits and is the only one without the continuation bit.
    positions = byte_offsets[1:] - 1
    data[positions] = values.astype(np.uint8) & 127
    while len(pending := np.flatnonzero(values > 127)):
        positions = positions[pending] - 1
        values = values[pending] >> 7
        data[positions] = values.astype(np.uint8) | 128
    return from_byte_buffer(data, byte_offsets[offsets * records.shape[1]])


def unpack(packets: pa.Array, num_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into the record matrix and offsets that were passed to ``pack``."""
    data, byte_offsets = to_byte_buffer(packets)
    has_continuation = data > 127
    payload = (data & 127).astype(np.int32)
    # Decoding a short varint at every byte position is cheaper than gathering the bytes of each varint.
    short_values = payload.copy()
    in_same_varint = has_continuation[:-1]
    for lookback in range(1, _SHORT_NUMBER_BYTES):
        short_values[lookback:] += payload[:-lookback] * in_same_varint << 7 * lookback
        in_same_varint = in_same_varint[1:] & has_continuation[: -lookback - 1]
    end_positions = np.flatnonzero(~has_continuation)
    lookback = _SHORT_NUMBER_BYTES
    values = short_values.take(end_positions).astype(np.int64)
    pending = np.searchsorted(
        end_positions,
        np.flatnonzero(in_same_varint & ~has_continuation[lookback:]) + lookback,
    )
    while len(pending):
        positions = end_positions[pending] - lookback
        values[pending] += (data[positions] & 127).astype(np.int64) << 7 * lookback
        pending = pending[data[positions - 1] > 127]
        lookback = lookback + 1
    return (
        values.reshape(-1, num_columns),
        np.searchsorted(end_positions, byte_offsets) // num_columns,
    )


def unpack_in_chunks(
    packets: pa.Array, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``unpack`` in chunks to limit memory use, downcasting to 32-bit integers when the values fit."""
    matrices = [np.empty((0, num_columns), np.int32)]
    lengths = [np.empty(0, np.int64)]
    for chunk in split_by_bytes(packets, _CHUNK_BYTES):
        records, offsets = unpack(packets[chunk], num_columns)
        matrices.append(downcast_ints(records))
        lengths.append(np.diff(offsets))
    return np.concatenate(matrices), lengths_to_offsets(np.concatenate(lengths))


def compress(columns: np.ndarray) -> bytes:
    """Compress columns into one packet. Bytes are grouped by significance, so sorted or small values compress well."""
    value_bytes = np.ascontiguousarray(columns, "<i8").reshape(-1, 1).view(np.uint8)
    byte_width = (int(columns.max(initial=1)).bit_length() + 7) // 8
    shape = np.array([byte_width, *columns.shape], "<i8")
    return shape.tobytes() + pa.compress(
        np.ascontiguousarray(value_bytes[:, :byte_width].T).ravel(),
        "zstd",
        asbytes=True,
    )


def decompress(packet: bytes) -> np.ndarray:
    """Restore the columns that were passed to ``compress``."""
    shape = np.frombuffer(packet, "<i8", 3)
    data = pa.decompress(memoryview(packet)[shape.nbytes :], int(shape.prod()), "zstd")
    value_bytes = np.zeros((*shape[1:], 8), np.uint8)
    for byte_index, byte_plane in enumerate(
        np.frombuffer(data, np.uint8).reshape(shape)
    ):
        value_bytes[..., byte_index] = byte_plane
    return value_bytes.view("<i8")[..., 0]


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort records by destination, the group offsets and each group's destination."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    sorted_destinations = destinations[order]
    offsets = run_offsets(sorted_destinations)
    return order, offsets, sorted_destinations[offsets[:-1]]
