"""Vectorised membership tests for hashes, optimised for lookups that mostly miss."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each hash sets four bits in one 64-bit word. Their positions are the hash's six-bit fields at these offsets.
_BLOOM_HASH_SHIFTS = (0, 6, 12, 18)
_MAX_ADDRESS_BITS = 22


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter on their leading bits, which rejects most misses in one lookup."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.members = np.unique(hashes)
        prefix_bits = len(self.members).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[(self.members >> self._shift).view(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that are in the set, and their indices in ``members``."""
        candidate_idx = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        member_idx = np.minimum(
            np.searchsorted(self.members, hashes[candidate_idx]), len(self.members) - 1
        )
        is_match = self.members[member_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], member_idx[is_match]


class BloomFilter:
    """A Bloom filter of at most 32 MB, built by Spark from the ``hash`` column of a materialised table of any size.

    There are no false negatives. The false positive rate is about 0.5% up to 16 million members and rises beyond that.
    """

    def __init__(self, table: DataFrame) -> None:
        self._shift = 64 - min((table.count() // 4 + 1).bit_length(), _MAX_ADDRESS_BITS)
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _BLOOM_HASH_SHIFTS
            )
        )
        address = F.shiftrightunsigned("hash", self._shift).cast("int").alias("address")
        nonzero_cells = (
            table.groupBy(address).agg(F.bit_or(bitmask).alias("marks")).toArrow()
        )
        self._cells = np.zeros(1 << 64 - self._shift, np.uint64)
        self._cells[nonzero_cells["address"].to_numpy()] = (
            nonzero_cells["marks"].to_numpy().view(np.uint64)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be members."""
        bitmasks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> shift & 63) for shift in _BLOOM_HASH_SHIFTS),
        )
        return np.flatnonzero(
            (self._cells[(hashes >> self._shift).view(np.int64)] & bitmasks) == bitmasks
        )
