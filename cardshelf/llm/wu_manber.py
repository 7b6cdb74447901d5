"""Wu-Manber multi-pattern matching for byte strings (Wu and Manber, 1994)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from cardshelf.llm.arrays import GOLDEN_RATIO, sliding_uint64_view

# The shortest pattern limits the maximum shift, so patterns are grouped by length, with separate tables
# per group. Each entry is a group's (indexed prefix length, block size) in bytes.
_REACH_AND_BLOCK = ((32, 8), (16, 6), (8, 4), (3, 2), (1, 1))
# The scan is vectorized across many cursors, each covering a lane of this many bytes.
_LANE_BYTES = 256
_MAX_TABLE_BITS = 24


class PatternSet:
    """Finds all matches of a set of non-empty patterns, including overlapping matches."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        groups = defaultdict(list)
        for pattern in patterns:
            groups[
                next(sizes for sizes in _REACH_AND_BLOCK if sizes[0] <= len(pattern))
            ].append(pattern)
        self._groups = [
            ShiftTables(group_patterns, *sizes)
            for sizes, group_patterns in groups.items()
        ]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield the start offset and pattern of each match, in no particular order."""
        for group in self._groups:
            yield from group.find(text)


class ShiftTables:
    """The SHIFT, HASH and PREFIX tables for patterns of at least ``reach`` bytes."""

    def __init__(self, patterns: Sequence[bytes], reach: int, block: int) -> None:
        self._reach, self._block = reach, block
        self._last_block = reach - block
        self._table_bits = min(
            _MAX_TABLE_BITS, (8 * len(patterns) * reach).bit_length()
        )
        prefixes = sliding_uint64_view(
            np.frombuffer(b"".join(pattern[:reach] for pattern in patterns), np.uint8)
        )
        starts = reach * np.arange(len(patterns))

        # SHIFT table: how far a window can advance before its last block could align with a pattern.
        self._shifts = np.full(2**self._table_bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._hash(prefixes[starts + offset])] = (
                self._last_block - offset
            )

        # Sorting buckets the patterns by suffix hash and orders each bucket by prefix hash.
        keys = self._suffix_and_prefix(prefixes, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = [patterns[index] for index in order]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield the start offset and pattern of each match."""
        blocks = sliding_uint64_view(np.frombuffer(text, np.uint8))
        candidates = self.stops(blocks)
        keys = self._suffix_and_prefix(blocks, candidates)
        lows = np.searchsorted(self._keys, keys)
        highs = np.searchsorted(self._keys, keys, "right")
        for start, low, high in np.column_stack([candidates, lows, highs])[
            lows < highs
        ].tolist():
            yield from (
                (start, pattern)
                for pattern in self._patterns[low:high]
                if text.startswith(pattern, start)
            )

    def stops(self, blocks: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows, which the shift table cannot skip."""
        num_windows = len(blocks) - self._reach
        cursors = np.arange(0, num_windows, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(blocks[cursors + self._last_block])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def _suffix_and_prefix(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(
            blocks[starts + self._last_block]
        ) << self._table_bits | self._hash(blocks[starts])

    def _hash(self, packed_bytes: np.ndarray) -> np.ndarray:
        block = packed_bytes & np.uint64(256**self._block - 1)
        return (block * GOLDEN_RATIO >> np.uint64(64 - self._table_bits)).view(np.int64)
