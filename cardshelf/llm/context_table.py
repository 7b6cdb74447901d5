"""Lookup table for a single predictor, with one cell per observed (context, next byte) pair.

A cell's key packs the context into the high bits and the next byte into the low byte, so contexts
never collide. Each cell stores eight logits, one per bit of the byte, signed so that positive values
favour the actual bit. The lowest bit of the first logit flags whether the context is trusted.
"""

import numpy as np
import pyarrow as pa

from cardshelf.llm.arrays import (
    GOLDEN_RATIO,
    Ragged,
    lengths_to_bounds,
    run_bounds,
    struct_array,
)

CELL = np.dtype([("key", "<u8"), ("logits", "<u8")])
# Logits are quantized to int8 with a step size of 1 / LOGIT_STEPS.
LOGIT_STEPS = 12

_PSEUDO_COUNT = 0.2
# Minimum number of observations for a context to be trusted.
_TRUSTED_COUNT = 24
# Logit signs indexed by the XOR of two keys: 1 for the common prefix, -1 at the first differing bit, then 0.
# Index 256 means the contexts differ.
_SIGNS = np.array(
    [
        [(xor >> shift == 0) - (xor >> shift == 1) for shift in range(7, -1, -1)]
        for xor in range(257)
    ],
    np.int8,
)


def cells_of(followers: pa.Array) -> pa.Array:
    """Build ``cells`` and ``magnitudes`` (log2 counts) from each context's sorted list of ``key`` and ``count``."""
    keys, counts = (
        followers.flatten().field(name).to_numpy() for name in ("key", "count")
    )
    contexts = Ragged(
        np.empty(len(keys), CELL),
        lengths_to_bounds(followers.value_lengths().to_numpy()),
    )
    local_keys = contexts.rows() << 8 | keys & 255

    def sum_counts_by_prefix(prefix_bits: int) -> np.ndarray:
        runs = run_bounds(local_keys >> 8 - prefix_bits)
        return np.repeat(np.add.reduceat(counts, runs[:-1]), np.diff(runs))

    logits = np.empty((len(keys), 8), np.int8)
    totals = parent_counts = sum_counts_by_prefix(0)
    for bit in range(8):
        child_counts = sum_counts_by_prefix(bit + 1)
        odds = (child_counts + _PSEUDO_COUNT) / (
            parent_counts - child_counts + _PSEUDO_COUNT
        )
        logits[:, bit] = np.rint(np.log(odds) * LOGIT_STEPS).clip(-127, 127)
        parent_counts = child_counts
    logits[:, 0] = 2 * np.trunc(logits[:, 0] / 2) + (totals >= _TRUSTED_COUNT)
    contexts.values["key"], contexts.values["logits"] = (
        keys.view(np.uint64),
        logits.view("<u8").ravel(),
    )
    magnitudes = Ragged(np.log2(counts).astype(np.uint8), contexts.bounds)
    return struct_array(cells=contexts.to_binary(), magnitudes=magnitudes.to_binary())


class ContextTable:
    """Lookup table of ``cells`` sorted by key. Each context must be included with all of its cells.

    A hash index resolves most lookups directly. On a collision, the cell with the largest magnitude
    takes the slot and the others fall back to binary search.
    """

    def __init__(self, cells: pa.Array, magnitudes: pa.Array | None = None) -> None:
        unsorted = Ragged.of_texts(cells).values.view(CELL)
        order = np.argsort(unsorted["key"])
        self.cells = unsorted.take(order)
        self._bits = len(order).bit_length() + 1
        self._index = np.zeros(2**self._bits, np.uint32)
        if magnitudes is None:
            insert_order = np.arange(len(order))
        else:
            insert_order = np.argsort(
                Ragged.of_texts(magnitudes).values[order], kind="stable"
            )
        self._index[self._slots(self.cells["key"][insert_order])] = insert_order

    def logits(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's eight logits packed into a uint64, or zero if its context is not in the table."""
        if not len(self.cells):
            return np.zeros(len(keys), "<u8")
        candidates = self.cells.take(self._index.take(self._slots(keys)))
        logits = candidates["logits"]
        misses = np.flatnonzero(candidates["key"] != keys)
        logits[misses] = self._search(keys[misses])
        return logits

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO >> np.uint64(64 - self._bits)).view(np.int64)

    def _search(self, keys: np.ndarray) -> np.ndarray:
        """Look up logits by binary search.

        An unseen byte derives its logits from the observed byte with the longest common bit prefix.
        Bits after the first mismatch have no counts, so their logits are zero.
        """
        table_keys = self.cells["key"]
        right = np.minimum(np.searchsorted(table_keys, keys), len(table_keys) - 1)
        nearest = self.cells.take(
            right - (table_keys[right - 1] ^ keys < table_keys[right] ^ keys)
        )
        xors = np.minimum(nearest["key"] ^ keys, 256).view(np.int64)
        logits = nearest["logits"].copy().view(np.int8).reshape(-1, 8)
        is_trusted = logits[:, 0] & (xors < 256)
        logits[:, 0] &= ~1
        logits *= _SIGNS.take(xors, axis=0)
        logits[:, 0] |= is_trusted
        return logits.view("<u8").ravel()
