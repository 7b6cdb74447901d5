"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

The probability Jaccard similarity of weights x and y (Moulton and Jiang, 2018) is the sum, over their
shared shingles i, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. When no shingle repeats, it equals the
standard Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from cardshelf.llm.arrays import (
    GOLDEN_RATIO,
    Ragged,
    lengths_to_bounds,
    sliding_uint64_view,
    concat_ranges,
    run_bounds,
    hash_integers,
    sliding_hash,
)
from cardshelf.llm.words import SPACE

_MAX_BURST = 64
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Shingles:
    """The sorted distinct shingle ``hashes`` of each text in a batch, with their counts as ``weights``."""

    hashes: Ragged
    weights: Ragged

    @classmethod
    def of(cls, normalized: Ragged, shingle_words: int) -> "Shingles":
        """Build shingles from the output of :func:`normalize_texts`.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words = _word_hashes(normalized)
        padding = np.where(
            words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(words.lengths + padding - shingle_words + 1, 0)
        starts = concat_ranges(lengths_to_bounds(words.lengths + padding)[:-1], counts)
        shingles = Ragged(
            sliding_hash(padded, shingle_words)[starts], lengths_to_bounds(counts)
        )
        for text_shingles in shingles:
            text_shingles.sort()
        runs = run_bounds(shingles.values, shingles.rows())
        bounds = np.searchsorted(runs, shingles.bounds)
        return cls(
            Ragged(shingles.values[runs[:-1]], bounds), Ragged(np.diff(runs), bounds)
        )

    @property
    def totals(self) -> np.ndarray:
        """The sum of each text's weights."""
        return np.diff(lengths_to_bounds(self.weights.values)[self.weights.bounds])

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``size`` shingle hashes for each text.

        Two signatures match in a given slot with probability equal to the similarity of their texts.
        Each shingle generates a Poisson process seeded by its hash, with its weight as the rate. Every
        arrival is assigned to a random slot, and each slot keeps the earliest. A shingle stops once its
        arrival time exceeds the minimum in every slot of its text, so most need only a few arrivals.
        """
        min_times = np.full(len(self.hashes) * size, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        hashes, weights, rows = (
            self.hashes.values,
            self.weights.values,
            self.hashes.rows(),
        )
        elapsed, n_arrivals = np.zeros(len(hashes)), 0
        while len(hashes):
            n_draws = min(n_arrivals // 2 + 1, _MAX_BURST)
            bits = hash_integers(
                hashes
                + np.arange(n_arrivals, n_arrivals + n_draws, dtype=np.uint64)[:, None]
                * GOLDEN_RATIO
            )
            uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
            unscaled_times = elapsed - np.cumsum(np.log(uniform), axis=0)
            times = unscaled_times / weights
            slots = rows * size + ((bits.view(np.int64) & 2**24 - 1) * size >> 24)
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_idx = np.flatnonzero(times == min_times.take(slots))
            signatures[slots.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1).take(rows)
            )
            hashes, weights, rows, elapsed = (
                column[active] for column in (hashes, weights, rows, unscaled_times[-1])
            )
            n_arrivals += n_draws
        return signatures.reshape(-1, size)

    def similarity(self, left: int, right: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts."""
        _, x_idx, y_idx = np.intersect1d(
            self.hashes[left],
            self.hashes[right],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left][x_idx]
        y = self.weights[right][y_idx]
        # Sorted by x / y descending, the maximum is the x term up to each shingle and the y term after it.
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        x_prefix_sum = self.weights[left].sum() - x.sum() + np.cumsum(x)
        y_suffix_sum = self.weights[right].sum() - np.cumsum(y)
        return round(float(np.sum(1 / (x_prefix_sum / x + y_suffix_sum / y))), 12)

    def similarity_ceilings(self, left_rows: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the similarity of each text in ``left_rows`` to every text.

        The similarity is at most the shared shingles' fraction of the sum of ``max(x, y)``, and that fraction
        is largest when all repeats are of shared shingles. The bound is exact when no shingle repeats.
        """
        order = np.argsort(self.hashes.values)
        runs = run_bounds(self.hashes.values[order])
        is_shared = np.diff(runs) > 1
        sizes = np.diff(runs)[is_shared]
        postings = Ragged(
            self.hashes.rows()[order[concat_ranges(runs[:-1][is_shared], sizes)]],
            lengths_to_bounds(sizes),
        )
        overlap = np.zeros((len(left_rows), len(self.hashes)))
        for _, block in postings.blocks(len(postings.values), _SHINGLE_BATCH_SIZE):
            incidence = np.zeros((len(self.hashes), len(block)), np.float32)
            incidence[block.values, block.rows()] = 1
            overlap += incidence[left_rows] @ incidence.T
        totals = self.totals
        repeats = totals - self.hashes.lengths
        return (overlap + repeats[left_rows, None] + repeats) / np.maximum(
            totals[left_rows, None] + totals - overlap, 1
        )


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into equal LSH bands and return a 64-bit hash of each band's values and position."""
    slot_hashes = hash_integers(
        signatures ^ hash_integers(np.arange(signatures.shape[1]))
    )
    return (
        slot_hashes.reshape(len(signatures), bands, signatures.shape[1] // bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _word_hashes(normalized: Ragged) -> Ragged:
    """Hash each word by summing the position-dependent hashes of its 8-byte chunks."""
    spaces = np.flatnonzero(normalized.values == SPACE)
    lengths = np.diff(spaces) - 1
    starts = spaces[:-1][lengths > 0] + 1
    lengths = lengths[lengths > 0]
    n_chunks = (lengths + 7) // 8
    offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    unused_bits = 8 * np.maximum(offsets + 8 - np.repeat(lengths, n_chunks), 0).view(
        np.uint64
    )
    chunks = (
        sliding_uint64_view(normalized.values)[np.repeat(starts, n_chunks) + offsets]
        << unused_bits
    )
    hashes = np.add.reduceat(
        hash_integers(chunks + offsets.view(np.uint64) * GOLDEN_RATIO),
        lengths_to_bounds(n_chunks)[:-1],
    )
    return Ragged(hashes, np.searchsorted(starts, normalized.bounds))
