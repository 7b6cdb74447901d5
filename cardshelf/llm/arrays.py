"""NumPy building blocks for the work inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Texts are processed so many bytes at a time, which bounds the memory that a task needs beside its batch.
BLOCK_BYTES = 2**18
BLOCK_ROWS = 4096

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths, end to end: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """The bytes of an Arrow array of strings or binaries. A null is empty."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """The rows in which some positions lie."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def blocks(
        self, size: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
    ) -> Iterator[tuple[int, "Ragged"]]:
        """Consecutive rows with at most ``size`` values together, and the first one's number. A longer row is alone."""
        first = 0
        while first < len(self):
            start = self.bounds[first]
            last = int(np.clip(self.rows_at(start + size), first + 1, first + max_rows))
            yield first, Ragged(
                self.values[start : self.bounds[last]],
                self.bounds[first : last + 1] - start,
            )
            first = last

    def to_binary(self) -> pa.Array:
        """The rows' bytes as an Arrow array, without a copy."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def iter_text_blocks(
    texts: pa.Array, size: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[tuple[int, Ragged]]:
    """The bytes of whole texts, a block at a time, each with the number of its first text."""
    return Ragged.of_texts(texts).blocks(size, max_rows)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where rows of the given lengths start and end when laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each of ``starts``, of the given lengths, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbours that are equal in all ``columns``."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones come before it."""
    order = np.argsort(values, kind="stable")
    runs = run_bounds(values[order])
    copies = np.empty(len(values), np.int64)
    copies[order] = np.arange(len(values)) - np.repeat(runs[:-1], np.diff(runs))
    return copies


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in about log ``width`` passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def sliding_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``width`` consecutive values, in about log ``width`` passes."""
    values = values.astype(np.uint64, copy=False)
    hashes, covered = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(int(GOLDEN_RATIO), covered, 2**64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO + values[covered:]
            covered += 1
    return hashes * GOLDEN_RATIO


def hash_integers(values: np.ndarray) -> np.ndarray:
    """64 random-looking bits for each integer, the same on every machine."""
    bits = values.astype(np.uint64) + GOLDEN_RATIO
    bits = (bits ^ (bits >> np.uint64(30))) * _MIX_MULTIPLIER_1
    bits = (bits ^ (bits >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return bits ^ (bits >> np.uint64(31))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose entry ``i`` is ``data[i:i + 8]`` as a little-endian number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow array of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
