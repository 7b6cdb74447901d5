"""Cuckoo filter (Fan et al., 2014): an approximate set that, unlike a Bloom filter, supports deletion."""

import random
from collections.abc import Iterable

import numpy as np

from cardshelf.llm.arrays import hash_integers

BUCKET_SLOTS = 4

_EMPTY = 0
_MAX_EVICTIONS = 500


class CuckooFilter:
    """A set of 64-bit hashes, each stored as a 16-bit fingerprint in one of two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self._slots = slots.reshape(-1, BUCKET_SLOTS)

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``hashes``, with capacity for about twice as many entries."""
        num_buckets = 2 ** (2 * len(hashes) // BUCKET_SLOTS).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros(num_buckets * BUCKET_SLOTS, "<u2"))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter written by :meth:`to_bytes`."""
        return cls(np.frombuffer(data, "<u2").copy())

    def to_bytes(self) -> bytes:
        """Serialize the filter's full state."""
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means definitely absent; True means probably present."""
        fingerprints, primary, alternate = self._places(hashes)
        return (
            np.hstack([self._slots[primary], self._slots[alternate]])
            == fingerprints[:, None]
        ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if they do not fit, in which case the filter must be rebuilt."""
        rng = random.Random(0)
        for fingerprint, primary, alternate in self._each_place(hashes):
            if not (
                self._replace(primary, _EMPTY, fingerprint)
                or self._push_in(alternate, fingerprint, rng)
            ):
                return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Each must have been inserted, or a colliding entry's fingerprint could be removed instead."""
        for fingerprint, primary, alternate in self._each_place(hashes):
            if not (
                self._replace(primary, fingerprint, _EMPTY)
                or self._replace(alternate, fingerprint, _EMPTY)
            ):
                raise KeyError("The hash is not in the filter.")

    def _push_in(self, bucket: int, fingerprint: int, rng: random.Random) -> bool:
        """Insert a fingerprint, evicting entries to their alternate buckets until a free slot is found."""
        for _ in range(_MAX_EVICTIONS):
            if self._replace(bucket, _EMPTY, fingerprint):
                return True
            slot = rng.randrange(BUCKET_SLOTS)
            fingerprint, self._slots[bucket, slot] = (
                int(self._slots[bucket, slot]),
                fingerprint,
            )
            bucket ^= int(self._bucket(hash_integers(np.array([fingerprint])))[0])
        return False

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        entries = self._slots[bucket].tolist()
        if old in entries:
            self._slots[bucket, entries.index(old)] = new
        return old in entries

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hash's fingerprint and two candidate buckets.

        Either bucket can be derived from the other and the fingerprint.
        """
        hashes = hashes.astype(np.uint64)
        fingerprints = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        primary = self._bucket(hashes)
        return (
            fingerprints,
            primary,
            primary ^ self._bucket(hash_integers(fingerprints)),
        )

    def _each_place(self, hashes: np.ndarray) -> Iterable[tuple[int, int, int]]:
        return zip(*(column.tolist() for column in self._places(hashes)), strict=True)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self._slots) - 1)).astype(np.int64)
