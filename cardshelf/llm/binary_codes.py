"""Binary quantization of randomly rotated vectors with an error bound, based on RaBitQ (Gao and Long, 2024)."""

import math

import numpy as np

from cardshelf.llm.arrays import hash_integers

_MIN_BITS = 128
_TRANSFORMS = 3


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad each vector to a multiple of 64 dimensions and apply a fixed pseudo-random rotation.

    Alternating random sign flips with Hartley transforms avoids a rotation matrix and runs in O(d log d).
    """
    num_bits = max(_MIN_BITS, 64 * math.ceil(vectors.shape[1] / 64))
    rotated = np.pad(vectors, [(0, 0), (0, num_bits - vectors.shape[1])])
    for flip_mask in (
        hash_integers(np.arange(_TRANSFORMS * num_bits))
        .view(np.int64)
        .reshape(-1, num_bits)
        < 0
    ):
        spectrum = np.fft.fft(np.where(flip_mask, -rotated, rotated), norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return rotated


def encode(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotate unit vectors and return their packed sign bits and correction factors (cosine of vector and code)."""
    rotated = rotate(unit_vectors)
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    queries: np.ndarray, codes: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine similarity estimates between each unit vector in ``queries`` and each encoded vector."""
    signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
    corrected = signs / (math.sqrt(signs.shape[1]) * factors[:, None]).astype(
        np.float32
    )
    return rotate(queries).astype(np.float32) @ corrected.T


def standard_errors(
    codes: np.ndarray, factors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return the standard error of the estimate for each encoded vector, given a true similarity of ``cosine``."""
    return np.sqrt(
        np.maximum(1 / factors**2 - 1, 0) * (1 - cosine**2) / (8 * codes.shape[1] - 1)
    )
