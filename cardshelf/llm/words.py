"""Word tokenization for text matching.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import numpy as np

from cardshelf.llm.arrays import Ragged

SPACE = ord(" ")

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def split_words(text: bytes | None) -> list[bytes]:
    """Split a text into normalized words."""
    return (text or b"").translate(_NORMALIZATION_TABLE).split()


def normalize_texts(texts: Ragged) -> Ragged:
    """Normalize each text to its words, with exactly one space before, between and after them."""
    normalized = np.frombuffer(
        texts.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    padded = np.insert(normalized, np.repeat(texts.bounds, 2)[1:-1], SPACE)
    bounds = texts.bounds + 2 * np.arange(len(texts) + 1)
    keep_mask = padded != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[bounds[:-1]] = True
    return Ragged(
        padded[keep_mask], bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds)
    )
