"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding its letter vectors:
rotating each by its position and multiplying them. N-gram vectors are bundled (summed) into a text
vector, and text vectors into a language prototype. Texts are classified by their nearest prototype.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import (
    Ragged,
    run_bounds,
    hash_integers,
    struct_array,
    iter_text_blocks,
)
from cardshelf.llm.corpus import text_bytes, with_fields
from cardshelf.workspace import store

UNDETERMINED = "und"
# Bounds the prototype broadcast. A column with more distinct labels cannot hold languages and is rejected.
MAX_LANGUAGES = 8192

_BLOCK_BYTES = 2**20
_BLOCK_ROWS = 512
_NGRAM_BATCH_SIZE = 1024
# A cosine similarity is significant at this many standard deviations above that of unrelated vectors.
_CHANCE_DEVIATIONS = 3


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as hypervectors. Letter vectors are hashed from code points, so no lookup table is stored.

    Args:
        dimensions: Vector size, a multiple of 64. Cosine similarity noise is about ``1 / sqrt(dimensions)``.
        gram_letters: Letters per n-gram, from 1 to 3. Each run of non-letter characters counts as one space.
    """

    dimensions: int = 2048
    gram_letters: int = 3

    def __post_init__(self) -> None:
        if (
            self.dimensions <= 0
            or self.dimensions % 64
            or not 1 <= self.gram_letters <= 3
        ):
            raise ValueError(
                "dimensions must be a positive multiple of 64, and gram_letters from 1 to 3"
            )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram (a row of code points) as a vector. Multiplication is implemented as XOR on sign bits."""
        word_indices = np.arange(self.dimensions // 64)
        bits = np.zeros((len(ngrams), len(word_indices)), "<u8")
        for pos in range(ngrams.shape[1]):
            bits ^= np.roll(
                hash_integers(ngrams[:, pos, None] * len(word_indices) + word_indices),
                pos,
                axis=1,
            )
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def bundle(self, texts: Ragged, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text vectors by group, where ``group_ids`` gives each text's zero-based group.

        An n-gram that occurs ``c`` times in a text has weight ``1 + floor(log2(c))``. This stops repeated
        n-grams from dominating, and integer weights make the result independent of summation order.
        """
        ngrams, bounds, rows, counts = self._count_grams(texts)
        weights = np.frexp(counts)[1].astype(np.float32)
        vectors = np.zeros((group_ids.max() + 1, self.dimensions))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch_bounds = bounds[start : start + _NGRAM_BATCH_SIZE + 1]
            entries = slice(batch_bounds[0], batch_bounds[-1])
            batch_size = len(batch_bounds) - 1
            indices = group_ids[rows[entries]] * batch_size + np.repeat(
                np.arange(batch_size), np.diff(batch_bounds)
            )
            group_weights = np.zeros(len(vectors) * batch_size, np.float32)
            np.add.at(group_weights, indices, weights[entries])
            vectors += group_weights.reshape(-1, batch_size) @ self.bind(
                ngrams[start : start + batch_size]
            )
        return vectors

    def _count_grams(
        self, texts: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, their posting list bounds, and each posting's text index and count."""
        alphabet, letter_ids, rows = _encode_letters(texts)
        n_windows = max(0, len(letter_ids) - self.gram_letters + 1)
        codes = np.zeros(n_windows, np.int64)
        for pos in range(self.gram_letters):
            codes = codes * len(alphabet) + letter_ids[pos : pos + n_windows]
        is_ngram = (rows[:n_windows] == rows[self.gram_letters - 1 :]) & (codes > 0)
        entries = np.sort((codes * len(texts) + rows[:n_windows])[is_ngram])
        runs = run_bounds(entries)
        codes, rows = np.divmod(entries[runs[:-1]], len(texts))
        bounds = run_bounds(codes)
        alphabet_indices = np.unravel_index(
            codes[bounds[:-1]], [len(alphabet)] * self.gram_letters
        )
        return alphabet[np.column_stack(alphabet_indices)], bounds, rows, np.diff(runs)


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in the same order as the sorted ``languages``."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Score threshold rarely reached by a text that shares no n-grams with any language."""
        return (
            _CHANCE_DEVIATIONS / math.sqrt(self.encoder.dimensions)
            if self.languages
            else 0.0
        )


def train_language_profiles(
    labelled: DataFrame, encoder: Encoder | None = None
) -> LanguageProfiles:
    """Train one prototype per ``lang`` by bundling its ``text`` values. Rows with no label or letters are ignored."""
    encoder = encoder or Encoder()
    partial_sums = (
        labelled.select(F.col("lang").cast("string"), text_bytes())
        .dropna()
        .mapInArrow(
            lambda batches: _sum_by_language(batches, encoder),
            "lang string, vector array<bigint>",
        )
    )
    components = partial_sums.select("lang", F.posexplode("vector"))
    sums = store(components.groupBy("lang", "pos").agg(F.sum("col").alias("sum")))
    if sums.count() > MAX_LANGUAGES * encoder.dimensions:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    table = sums.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = table["sum"].to_numpy().reshape(-1, encoder.dimensions).astype(float)
    languages = tuple(table["lang"].unique().to_pylist())
    return LanguageProfiles(
        encoder,
        languages,
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (cosine similarity, from 0 to 1) and a ``recognized`` flag.

    Predictions use the full ``text`` and no other column. Null text and text without letters get ``und``
    with score 0, as does every text if no languages were trained. Ties go to the language that sorts first.

    Args:
        min_score: Minimum score for a text to be recognized; it must also contain a letter. Defaults
            to ``profiles.chance_score``.
    """
    encoder = profiles.encoder
    labels = [*profiles.languages, UNDETERMINED]
    min_score = profiles.chance_score if min_score is None else min_score
    prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def classify(texts: Ragged) -> pa.Array:
        vectors = encoder.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(vectors, axis=1)
        cosines = np.round(
            vectors @ prototypes.value.T / np.maximum(norms, 1)[:, None], 9
        )
        # The last column is the "undetermined" fallback, selected only when there is nothing to compare.
        best_indices = np.column_stack(
            [cosines, np.where(norms > 0, -np.inf, np.inf)]
        ).argmax(axis=1)
        scores = cosines.max(axis=1, initial=0.0)
        recognized = (norms > 0) & (scores >= min_score)
        return struct_array(
            lang_pred=pa.array(labels).take(best_indices),
            score=scores,
            recognized=recognized,
        )

    @F.arrow_udf("lang_pred string, score double, recognized boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                classify(block)
                for _, block in iter_text_blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS)
            ]
        )

    return with_fields(docs, predict_language(text_bytes()))


def _encode_letters(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an alphabet of code points, the lowercased letters as indices into it, and each letter's text index.

    Index 0 is the space, which also pads both ends of every text.
    """
    padded = [f" {text.tobytes().decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lengths = np.array([len(text) for text in padded])
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [
            ord(" "),
            *(
                point
                for point in unique_points
                if unicodedata.category(chr(point))[0] == "L"
            ),
        ]
    )
    code_point_to_id = np.zeros(unique_points[-1] + 1, np.int32)
    code_point_to_id[alphabet] = np.arange(len(alphabet))
    letter_ids = code_point_to_id.take(code_points)
    keep_mask = letter_ids > 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[np.cumsum(lengths) - lengths] = True
    return (
        alphabet,
        letter_ids[keep_mask],
        np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask],
    )


def _sum_by_language(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = defaultdict(float)
        for start, block in iter_text_blocks(batch["text"], _BLOCK_BYTES, _BLOCK_ROWS):
            labels = batch["lang"].slice(start, len(block)).dictionary_encode()
            vectors = encoder.bundle(block, labels.indices.to_numpy())
            for language, vector in zip(
                labels.dictionary.to_pylist(), vectors, strict=True
            ):
                sums[language] += vector
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch(
                    {"lang": [language], "vector": [vector.astype(np.int64)]}
                )
