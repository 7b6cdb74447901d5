"""Substring deduplication by content-defined chunking with a gear rolling hash.

Text is split wherever the gear hash (Xia et al., 2014) is a local minimum within ``radius`` bytes on
either side. Boundaries depend only on nearby bytes, so an insertion does not affect distant
boundaries, and a duplicate passage produces the same chunks regardless of its position.
Chunks are then compared by a 128-bit digest.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.llm.arrays import (
    Ragged,
    concat_ranges,
    hash_integers,
    sliding_min,
    iter_text_blocks,
)
from cardshelf.llm.corpus import DOC_KEY, keyed_texts
from cardshelf.llm.spans import SPAN_SCHEMA, remove_spans, build_span_batch

# Each step shifts the hash left by one bit, so a 16-bit hash depends only on the last 16 bytes.
GEAR_WINDOW = 16
GEAR = hash_integers(np.arange(256)).astype(np.uint16)
# Maximum chunk length, as a multiple of the radius.
MAX_CHUNK_RADII = 6

_DIGEST_BYTES = 16


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 24, min_run_bytes: int = 96
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence of each in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then position. Rows with the same
    id and text count as one document: they get the same result and are not duplicates of each other.
    Null text stays null. Adds ``n_bytes`` (original size), ``n_removed`` and the removed byte ``spans``.

    Args:
        radius: chunks are longer than this, and about twice as long on average.
        min_run_bytes: a run of duplicate chunks is removed only if it reaches this length or covers the whole
            text, which preserves common phrases. The defaults detect duplicate passages of about 40 words or more.
    """
    if 2 * radius < GEAR_WINDOW:
        raise ValueError(f"radius must be at least {GEAR_WINDOW // 2}")
    chunks = keyed_texts(docs).mapInArrow(
        lambda batches: (_chunk_batch(batch, radius) for batch in batches),
        f"{SPAN_SCHEMA}, digest binary",
    )
    # Digests are unique within a batch, which limits skew: a hot digest shuffles at most one row per batch.
    is_batch_duplicate = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_batch_duplicate, F.hash(*DOC_KEY, "start"))
    )
    rank = F.rank().over(digest_window.orderBy(F.asc_nulls_last("doc_id"), "text_hash"))
    duplicates = chunks.withColumn("place", rank).filter(
        is_batch_duplicate | (F.col("place") > 1)
    )
    text = F.when(F.col("text").isNotNull(), F.col("remainder").cast("string"))
    return (
        remove_spans(docs, duplicates, min_run_bytes)
        .withColumn("text", text)
        .drop("remainder")
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + GEAR[byte]`` at each byte, doubling the window on each pass."""
    hashes = GEAR.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_bounds(texts: Ragged, radius: int) -> np.ndarray:
    """Return the chunk boundary offsets for all ``texts``. No chunk spans two texts or splits a character."""
    data = texts.values
    is_continuation_byte = data >> 6 == 0b10
    # Prefer word starts as boundaries, so that removing a chunk leaves whole words intact.
    ranks = np.zeros(len(data), np.uint32)
    ranks[1:] = (
        gear_hashes(data[:-1]) | (data[:-1] > ord(" ")).astype(np.uint32) << GEAR_WINDOW
    )
    ranks[is_continuation_byte] = np.iinfo(np.uint32).max
    minima = sliding_min(ranks, radius)
    centers = ranks[radius:-radius]
    cuts = radius + np.flatnonzero(
        (centers < minima[: len(centers)]) & (centers <= minima[radius + 1 :])
    )
    rows = texts.rows_at(cuts)
    is_window_in_text = (cuts - radius - GEAR_WINDOW >= texts.bounds[rows]) & (
        cuts + radius < texts.bounds[rows + 1]
    )
    bounds = np.union1d(cuts[is_window_in_text], texts.bounds)

    # Short-period text has no unique local minimum. Force cuts at fixed intervals, each snapped to a nearby minimum.
    lengths = np.diff(bounds)
    cut_counts = np.where(
        lengths > MAX_CHUNK_RADII * radius, lengths // (2 * radius) - 1, 0
    )
    forced_cuts = np.repeat(bounds[:-1], cut_counts) + 2 * radius * concat_ranges(
        np.ones_like(cut_counts), cut_counts
    )
    return np.union1d(
        bounds,
        forced_cuts + ranks[forced_cuts[:, None] + np.arange(radius)].argmin(axis=1),
    )


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Split a batch's documents into chunks. Duplicates of an earlier chunk in the batch get a null digest."""
    indexed = pa.table(batch.select(DOC_KEY)).append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    distinct_docs = indexed.group_by(DOC_KEY, use_threads=False).aggregate(
        [("row", "min")]
    )
    batch = batch.take(
        distinct_docs.sort_by([(name, "ascending") for name in DOC_KEY])[
            "row_min"
        ].combine_chunks()
    )
    rows, starts, ends, digests = map(
        np.concatenate, zip(*_iter_chunks(batch["text"], radius), strict=True)
    )
    encoded = (
        Ragged(digests, _DIGEST_BYTES * np.arange(len(rows) + 1))
        .to_binary()
        .dictionary_encode()
    )
    ids = encoded.indices.to_numpy()
    # Dictionary ids are assigned in order of first appearance.
    is_duplicate = np.diff(np.maximum.accumulate(ids), prepend=-1) == 0
    return build_span_batch(
        batch,
        rows,
        starts,
        ends,
        digest=encoded.dictionary.take(pa.array(ids, mask=is_duplicate)),
    )


def _iter_chunks(texts: pa.Array, radius: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block, yield its chunks' row indices, row-relative start and end offsets, and concatenated digests."""
    for first_row, block in iter_text_blocks(texts):
        bounds, data = chunk_bounds(block, radius), block.values.tobytes()
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in pairwise(bounds.tolist())
            ]
        )
        rows = block.rows_at(bounds[:-1])
        row_offsets = block.bounds[rows]
        yield first_row + rows, bounds[:-1] - row_offsets, bounds[
            1:
        ] - row_offsets, np.frombuffer(digests, np.uint8)
