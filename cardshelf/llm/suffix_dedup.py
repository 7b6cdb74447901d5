"""Exact substring deduplication using a distributed, bucketed suffix array.

Each suffix is bucketed by the anchor (minimizer) of its first ``window`` bytes: the minimum hash of
the shorter substrings within them. Identical windows therefore share a bucket, where deep-shallow
sorting makes them adjacent. Three optimizations keep the shuffle close to the size of the corpus:

- consecutive windows usually share an anchor, and are shuffled together as one segment;
- anchors are shuffled first, without text, to filter out segments whose anchor is unique;
- two copies are enough to detect a duplicate, so a task sends at most two of each anchor or segment to its bucket.

Buckets that are still skewed are repartitioned by longer anchors, and finally by whole windows.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.llm.arrays import (
    BLOCK_BYTES,
    Ragged,
    lengths_to_bounds,
    count_prior_occurrences,
    concat_ranges,
    run_bounds,
    sliding_hash,
    sliding_min,
    iter_text_blocks,
)
from cardshelf.llm.corpus import DOC_KEY, doc_key, keyed_texts, text_bytes
from cardshelf.llm.deep_shallow import rank_suffixes
from cardshelf.llm.spans import (
    SPAN_SCHEMA,
    merge_spans,
    remove_spans,
    build_span_batch,
    with_spans,
)
from cardshelf.operators.joins import broadcast_if_small
from cardshelf.workspace import materialize, store

# A bucket with more suffixes than this is treated as skewed.
MAX_BUCKET_SUFFIXES = 2**16

_SPAN = (*DOC_KEY, "start", "end")
_SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, anchor bigint, text binary"
_WITNESSES = 2
_NARROW_SPREAD = 16
_CUT_BYTES = 2**22
_CUT_ROWS = 2**14


def remove_repeated_substrings(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; a match
    never crosses documents. Each row counts separately, so duplicate rows match each other. Null text
    is treated as empty, and text shorter than the window is left unchanged.

    Adds ``n_bytes``, ``n_removed``, the removed byte ``spans``, and the ``remainder``, which is binary
    because a span may end inside a multi-byte character.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    # The spread is the number of positions at which a window's anchor can start.
    max_spread = window - 2 ** (window // 4).bit_length() + 1
    spreads = sorted({max_spread, min(max_spread, _NARROW_SPREAD), 1}, reverse=True)
    candidates = with_spans(
        docs.select("doc_id", "text"),
        _spans_with_shared_anchor(docs, window, max_spread),
    )
    sources = candidates.dropna(subset="spans").select(
        *doc_key(), text_bytes(), "spans"
    )
    segments = reduce(
        DataFrame.unionByName, _split_skewed_segments(sources, window, spreads)
    )

    is_redundant = (
        F.lag("text", _WITNESSES)
        .over(Window.partitionBy("anchor").orderBy("text"))
        .eqNullSafe(F.col("text"))
    )
    repeated_spans = (
        segments.dropna(subset="text")
        .withColumn("text", F.when(~is_redundant, F.col("text")))
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _search_buckets(batches, window), SPAN_SCHEMA)
    )
    return remove_spans(
        docs,
        repeated_spans.unionByName(
            segments.filter(F.col("text").isNull()).select(*_SPAN)
        ),
    )


def _spans_with_shared_anchor(docs: DataFrame, window: int, spread: int) -> DataFrame:
    """Return the spans of segments whose anchor occurs more than once. Only these can contain duplicate windows."""

    def compute_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        *segments, occurrences = _compute_segments(
            Ragged.of_texts(batch["text"]), window, spread
        )
        rows, starts, ends, anchors = (
            np.repeat(column, occurrences) for column in segments
        )
        masked_anchors = pa.array(
            anchors, mask=count_prior_occurrences(anchors) >= _WITNESSES
        )
        return build_span_batch(batch, rows, starts, ends, anchor=masked_anchors)

    anchors = keyed_texts(docs).mapInArrow(
        lambda batches: map(compute_anchors, batches), f"{SPAN_SCHEMA}, anchor bigint"
    )
    is_redundant = F.col("anchor").isNull()
    by_anchor = Window.partitionBy(F.coalesce("anchor", F.xxhash64(*_SPAN)))
    return anchors.withColumn("sightings", F.count("*").over(by_anchor)).filter(
        is_redundant | (F.col("sightings") > 1)
    )


def _split_skewed_segments(
    sources: DataFrame, window: int, spreads: list[int]
) -> Iterator[DataFrame]:
    """Yield segment DataFrames that together cover each window of ``sources`` once. Redundant copies have null text."""
    for spread in spreads:
        segmented = sources.mapInArrow(
            lambda batches, spread=spread: _iter_segment_batches(
                batches, window, spread
            ),
            _SEGMENT_SCHEMA,
        )
        segments = store(segmented, options={"compression": "zstd"})
        n_suffixes = F.sum(F.length("text") - window + 1).alias("suffixes")
        hot_keys = materialize(
            segments.groupBy("anchor")
            .agg(n_suffixes)
            .filter(F.col("suffixes") > MAX_BUCKET_SUFFIXES)
        )
        # In the final pass each bucket holds copies of a single window, and only two of them are suffix-sorted.
        if spread == spreads[-1] or hot_keys.isEmpty():
            yield segments
            return
        hot_keys = broadcast_if_small(hot_keys)
        yield segments.join(hot_keys, "anchor", "left_anti")
        sources = segments.join(hot_keys, "anchor", "left_semi")
        yield sources.filter(F.col("text").isNull())
        sources = sources.dropna(subset="text")


def _compute_segments(texts: Ragged, window: int, spread: int) -> np.ndarray:
    """Split ``texts`` into segments of consecutive windows that share an anchor.

    Returns an array of five rows: text index, start, end, anchor, and anchor count (2 if it repeats
    within the segment, otherwise 1).
    """
    results = [np.zeros((5, 0), np.int64)]
    for row_offset, block in texts.blocks():
        for offset in range(0, len(block.values) - window + 1, BLOCK_BYTES):
            data = block.values[offset : offset + BLOCK_BYTES + window - 1]
            hashes = sliding_hash(data, window - spread + 1)
            # Replace the low bits of each hash with its position, so the sliding minimum also gives the argmin.
            position_mask = np.uint64(2 ** len(data).bit_length() - 1)
            min_hashes = sliding_min(
                hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
                spread,
            )
            positions = (min_hashes & position_mask).view(np.int64)
            anchors = hashes.view(np.int64).take(positions)

            text_bounds = (
                np.concatenate([block.bounds, block.bounds - window + 1]) - offset
            )
            runs = np.union1d(run_bounds(anchors), text_bounds.clip(0, len(anchors)))
            # Only periodic text has the same anchor for more than ``spread`` consecutive windows.
            n_segments = (np.diff(runs) + spread - 1) // spread
            first_idx = np.repeat(runs[:-1], n_segments) + spread * concat_ranges(
                np.zeros_like(n_segments), n_segments
            )
            last_idx = np.append(first_idx[1:], len(anchors)) - 1
            rows = block.rows_at(offset + first_idx)
            starts = offset + first_idx - block.bounds[rows]
            ends = offset + last_idx + window - block.bounds[rows]
            occurrences = 1 + (positions[first_idx] != positions[last_idx])
            segments = np.stack(
                [row_offset + rows, starts, ends, anchors[first_idx], occurrences]
            )
            results.append(segments[:, ends <= block.lengths[rows]])
    return np.concatenate(results, axis=1)


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, spread: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of segments extracted from document ``spans`` or from wider segments."""
    for batch in batches:
        batch = _extract_span_texts(batch) if "spans" in batch.schema.names else batch
        for row_offset, block in iter_text_blocks(
            batch["text"], _CUT_BYTES * spread // window, _CUT_ROWS
        ):
            rows, starts, ends, anchors, _ = _compute_segments(block, window, spread)
            texts = _slice_texts(block, rows, starts, ends)
            text_counts = Counter()
            for i, text in enumerate(texts):
                text_counts[text] += 1
                if text_counts[text] > _WITNESSES:
                    texts[i] = None
            base_offsets = batch["start"].to_numpy()[row_offset + rows]
            extra_cols = {"anchor": anchors, "text": pa.array(texts, pa.binary())}
            yield build_span_batch(
                batch,
                row_offset + rows,
                base_offsets + starts,
                base_offsets + ends,
                **extra_cols,
            )


def _extract_span_texts(docs: pa.RecordBatch) -> pa.RecordBatch:
    rows, starts, ends = merge_spans(docs["spans"])
    texts = _slice_texts(Ragged.of_texts(docs["text"]), rows, starts, ends)
    return build_span_batch(docs, rows, starts, ends, text=pa.array(texts, pa.binary()))


def _slice_texts(
    texts: Ragged, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes | None]:
    data = memoryview(texts.values)
    spans = np.column_stack([starts, ends]) + texts.bounds[rows, None]
    return [data[start:end].tobytes() for start, end in spans.tolist()]


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in batches of segments, which must be sorted by anchor."""
    pending = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(_SPAN)
        segments = pa.concat_batches([*pending, batch.filter(batch["text"].is_valid())])
        if len(segments):
            last_bucket_start = run_bounds(segments["anchor"].to_numpy())[-2]
            yield _find_repeated_spans(segments[:last_bucket_start], window)
            pending = [segments[last_bucket_start:]]
    yield from (_find_repeated_spans(segments, window) for segments in pending)


def _find_repeated_spans(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find repeated spans by sorting the suffixes of complete buckets. Equal ranks indicate duplicate windows."""
    texts = Ragged.of_texts(segments["text"])
    counts = texts.lengths - window + 1
    suffixes = concat_ranges(texts.bounds[:-1], counts)
    buckets = Ragged(
        suffixes, lengths_to_bounds(counts)[run_bounds(segments["anchor"].to_numpy())]
    )
    ranks = rank_suffixes(texts.values, buckets, window)
    repeated = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    suffixes = suffixes[repeated]
    rows = np.repeat(np.arange(len(texts)), counts)[repeated]
    runs = run_bounds(suffixes - np.arange(len(suffixes)), rows)
    rows = rows[runs[:-1]]
    offsets = segments["start"].to_numpy()[rows] - texts.bounds[rows]
    return build_span_batch(
        segments,
        rows,
        suffixes[runs[:-1]] + offsets,
        suffixes[runs[1:] - 1] + window + offsets,
    )
