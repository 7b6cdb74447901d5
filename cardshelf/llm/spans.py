"""Utilities for removing byte ranges from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    struct_array,
    iter_text_blocks,
)
from cardshelf.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    text_bytes,
    with_fields,
)

# A byte range in a document, from ``start`` (inclusive) to ``end`` (exclusive).
SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"

_REMOVAL_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start:int, end:int>>, remainder binary"


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's distinct ``spans`` as an array, which is null if it has none."""
    return join_on_doc_key(
        docs,
        spans.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        ),
    )


def remove_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Merge ``spans`` and remove each merged span that is at least ``min_bytes`` long or covers the whole text.

    Adds ``n_bytes`` (original length), ``n_removed``, ``spans`` (those removed, in order) and a binary ``remainder``.
    """

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        parts = [
            _remove_spans_from_batch(
                block, span_lists.slice(row_offset, len(block)), min_bytes
            )
            for row_offset, block in iter_text_blocks(texts)
        ]
        return pa.concat_arrays(parts)

    return with_fields(with_spans(docs, spans), remove_spans_udf(text_bytes(), "spans"))


def build_span_batch(
    keys: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_cols: pa.Array,
) -> pa.RecordBatch:
    """Build a ``SPAN_SCHEMA`` batch, plus ``extra_cols``, for spans in the given rows of ``keys``."""
    key_cols = {name: keys[name].take(rows) for name in DOC_KEY}
    return pa.record_batch(
        {
            **key_cols,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            **extra_cols,
        }
    )


def merge_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each list, and return their row indices, starts and ends in order."""
    spans = span_lists.flatten()
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    # Pack the row index into the upper 32 bits so that spans from different rows are never merged.
    starts, ends = (
        np.sort((rows << 32) + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts % 2**32, ends % 2**32


def _remove_spans_from_batch(
    texts: Ragged, span_lists: pa.Array, min_bytes: int
) -> pa.Array:
    rows, starts, ends = merge_spans(span_lists)
    should_remove = ends - starts >= texts.lengths[rows].clip(1, min_bytes)
    rows = rows[should_remove]
    starts = starts[should_remove]
    ends = ends[should_remove]
    bounds = (np.column_stack([starts, ends]) + texts.bounds[rows, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=len(texts.values)),
    )
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    removed_spans = struct_array(
        start=starts.astype(np.int32), end=ends.astype(np.int32)
    )
    return struct_array(
        n_bytes=texts.lengths,
        n_removed=n_removed,
        spans=pa.ListArray.from_arrays(
            lengths_to_bounds(np.bincount(rows, minlength=len(texts))), removed_spans
        ),
        remainder=Ragged(
            texts.values[keep_mask], lengths_to_bounds(texts.lengths - n_removed)
        ).to_binary(),
    )
