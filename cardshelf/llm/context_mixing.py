"""Text scoring with online logistic context mixing, as used in PAQ compressors (Mahoney, 2005).

Each text is predicted bit by bit. Several predictors each look up a context, such as the last four
bytes, in a count table built from the whole training corpus. A mixer combines their logits using
weights selected by a gate, and an adaptive probability map (APM) refines the result. The mixer and
APM are updated online within a text and reset for the next one, so a score depends only on the
tables and that text.

Counts are stored per context, so the tables grow with the corpus. The most frequent contexts are
broadcast, and the remaining rare contexts are joined to the texts in which they occur.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    sliding_uint64_view,
    concat_ranges,
    run_bounds,
    struct_array,
    iter_text_blocks,
)
from cardshelf.llm.context_table import LOGIT_STEPS, ContextTable, cells_of
from cardshelf.llm.corpus import text_bytes, with_fields
from cardshelf.workspace import store

# End-of-text marker, so that the probabilities of all texts sum to one. UTF-8 never uses this byte.
END_BYTE = 0xFF
MAX_ORDER = 7

_MIXER_RATE = 0.3
_MAP_RATE = 0.1
_MAX_STEP = 0.1
_MAX_WEIGHT = 4
_MAP_KNOTS = (1, 3, 16)
# The mixer and APM are updated after each text segment. Segments get longer as the weights converge.
_FIRST_STRETCH_BYTES = 128
_LONGEST_STRETCH_BYTES = 2**13

_BYTES_AT_ONCE = 2**14
_COUNT_BYTES = 2**20
_SCORE_BYTES = 2**22
# A task merges a predictor's buffered counts above this limit, and flushes them if they still exceed half of it.
_HELD_COUNTS = 2**20


@dataclass(frozen=True)
class Context:
    """The context that a predictor conditions on: the previous ``order`` bytes.

    With ``word_only``, bytes before the last whitespace are excluded.
    """

    order: int
    word_only: bool = field(default=False, kw_only=True)

    def __post_init__(self) -> None:
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Build lookup keys by masking each window to its target (lowest) byte and this predictor's context bytes."""
        keys = windows & np.uint64(256 ** (self.order + 1) - 1)
        if self.word_only:
            whitespace_flags = (keys.view(np.uint8) <= ord(" ")).view(
                np.uint64
            ) & ~np.uint64(255)
            keys &= (whitespace_flags - np.uint64(1)) & ~whitespace_flags
        return keys


# Ordered from most general to most specific.
CONTEXTS = (Context(2), Context(4), Context(6, word_only=True))


@dataclass(frozen=True)
class ContextModel:
    """A lookup table of ``common`` contexts per predictor, and an optional DataFrame with a row per ``rare`` one."""

    contexts: tuple[Context, ...]
    common: tuple[ContextTable, ...]
    rare: DataFrame | None = None

    @property
    def cells(self) -> np.ndarray:
        """The concatenated cells of all common contexts."""
        return np.concatenate([table.cells for table in self.common])


def train_context_model(
    docs: DataFrame, contexts: tuple[Context, ...] = CONTEXTS, common_cells: int = 2**22
) -> ContextModel:
    """Train a model by counting the bytes of ``text`` in each context. An empty corpus gives every bit probability 0.5.

    Args:
        common_cells: maximum number of 16-byte cells to collect to the driver for the most frequent contexts.
            The rest stay in a stored table. This only controls where counts are kept and does not affect scores.
    """
    counts_df = (
        docs.select(text_bytes())
        .mapInArrow(
            lambda batches: _count_keys(batches, contexts),
            "predictor int, key bigint, count bigint",
        )
        .groupBy("predictor", "key")
        .agg(F.sum("count").alias("count"))
        .groupBy("predictor", F.shiftrightunsigned("key", 8).alias("context"))
        .agg(
            F.sum("count").alias("total"),
            F.sort_array(F.collect_list(F.struct("key", "count"))).alias("followers"),
        )
    )
    cells_udf = F.arrow_udf(cells_of, "cells binary, magnitudes binary")
    contexts_df = store(
        with_fields(counts_df, cells_udf("followers")).drop("followers")
    )

    freq_bucket = F.floor(F.log2("total"))
    cumulative_cells = 0
    rare_df = None
    for bucket, num_cells in sorted(
        contexts_df.groupBy(freq_bucket).agg(F.sum(F.length("magnitudes"))).collect(),
        reverse=True,
    ):
        cumulative_cells += num_cells
        if cumulative_cells > common_cells:
            contexts_df, rare_df = contexts_df.filter(
                freq_bucket > bucket
            ), contexts_df.filter(freq_bucket <= bucket)
            break

    def collect_table(predictor: int) -> ContextTable:
        predictor_df = contexts_df.filter(F.col("predictor") == predictor).select(
            "cells", "magnitudes"
        )
        return ContextTable(
            *[column.combine_chunks() for column in predictor_df.toArrow().columns]
        )

    return ContextModel(
        contexts, tuple(map(collect_table, range(len(contexts)))), rare_df
    )


def score_contexts(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``score``, the log10 probability of the whole ``text``, and its ``bits_per_byte``.

    A-Z are lowercased, and the end-of-text marker counts as one extra byte. A null text is scored as an empty one.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        ContextModel(model.contexts, model.common)
    )

    @F.arrow_udf("score double, bits_per_byte double")
    def mix_contexts(texts: pa.Array, rare_cells: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        texts = Ragged.of_texts(texts)
        block_bits = []
        for offset, block in texts.blocks(_SCORE_BYTES):
            predictors, cells = rare_cells.slice(offset, len(block)).flatten().flatten()
            rare = [
                ContextTable(cells.filter(predictors.to_numpy() == predictor))
                for predictor in range(len(local_model.contexts))
            ]
            block_bits.append(code_lengths(block, local_model, rare))
        bits = np.concatenate(block_bits)
        return struct_array(
            score=-bits * math.log10(2), bits_per_byte=bits / (texts.lengths + 1)
        )

    if model.rare is None:
        empty_cells = F.array().cast("array<struct<predictor:int, cells:binary>>")
        return with_fields(docs, mix_contexts(text_bytes(), empty_cells))

    # Hash collisions are harmless: cells include their keys, so colliding texts only receive extra, unused cells.
    text_hash = F.xxhash64(text_bytes())
    rare_cells_df = store(
        docs.select(
            text_hash.alias("_rare_for"), F.inline(_uncommon_contexts(broadcast_model))
        )
        .distinct()
        .join(model.rare, ["predictor", "context"])
        .groupBy("_rare_for")
        .agg(F.collect_list(F.struct("predictor", "cells")).alias("_rare_cells"))
    )
    joined_df = docs.join(rare_cells_df, text_hash == F.col("_rare_for"), "left")
    return with_fields(joined_df, mix_contexts(text_bytes(), "_rare_cells")).drop(
        *rare_cells_df.columns
    )


def code_lengths(
    texts: Ragged, model: ContextModel, rare: Sequence[ContextTable] = ()
) -> np.ndarray:
    """Return the code length of each text in bits. Texts are processed in batches, one segment of each at a time.

    Args:
        rare: one table per predictor, holding the model's rare contexts that occur in the texts.
    """
    if model.rare is not None and not rare:
        raise ValueError("this model has rare contexts, which score_contexts fetches")
    stream = _TextStream(texts)
    bits = np.zeros(len(texts))
    mixer = _Mixer(len(texts), len(model.contexts))
    apm = _ProbabilityMap(len(texts))
    for segments in stream.stretches():
        logits = _lookup_logits(
            stream.recent(concat_ranges(segments.starts, segments.lengths)), model, rare
        )
        odds_against = np.exp(-apm.refine(mixer.mix(logits, segments), segments))
        inverse_probabilities = odds_against + 1
        bits[segments.texts] += segments.sums(np.log2(inverse_probabilities)).sum(
            axis=0
        )
        errors = np.divide(odds_against, inverse_probabilities, out=odds_against)
        mixer.learn(errors, segments)
        apm.learn(errors, segments)
    return bits


@dataclass(frozen=True)
class _TextSegments:
    """A batch of segments, one per text: text indices (``texts``), start offsets in the stream, and lengths."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def sums(self, byte_values: np.ndarray) -> np.ndarray:
        """Sum over the last axis within each segment."""
        return np.add.reduceat(
            byte_values, np.cumsum(self.lengths) - self.lengths, axis=-1
        )


class _TextStream:
    """Concatenated lowercased texts, each left-padded with zeros and terminated by ``END_BYTE``."""

    def __init__(self, texts: Ragged) -> None:
        padding = bytes(MAX_ORDER)
        terminator = bytes([END_BYTE])
        data = b"".join(
            [padding + text.tobytes().lower() + terminator for text in texts]
        )
        self._eight_bytes = sliding_uint64_view(np.frombuffer(data, np.uint8))
        self.lengths = texts.lengths + 1
        self.starts = lengths_to_bounds(self.lengths + MAX_ORDER)[:-1]

    def recent(self, positions: np.ndarray) -> np.ndarray:
        """Return the 8-byte window ending at each position as a uint64, with the most recent byte lowest."""
        return self._eight_bytes[positions].byteswap()

    def stretches(self) -> Iterator[_TextSegments]:
        """Yield batches of segments covering all texts, preserving the order within each text."""
        active_indices = np.arange(len(self.lengths))
        offset = 0
        while len(
            active_indices := active_indices[self.lengths[active_indices] > offset]
        ):
            length = min(max(offset // 4, _FIRST_STRETCH_BYTES), _LONGEST_STRETCH_BYTES)
            for text_indices in np.array_split(
                active_indices, math.ceil(len(active_indices) * length / _BYTES_AT_ONCE)
            ):
                yield _TextSegments(
                    text_indices,
                    self.starts[text_indices] + offset,
                    np.minimum(self.lengths[text_indices] - offset, length),
                )
            offset += length


class _Mixer:
    """Logistic mixer with one weight vector per text and gate. The gate is a bitmask of a byte's trusted predictors.

    Mixing is symmetric in the sign of the logits, so they can be signed to favour the observed bit.
    """

    def __init__(self, num_texts: int, num_predictors: int) -> None:
        priors = np.array(
            [self._prior(gate, num_predictors) for gate in range(2**num_predictors)],
            np.float32,
        )
        self._weights = np.repeat(priors.T[:, None, :], num_texts, axis=1)
        self._logits = self._chosen = None

    @staticmethod
    def _prior(gate: int, num_predictors: int) -> np.ndarray:
        """Return a gate's initial weights. Trusted predictors take a larger share from the more general ones."""
        weights = np.eye(num_predictors)[0]
        for predictor in range(1, num_predictors):
            share = 0.6 if gate >> predictor & 1 else 0.15
            weights *= 1 - share
            weights[predictor] = share
        return weights

    def mix(self, logits: np.ndarray, segments: _TextSegments) -> np.ndarray:
        """Combine quantized ``logits`` of shape (predictor, byte, bit) into mixed logits of shape (bit, byte)."""
        num_predictors, _, num_gates = self._weights.shape
        quantized_logits = logits.transpose(0, 2, 1).copy()
        trusted_flags = quantized_logits[:, 0] & 1
        quantized_logits[:, 0] &= ~1
        self._logits = quantized_logits.astype(np.float32)
        self._chosen = np.repeat(
            num_gates * np.arange(len(segments.texts)), segments.lengths
        )
        self._chosen += sum(
            is_trusted * np.int16(2**predictor)
            for predictor, is_trusted in enumerate(trusted_flags)
        )
        weights = (
            self._weights[:, segments.texts].reshape(num_predictors, -1) / LOGIT_STEPS
        )
        return np.einsum("pbn,pn->bn", self._logits, weights.take(self._chosen, axis=1))

    def learn(self, errors: np.ndarray, segments: _TextSegments) -> None:
        """Update the weights with a gradient step on the errors from the last ``mix`` call."""
        num_predictors, _, num_gates = self._weights.shape
        byte_gradients = np.einsum("pbn,bn->pn", self._logits, errors)
        gradients = np.array(
            [
                np.bincount(self._chosen, row, len(segments.texts) * num_gates)
                for row in byte_gradients
            ]
        )
        gradients = gradients.reshape(num_predictors, -1, num_gates) / (
            LOGIT_STEPS * segments.lengths[:, None]
        )
        _apply_gradient_step(self._weights, segments.texts, _MIXER_RATE * gradients)


class _ProbabilityMap:
    """Per-text piecewise linear calibration of the mixed logit, through the origin with knots at ``_MAP_KNOTS``.

    The map is a weighted sum of the logit clipped at each knot, initialized to the identity up to the last knot.
    """

    def __init__(self, num_texts: int) -> None:
        self._weights = np.zeros((len(_MAP_KNOTS), num_texts), np.float32)
        self._weights[-1] = 1
        self._pieces = None

    def refine(self, logits: np.ndarray, segments: _TextSegments) -> np.ndarray:
        """Calibrate ``logits`` of shape (bit, byte) in place and return them."""
        self._pieces = np.empty((len(_MAP_KNOTS), *logits.shape), np.float32)
        for clipped_logits, knot in zip(self._pieces, _MAP_KNOTS, strict=True):
            logits.clip(-knot, knot, out=clipped_logits)
        weights = np.repeat(self._weights[:, segments.texts], segments.lengths, axis=1)
        return np.einsum("kbn,kn->bn", self._pieces, weights, out=logits)

    def learn(self, errors: np.ndarray, segments: _TextSegments) -> None:
        """Update the weights with a gradient step on the errors from the last ``refine`` call."""
        gradients = (
            segments.sums(np.einsum("kbn,bn->kn", self._pieces, errors))
            / segments.lengths
        )
        _apply_gradient_step(self._weights, segments.texts, _MAP_RATE * gradients)


def _apply_gradient_step(
    weights: np.ndarray, text_indices: np.ndarray, steps: np.ndarray
) -> None:
    """Update weights in place. Steps and weights are clipped to dampen outlier segments and avoid odds overflow."""
    weights[:, text_indices] = (
        weights[:, text_indices] + steps.clip(-_MAX_STEP, _MAX_STEP)
    ).clip(-_MAX_WEIGHT, _MAX_WEIGHT)


def _lookup_logits(
    windows: np.ndarray, model: ContextModel, rare: Sequence[ContextTable]
) -> np.ndarray:
    """Return the quantized logits for the lowest byte of each window, with shape (predictor, byte, bit)."""
    logits = np.empty((len(model.contexts), len(windows)), "<u8")
    for predictor, (predictor_logits, context) in enumerate(
        zip(logits, model.contexts, strict=True)
    ):
        keys = context.keys(windows)
        predictor_logits[:] = model.common[predictor].logits(keys)
        if rare and len(rare[predictor].cells):
            missing_indices = np.flatnonzero(predictor_logits == 0)
            predictor_logits[missing_indices] = rare[predictor].logits(
                keys[missing_indices]
            )
    return logits.view(np.int8).reshape(len(logits), -1, 8)


def _uncommon_contexts(broadcast_model: Broadcast) -> Column:
    """Return a column of the distinct contexts in ``text`` for which the broadcast model has no prediction."""

    def find_missing_contexts(block: Ragged) -> pa.Array:
        stream, parts = _TextStream(block), []
        windows = stream.recent(concat_ranges(stream.starts, stream.lengths))
        text_indices = np.repeat(np.arange(len(block)), stream.lengths)
        for predictor, (context, table) in enumerate(
            zip(
                broadcast_model.value.contexts,
                broadcast_model.value.common,
                strict=True,
            )
        ):
            keys = context.keys(windows)
            missing_indices = np.flatnonzero(table.logits(keys) == 0)
            parts.append(
                [
                    text_indices[missing_indices],
                    np.full(len(missing_indices), predictor),
                    (keys[missing_indices] >> 8).view(np.int64),
                ]
            )
        misses = np.hstack(parts)
        misses = misses[:, np.lexsort(misses[::-1])]
        row_indices, predictors, contexts = misses.take(
            run_bounds(*misses)[:-1], axis=1
        )
        entries = struct_array(predictor=predictors.astype(np.int32), context=contexts)
        return pa.ListArray.from_arrays(
            lengths_to_bounds(np.bincount(row_indices, minlength=len(block))), entries
        )

    @F.arrow_udf("array<struct<predictor:int, context:bigint>>")
    def uncommon_contexts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [find_missing_contexts(block) for _, block in iter_text_blocks(texts)]
        )

    return uncommon_contexts(text_bytes())


def _count_keys(
    batches: Iterator[pa.RecordBatch], contexts: tuple[Context, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield partial key counts per predictor for one partition. A key may be emitted more than once."""
    buffers = [[] for _ in contexts]
    for windows in _iter_byte_windows(batches):
        for predictor, (context, buffer) in enumerate(
            zip(contexts, buffers, strict=True)
        ):
            keys = np.sort(context.keys(windows))
            bounds = run_bounds(keys)
            buffer.append((keys[bounds[:-1]], np.diff(bounds)))
            if sum(len(counts) for _, counts in buffer) > _HELD_COUNTS:
                buffer[:] = [_merge_counts(buffer)]
                if 2 * len(buffer[0][0]) > _HELD_COUNTS:
                    yield _build_count_batch(predictor, *buffer.pop())
    yield from (
        _build_count_batch(predictor, *_merge_counts(buffer))
        for predictor, buffer in enumerate(buffers)
        if buffer
    )


def _iter_byte_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the 8-byte windows ending at each text position, in chunks."""
    for batch in batches:
        for _, block in iter_text_blocks(batch["text"], _COUNT_BYTES):
            stream = _TextStream(block)
            positions = concat_ranges(stream.starts, stream.lengths)
            yield from map(
                stream.recent,
                np.array_split(positions, len(positions) // (2 * _COUNT_BYTES) + 1),
            )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted partial counts, returning the distinct keys and the total count for each."""
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    run_starts = run_bounds(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _build_count_batch(
    predictor: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    predictors = np.full(len(keys), predictor, np.int32)
    return pa.record_batch(
        {"predictor": predictors, "key": keys.view(np.int64), "count": counts}
    )
