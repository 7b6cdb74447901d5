"""Bin packing of document pieces into fixed-capacity sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on the length histogram. The histogram
has one entry per possible length regardless of corpus size, and yields the same sequences as packing
all pieces on one machine. Each piece is then assigned to a slot by its global rank.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import lengths_to_bounds
from cardshelf.llm.corpus import materialize_with_row_ids
from cardshelf.operators.ordering import number_rows
from cardshelf.workspace import create_small_df

_SLOT_SCHEMA = "length bigint, first bigint, last bigint, per_sequence bigint, sequence_id bigint, offset bigint"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences have no gaps and hold at most ``capacity`` tokens. A length that is null or outside 1
    to ``capacity`` raises ``ValueError``. Every row gets its own slot, including duplicate rows.

    Args:
        order_by: sort columns for pieces of equal length. Ties are broken by a hash of the whole row.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sort_key = F.struct(*order_by, F.xxhash64(F.struct("*"))).alias("sort_key")
    rows = materialize_with_row_ids(
        pieces.select(
            F.struct("*").alias("content"), F.col("length").cast("bigint"), sort_key
        )
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count

    # Plan size grows with capacity but barely with corpus size: each pattern at least halves some length's count.
    slots = F.broadcast(
        create_small_df(pieces.sparkSession, _slots(counts), _SLOT_SCHEMA)
    )
    assignments = (
        number_rows(rows.drop("content"), ["length", "sort_key", "row"], "rank")
        .join(slots, "length")
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select(
            "row",
            F.expr("sequence_id + (rank - first) div per_sequence").alias(
                "sequence_id"
            ),
            F.expr("offset + (rank - first) % per_sequence * length").alias("offset"),
        )
    )
    return rows.join(assignments, "row").select("content.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    parts = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then
    replaced by the best-fitting pair of unpacked pieces, if that leaves less unused capacity.

    Yields:
        A packing pattern (piece count by length) and the number of sequences that use it.
    """
    unpacked = counts.copy()
    while unpacked.any():
        available = unpacked.copy()
        free_space = len(counts) - 1
        n_pieces = 0
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            shortest = candidate_lengths[-1]
            n_added = min(available[shortest], free_space // shortest)
            available[shortest] -= n_added
            free_space -= n_added * shortest
            n_pieces += n_added
        if (
            n_pieces > 1
            and sum(pair := _find_best_pair(available, shortest + free_space))
            > shortest
        ):
            available[shortest] += 1
            np.subtract.at(available, pair, 1)
        pattern = unpacked - available
        lengths = np.flatnonzero(pattern)[::-1]
        repeats = (unpacked[lengths] // pattern[lengths]).min()
        unpacked -= repeats * pattern
        yield dict(zip(lengths.tolist(), pattern[lengths].tolist(), strict=True)), int(
            repeats
        )


def _find_best_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the lengths of the two available pieces that best fill ``free_space``, or an empty list if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for small gaps.
    """
    lengths = np.repeat(np.arange(free_space), np.minimum(available[:free_space], 2))
    partner_idx = (
        np.minimum(
            np.searchsorted(lengths, free_space - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    sums = np.where(partner_idx >= 0, lengths + lengths[partner_idx], 0)
    return (
        [lengths[sums.argmax()], lengths[partner_idx[sums.argmax()]]]
        if sums.any()
        else []
    )


def _slots(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows that map pieces ranked ``first`` to ``last`` to their sequence positions."""
    next_rank = (lengths_to_bounds(counts) + 1).tolist()
    sequence_id = 0
    for pattern, repeats in best_two_fit(counts):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * count - 1, count, sequence_id, offset
            next_rank[length] += repeats * count
            offset += length * count
        sequence_id += repeats
