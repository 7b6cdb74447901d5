"""Count the card names shared by each pair of sets.

With ``M`` the binary incidence matrix of names by set codes, the counts are the product ``M'M``.
It is computed with block matrix multiplication, so a name printed in a thousand sets produces a
few intermediate rows instead of half a million pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.operators.joins import skew_join
from cardshelf.workspace import materialize

CODES_PER_TILE = 512

# Keeps the dense matrices small, and every sum exact in single precision.
_NAMES_PER_PRODUCT = 4096


def set_overlap(cards: DataFrame, codes_per_tile: int = CODES_PER_TILE) -> DataFrame:
    """Return each pair of set codes that share a card name, with their sizes and Jaccard ``overlap``."""
    name_codes = materialize(
        cards.select("name", F.explode("printings").alias("code")).dropna().distinct()
    )
    set_sizes = materialize(name_codes.groupBy("code").count())
    pairs = materialize(
        _count_shared_names(
            name_codes, tiles=max(1, math.ceil(set_sizes.count() / codes_per_tile))
        )
    )
    for side in "ab":
        pairs = skew_join(
            pairs, set_sizes.toDF(f"set_{side}", f"names_{side}"), [f"set_{side}"]
        )
    union_size = F.col("names_a") + F.col("names_b") - F.col("shared_names")
    overlap = (F.col("shared_names") / union_size).alias("overlap")
    return pairs.select("set_a", "set_b", "shared_names", "names_a", "names_b", overlap)


def _count_shared_names(name_codes: DataFrame, tiles: int) -> DataFrame:
    tile = F.pmod(F.xxhash64("code"), F.lit(tiles))
    tiled_codes = name_codes.groupBy("name", tile.alias("tile")).agg(
        F.collect_list("code").alias("codes")
    )
    blocks = (
        tiled_codes.join(
            tiled_codes.toDF("name", "other_tile", "other_codes").hint("merge"), "name"
        )
        .filter(F.col("tile") <= F.col("other_tile"))
        .sortWithinPartitions("tile", "other_tile")
        .drop("name")
    )
    return (
        blocks.mapInArrow(
            _multiply_blocks, "code string, other_code string, names bigint"
        )
        .groupBy(
            F.least("code", "other_code").alias("set_a"),
            F.greatest("code", "other_code").alias("set_b"),
        )
        .agg(F.sum("names").alias("shared_names"))
    )


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into chunks that each belong to one matrix block, and yield their partial products."""
    for batch in batches:
        tile = batch["tile"].to_numpy()
        other_tile = batch["other_tile"].to_numpy()
        block_starts = np.flatnonzero(np.diff(tile) | np.diff(other_tile)) + 1
        chunk_starts = np.union1d(
            block_starts, np.arange(0, batch.num_rows, _NAMES_PER_PRODUCT)
        )
        for start, end in zip(
            chunk_starts, [*chunk_starts[1:], batch.num_rows], strict=False
        ):
            yield _multiply_block(
                batch[start:end], on_diagonal=tile[start] == other_tile[start]
            )


def _multiply_block(batch: pa.RecordBatch, on_diagonal: bool) -> pa.RecordBatch:
    codes, matrix = _build_incidence_matrix(batch["codes"])
    other_codes, other_matrix = _build_incidence_matrix(batch["other_codes"])
    product = matrix.T @ other_matrix
    rows, columns = np.nonzero(np.triu(product, 1) if on_diagonal else product)
    counts = product[rows, columns].astype(np.int64)
    return pa.record_batch(
        {
            "code": codes.take(rows),
            "other_code": other_codes.take(columns),
            "names": counts,
        }
    )


def _build_incidence_matrix(code_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct codes and a binary matrix with one row per list and one column per code."""
    encoded = code_lists.flatten().dictionary_encode()
    matrix = np.zeros((len(code_lists), len(encoded.dictionary)), np.float32)
    matrix[
        np.repeat(np.arange(len(code_lists)), pc.list_value_length(code_lists)),
        encoded.indices.to_numpy(),
    ] = 1
    return encoded.dictionary, matrix
