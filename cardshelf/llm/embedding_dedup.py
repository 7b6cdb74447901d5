"""Embedding deduplication: prune candidate pairs with binary codes, then verify by exact cosine similarity.

Identical vectors are collapsed into one node. Each node is assigned to the cell of its nearest centre
(its home cell) and replicated to cells with a nearby boundary, which avoids an all-pairs comparison
within each label. Cells are processed in tiles. Each tile emits link counts and a spanning forest
instead of pairs, so a large cluster of near duplicates yields no more rows than it has replicas.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import Ragged, lengths_to_bounds, struct_array
from cardshelf.llm.binary_codes import encode, estimate_cosines, standard_errors
from cardshelf.llm.corpus import materialize_with_row_ids, with_fields
from cardshelf.llm.linking import (
    TILE,
    in_tiles,
    build_duplicate_classes,
    pairs_to_compare,
)
from cardshelf.operators.graph import connected_components, min_connected_nodes
from cardshelf.operators.joins import skew_join
from cardshelf.workspace import store

# Approximate size limits for a tile block, in vectors and in total vector elements.
BLOCK_VECTORS = 1024
BLOCK_NUMBERS = 2**20
# The sampled centres are broadcast, so cap both their count and their total vector elements.
MAX_CENTRES = 2**15
MAX_CENTRE_NUMBERS = 2**23

_CELL = ("label", "dimensions", "cell")
_SCORES_AT_ONCE = 2**21
# Tolerance that exceeds the float32 rounding error of a cosine similarity.
_ROUNDING = 1e-4


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and recall settings for near-duplicate search.

    Args:
        threshold: Minimum cosine similarity, in double precision, for two vectors to be linked.
        confidence: A pair is verified exactly unless its estimate is this many standard errors below the threshold.
        cell_vectors: Target number of vectors per cell for the largest label.
        probe: How far to probe across cell boundaries. Defaults to half the maximum distance of a linked pair.
            One of the two vectors is always that close to the boundary between their cells, so partitioning misses
            no pairs. A finite value trades recall for speed. It is measured in standard deviations of half a pair's
            difference along one direction, assuming isotropic differences, and misses many links otherwise.
    """

    threshold: float = 0.98
    confidence: float = 6.0
    cell_vectors: int = 512
    probe: float = math.inf

    def margin(self, dimensions: int) -> float:
        """Return the distance from a boundary within which a vector is replicated to the adjacent cell."""
        return math.sqrt(2 - 2 * self.threshold) * min(
            0.5, self.probe / math.sqrt(dimensions)
        )


def link_embeddings(
    embeddings: DataFrame, config: CosineSearch | None = None
) -> DataFrame:
    """Link rows that have a similar ``embedding`` and the same ``label``.

    A row is never linked if its label is null or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different lengths are not compared. Duplicate rows link to
    each other, and all rows that share a component's minimum ID are kept. Other columns are dropped.

    Returns:
        For each row: ``vec_id``, ``n_links`` (number of other directly linked rows), ``component_id`` (the
        minimum ID in its connected component; null if there is none) and ``kept`` (whether that is its own ID).
    """
    config = config or CosineSearch()
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(seed), "label", vector).alias(f"half_{seed}")
            for seed in range(2)
        )
    )
    hashed_rows = embeddings.select(
        "vec_id", "label", vector, F.when(is_valid, digest).alias("digest")
    )
    valid_rows = hashed_rows.dropna(subset="digest")
    deduplicated = valid_rows.groupBy("digest", "label").agg(
        F.min("vec_id").alias("first"),
        F.count("*").alias("copies"),
        F.any_value(vector).alias("embedding"),
    )
    centres = embeddings.sparkSession.sparkContext.broadcast(
        _sample_centres(valid_rows, config)
    )
    indexed = with_fields(deduplicated, _index_entry(centres, config))
    nodes = materialize_with_row_ids(
        indexed.withColumn("dimensions", F.size(vector))
    ).withColumnRenamed("row", "node")

    replicas = nodes.drop("digest", "first").withColumn("cell", F.explode("cells"))
    block_fraction = F.greatest(
        F.col("dimensions") / BLOCK_NUMBERS, F.lit(1 / BLOCK_VECTORS)
    )
    edges = store(
        in_tiles(
            replicas.withColumn("is_host", F.col("cell") == F.col("home")),
            _CELL,
            block_fraction,
        )
        .groupBy(*_CELL, *TILE)
        .applyInArrow(
            lambda tile: _link_tile(tile, config),
            "node bigint, neighbour bigint, n_links bigint",
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_with_counts = nodes.select("node", "digest", "first", "copies").join(
        link_counts, "node", "left"
    )
    classes = build_duplicate_classes(nodes_with_counts, connected_components(edges))
    component_id = F.coalesce("first", "vec_id")
    return skew_join(
        hashed_rows.select("vec_id", "digest"), classes, ["digest"], "left"
    ).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _sample_centres(df: DataFrame, config: CosineSearch) -> dict[int, np.ndarray]:
    """Sample unit-length centres by digest, drop near duplicates, and return them keyed by dimensionality."""
    label_stats = df.groupBy("label").agg(
        F.count("*").alias("vectors"), F.max(F.size("embedding")).alias("longest")
    )
    total, max_label_size, max_dims = label_stats.agg(
        F.sum("vectors"), F.max("vectors"), F.max("longest")
    ).first()
    n_centres = min(
        MAX_CENTRES,
        MAX_CENTRE_NUMBERS // (max_dims or 1),
        (max_label_size or 0) // config.cell_vectors,
    )
    if n_centres < 2:
        return {}
    # Pre-filter to about twice the sample size to keep the sort small.
    pool = (
        df.filter(F.pmod("digest.half_0", F.lit(total)) < 2 * n_centres)
        .select("digest", "embedding")
        .distinct()
    )
    sample = pool.orderBy("digest").limit(n_centres).toArrow()
    vectors = sample["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    centres = {}
    for dimensions in np.unique(lengths).tolist():
        unit_vectors = _to_unit_vectors(vectors.filter(lengths == dimensions)).astype(
            np.float32
        )
        batches = np.array_split(
            unit_vectors, len(unit_vectors) ** 2 // _SCORES_AT_ONCE + 1
        )
        min_cosine = config.threshold - _ROUNDING
        first_matches = np.concatenate(
            [(batch @ unit_vectors.T >= min_cosine).argmax(axis=1) for batch in batches]
        )
        centres[dimensions] = unit_vectors[
            first_matches == np.arange(len(unit_vectors))
        ]
    return centres


def _index_entry(centres_by_dim: Broadcast, config: CosineSearch) -> Column:
    """Return each vector's binary code, correction factor, ``home`` cell and probed ``cells`` (including home)."""

    def index_batch(unit_vectors: np.ndarray) -> pa.Array:
        codes, factors = encode(unit_vectors)
        centres = centres_by_dim.value.get(
            unit_vectors.shape[1], np.zeros((1, unit_vectors.shape[1]), np.float32)
        )
        scores = unit_vectors.astype(np.float32) @ centres.T
        home_cells = scores.argmax(axis=1)
        # The distance to a cell boundary is the score gap divided by the distance between the two centres.
        distances = np.sqrt(np.maximum(2 - 2 * centres[home_cells] @ centres.T, 0))
        is_probed = (
            scores.max(axis=1)[:, None] - scores
            <= config.margin(unit_vectors.shape[1]) * distances + _ROUNDING
        )
        return struct_array(
            code=Ragged(
                codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
            ).to_binary(),
            factor=factors,
            home=home_cells,
            cells=pa.ListArray.from_arrays(
                lengths_to_bounds(is_probed.sum(axis=1)), np.nonzero(is_probed)[1]
            ),
        )

    @F.arrow_udf("code binary, factor double, home bigint, cells array<bigint>")
    def index_vectors(vectors: pa.Array) -> pa.Array:
        lengths, batches = vectors.value_lengths().to_numpy(), []
        for dimensions in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == dimensions)
            batch_size = (
                _SCORES_AT_ONCE
                // (4 * dimensions + len(centres_by_dim.value.get(dimensions, ())))
                + 1
            )
            batches += np.split(rows, range(batch_size, len(rows), batch_size))
        entries = pa.concat_arrays(
            [index_batch(_to_unit_vectors(vectors.take(rows))) for rows in batches]
        )
        return entries.take(np.argsort(np.concatenate(batches)))

    return index_vectors("embedding")


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squares do not overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _link_tile(tile: pa.Table, config: CosineSearch) -> pa.Table:
    """Return the number of linked rows and a component representative for each node with links in this tile."""
    left, pair_mask = pairs_to_compare(tile)
    pair_mask &= ~_is_paired_in_earlier_cell(tile, left)
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    sq_norms = np.einsum("nd,nd->n", vectors, vectors)
    codes = Ragged.of_texts(tile["code"].combine_chunks()).values.reshape(len(tile), -1)
    factors = tile["factor"].to_numpy()
    estimates = estimate_cosines(
        vectors[left] / np.sqrt(sq_norms[left, None]), codes, factors
    )
    errors = standard_errors(codes, factors, config.threshold)
    pair_mask &= estimates >= config.threshold - config.confidence * errors - _ROUNDING

    has_pairs = pair_mask.any(axis=1)
    right_rows = np.flatnonzero(pair_mask.any(axis=0))
    left_rows = left[has_pairs]
    cosines = (
        vectors[left_rows]
        @ vectors[right_rows].T
        / np.sqrt(np.outer(sq_norms[left_rows], sq_norms[right_rows]))
    )
    left_matches, right_matches = np.nonzero(
        pair_mask[np.ix_(has_pairs, right_rows)] & (cosines >= config.threshold)
    )
    edges = np.stack([left_rows[left_matches], right_rows[right_matches]])
    n_links = np.bincount(
        edges.ravel(), tile["copies"].to_numpy()[edges[::-1]].ravel(), len(tile)
    ).astype(np.int64)
    neighbours = tile["node"].take(min_connected_nodes(edges, len(tile)))
    return pa.table(
        {"node": tile["node"], "neighbour": neighbours, "n_links": n_links}
    ).filter(n_links > 0)


def _is_paired_in_earlier_cell(tile: pa.Table, left: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that are handled in a lower-numbered cell.

    Two nodes that probe each other's home cells are paired twice, so only the lower cell counts the pair.
    """
    home_cells, home_indices = np.unique(tile["home"].to_numpy(), return_inverse=True)
    cell_lists = tile["cells"].take(left).combine_chunks()
    rows = cell_lists.value_parent_indices().to_numpy()
    cells = cell_lists.flatten().to_numpy()
    is_earlier_home = np.isin(cells, home_cells) & (cells < tile["cell"][0].as_py())
    is_probed = np.zeros((len(left), len(home_cells)), bool)
    is_probed[
        rows[is_earlier_home], np.searchsorted(home_cells, cells[is_earlier_home])
    ] = True
    return is_probed[:, home_indices]
