"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

Texts with the same word sequence collapse into one node. Nodes whose signatures match in a band share
a bucket, and the result is equivalent to verifying every pair in every bucket. To avoid enumerating
those pairs, each member is first verified against a single pivot in its bucket, which resolves a
duplicate group of any size in linear time. Only buckets that still span multiple classes are then
compared in tiles, and only for pairs from different classes.

Boilerplate shared by many distinct texts would make the tile count quadratic in the bucket size. In
these oversized buckets, a shingle-counting pass first prunes texts with too much unique content to
match any other, and selects the most representative text as a second pivot for the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    run_bounds,
    struct_array,
    iter_text_blocks,
)
from cardshelf.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    doc_key,
    materialize_with_row_ids,
    text_bytes,
    transform_preserving_columns,
)
from cardshelf.llm.linking import (
    TILE,
    in_tiles,
    build_duplicate_classes,
    pairs_to_compare,
)
from cardshelf.llm.probminhash import Shingles, band_hashes
from cardshelf.llm.words import normalize_texts
from cardshelf.operators.graph import connected_components
from cardshelf.operators.joins import skew_join
from cardshelf.workspace import materialize, store

# Approximate size limits for one block of a tile, in texts and in bytes.
BLOCK_TEXTS = 256
BLOCK_BYTES = 2**21
# A bucket is oversized if its hosts fill more blocks than this. Tiling it would cost more than counting its shingles.
CROWDED_BLOCKS = 4

_SKETCH_ROWS = 128
_POOL_BYTES = 2**20
_POOLED_SHINGLE = 0
_ROUNDING = 1e-9
_SHINGLE_SCHEMA = (
    "node bigint, component bigint, total bigint, shingle bigint, weight bigint"
)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are linked if the probability Jaccard similarity of their count-weighted shingles of
    ``shingle_words`` words is at least ``threshold``. The false negative rate for a pair with similarity s
    is ``(1 - s ** band_size) ** bands``: by default 6e-5 at 0.8 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Assign each row of ``docs`` to a duplicate class: its connected component in the similarity graph.

    Word matching ignores ASCII punctuation and the case of A-Z. A text without words matches only
    identical text, and a null text matches nothing. Repeated rows are treated as ordinary duplicates.

    Returns:
        ``doc_id``, ``text_hash``, ``class_id`` (the smallest id in the class), ``class_size`` and ``kept``,
        which is true for exactly one row per class: one with the smallest id, nulls last.
    """
    similarity = similarity or Similarity()
    sketches = docs.select(*doc_key(), _sketch(similarity).alias("sketch")).select(
        *DOC_KEY, "sketch.*"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *DOC_KEY, "row")
    rows = materialize_with_row_ids(sketches)
    nodes = store(
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    classes = build_duplicate_classes(
        nodes.drop("n_bytes", "buckets"), _find_components(docs, nodes, similarity)
    )
    joined = skew_join(
        rows.select(*DOC_KEY, "row", "digest"), classes, ["digest"], "left"
    )
    canonical = F.coalesce("first", sort_key)
    return joined.select(
        *DOC_KEY,
        canonical["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (canonical["row"] == F.col("row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Deduplicate ``docs`` to the one row per class chosen by :func:`near_duplicate_classes`, keeping all columns."""
    keep_flags = store(
        near_duplicate_classes(docs, similarity)
        .filter(F.col("class_size") > 1)
        .groupBy(*DOC_KEY)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    tied_keys = keep_flags.filter(F.col("kept") & (F.col("rows") > 1))

    def deduplicate(df: DataFrame) -> DataFrame:
        retained = join_on_doc_key(df, keep_flags).filter(
            F.col("kept").isNull() | (F.col("kept") & (F.col("rows") == 1))
        )
        if tied_keys.isEmpty():
            return retained
        ties = join_on_doc_key(df, tied_keys).filter("kept").groupBy("doc_id", "text")
        return retained.select(df.columns).unionByName(
            ties.agg(F.min_by("others", F.to_json("others")).alias("others"))
        )

    return transform_preserving_columns(docs, deduplicate)


def _sketch(similarity: Similarity) -> Column:
    """Return a struct column with each text's size in bytes, normalized content digest and LSH buckets."""

    def sketch_block(texts: Ragged, is_null: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        has_words = normalized.lengths > 1
        signatures = Shingles.of(normalized, similarity.shingle_words).signatures(
            similarity.bands * similarity.band_size
        )
        buckets = band_hashes(signatures[has_words], similarity.bands)
        contents = (
            words if len(words) > 1 else text
            for words, text in zip(normalized, texts, strict=True)
        )
        digests = [xxhash.xxh3_128_digest(content) for content in contents]
        return struct_array(
            n_bytes=texts.lengths,
            digest=pa.array(digests, pa.binary(), mask=is_null),
            buckets=pa.ListArray.from_arrays(
                lengths_to_bounds(has_words * similarity.bands), buckets.ravel()
            ),
        )

    @F.arrow_udf("n_bytes bigint, digest binary, buckets array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, max_rows=_SKETCH_ROWS)
        return pa.concat_arrays(
            [
                sketch_block(block, texts.slice(row, len(block)).is_null())
                for row, block in blocks
            ]
        )

    return sketch(text_bytes())


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the connected components formed by all pairs that share a bucket and pass verification."""
    candidates = nodes.select("node", "n_bytes", F.explode("buckets").alias("bucket"))
    pivots = (
        candidates.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = store(
        skew_join(candidates, materialize(pivots.drop("size")), ["bucket"])
    )
    doc_keys = nodes.join(candidates.select("node").distinct(), "node").select(
        "first.doc_id", "first.text_hash", "node"
    )
    texts = join_on_doc_key(docs.select("doc_id", "text"), doc_keys).dropna(
        subset="node"
    )
    texts = store(
        texts.select("node", text_bytes()).distinct(), options={"compression": "zstd"}
    )

    links = _verify_pivot_links(candidates, texts, similarity)
    components = connected_components(links)
    candidates = _filter_unresolved_buckets(candidates, components)

    block_counts = (
        candidates.filter("is_host")
        .groupBy("bucket")
        .agg(F.sum(_block_share()).alias("blocks"))
    )
    oversized_buckets = materialize(
        block_counts.filter(F.col("blocks") > CROWDED_BLOCKS).select("bucket")
    )
    if not oversized_buckets.isEmpty():
        oversized, regular = (
            skew_join(candidates, oversized_buckets, ["bucket"], how)
            for how in ("left_semi", "left_anti")
        )
        oversized = _prune_candidates(oversized, texts, similarity)
        links = links.unionByName(_verify_pivot_links(oversized, texts, similarity))
        components = connected_components(links)
        candidates = _filter_unresolved_buckets(
            oversized.unionByName(regular, allowMissingColumns=True), components
        )

    new_links = _verify_candidate_links(candidates, texts, similarity)
    return (
        components
        if new_links.isEmpty()
        else connected_components(links.unionByName(new_links))
    )


def _verify_pivot_links(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify each ``node`` against its bucket's ``pivot``, only once even if they share multiple buckets."""
    pivot_groups = candidates.select(
        F.col("pivot").alias("bucket"), "node", "n_bytes"
    ).distinct()
    pivot_groups = pivot_groups.withColumns(
        {"is_host": F.col("node") == F.col("bucket"), "component": F.col("node")}
    )
    return _verify_candidate_links(materialize(pivot_groups), texts, similarity)


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep candidates that may link to another component in their bucket, with the lowest-excess text as ``pivot``.

    A text's excess is the weight of its shingles found in no other component, divided by the weight of its
    remaining shingles. Texts in different components have a similarity of at most ``1 / (1 + excess_a + excess_b)``.
    """
    members = store(
        texts.join(candidates.select("node", "component").distinct(), "node"),
        options={"compression": "zstd"},
    )
    shingles = members.mapInArrow(
        lambda batches: _iter_shingle_batches(batches, similarity), _SHINGLE_SCHEMA
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    excess_ratios = (
        skew_join(
            shingles,
            store(shared_flags.filter("is_shared").select("shingle")),
            ["shingle"],
            "left_semi",
        )
        .groupBy("node")
        .agg((F.max("total") / F.sum("weight") - 1).alias("excess"))
    )
    candidates = store(candidates.join(excess_ratios, "node"))
    pivots = candidates.groupBy("bucket").agg(
        F.min(F.struct("excess", "node")).alias("pivot")
    )
    upper_bound = 1 / (1 + F.col("excess") + F.col("pivot.excess"))
    retained = skew_join(candidates, materialize(pivots), ["bucket"]).filter(
        upper_bound >= similarity.threshold - _ROUNDING
    )
    return store(retained.withColumn("pivot", F.col("pivot.node")))


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield batches matching ``_SHINGLE_SCHEMA``, where ``total`` is the text's total shingle weight."""
    for batch in batches:
        for start, block in iter_text_blocks(batch["text"], _POOL_BYTES):
            batch_slice = batch.slice(start, len(block))
            shingles = Shingles.of(normalize_texts(block), similarity.shingle_words)
            rows, hashes, weights = _compact_shared_shingles(
                shingles, batch_slice["component"].to_numpy()
            )
            ids = {name: batch_slice[name].take(rows) for name in ("node", "component")}
            yield pa.record_batch(
                {
                    **ids,
                    "total": shingles.totals[rows],
                    "shingle": hashes,
                    "weight": weights,
                }
            )


def _compact_shared_shingles(shingles: Shingles, components: np.ndarray) -> np.ndarray:
    """Return each shingle's text index, hash and weight, pre-aggregating shingles shared across ``components``.

    A shared shingle keeps only two zero-weight entries from different components, so other tasks can tell
    that it is shared. Each text's weight on shared shingles is summed into one ``_POOLED_SHINGLE`` entry.
    """
    entries = np.stack(
        [
            shingles.hashes.rows(),
            shingles.hashes.values.view(np.int64),
            shingles.weights.values,
        ]
    )
    rows, hashes, weights = entries[:, np.lexsort([components[entries[0]], entries[1]])]
    runs = run_bounds(hashes)
    first_idx, last_idx = runs[:-1], runs[1:] - 1
    is_shared = np.repeat(
        components[rows[first_idx]] != components[rows[last_idx]], np.diff(runs)
    )
    keep_mask = ~is_shared
    keep_mask[first_idx] = keep_mask[last_idx] = True
    shared_weights = np.bincount(rows, weights * is_shared).astype(np.int64)
    pooled = np.stack(
        [
            np.arange(len(shared_weights)),
            np.full_like(shared_weights, _POOLED_SHINGLE),
            shared_weights,
        ]
    )
    return np.hstack(
        [
            np.stack([rows, hashes, weights * ~is_shared])[:, keep_mask],
            pooled[:, shared_weights > 0],
        ]
    )


def _filter_unresolved_buckets(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return non-pivot candidates in multi-component buckets, marking those outside the largest component as hosts."""
    candidates = candidates.filter(~F.col("node").eqNullSafe(F.col("pivot"))).select(
        "bucket", "node", "n_bytes"
    )
    candidates = materialize(
        candidates.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    member_hashes = {
        f"members_{seed}": F.xxhash64(F.lit(seed), "node") for seed in range(2)
    }
    largest = F.max_by("component", F.struct("size", "component")).alias("largest")
    buckets = (
        candidates.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("size"),
            *(F.bit_xor(expr).alias(name) for name, expr in member_hashes.items()),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            largest,
            *(F.bit_xor(name).alias(name) for name in member_hashes),
        )
        .filter(F.col("components") > 1)
        # Similar texts collide in many bands, so deduplicate buckets that have the same members.
        .groupBy(*member_hashes, "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    unresolved = skew_join(
        candidates, materialize(buckets.drop(*member_hashes)), ["bucket"]
    )
    return materialize(
        unresolved.withColumn("is_host", F.col("component") != F.col("largest")).drop(
            "largest"
        )
    )


def _verify_candidate_links(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify each host against the rest of its bucket and return enough links to connect all matching components."""
    tiles = (
        in_tiles(candidates, ["bucket"], _block_share())
        .join(texts, "node")
        .groupBy("bucket", *TILE)
    )
    return store(
        tiles.applyInArrow(
            lambda tile: _verify_tile(tile, similarity), "node bigint, neighbour bigint"
        )
    )


def _block_share() -> Column:
    return F.least(
        F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS)), F.lit(1)
    )


def _verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    shingles = Shingles.of(
        normalize_texts(Ragged.of_texts(tile["text"].combine_chunks())),
        similarity.shingle_words,
    )
    left_rows, pair_mask = pairs_to_compare(tile)
    pair_mask &= (
        shingles.similarity_ceilings(left_rows) >= similarity.threshold - _ROUNDING
    )
    components = tile["component"].to_numpy().copy()
    links = []
    for left, row_mask in zip(left_rows, pair_mask, strict=True):
        for right in np.flatnonzero(row_mask & (components != components[left])):
            if (
                components[right] != components[left]
                and shingles.similarity(left, right) >= similarity.threshold
            ):
                components[components == components[right]] = components[left]
                links.append((left, right))
    endpoints = tile["node"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})
