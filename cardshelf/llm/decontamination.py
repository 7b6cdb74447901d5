"""Benchmark contamination detection using Wu-Manber search for the benchmark's word windows (n-grams).

The windows are broadcast to avoid shuffling the corpus. Their total size is measured first, and a
benchmark too large for a single broadcast is split into shards, each requiring its own corpus scan.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import BLOCK_ROWS, Ragged, struct_array, iter_text_blocks
from cardshelf.llm.corpus import DOC_KEY, join_on_doc_key, doc_key, text_bytes
from cardshelf.llm.words import SPACE, normalize_texts, split_words
from cardshelf.llm.wu_manber import PatternSet
from cardshelf.workspace import store

# Memory overhead per window in a task, in addition to the window's own bytes.
_WINDOW_OVERHEAD_BYTES = 256
_SCAN_BYTES = 2**20
_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_LISTS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2**27,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    A window is ``window_words`` consecutive words of an item's ``text``. A shorter item yields one
    window, and an item with no words yields none. Matching ignores case (A-Z) and ASCII punctuation.
    Null text has no words. Items with a null ``item_id`` still match but are not listed, and
    duplicate items count once. Duplicate documents get identical results.

    Adds ``n_words``, ``hit_words`` (zero-based positions, ascending), ``item_ids`` (as sorted
    strings) and ``contaminated``.

    Args:
        shard_bytes: Approximate memory limit for the windows in a single task.
    """
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    windows = store(
        items.mapInArrow(
            lambda batches: _iter_benchmark_windows(batches, window_words),
            "window binary, item_id string",
        )
    )
    total_bytes = (
        windows.agg(F.sum(F.length("window") + _WINDOW_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)

    def search(shard: int) -> Column:
        return _search_shard(
            windows.filter(
                F.pmod(F.xxhash64("window", "item_id"), F.lit(n_shards)) == shard
            ).distinct()
        )

    hits = search(0)
    hit_cols = {col: hits[col] for col in _HIT_LISTS}
    if n_shards > 1:
        docs = join_on_doc_key(
            docs, _merge_shard_hits(docs, map(search, range(1, n_shards)))
        )
        hit_cols = {
            col: F.array_sort(F.array_union(hit_cols[col], F.coalesce(col, F.array())))
            for col in _HIT_LISTS
        }
    annotated = docs.withColumns({"n_words": hits["n_words"], **hit_cols})
    return annotated.withColumn("contaminated", F.size("hit_words") > 0)


def _iter_benchmark_windows(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's windows, space-delimited as in :func:`normalize_texts` so that only whole words match."""
    items = (
        (row["item_id"], split_words(row["text"]))
        for batch in batches
        for row in batch.to_pylist()
    )
    windows = (
        {
            "window": b" %s " % b" ".join(words[start : start + window_words]),
            "item_id": item_id,
        }
        for item_id, words in items
        if words
        for start in range(max(1, len(words) - window_words + 1))
    )
    while rows := list(islice(windows, BLOCK_ROWS)):
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"window": pa.binary(), "item_id": pa.string()})
        )


def _search_shard(shard: DataFrame) -> Column:
    """Broadcast one shard and return a column expression that searches ``text`` for its windows."""
    shard_broadcast = shard.sparkSession.sparkContext.broadcast(shard.toArrow())

    @F.arrow_udf(_HITS_SCHEMA)
    def search_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = defaultdict(list)
        for window, item_id in zip(
            *shard_broadcast.value.to_pydict().values(), strict=True
        ):
            items[window].append(item_id)
        patterns = PatternSet(list(items))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _search(block, patterns, items)
                    for _, block in iter_text_blocks(texts, _SCAN_BYTES)
                ]
            )

    return search_windows(text_bytes())


def _search(
    texts: Ragged,
    patterns: PatternSet,
    items_by_window: Mapping[bytes, list[str | None]],
) -> pa.Array:
    normalized = normalize_texts(texts)
    space_offsets = np.flatnonzero(normalized.values == SPACE)
    first_spaces = np.searchsorted(space_offsets, normalized.bounds)
    # Consecutive spaces occur between texts but never within a window, so a match cannot span two texts.
    matches = list(patterns.find(normalized.values.tobytes()))
    starts = np.array([start for start, _ in matches], np.int64)
    rows = normalized.rows_at(starts)
    first_words = np.searchsorted(space_offsets, starts) - first_spaces[rows]

    hit_words = defaultdict(set)
    item_ids = defaultdict(set)
    for row, first_word, (_, window) in zip(
        rows.tolist(), first_words.tolist(), matches, strict=True
    ):
        hit_words[row].update(range(first_word, first_word + window.count(SPACE) - 1))
        item_ids[row].update(items_by_window[window])
    return struct_array(
        n_words=np.diff(first_spaces) - 1,
        hit_words=pa.array(
            [sorted(hit_words[row]) for row in range(len(texts))], pa.list_(pa.int32())
        ),
        item_ids=pa.array(
            [sorted(item_ids[row] - {None}) for row in range(len(texts))],
            pa.list_(pa.string()),
        ),
    )


def _merge_shard_hits(docs: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Merge search hits by document key. Each search runs separately, so a task holds one shard at a time."""
    shard_hits = [
        store(docs.select(*doc_key(), hits.alias("hits")).select(*DOC_KEY, "hits.*"))
        for hits in searches
    ]
    hits = reduce(DataFrame.unionByName, shard_hits).filter(F.size("hit_words") > 0)
    return hits.groupBy(*DOC_KEY).agg(
        *(F.flatten(F.collect_set(col)).alias(col) for col in _HIT_LISTS)
    )
