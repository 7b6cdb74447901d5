"""Line-level deduplication across documents, backed by an index that supports inserts and deletes.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. The
index stores the exact document frequency of each key, identified by its 128-bit digest. Frequent keys
are also stored in sharded cuckoo filters: a key is added when its count reaches the threshold and
removed when deletions bring it below. During cleaning, the filters rule out almost all infrequent
lines in the scan, so only the remaining candidates are looked up in the exact table.
"""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.llm.arrays import Ragged, run_bounds
from cardshelf.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    doc_key,
    text_bytes,
    with_fields,
)
from cardshelf.llm.cuckoo import CuckooFilter
from cardshelf.operators.joins import skew_join, shuffle_partitions, can_broadcast_ids
from cardshelf.sources.storage import ProgressCheckpoint
from cardshelf.workspace import (
    scratch_folder,
    shuffles_released,
    create_small_df,
    store,
)

# Each update appends to the two changelogs (members, counts) and replaces the two much smaller frequent-key tables.
_SCHEMAS = {
    "members": f"{DOC_KEY_SCHEMA}, keys array<binary>, refs bigint",
    "counts": "key binary, refs bigint",
    "frequent": "key binary",
    "filters": "shard int, filter binary",
}


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_key_chars: int = 1
) -> DataFrame:
    """Remove frequent lines from ``docs`` using a new :class:`LineIndex` built from only these documents."""
    spark = docs.sparkSession
    index = LineIndex(
        spark,
        scratch_folder(spark, "lines"),
        min_documents,
        min_key_chars,
        shuffle_partitions(spark),
    )
    index.insert(docs)
    return index.clean(docs)


class LineIndex:
    """A line frequency index for a corpus, stored under ``path``. Supports one writer at a time.

    A document is identified by its id and text: duplicate rows count once, and a null id is treated like
    any other. Reinserting a document or deleting a missing one is a no-op. Each update writes new
    folders before committing them, so an interrupted update has no effect and is safe to retry.

    Args:
        min_documents: minimum number of documents a key must appear in to be frequent.
        min_key_chars: minimum key length. Shorter keys are never counted or removed.
        shards: number of filter shards. Each is loaded by a single task, so allow one per few million frequent keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        min_key_chars: int = 1,
        shards: int = 1024,
    ) -> None:
        if min_documents < 1 or shards < 1:
            raise ValueError("min_documents and shards must be at least 1")
        self._spark, self._path = spark, path
        self._min_documents = min_documents
        self._min_key_chars = min_key_chars
        self._shards = shards
        self._settings = {
            "min_documents": min_documents,
            "min_key_chars": min_key_chars,
            "shards": shards,
        }
        self._progress = ProgressCheckpoint(spark, f"{path}/_progress")
        if (
            saved_settings := self._progress.load().get("settings", self._settings)
        ) != self._settings:
            raise ValueError(f"The index at {path} was built with {saved_settings}")

    def insert(self, docs: DataFrame) -> None:
        """Add the line counts of ``docs`` to the index, skipping documents that are already indexed."""
        new_docs = docs.select(*doc_key(), self._keys().alias("keys")).dropDuplicates(
            list(DOC_KEY)
        )
        if self._folders()["members"]:
            existing = self._members(
                can_broadcast_ids(
                    self._read("members"), docs.select(doc_key()), DOC_KEY
                )[0]
            )
            new_docs = new_docs.join(
                existing,
                [new_docs[name].eqNullSafe(existing[name]) for name in DOC_KEY],
                "anti",
            )
        self._change(new_docs.withColumn("refs", F.lit(1).cast("bigint")))

    def delete(self, ids: DataFrame) -> None:
        """Remove every document whose ``doc_id`` is in ``ids`` from the index. The text is not required."""
        ids = ids.select(F.col("doc_id").cast("bigint").alias("leaving_id"))
        to_delete = self._read("members").join(
            ids, F.col("doc_id").eqNullSafe(F.col("leaving_id")), "semi"
        )
        self._change(self._members(to_delete).withColumn("refs", -F.col("refs")))

    def compact(self) -> None:
        """Compact the changelogs into snapshots so later updates read less data. Old folders are not deleted."""
        snapshots = {
            "members": self._members(self._read("members")),
            "counts": self.reference_counts(),
        }
        self._commit(
            self._folders()
            | {name: [self._write(name, df)] for name, df in snapshots.items()}
        )

    def reference_counts(self) -> DataFrame:
        """Return the digest of every ``key`` in use, with its document count as ``refs``."""
        return _sum_ref_counts(self._read("counts")).filter(F.col("refs") > 0)

    def clean(self, docs: DataFrame, filter_bytes: int = 2**26) -> DataFrame:
        """Drop currently frequent lines from each ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

        Lines are split on line feeds. A null or empty text counts as one empty line, and a null text stays null.
        The index is not modified, so cleaning the original ``docs`` after a deletion restores now-infrequent lines.

        Args:
            filter_bytes: maximum total size of the broadcast filters. For shards that do not fit,
                every line is looked up in the exact table.
        """
        keys = self._keys(self._filters_within(filter_bytes))
        candidates = store(docs.select(*doc_key(), F.explode(keys).alias("key")))
        to_drop = skew_join(candidates, self._read("frequent"), ["key"], "left_semi")
        min_key_chars = self._min_key_chars

        @F.arrow_udf("text binary, n_lines bigint, n_dropped bigint")
        def drop_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
            rows = [
                _remove_lines(text.as_py(), line_keys.as_py(), min_key_chars)
                for text, line_keys in zip(texts, keys, strict=True)
            ]
            return pa.array(
                rows,
                pa.struct(
                    {
                        "text": pa.binary(),
                        "n_lines": pa.int64(),
                        "n_dropped": pa.int64(),
                    }
                ),
            )

        # Hold the keys in n_dropped until their count overwrites it, so no temporary column can collide with the input.
        joined = join_on_doc_key(
            docs, to_drop.groupBy(*DOC_KEY).agg(F.collect_set("key").alias("n_dropped"))
        )
        cleaned = with_fields(joined, drop_lines(text_bytes(), "n_dropped"))
        return cleaned.withColumn("text", F.col("text").cast("string"))

    def _keys(self, filters: Mapping[int, bytes | None] | None = None) -> Column:
        """Return the distinct key digests of ``text``, limited to possibly frequent keys if ``filters`` is given."""
        min_key_chars = self._min_key_chars
        shards = self._shards
        filters_bc = self._spark.sparkContext.broadcast(filters)

        @F.arrow_udf("array<binary>")
        def extract_line_keys(texts: pa.Array) -> pa.Array:
            keys = pa.array(
                [_distinct_keys(text.as_py(), min_key_chars) for text in texts],
                pa.list_(pa.binary()),
            )
            return (
                keys
                if filters_bc.value is None
                else _filter_candidate_keys(keys, filters_bc.value, shards)
            )

        return extract_line_keys(text_bytes())

    def _filters_within(self, max_bytes: int) -> dict[int, bytes | None]:
        """Map each shard with frequent keys to its filter, or to None once the total size exceeds ``max_bytes``."""
        filters = self._read("filters")
        sizes = sorted(filters.select("shard", F.length("filter")).collect())
        n_included = int(
            np.searchsorted(np.cumsum([size for _, size in sizes]), max_bytes, "right")
        )
        excluded_shards = [shard for shard, _ in sizes[n_included:]]
        included_filters = filters.filter(
            F.col("shard") < min(excluded_shards, default=self._shards)
        ).collect()
        return dict.fromkeys(excluded_shards) | {
            shard: bytes(data) for shard, data in included_filters
        }

    def _change(self, members: DataFrame) -> None:
        """Apply and commit document inserts (``refs`` 1) or deletes (``refs`` -1)."""
        folders = self._folders()
        staged = {"members": self._write("members", members)}
        deltas = self._read("members", [staged["members"]]).select(
            F.explode("keys").alias("key"), "refs"
        )
        staged["counts"] = self._write("counts", _sum_ref_counts(deltas))
        threshold_crossings = self._crossings(self._read("counts", [staged["counts"]]))

        keys = (
            self._read("frequent")
            .withColumn("step", F.lit(0))
            .unionByName(threshold_crossings)
        )
        keys = store(keys.groupBy("key").agg(F.sum("step").alias("step")))
        staged["frequent"] = self._write(
            "frequent", keys.filter(F.col("step") >= 0).select("key")
        )
        filters = (
            keys.groupBy(_shard_id(F.col("key"), self._shards).alias("shard"))
            .cogroup(self._read("filters").groupBy("shard"))
            .applyInArrow(_update_shard_filter, _SCHEMAS["filters"])
        )
        staged["filters"] = self._write("filters", filters)
        changelogs = {
            name: [*folders[name], staged[name]] for name in ("members", "counts")
        }
        self._commit({name: [folder] for name, folder in staged.items()} | changelogs)

    def _crossings(self, deltas: DataFrame) -> DataFrame:
        """Return the keys that become frequent (``step`` 1) or infrequent (``step`` -1) after applying ``deltas``."""
        totals = deltas.withColumn("before", F.lit(0).cast("bigint"))
        if self._folders()["counts"]:
            previous = can_broadcast_ids(self._read("counts"), deltas, ["key"])[
                0
            ].withColumn("before", F.col("refs"))
            totals = (
                totals.unionByName(previous)
                .groupBy("key")
                .agg(*(F.sum(c).alias(c) for c in ("refs", "before")))
            )
        is_frequent, was_frequent = (
            (F.col(name) >= self._min_documents).cast("int")
            for name in ("refs", "before")
        )
        return totals.select("key", (is_frequent - was_frequent).alias("step")).filter(
            F.col("step") != 0
        )

    @staticmethod
    def _members(changelog: DataFrame) -> DataFrame:
        """Return the documents in ``changelog`` that were inserted and have not since been deleted."""
        net_refs = changelog.groupBy(*DOC_KEY).agg(
            F.any_value("keys").alias("keys"), F.sum("refs").alias("refs")
        )
        return net_refs.filter(F.col("refs") > 0)

    def _folders(self) -> dict[str, list[str]]:
        return self._progress.load().get("folders", {name: [] for name in _SCHEMAS})

    def _commit(self, folders: Mapping[str, list[str]]) -> None:
        self._progress.save({"settings": self._settings, "folders": folders})

    def _read(self, name: str, folders: list[str] | None = None) -> DataFrame:
        paths = [
            f"{self._path}/{folder}" for folder in folders or self._folders()[name]
        ]
        schema = _SCHEMAS[name]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self._spark, [], schema)
        )

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        with shuffles_released(self._spark):
            df.write.parquet(f"{self._path}/{folder}")
        return folder


def _sum_ref_counts(changelog: DataFrame) -> DataFrame:
    return changelog.groupBy("key").agg(F.sum("refs").alias("refs"))


def _hash_line(line: bytes, min_key_chars: int) -> bytes | None:
    """Return the digest of a line's key, or None if the key is shorter than ``min_key_chars``."""
    key = line.strip().lower()
    is_long_enough = (
        len(key) >= 4 * min_key_chars
        or len(key.decode(errors="replace")) >= min_key_chars
    )
    return xxhash.xxh3_128_digest(key) if is_long_enough else None


def _distinct_keys(text: bytes | None, min_key_chars: int) -> list[bytes]:
    return sorted(
        {_hash_line(line, min_key_chars) for line in (text or b"").split(b"\n")}
        - {None}
    )


def _remove_lines(
    text: bytes | None, keys: list[bytes] | None, min_key_chars: int
) -> tuple[bytes | None, int, int]:
    """Remove lines matching ``keys`` and return the cleaned text, original line count and dropped line count."""
    lines, keys = (text or b"").split(b"\n"), set(keys or ())
    retained_lines = (
        [line for line in lines if _hash_line(line, min_key_chars) not in keys]
        if keys
        else lines
    )
    return (
        text and b"\n".join(retained_lines),
        len(lines),
        len(lines) - len(retained_lines),
    )


def _shard_id(key: Column, shards: int) -> Column:
    """Compute the shard id from a digest's first four bytes. The last eight are its hash in that shard's filter."""
    return (F.conv(F.hex(F.substring(key, 1, 4)), 16, 10).cast("bigint") % shards).cast(
        "int"
    )


def _digest_parts(keys: pa.Array) -> np.ndarray:
    return Ragged.of_texts(keys).values.view(
        [("shard", ">u4"), ("unused", ">u4"), ("hash", ">u8")]
    )


def _filter_candidate_keys(
    keys: pa.ListArray, filters: Mapping[int, bytes | None], shards: int
) -> pa.Array:
    """Filter each list down to the keys that may be frequent according to the cuckoo filters."""
    parts = _digest_parts(keys.values)
    shard_ids = parts["shard"] % shards
    shard_order = np.argsort(shard_ids)
    is_candidate = np.zeros(len(parts), bool)
    for indices in Ragged(shard_order, run_bounds(shard_ids[shard_order])):
        if (shard := int(shard_ids[indices[0]])) in filters:
            data = filters[shard]
            is_candidate[indices] = data is None or CuckooFilter.from_bytes(
                data
            ).contains(parts["hash"][indices])
    bounds = np.searchsorted(np.flatnonzero(is_candidate), keys.offsets)
    return pa.ListArray.from_arrays(bounds, keys.values.filter(is_candidate))


def _update_shard_filter(
    shard: tuple[pa.Scalar, ...], keys: pa.Table, stored: pa.Table
) -> pa.Table:
    """Update a shard's filter by deleting keys with ``step`` -1 and inserting keys with ``step`` 1."""
    hashes = _digest_parts(keys["key"].combine_chunks())["hash"]
    steps = keys["step"].to_numpy()
    shard_filter = (
        CuckooFilter.from_bytes(stored["filter"][0].as_py()) if len(stored) else None
    )
    if shard_filter:
        shard_filter.delete(hashes[steps < 0])
    # A full filter cannot be resized from its fingerprints, so rebuild it from the exact keys.
    if not (shard_filter and shard_filter.insert(hashes[steps > 0])):
        shard_filter = CuckooFilter.of(hashes[steps >= 0])
    return pa.table({"shard": pa.array(shard), "filter": [shard_filter.to_bytes()]})
