"""Equi-joins that profile their inputs first and choose a strategy based on size and skew.

Spark's size estimates ignore ``explode``, and AQE skew handling does not apply when one side
of a join is an aggregate. Both cases are common here, so these helpers run one shuffle-free pass
to estimate the size and find the most frequent keys. That pass runs eagerly when the helper is
called, so the input should be a scan or a materialized DataFrame.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Salting limits: the minimum target row count per salt bucket (slice), and the maximum buckets per key.
MIN_SLICE_ROWS = 10_000
MAX_SLICES = 2048
# Maximum build-side size per task for a shuffle hash join. Larger inputs use sort-merge, which can spill.
HASH_TABLE_BYTES = 32 * 2**20

_SKETCH_ENTRIES = 8 * MAX_SLICES
_FIELD_BYTES = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_LEFT_SLICE = "_left_slice"
_RIGHT_SLICE = "_right_slice"


@dataclass(frozen=True)
class JoinProfile:
    """Statistics for one side of a join: its estimated size and the salt bucket count per hot key hash."""

    size_bytes: int
    slices: Mapping[int, int]

    def fits(self, limit: int) -> bool:
        """Return whether this side can be broadcast: it is within ``limit`` bytes and has no hot keys."""
        return self.size_bytes <= limit and not self.slices


def profile_join_side(df: DataFrame, keys: Sequence[str]) -> JoinProfile:
    """Profile ``df`` in one pass. A key is hot if it would fill over half of an average shuffle partition."""
    spark = df.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    max_salt_buckets = min(2 * num_partitions, MAX_SLICES)
    top_keys_agg = F.call_function(
        "approx_top_k", F.col("key"), F.lit(max_salt_buckets), F.lit(_SKETCH_ENTRIES)
    )
    row_count, size_bytes, top_keys = (
        df.select(
            F.xxhash64(*keys).alias("key"), _estimate_row_bytes(df).alias("bytes")
        )
        # Coalesce so that the final task merges one sketch per task slot rather than one per input file.
        .coalesce(num_partitions)
        .agg(F.count("*"), F.sum("bytes"), top_keys_agg)
        .first()
    )
    rows_per_bucket = max(MIN_SLICE_ROWS, row_count / max_salt_buckets)
    salt_counts = {
        key: math.ceil(count / rows_per_bucket)
        for key, count in top_keys
        if count > rows_per_bucket
    }
    return JoinProfile(size_bytes or 0, salt_counts)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the broadcast threshold, and a sort-merge join otherwise."""
    size_bytes = df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    return df.hint(
        "broadcast" if size_bytes <= broadcast_limit(df.sparkSession) else "merge"
    )


def numbers_fit_broadcast(df: DataFrame) -> bool:
    """Return whether one numeric value per row of ``df`` fits the broadcast threshold. Triggers a count."""
    return df.count() * 2 * _FIELD_BYTES <= broadcast_limit(df.sparkSession)


def can_broadcast_ids(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows whose keys may occur in ``batch`` and rows whose keys do not. Matching is null-safe.

    This prefilter avoids shuffling most of a large table when combining it with a small batch. The batch's
    key hashes are broadcast if they fit the threshold. Otherwise, the first result is the whole table.
    """
    if not numbers_fit_broadcast(batch):
        return table, table.limit(0)
    key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_hash")))
    join_condition = F.xxhash64(*keys) == F.col("_hash")
    return table.join(key_hashes, join_condition, "left_semi"), table.join(
        key_hashes, join_condition, "left_anti"
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, keys, how)``, handling skewed join keys.

    A small ``right`` is broadcast, and so is a small ``left`` of an inner join. Otherwise each hot key
    is salted on the skewed side, and only that key's rows are replicated on the other side.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only an inner join can salt hot keys in
            ``right``; for the others, aggregate it to a few rows per key.
        left_keys: a cheaper DataFrame in which the hot keys of ``left`` are also hot, such as its
            input before a shuffle. It is profiled instead of ``left``, which is then never broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    keys = list(keys)
    right_profile = profile_join_side(right, keys)
    limit = broadcast_limit(left.sparkSession)
    if right_profile.fits(limit):
        return left.join(F.broadcast(right), keys, how)

    left_profile = profile_join_side(
        (left if left_keys is None else left_keys).select(keys), keys
    )
    # Profile all columns of the left side only if its join keys alone are small enough to broadcast.
    if (
        how == "inner"
        and left_keys is None
        and left_profile.fits(limit)
        and profile_join_side(left, keys).fits(limit)
    ):
        return F.broadcast(left).join(right, keys, how)

    salt_columns = []
    if left_profile.slices:
        left, right = _salt_hot_keys(
            left, right, keys, left_profile.slices, _LEFT_SLICE
        )
        salt_columns.append(_LEFT_SLICE)
    if right_profile.slices and how == "inner":
        right, left = _salt_hot_keys(
            right, left, keys, right_profile.slices, _RIGHT_SLICE
        )
        salt_columns.append(_RIGHT_SLICE)
    bytes_per_task = right_profile.size_bytes / shuffle_partitions(left.sparkSession)
    strategy = (
        "shuffle_hash"
        if bytes_per_task <= HASH_TABLE_BYTES and not right_profile.slices
        else "merge"
    )
    return left.join(right.hint(strategy), keys + salt_columns, how).drop(*salt_columns)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_counts: Mapping[int, int],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df``, and replicate the matching rows of ``other_df`` once per salt value."""
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    salt_count = F.coalesce(
        F.try_element_at(salt_count_map, F.xxhash64(*keys)), F.lit(1)
    )
    # Derive the salt from row content and input partition, never row order: exact duplicates are
    # spread out too, and a task retried after executor loss assigns the same salts.
    salt = F.pmod(F.hash(F.spark_partition_id(), *skewed_df.columns), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return skewed_df.withColumn(salt_column, salt), other_df.withColumn(
        salt_column, all_salts
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = F.lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            size += F.coalesce(F.octet_length(df[field.name].cast("string")), F.lit(0))
    return size
