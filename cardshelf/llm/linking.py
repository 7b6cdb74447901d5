"""Shared near-duplicate helpers: pairwise comparison in bounded-size tiles, and duplicate class assignment."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.operators.joins import skew_join
from cardshelf.workspace import materialize

TILE = ("left_block", "right_block")


def in_tiles(
    members: DataFrame, group_cols: Sequence[str], block_share: Column
) -> DataFrame:
    """Replicate ``members`` so that each pair in a group with at least one host is compared in exactly one tile.

    Each member has a ``node`` that is unique within its group and an ``is_host`` flag. Hosts and guests
    (non-hosts) are hash-partitioned into blocks, and a tile pairs a host block with one other block, so
    pairs are never materialized as rows and no task holds more than two blocks. Group the result by
    ``group_cols`` and ``TILE``, then call :func:`pairs_to_compare` to get each tile's pairs.

    Args:
        block_share: fraction of a block that a member occupies.
    """
    is_host = F.col("is_host")
    block_share = F.least(block_share, F.lit(1))
    block_counts = (
        members.groupBy(*group_cols)
        .agg(
            F.ceil(F.sum(F.when(is_host, block_share))).alias("host_blocks"),
            F.coalesce(F.ceil(F.sum(F.when(~is_host, block_share))), F.lit(1)).alias(
                "guest_blocks"
            ),
            F.count("*").alias("size"),
        )
        .filter((F.col("host_blocks") > 0) & (F.col("size") > 1))
    )
    host_blocks = F.col("host_blocks")
    guest_blocks = F.col("guest_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_host, F.pmod(node_hash, host_blocks)).otherwise(
        host_blocks + F.pmod(node_hash, guest_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_host, host_blocks + guest_blocks).otherwise(host_blocks) - 1
    )
    return (
        skew_join(members, materialize(block_counts.drop("size")), group_cols)
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            *members.columns,
            F.least(block, "partner").alias("left_block"),
            F.greatest(block, "partner").alias("right_block"),
            (block < F.col("partner")).alias("is_left"),
            # Pairs within a host block are compared in the tile it shares with the first guest block.
            (F.col("partner") == host_blocks).alias("meets_own_block"),
        )
        .filter(F.col("left_block") < F.col("right_block"))
    )


def pairs_to_compare(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left block and, for each, a mask of the tile rows to compare it with."""
    is_left = tile["is_left"].to_numpy()
    left_rows = np.flatnonzero(is_left)
    return left_rows, ~is_left | (
        tile["meets_own_block"].to_numpy() & (left_rows[:, None] < np.arange(len(tile)))
    )


def build_duplicate_classes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``nodes`` that have duplicates or links, with their class's minimum ``first`` and ``class_size``.

    Args:
        nodes: one row per ``node``, with the count (``copies``) and minimum (``first``) of the rows it represents.
        components: the connected ``component`` of each ``node`` that has links.
    """
    members = materialize(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    classes = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return materialize(
        skew_join(members.drop("first"), materialize(classes), ["component"])
    )
