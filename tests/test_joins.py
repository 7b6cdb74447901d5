import random

import pytest
from pyspark.sql import functions as F

from cardshelf.operators.joins import (
    skew_join,
    broadcast_if_small,
    broadcast_limit,
    can_broadcast_ids,
)
from cardshelf.workspace import create_small_df
from tests.samples import get_physical_plan, collect_sorted_rows


def make_skewed_df(spark, seed, value_col):
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 5 + [f"only{seed}"] * 5 + list("abcdefghij")
    rows = [
        (rng.choice(keys), rng.choice([1, 1, 2]), rng.randint(0, 3)) for _ in range(150)
    ]
    return create_small_df(spark, rows, f"key string, day int, {value_col} int")


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_hot_keys_on_both_sides_matches_plain_join(spark, as_if_large, how):
    left = make_skewed_df(spark, 1, "mine")
    right = make_skewed_df(spark, 2, "theirs")
    joined_df = skew_join(left, right, ["key", "day"], how)
    assert "_left_slice" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, ["key", "day"], how)
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_spreads_exact_duplicates_across_partitions(
    spark, as_if_large, configure, hot_side
):
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(60_000, numPartitions=64).select(
        F.expr("if(id % 3 = 0, 0, id) AS id")
    )
    sides = (skewed_df, spark.range(60_000))
    left, right = sides if hot_side == "left" else reversed(sides)
    assert largest_partition_fraction(left.join(right, "id")) > 0.33
    assert largest_partition_fraction(skew_join(left, right, ["id"])) < 0.12


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64KB")
    assert broadcast_limit(spark) == 65_536
    facts_df = spark.range(100_000)
    small_df = spark.range(100)
    # Spark's size estimate ignores the explode and assumes 100 rows.
    exploded_df = small_df.select(
        F.explode(F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999)).alias("id")
    )
    assert "BroadcastHashJoin" in get_physical_plan(facts_df.join(exploded_df, "id"))

    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(facts_df, small_df, ["id"])
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        facts_df.join(broadcast_if_small(small_df), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        skew_join(facts_df, exploded_df, ["id"])
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        facts_df.join(broadcast_if_small(exploded_df), "id")
    )


def test_inner_join_broadcasts_small_left_side(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64KB")
    facts_df = spark.range(100_000)
    small_df = spark.range(10)
    joined_df = skew_join(small_df, facts_df, ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "BuildLeft" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(small_df)

    wide_rows_df = small_df.withColumn(
        "body", F.repeat(F.col("id").cast("string"), 100_000)
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        skew_join(wide_rows_df, facts_df, ["id"])
    )


def test_splits_table_only_when_batch_is_small_enough_to_broadcast(spark, configure):
    target_df = create_small_df(
        spark, [("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, value int"
    )
    batch_df = create_small_df(spark, [("a",), ("a",), (None,), ("new",)], "key string")
    affected_df, unaffected_df = can_broadcast_ids(target_df, batch_df, ["key"])
    assert (collect_sorted_rows(affected_df), collect_sorted_rows(unaffected_df)) == (
        [(None, 3), ("a", 1), ("a", 2)],
        [("b", 4)],
    )
    assert "hashpartitioning" not in get_physical_plan(affected_df) + get_physical_plan(
        unaffected_df
    )

    configure("spark.sql.autoBroadcastJoinThreshold", "32")
    affected_df, unaffected_df = can_broadcast_ids(target_df, batch_df, ["key"])
    assert (collect_sorted_rows(affected_df), collect_sorted_rows(unaffected_df)) == (
        collect_sorted_rows(target_df),
        [],
    )


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")
