"""Summaries of one snapshot's cards: formats, costs and reprints."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.functions.text import join_sorted_distinct
from cardshelf.operators.catalog import filter_translations_with_images
from cardshelf.operators.joins import skew_join
from cardshelf.schemas import SERVED_LANGUAGE
from cardshelf.workspace import materialize

_COST_DIMENSIONS = ("setname", "rarity", "color_group")
_BANDS_PER_DOUBLING = 64


def format_pools(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Count printings and names per play format and legality, in total and with an image in ``language``."""
    image_flags = filter_translations_with_images(translations, language).select(
        F.col("cardid").alias("id"), F.lit(True).alias("shown")
    )
    printings = cards.dropna(subset="id").select("id", "name", "legalities")
    members = (
        skew_join(printings, materialize(image_flags.distinct()), ["id"], "left")
        .select("id", "name", "shown", F.inline("legalities"))
        .unpivot(["format", "legality", "shown"], ["id", "name"], "unit", "member")
        .dropna(subset=["format", "legality", "member"])
        .groupBy("format", "legality", "unit", "member")
        .agg(F.bool_or("shown").alias("shown"))
    )
    is_printing = F.col("unit") == "id"
    has_image = F.col("shown")
    return members.groupBy("format", "legality").agg(
        F.count_if(is_printing).alias("printing_count"),
        F.count_if(~is_printing).alias("name_count"),
        F.count_if(is_printing & has_image).alias("german_printings"),
        F.count_if(~is_printing & has_image).alias("german_names"),
    )


def cost_curve(cards: DataFrame) -> DataFrame:
    """Compute the card count, mean cost and exact median cost by set, rarity and colors, with all subtotals.

    To avoid collecting a group's costs in memory, this first finds the bucket containing the median and then
    searches within it. For float costs there are under 36,000 buckets of under 200,000 distinct values each.
    """
    histogram = materialize(
        _cost_histogram(cards).withColumn("band", _cost_bucket(F.col("cmc")))
    )
    group_window = Window.partitionBy("group")
    buckets = (
        histogram.groupBy("group", "band")
        .agg(
            F.sum("cards").alias("cards"),
            F.sum(F.col("cards") * F.col("cmc")).alias("total"),
        )
        .withColumn("card_count", F.sum("cards").over(group_window))
        .withColumns(
            {
                "mean_cmc": F.sum("total").over(group_window) / F.col("card_count"),
                "cheaper": F.lit(0),
            }
        )
    )
    median_buckets = _filter_median_rows(buckets, ["group"], "band").drop("cards")
    median_costs = _filter_median_rows(
        histogram.join(median_buckets, ["group", "band"]), ["group", "band"], "cmc"
    )
    return (
        median_costs.groupBy("group", "card_count", "mean_cmc")
        .agg(F.avg("cmc").alias("median_cmc"))
        .select("group.*", "card_count", "mean_cmc", "median_cmc")
    )


def reprint_summary(cards: DataFrame) -> DataFrame:
    """Summarize the printings, sets, artists and rarities of each card name, and rank names by printing count."""
    reworded_id = F.when(F.col("text") != F.col("originaltext"), F.col("id"))
    name_stats = materialize(
        cards.dropna(subset=["id", "name"])
        .groupBy("name")
        .agg(
            F.count_distinct("id").alias("printing_count"),
            F.count_distinct("setname").alias("set_count"),
            F.count_distinct("artist").alias("artist_count"),
            join_sorted_distinct(F.collect_set("rarity")).alias("rarities"),
            F.count_distinct(reworded_id).alias("reworded"),
        )
    )
    # N printings yield fewer than sqrt(2N) distinct counts, so the unpartitioned ranking window stays small.
    names_ahead = F.sum("count").over(Window.orderBy(F.desc("printing_count"))) - F.col(
        "count"
    )
    ranks = (
        name_stats.groupBy("printing_count")
        .count()
        .select("printing_count", (names_ahead + 1).alias("reprint_rank"))
    )
    return skew_join(name_stats, materialize(ranks), ["printing_count"]).select(
        *name_stats.columns, "reprint_rank"
    )


def _cost_histogram(cards: DataFrame) -> DataFrame:
    """Count ``cards`` per ``cmc`` in each ``group`` of the cube."""
    cmc = F.col("cmc").cast("double")
    subsets = [
        subset
        for size in range(len(_COST_DIMENSIONS) + 1)
        for subset in combinations(_COST_DIMENSIONS, size)
    ]
    return (
        cards.filter(F.col("id").isNotNull() & (F.abs(cmc) < float("inf")))
        .select(
            "id",
            "setname",
            "rarity",
            join_sorted_distinct("colors").alias("color_group"),
            cmc.alias("cmc"),
        )
        .distinct()
        .groupBy("cmc", *_COST_DIMENSIONS)
        .count()
        .groupingSets(
            [["cmc", *subset] for subset in subsets], "cmc", *_COST_DIMENSIONS
        )
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("count").alias("cards"),
        )
        .select(
            F.struct("grouping_level", *_COST_DIMENSIONS).alias("group"), "cmc", "cards"
        )
    )


def _cost_bucket(cost: Column) -> Column:
    """Map a cost to a monotonic log-scale bucket. The offset keeps the smallest float, 2**-149, above bucket 0."""
    magnitude = F.floor((F.log2(F.abs(cost)) + 150) * _BANDS_PER_DOUBLING)
    return F.when(cost > 0, magnitude).when(cost < 0, -magnitude).otherwise(0)


def _filter_median_rows(
    df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the one or two rows containing each group's median, updating the cumulative ``cheaper`` count."""
    preceding_count = F.sum("cards").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("cards")
    cheaper_count = F.col("cheaper")
    total_count = F.col("card_count")
    return df.withColumn("cheaper", cheaper_count + preceding_count).filter(
        (2 * cheaper_count <= total_count)
        & (2 * (cheaper_count + F.col("cards")) >= total_count)
    )
