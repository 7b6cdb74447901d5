"""Distinct counts, quantiles and heavy hitters from sketches and histograms that are aggregated map-side."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.functions.text import is_nonempty
from cardshelf.operators.catalog import filter_nonempty
from cardshelf.operators.search_log import delivered_once

DAILY_SKETCH_SCHEMA = (
    "snapshot_date date, language string, row_count bigint, cards binary, images binary"
)
MEASURED_COLUMNS = ("name", "text", "flavor", "multiverseid", "imageurl")
PERCENTILES = (50, 95, 99)

# 2**14 registers make a HyperLogLog sketch of about 8 KB with a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch with M entries has a maximum error of 3.5 / M times the row count.
_SKETCH_ERROR_FACTOR = 3.5


def daily_sketches(translations: DataFrame) -> DataFrame:
    """Count translated images and build mergeable HLL sketches of card IDs and image URLs per day and language."""
    return (
        filter_nonempty(translations)
        .dropna(subset="language")
        .groupBy("snapshot_date", "language")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("cardid", _HLL_PRECISION).alias("cards"),
            F.hll_sketch_agg("imageurl", _HLL_PRECISION).alias("images"),
        )
    )


def catalog_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards, images and cumulative images per day and language from :func:`daily_sketches`."""
    cumulative_window = Window.partitionBy("language").orderBy("snapshot_date")
    return sketches.select(
        "snapshot_date",
        "language",
        "row_count",
        F.hll_sketch_estimate("cards").alias("card_estimate"),
        F.hll_sketch_estimate("images").alias("image_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("images").over(cumulative_window)).alias(
            "images_so_far"
        ),
    )


def width_quantiles(translations: DataFrame) -> DataFrame:
    """Compute string length percentiles per language and column.

    Uses a histogram of lengths, which is as compact as a quantile sketch and gives exact results.
    """
    keys = ["language", "column_name"]
    histogram = (
        translations.select(
            "language", *(F.char_length(name).alias(name) for name in MEASURED_COLUMNS)
        )
        .unpivot("language", list(MEASURED_COLUMNS), "column_name", "chars")
        .dropna(subset="chars")
        .groupBy(*keys, "chars")
        .count()
    )
    window = Window.partitionBy(keys)
    cumulative = histogram.withColumns(
        {
            "value_count": F.sum("count").over(window),
            "reached": F.sum("count").over(window.orderBy("chars")),
        }
    )
    percentiles = (
        F.min(
            F.when(
                100 * F.col("reached") >= percent * F.col("value_count"), F.col("chars")
            )
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    )
    return cumulative.groupBy(*keys, "value_count").agg(
        *percentiles, F.max("chars").alias("max_chars")
    )


def top_terms(
    keystrokes: DataFrame, min_support: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Return every lowercased term that accounts for at least ``min_support`` of the keystrokes.

    Each count ``estimate`` is off by less than ``max_error`` times the total keystroke count. Terms
    with a relative frequency below ``min_support - max_error`` are never returned.
    """
    max_terms = math.ceil(1 / (min_support - max_error))
    sketch_size = max(max_terms, math.ceil(4 * _SKETCH_ERROR_FACTOR / max_error))
    top_k = F.call_function(
        "approx_top_k", F.lower("term"), F.lit(max_terms), F.lit(sketch_size)
    )
    return (
        delivered_once(keystrokes.filter(is_nonempty("term")), "term")
        .agg(F.count("*").alias("keystrokes"), top_k.alias("frequent"))
        .select("keystrokes", F.inline("frequent").alias("term", "estimate"))
        .filter(
            F.col("estimate") >= (min_support - max_error / 2) * F.col("keystrokes")
        )
        .drop("keystrokes")
    )
