"""Typeahead lookups precomputed from served card names: completions, unique prefixes and spelling suggestions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.functions.text import common_prefix_length, is_nonempty
from cardshelf.operators.joins import broadcast_if_small
from cardshelf.operators.ordering import (
    IS_BOUNDARY_COLUMN,
    RANGE_ID_COLUMN,
    group_boundary_rows,
    partition_by_range,
    is_boundary_row,
    top_per_group,
)
from cardshelf.operators.search import (
    collect_prefix_lengths,
    search_names,
    term_name_prefix,
    explode_prefixes,
)
from cardshelf.operators.search_log import delivered_once
from cardshelf.workspace import materialize

# Sentinel position for a spelling pattern with no wildcard.
_NO_WILDCARD = 0
_PATTERN_COLUMNS = ["rest", "wildcard"]


def autocomplete_index(
    served: DataFrame, max_chars: int = 8, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` names by image count for every prefix of up to ``max_chars`` characters."""
    names = (
        served.filter(is_nonempty("name"))
        .distinct()
        .groupBy("name")
        .agg(F.count("*").alias("images"))
    )
    candidates = explode_prefixes(
        materialize(names).withColumn("key", F.lower("name")),
        "key",
        range(1, max_chars + 1),
    )
    top_names = top_per_group(candidates, ["prefix"], [F.desc("images"), "name"], top_k)
    totals = candidates.groupBy("prefix").agg(F.count("*").alias("name_count"))
    return top_names.join(totals.hint("merge"), "prefix").select(
        "prefix", "place", "name", "images", "name_count"
    )


def shortest_unique_prefix(served: DataFrame) -> DataFrame:
    """Return the shortest unique prefix of each name, or null if the name is a prefix of another.

    A name's longest common prefix is always with one of its two neighbours in sort order.
    """
    names = partition_by_range(search_names(served), ["search_name"]).withColumn(
        "shared", F.lit(0)
    )
    names = _compare_with_neighbours(
        group_boundary_rows(_compare_with_neighbours(names))
    )
    prefix_len = F.when(
        F.col("shared") < F.char_length("search_name"), F.col("shared") + 1
    )
    return names.select(
        "search_name",
        F.left("search_name", prefix_len).alias("prefix"),
        prefix_len.alias("chars"),
    )


def spelling_suggestions(
    keystrokes: DataFrame, served: DataFrame, min_chars: int = 4
) -> DataFrame:
    """For each typed name with no results, suggest the prefix at edit distance 1 that matches the most names.

    Both sides are expanded into single-wildcard patterns, which serve as the join key. Only the
    top-ranked prefix per pattern can be suggested, so the others are dropped before the join.
    """
    prefixes = materialize(
        explode_prefixes(search_names(served), "search_name")
        .groupBy("prefix")
        .agg(F.count("*").alias("name_count"))
    )
    max_prefix_len = max(collect_prefix_lengths(prefixes), default=0)
    typed_prefixes = term_name_prefix(
        delivered_once(keystrokes, "term").groupBy("term").count()
    )
    unmatched = (
        typed_prefixes.filter(
            F.char_length("prefix").between(min_chars, max_prefix_len + 1)
        )
        .groupBy("prefix")
        .agg(F.sum("count").alias("keystroke_count"))
        .join(broadcast_if_small(prefixes), "prefix", "left")
        .filter(F.col("name_count").isNull())
        .select(F.col("prefix").alias("typed"), "keystroke_count")
    )
    sort_key = F.struct(
        -F.col("name_count"), -F.char_length("prefix"), "prefix", "name_count"
    )
    candidates = (
        prefixes.filter(F.char_length("prefix") >= min_chars - 1)
        .withColumn(
            "wildcard",
            F.explode(F.sequence(F.lit(_NO_WILDCARD), F.char_length("prefix"))),
        )
        .withColumn("rest", _remove_char_at(F.col("prefix"), F.col("wildcard")))
        # A pattern matches at most one prefix per possible character, so map-side aggregation would not help.
        .repartition(*_PATTERN_COLUMNS)
        .groupBy(_PATTERN_COLUMNS)
        .agg(F.min(sort_key).alias("best"))
    )
    return (
        _correction_patterns(unmatched)
        .join(candidates.hint("merge"), _PATTERN_COLUMNS)
        .groupBy("typed", "keystroke_count")
        .agg(F.min("best").alias("best"))
        .select(
            "typed",
            F.col("best.prefix").alias("suggestion"),
            "best.name_count",
            "keystroke_count",
        )
    )


def _compare_with_neighbours(names: DataFrame) -> DataFrame:
    name = F.col("search_name")
    window = Window.partitionBy(RANGE_ID_COLUMN).orderBy(name)
    lengths = (
        common_prefix_length(name, offset_fn(name).over(window))
        for offset_fn in (F.lag, F.lead)
    )
    return names.withColumns(
        {
            "shared": F.greatest("shared", *lengths),
            IS_BOUNDARY_COLUMN: is_boundary_row(window),
        }
    )


def _correction_patterns(unmatched: DataFrame) -> DataFrame:
    """Generate the patterns for a single insertion, replacement or deletion at each position of ``typed``."""
    typed, position = F.col("typed"), F.col("place")
    shortened = F.when(
        position <= F.char_length(typed), _remove_char_at(typed, position)
    )
    insertion = (position, typed)
    replacement = (position, shortened)
    deletion = (F.lit(_NO_WILDCARD), shortened)
    return (
        unmatched.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.char_length(typed) + 1))
        )
        .select(
            *unmatched.columns,
            F.stack(F.lit(3), *insertion, *replacement, *deletion).alias(
                "wildcard", "rest"
            )
        )
        .dropna(subset="rest")
    )


def _remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the one-based ``position``. Position 0 leaves the text unchanged."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
