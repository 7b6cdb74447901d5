"""Prefix search over a catalog, for one term or for a whole table of terms.

Matching is literal and accent-sensitive, with no trimming or wildcards. A table of terms is
matched by an equi-join on the prefix itself, so the join produces no false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.terms import (
    ID,
    NAME,
    id_prefix,
    is_long_hex,
    long_hex_prefix,
    search_mode,
    short_id_prefix,
)
from cardshelf.functions.text import is_nonempty
from cardshelf.operators.catalog import count_pairs
from cardshelf.operators.joins import skew_join
from cardshelf.workspace import materialize

SEARCH_KEY = ["prefix", "mode"]


def term_mode(terms: DataFrame) -> DataFrame:
    """Add each ``term``'s ``mode``: ``empty``, ``id`` or ``name``."""
    return terms.withColumn("mode", search_mode(F.col("term")))


def classify_terms(terms: DataFrame) -> DataFrame:
    """Add each ``term``'s ``mode`` and search ``prefix``, which is null for an empty term.

    The rare long hexadecimal terms are handled in a separate branch to allow predicate pushdown in the main one.
    """
    term, mode = F.col("term"), F.col("mode")
    prefix = F.when(mode == NAME, F.lower(term)).when(mode == ID, short_id_prefix(term))
    long_hex_terms = terms.filter(is_long_hex(term)).withColumns(
        {"mode": F.lit(ID), "prefix": long_hex_prefix(term)}
    )
    return (
        term_mode(terms.filter(~is_long_hex(term)))
        .withColumn("prefix", prefix)
        .unionByName(long_hex_terms)
    )


def term_id_prefix(terms: DataFrame) -> DataFrame:
    """Filter to numeric terms and add the catalog number ``prefix`` to search for."""
    return classify_terms(terms).filter(F.col("mode") == ID).drop("mode")


def term_name_prefix(terms: DataFrame) -> DataFrame:
    """Filter to name terms and add their lowercase ``prefix``."""
    return terms.filter(search_mode(F.col("term")) == NAME).withColumn(
        "prefix", F.lower("term")
    )


def search_name(catalog: DataFrame, term: str) -> DataFrame:
    """Return the rows whose name starts with ``term``, ignoring case."""
    return catalog.filter(_name_matches(F.lit(term)))


def search_id(catalog: DataFrame, term: str) -> DataFrame:
    """Return the rows whose catalog number, as stored, starts with the integer part of ``term``."""
    return catalog.filter(_id_matches(F.lit(term)))


def search(catalog: DataFrame, term: str | None) -> DataFrame:
    """Return the search box results for ``term``: matches by number or by name, and no rows for an empty term.

    The mode is a constant expression, so Spark constant-folds it and pushes down the remaining filter.
    """
    term_col = F.lit(term).cast("string")
    mode = search_mode(term_col)
    return catalog.filter(
        F.when(mode == NAME, _name_matches(term_col)).when(
            mode == ID, _id_matches(term_col)
        )
    )


def search_batch(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the :func:`search` results for every ``term``, identified by ``term_id``."""
    queries = materialize(
        classify_terms(terms).select("term_id", "mode", "prefix").dropna()
    )
    catalog_prefixes = explode_prefixes(
        search_keys(catalog), "key", collect_prefix_lengths(queries)
    )
    return skew_join(catalog_prefixes, queries, SEARCH_KEY).select(
        "term_id", "mode", *catalog.columns
    )


def search_translated_names(
    cards: DataFrame, translations: DataFrame, terms: DataFrame
) -> DataFrame:
    """Match the name terms against translated names in every language, and count the matching printings."""
    queries = materialize(term_name_prefix(terms).select("term_id", "prefix"))
    names = translations.select(
        "cardid", "language", "name", F.lower("name").alias("key")
    )
    matches = skew_join(
        explode_prefixes(names, "key", collect_prefix_lengths(queries)),
        queries,
        ["prefix"],
    )
    return (
        count_pairs(cards.select("id", "name"), materialize(matches.drop("prefix")))
        .groupBy("term_id", "language", "local_name", "name")
        .agg(F.count("*").alias("printing_count"))
    )


def search_keys(catalog: DataFrame) -> DataFrame:
    """Explode each row into two, one per search ``mode``, with the corresponding search ``key``."""
    keys = F.create_map(F.lit(NAME), F.lower("name"), F.lit(ID), F.col("multiverseid"))
    return catalog.select("*", F.explode(keys).alias("mode", "key"))


def search_names(catalog: DataFrame) -> DataFrame:
    """Return the distinct lowercase, non-empty names as ``search_name``."""
    return (
        catalog.filter(is_nonempty("name"))
        .select(F.lower("name").alias("search_name"))
        .distinct()
    )


def collect_prefix_lengths(prefixes: DataFrame) -> list[int]:
    """Collect the distinct ``prefix`` lengths. For N characters in total, there are fewer than sqrt(2N)."""
    return sorted(prefixes.agg(F.collect_set(F.char_length("prefix"))).first()[0])


def explode_prefixes(
    df: DataFrame, column: str, lengths: Sequence[int] | None = None
) -> DataFrame:
    """Explode a string column into one row per non-empty ``prefix``, dropping the original column.

    Pass the required ``lengths`` unless the column's width is bounded, as in the serving table.
    """
    max_length = F.char_length(column)
    requested = F.expr(
        f"CAST(array({', '.join(map(str, lengths or ()))}) AS array<int>)"
    )
    sizes = (
        F.sequence(F.lit(1), max_length)
        if lengths is None
        else F.filter(requested, lambda n: n.between(1, max_length))
    )
    return (
        df.filter(is_nonempty(column))
        .withColumn("_length", F.explode(sizes))
        .withColumn("prefix", F.left(column, "_length"))
        .drop(column, "_length")
    )


def _name_matches(term: Column) -> Column:
    return F.lower("name").startswith(F.lower(term))


def _id_matches(term: Column) -> Column:
    return F.col("multiverseid").startswith(id_prefix(term))
