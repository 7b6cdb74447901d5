"""Catalog search queries and search log analytics."""

from pyspark.sql import DataFrame, SparkSession

from cardshelf.jobs import exports
from cardshelf.models import recommendations
from cardshelf.operators import search, search_log, sketches, text_search, typeahead
from cardshelf.sources.tables import (
    read_all_snapshots,
    newest_cards,
    read_snapshot,
    read_table,
)
from cardshelf.workspace import job_folder


def term_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search mode (name, number or none) and prefix for each distinct saved or typed term."""
    saved_df, typed_df = (
        read_table(spark, data_dir, name).select("term")
        for name in ("search_terms", "keystrokes")
    )
    return search.classify_terms(saved_df.union(typed_df).distinct())


def search_by_name(spark: SparkSession, data_dir: str, term: str = "kA") -> DataFrame:
    """Return the distinct serving rows matching ``term``. The default is non-numeric, so it searches by name."""
    return search.search(read_table(spark, data_dir, "serving_cards"), term).distinct()


def search_by_id(spark: SparkSession, data_dir: str, term: str = " 012.9") -> DataFrame:
    """Return the distinct serving rows matching ``term``. The default parses as 12, so it searches by multiverse ID."""
    return search.search(read_table(spark, data_dir, "serving_cards"), term).distinct()


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct serving rows matching each saved search."""
    serving_df, terms_df = (
        read_table(spark, data_dir, name) for name in ("serving_cards", "search_terms")
    )
    return search.search_batch(serving_df, terms_df).distinct()


def search_translated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards with a translated name matching each saved search."""
    terms_df = read_table(spark, data_dir, "search_terms")
    return search.search_translated_names(*read_snapshot(spark, data_dir), terms_df)


def rules_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full-text search over the rules text and return the top ten cards for each saved search."""
    return text_search.rules_text_search(
        newest_cards(spark, data_dir), read_table(spark, data_dir, "search_terms")
    )


def autocomplete_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export a table of the top ten completions for each short prefix."""
    index_df = typeahead.autocomplete_index(
        read_table(spark, data_dir, "serving_cards")
    )
    return exports.export_table(index_df, job_folder(spark, root, "autocomplete"))


def shortest_unique_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest prefix that uniquely identifies each name in the serving catalog."""
    return typeahead.shortest_unique_prefix(
        read_table(spark, data_dir, "serving_cards")
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected prefix for each typed term that has no results but is one edit away from matching a name."""
    return typeahead.spelling_suggestions(
        *_read_keystrokes_and_catalog(spark, data_dir)
    )


def keystroke_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search hits in the serving catalog for each logged keystroke."""
    return search_log.keystroke_hits(*_read_keystrokes_and_catalog(spark, data_dir))


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search hits for each logged keystroke against the snapshot as of its event time."""
    return search_log.search_as_of(
        read_table(spark, data_dir, "keystrokes"), *read_all_snapshots(spark, data_dir)
    )


def settled_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the keystroke log into searches and return each with its final term."""
    return search_log.settled_searches(read_table(spark, data_dir, "keystrokes"))


def unserved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that users search for but that are missing from the serving catalog."""
    return search_log.unserved_demand(
        *_read_keystrokes_and_catalog(spark, data_dir), newest_cards(spark, data_dir)
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently typed terms, whose results are candidates for caching."""
    return sketches.top_terms(read_table(spark, data_dir, "keystrokes"))


def search_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five more names from the serving catalog per session, using collaborative filtering on searches."""
    return recommendations.search_recommendations(
        *_read_keystrokes_and_catalog(spark, data_dir)
    )


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's hit rate on each session's last search with a popularity baseline."""
    return recommendations.recommendation_quality(
        *_read_keystrokes_and_catalog(spark, data_dir)
    )


def _read_keystrokes_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "keystrokes"), read_table(
        spark, data_dir, "serving_cards"
    )
