"""Queries that run individual refresh and search steps in isolation to show their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.json_text import json_value
from cardshelf.functions.text import join_sorted_distinct
from cardshelf.operators import catalog, records, snapshots
from cardshelf.operators import search as searching
from cardshelf.operators.search_log import delivered_once
from cardshelf.sources.tables import (
    read_all_snapshots,
    read_with_snapshot_date,
    read_snapshot,
    read_table,
)


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the card records from every valid page and list each record's original JSON keys."""
    return _summarize_records(_read_card_records(spark, data_dir), "id")


def drop_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the card records as landed, with their nested translations removed."""
    return _summarize_records(
        records.drop_nested(_read_card_records(spark, data_dir)), "id"
    )


def explode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the translation records as landed, each with its parent card's id."""
    return _summarize_records(
        records.explode_children(_read_card_records(spark, data_dir)), "cardid"
    )


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the card and translation records from all pages, allowing their schemas to differ."""
    return records.union_pages(
        drop_nested(spark, data_dir), explode_children(spark, data_dir)
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the serving table as a JSON line."""
    return records.json_encode(read_table(spark, data_dir, "serving_cards"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date partition columns for each landed line."""
    return snapshots.date_parts(
        read_table(spark, data_dir, "landed_lines").select("line_id", "run_date"),
        "run_date",
    )


def snapshot_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date-partitioned storage path for each API response."""
    responses = read_table(spark, data_dir, "api_pages").select(
        "request_id", "run_date"
    )
    return snapshots.snapshot_path(responses, "pages", "run_date")


def snapshot_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest translations snapshot."""
    translations = read_table(spark, data_dir, "translations")
    return snapshots.snapshot_select(
        translations, snapshots.get_latest_day(translations)
    )


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the German translations across all snapshots."""
    return catalog.filter_language(read_table(spark, data_dir, "translations"))


def filter_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translations with a non-empty image URL across all snapshots."""
    return catalog.filter_nonempty(read_table(spark, data_dir, "translations"))


def join_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join card names to their translated names within each snapshot, keeping duplicates."""
    cards, translations = read_all_snapshots(spark, data_dir)
    joined = catalog.join_translations(
        cards.select("snapshot_date", "id", "name"),
        translations.select("snapshot_date", "cardid", "language", "name"),
    )
    return joined.select("snapshot_date", "id", "name", "language", "local_name")


def project_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published columns for every card-translation pair in the latest snapshot, unfiltered."""
    cards, translations = read_snapshot(spark, data_dir)
    return catalog.project_reduced(
        catalog.join_translations(
            cards.select("id", "name", "multiverseid"),
            translations.select("cardid", "imageurl"),
        )
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table's rows with exact duplicates removed."""
    return catalog.deduplicate_rows(read_table(spark, data_dir, "serving_cards"))


def term_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each keystroke by search mode."""
    return searching.term_mode(
        delivered_once(read_table(spark, data_dir, "keystrokes"), "term")
    )


def term_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keystrokes with a numeric term, each with the id prefix it searches for."""
    return searching.term_id_prefix(
        delivered_once(read_table(spark, data_dir, "keystrokes"), "term")
    )


def search_name(spark: SparkSession, data_dir: str, term: str = "KA") -> DataFrame:
    """Find printings in all snapshots, served or not, whose name starts with ``term``."""
    return searching.search_name(_read_printings(spark, data_dir), term)


def search_id(spark: SparkSession, data_dir: str, term: str = "0xC") -> DataFrame:
    """Find printings in all snapshots, served or not, whose ``multiverseid`` starts with ``term``'s parsed value."""
    return searching.search_id(_read_printings(spark, data_dir), term)


def search(spark: SparkSession, data_dir: str, term: str = "+1e5") -> DataFrame:
    """Find printings in all snapshots, served or not, that match ``term`` under the search box's rules."""
    return searching.search(_read_printings(spark, data_dir), term)


def _read_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "api_pages")
    pages = records.filter_latest_requests(responses, responses)
    return records.extract_records(pages.filter(records.has_records()))


def _summarize_records(raw_records: DataFrame, id_key: str) -> DataFrame:
    columns = (json_value("record", key).alias(key) for key in (id_key, "name"))
    return raw_records.select(
        "run_date",
        "page",
        *columns,
        join_sorted_distinct(F.json_object_keys("record"), ",").alias("key_names")
    )


def _read_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_snapshot_date(spark, data_dir, "cards").select(
        "snapshot_date", "id", "name", "multiverseid"
    )
