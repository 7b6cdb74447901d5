"""Readers for the built-in queries' input tables, each stored as ``NAME.parquet`` under a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardshelf.operators.snapshots import dated, get_latest_day, snapshot_select
from cardshelf.schemas import (
    CARD_FIELDS,
    PARTITION_FIELDS,
    REDUCED_FIELDS,
    TRANSLATION_FIELDS,
    ddl,
)

TABLE_SCHEMAS = {
    "api_pages": "request_id bigint, run_date date, page bigint, fetched_at timestamp, http_status int, body string",
    "landed_lines": "line_id bigint, run_date date, kind string, line_text string",
    "cards": ddl(CARD_FIELDS | PARTITION_FIELDS).lower(),
    "translations": ddl(TRANSLATION_FIELDS | PARTITION_FIELDS).lower(),
    "serving_cards": ddl(REDUCED_FIELDS),
    "search_terms": "term_id bigint, term string",
    "keystrokes": "keystroke_id bigint, session_id bigint, typed_at timestamp, received_at timestamp, term string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_snapshot_date(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all snapshots of a raw table with a ``snapshot_date`` column."""
    return dated(read_table(spark, data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read all card and translation snapshots with their partition columns."""
    return read_table(spark, data_dir, "cards"), read_table(
        spark, data_dir, "translations"
    )


def read_all_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all card and translation snapshots with a ``snapshot_date`` column."""
    return read_with_snapshot_date(spark, data_dir, "cards"), read_with_snapshot_date(
        spark, data_dir, "translations"
    )


def newest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest card snapshot."""
    cards = read_table(spark, data_dir, "cards")
    return snapshot_select(cards, get_latest_day(cards))


def read_snapshot(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the cards and translations for ``day``, defaulting to the latest day that has cards."""
    cards, translations = read_raw_tables(spark, data_dir)
    day = day or get_latest_day(cards)
    return snapshot_select(cards, day), snapshot_select(translations, day)
