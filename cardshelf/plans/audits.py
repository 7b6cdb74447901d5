"""Audits of the fetched pages, the landed lines, the raw tables and the serving table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardshelf.jobs import landing
from cardshelf.operators import ingest_audits, snapshot_audits
from cardshelf.operators.snapshots import dated
from cardshelf.schemas import SERVED_LANGUAGE
from cardshelf.sources.tables import (
    read_all_snapshots,
    read_with_snapshot_date,
    read_snapshot,
    read_table,
)
from cardshelf.workspace import job_folder


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and record counts of every fetched page."""
    return ingest_audits.page_audit(read_table(spark, data_dir, "api_pages"))


def page_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges that each run still needs to fetch."""
    return ingest_audits.page_refetch_ranges(read_table(spark, data_dir, "api_pages"))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's request outcomes and whether pagination reached the end of the catalog."""
    return ingest_audits.fetch_health(read_table(spark, data_dir, "api_pages"))


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that appear on multiple pages of a run, a sign that pagination shifted during the fetch."""
    return ingest_audits.page_overlaps(read_table(spark, data_dir, "api_pages"))


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in API responses against the declared raw table schemas."""
    return ingest_audits.field_census(read_table(spark, data_dir, "api_pages"))


def landed_line_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split the landed lines into valid and quarantined records, and return the validation errors."""
    lines = read_table(spark, data_dir, "landed_lines")
    return landing.quarantine_invalid_lines(
        lines, job_folder(spark, root, "screened_lines")
    ).drop("line_text")


def card_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's occurrences across landed files, snapshots and API pages."""
    return ingest_audits.card_sightings(
        read_table(spark, data_dir, "landed_lines"),
        read_with_snapshot_date(spark, data_dir, "cards"),
        read_table(spark, data_dir, "api_pages"),
    )


def refresh_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the reduce step, per snapshot."""
    return snapshot_audits.refresh_funnel(*read_all_snapshots(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of both raw tables, per snapshot."""
    return snapshot_audits.column_profile(*read_all_snapshots(spark, data_dir))


def repeated_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards duplicated within a snapshot and the resulting join fan-out."""
    return snapshot_audits.repeated_cards(*read_all_snapshots(spark, data_dir))


def orphan_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report translations that the join drops because their card is missing from the same snapshot."""
    return snapshot_audits.orphan_translations(*read_all_snapshots(spark, data_dir))


def multiverseid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multiverse IDs that map to multiple cards in the latest snapshot."""
    return snapshot_audits.multiverseid_conflicts(*read_snapshot(spark, data_dir))


def serving_drift(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    language: str = SERVED_LANGUAGE,
) -> DataFrame:
    """Return cards that differ between the serving table and a snapshot's catalog (the latest by default)."""
    cards, translations = map(dated, read_snapshot(spark, data_dir, day))
    return snapshot_audits.serving_drift(
        read_table(spark, data_dir, "serving_cards"), cards, translations, language
    )
