"""Queries over the catalog's snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.jobs import exports, incremental
from cardshelf.jobs.compaction import SnapshotDiffStore
from cardshelf.jobs.dimensions import CardDimensions
from cardshelf.jobs.repair import repair_snapshots
from cardshelf.operators import changes, sketches
from cardshelf.operators.records import union_pages
from cardshelf.schemas import KINDS
from cardshelf.sources.tables import (
    read_all_snapshots,
    read_raw_tables,
    read_with_snapshot_date,
    read_table,
)
from cardshelf.workspace import run_concurrently, job_folder


def catalog_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the German catalog for every snapshot into one date-partitioned table."""
    return incremental.catalog_backfill(
        *read_raw_tables(spark, data_dir), job_folder(spark, root, "backfill")
    )


def card_master_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert one snapshot at a time into the master table of every card ever seen."""
    return incremental.card_master_upsert(
        read_table(spark, data_dir, "cards"), job_folder(spark, root, "master")
    )


def card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day change feed of added, removed and changed cards."""
    return changes.card_changes(read_with_snapshot_date(spark, data_dir, "cards"))


def legality_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bans, unbans and other legality changes between snapshots."""
    return changes.legality_changes(read_with_snapshot_date(spark, data_dir, "cards"))


def image_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the validity periods of every card image as a table."""
    history = changes.image_history(
        read_with_snapshot_date(spark, data_dir, "translations")
    )
    return exports.export_table(history, job_folder(spark, root, "image_history"))


def snapshot_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that are missing from a snapshot but present in earlier and later ones."""
    return changes.snapshot_gaps(read_with_snapshot_date(spark, data_dir, "cards"))


def translation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between a new card's first appearance and its first image, per language."""
    return changes.translation_lag(*read_all_snapshots(spark, data_dir))


def approx_catalog_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct cards, images and cumulative images per day and language from stored daily sketches."""
    translations = read_table(spark, data_dir, "translations")
    return sketches.catalog_counts(
        incremental.update_daily_sketches(
            translations, job_folder(spark, root, "sketches")
        )
    )


def stale_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return translations that were not updated when their card's English name, type, rules or flavor changed."""
    return changes.stale_translations(*read_all_snapshots(spark, data_dir))


def card_warehouse_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the snapshots into dimension and bridge tables with stable keys, and report usage per dimension member."""
    dimensions = CardDimensions(spark, job_folder(spark, root, "dimensions"))
    dimensions.load(read_table(spark, data_dir, "cards"))
    return dimensions.usage()


def snapshot_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact both raw tables into daily diffs, and report changes and restorable data per card."""

    def compact_table(kind: str) -> DataFrame:
        diff_store = SnapshotDiffStore(
            spark, job_folder(spark, root, f"{kind}_differences"), kind
        )
        diff_store.add(read_table(spark, data_dir, kind))
        return diff_store.turnover().select(F.lit(kind).alias("kind"), "*")

    return union_pages(*run_concurrently(spark, compact_table, KINDS))


def snapshot_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write deduplicated, gap-filled snapshots with one row per card and day, and return a summary of their cards."""
    return repair_snapshots(
        *read_all_snapshots(spark, data_dir), job_folder(spark, root, "repaired")
    ).summary()
