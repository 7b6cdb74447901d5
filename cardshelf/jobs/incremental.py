"""Incrementally updated tables. Each job reads only the raw snapshots it has not processed yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.operators.catalog import daily_catalogs
from cardshelf.operators.sketches import DAILY_SKETCH_SCHEMA, daily_sketches
from cardshelf.operators.snapshots import (
    dated,
    select_days,
    snapshot_days,
    snapshot_select,
)
from cardshelf.schemas import REDUCED_FIELDS, SERVED_LANGUAGE, ddl
from cardshelf.sources.daily_table import DailyTable
from cardshelf.sources.merge_table import MergeTable

_MASTER_VALUES = ("name", "multiverseid", "rarity", "imageurl")
_MASTER_SCHEMA = (
    "id string, name string, multiverseid string, rarity string, imageurl string, "
    "first_seen date, last_seen date, updates bigint"
)


def catalog_backfill(
    cards: DataFrame,
    translations: DataFrame,
    path: str,
    language: str = SERVED_LANGUAGE,
) -> DataFrame:
    """Backfill the serving catalog for every snapshot into a date-partitioned table, and return that table."""
    table = DailyTable(
        cards.sparkSession,
        path,
        f"snapshot_date date, {ddl(REDUCED_FIELDS)}, copies bigint",
    )
    table.fill(
        snapshot_days(cards),
        lambda days: daily_catalogs(
            dated(select_days(cards, days)),
            dated(select_days(translations, days)),
            language,
        ),
    )
    return table.read()


def update_daily_sketches(translations: DataFrame, path: str) -> DataFrame:
    """Append distinct-count sketches for new days to a table, and return the sketches for all days."""
    table = DailyTable(translations.sparkSession, path, DAILY_SKETCH_SCHEMA)
    table.fill(
        snapshot_days(translations),
        lambda days: daily_sketches(dated(select_days(translations, days))),
    )
    return table.read()


def card_master_upsert(snapshots: DataFrame, path: str) -> DataFrame:
    """Upsert each daily card snapshot into a master table of every card ever seen, and return that table.

    A card that disappears keeps its last values and is no longer ``active``.
    """
    master = MergeTable(snapshots.sparkSession, path, _MASTER_SCHEMA)
    for day in snapshot_days(snapshots):
        snapshot_df = (
            snapshot_select(snapshots, day)
            .dropna(subset="id")
            .withColumn("seen", F.lit(day))
        )
        master.merge(snapshot_df, day.toordinal(), _upsert_master)
    last_merged_day = date.fromordinal(master.version) if master.version > 0 else None
    return master.read().withColumn("active", F.col("last_seen") == last_merged_day)


def _upsert_master(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Deduplicate to the maximum value struct per card and upsert it, overwriting stored values even with nulls."""
    values = F.struct(*_MASTER_VALUES)
    deduplicated_df = sightings.groupBy("id", "seen").agg(F.max(values).alias("new"))
    has_changed = (
        F.col("updates").isNotNull()
        & F.col("new").isNotNull()
        & ~F.col("new").eqNullSafe(values)
    )
    return stored.join(deduplicated_df, "id", "full").select(
        "id",
        *(F.coalesce("new", values)[name].alias(name) for name in _MASTER_VALUES),
        F.coalesce("first_seen", "seen").alias("first_seen"),
        F.coalesce("seen", "last_seen").alias("last_seen"),
        (F.coalesce("updates", F.lit(0)) + has_changed.cast("int")).alias("updates"),
    )
