"""Change detection between consecutive catalog snapshots. Dates with no snapshot do not count as gaps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.functions.cards import serialize_for_comparison, fingerprint
from cardshelf.functions.text import join_sorted_distinct
from cardshelf.operators.catalog import CARD_SNAPSHOT_KEY, filter_nonempty
from cardshelf.operators.joins import skew_join
from cardshelf.operators.snapshots import distinct_days, snapshot_calendar
from cardshelf.schemas import CARD_COLUMNS
from cardshelf.workspace import materialize

_COMPARED_COLUMNS = sorted(name for name in CARD_COLUMNS if name != "id")
_DAYS_PER_MASK = 64
_TRANSLATED_FIELDS = ("name", "type", "text", "flavor")


def card_changes(cards: DataFrame) -> DataFrame:
    """Return the cards ``added``, ``removed`` or ``changed`` since the previous snapshot, with the changed columns."""
    changes, changed_rows = _compare_days(cards, fingerprint())
    added_or_removed = changes.filter(F.col("change_type") != "changed").select(
        "snapshot_date", "id", "change_type"
    )
    changed_rows = materialize(changed_rows)
    has_two_versions = F.col("versions") == 2
    changed = _diff_two_versions(changed_rows.filter(has_two_versions)).unionByName(
        _diff_multiple_versions(changed_rows.filter(~has_two_versions))
    )
    return added_or_removed.unionByName(
        changed.withColumn("change_type", F.lit("changed")), allowMissingColumns=True
    )


def legality_changes(cards: DataFrame) -> DataFrame:
    """Return the legality changes since the previous snapshot, per card and play format.

    Conflicting entries resolve to the minimum legality. Cards missing from either snapshot are excluded.
    """
    _, changed_rows = _compare_days(
        cards.select(*CARD_SNAPSHOT_KEY, "legalities"), fingerprint(["legalities"])
    )
    is_after = F.col("is_after")
    legality = F.col("legality")
    return (
        changed_rows.select(*CARD_SNAPSHOT_KEY, "is_after", F.inline("legalities"))
        .dropna(subset=["format", "legality"])
        .groupBy("snapshot_date", "id", "format")
        .agg(
            F.min(F.when(~is_after, legality)).alias("old_legality"),
            F.min(F.when(is_after, legality)).alias("new_legality"),
        )
        .filter(~F.col("old_legality").eqNullSafe(F.col("new_legality")))
    )


def image_history(translations: DataFrame) -> DataFrame:
    """Return the validity intervals of each card image. ``valid_to`` is exclusive, and null for current images."""
    days = distinct_days(translations, "snapshot_date")
    image_key = ["cardid", "language", "imageurl"]
    day_ranges = _find_consecutive_day_ranges(
        filter_nonempty(translations).dropna(subset=image_key), image_key, days
    )
    start, end = F.col("firsts"), F.col("lasts")
    return day_ranges.select(*image_key, F.inline(F.arrays_zip(start, end))).select(
        *image_key,
        _day_at(days, start).alias("valid_from"),
        _day_at(days, end + 1).alias("valid_to"),
        (end - start + 1).alias("snapshots"),
    )


def snapshot_gaps(cards: DataFrame) -> DataFrame:
    """Return the snapshot dates on which a card is missing despite appearing in earlier and later snapshots."""
    days = distinct_days(cards, "snapshot_date")
    gap_count = F.size("firsts") - 1
    gaps = F.arrays_zip(
        F.slice("lasts", 1, gap_count).alias("before"),
        F.slice("firsts", 2, gap_count).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    return (
        _find_consecutive_day_ranges(cards.dropna(subset="id"), ["id"], days)
        .select("id", F.inline(gaps))
        .withColumn("missed", F.explode(F.sequence(before + 1, after - 1)))
        .select(
            "id",
            _day_at(days, F.col("missed")).alias("missed_date"),
            _day_at(days, before).alias("seen_before"),
            _day_at(days, after).alias("seen_after"),
        )
    )


def translation_lag(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Summarize, per language, the days until the first image for cards added after the first snapshot."""
    earliest_date = cards.agg(F.min("snapshot_date")).scalar()
    first_seen = (
        cards.dropna(subset="id")
        .groupBy(F.col("id").alias("cardid"))
        .agg(F.min("snapshot_date").alias("debut"))
    )
    new_cards = materialize(first_seen.filter(F.col("debut") > earliest_date))
    images = (
        filter_nonempty(translations)
        .select("cardid", "language", "snapshot_date")
        .dropna()
    )
    lags = (
        skew_join(images, new_cards, ["cardid"])
        .groupBy("cardid", "language")
        .agg(
            F.greatest(F.min(F.date_diff("snapshot_date", "debut")), F.lit(0)).alias(
                "days"
            )
        )
    )
    return lags.groupBy("language").agg(
        F.count("*").alias("illustrated"),
        (new_cards.count() - F.count("*")).alias("waiting"),
        F.count_if(F.col("days") == 0).alias("same_day"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )


def stale_translations(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the translated fields that stayed unchanged while the card's English text changed.

    A field's daily value is its maximum non-empty value across rows. Only dates with both an English and
    a translated value are considered, and they must include the latest card snapshot. ``translated_on``
    is the earliest of these dates since which the translation has continuously had its current value.
    """
    latest_date = cards.agg(F.max("snapshot_date")).first()[0]
    field_values = F.array(
        *(F.max(F.nullif(name, F.lit(""))) for name in _TRANSLATED_FIELDS)
    )
    english = (
        cards.dropna(subset="id")
        .groupBy(CARD_SNAPSHOT_KEY)
        .agg(field_values.alias("english"))
    )
    valid_translations = translations.withColumnRenamed("cardid", "id").dropna(
        subset=["id", "language"]
    )
    localized = valid_translations.groupBy(*CARD_SNAPSHOT_KEY, "language").agg(
        field_values.alias("local")
    )
    # Aggregation leaves one row per card, date and language, so neither the join nor the window is skewed.
    latest_first_window = Window.partitionBy("id", "language", "field").orderBy(
        F.desc("snapshot_date")
    )
    is_reworded = F.col("local") != F.lag("local").over(latest_first_window)
    return (
        english.join(localized, CARD_SNAPSHOT_KEY)
        .withColumn("field", F.lit(list(_TRANSLATED_FIELDS)))
        .select(
            *CARD_SNAPSHOT_KEY,
            "language",
            F.inline(F.arrays_zip("field", "english", "local")),
        )
        .dropna()
        .withColumn("is_reworded", is_reworded)
        .withColumn(
            "later_wordings", F.count_if("is_reworded").over(latest_first_window)
        )
        .filter(F.col("later_wordings") == 0)
        .groupBy("id", "language", "field")
        .agg(
            F.min("snapshot_date").alias("translated_on"),
            F.min_by("english", "snapshot_date").alias("english_then"),
            F.max(
                F.when(F.col("snapshot_date") == latest_date, F.col("english"))
            ).alias("english_now"),
            F.max("local").alias("local_value"),
        )
        .filter(F.col("english_then") != F.col("english_now"))
    )


def _compare_days(
    cards: DataFrame, version_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Diff consecutive snapshots, returning the change types and the before and after rows of ``changed`` cards.

    Each row includes the card's number of distinct ``versions`` across both snapshots. Changes are
    detected by shuffling only hashes, so only changed cards need a column-level comparison afterwards.
    """
    days = distinct_days(cards, "snapshot_date")
    cards = cards.dropna(subset="id")
    in_previous = F.bool_or("before")
    in_current = F.bool_or("after")
    is_unchanged = F.bool_and(F.col("before") & F.col("after"))
    change_type = (
        F.when(~in_previous, "added")
        .when(~in_current, "removed")
        .when(~is_unchanged, "changed")
    )
    versions = _explode_comparison_sides(
        cards.select(*CARD_SNAPSHOT_KEY, version_hash.alias("version")), days
    )
    changes = materialize(
        _aggregate_side_presence(versions, [*CARD_SNAPSHOT_KEY, "version"])
        .groupBy(CARD_SNAPSHOT_KEY)
        .agg(change_type.alias("change_type"), F.count("*").alias("versions"))
        .dropna(subset="change_type")
    )
    changed_keys = changes.filter(F.col("change_type") == "changed").select(
        *CARD_SNAPSHOT_KEY, "versions"
    )
    return changes, skew_join(
        _explode_comparison_sides(cards, days), changed_keys, CARD_SNAPSHOT_KEY
    )


def _explode_comparison_sides(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Emit each row as the "after" side of its own snapshot's comparison and the "before" side of the next."""
    comparison_date = F.when(F.col("position") > 0, F.col("snapshot_date"))
    sides = F.array(
        F.struct(comparison_date.alias("compared_on"), F.lit(True).alias("is_after")),
        F.struct(
            F.col("next_date").alias("compared_on"), F.lit(False).alias("is_after")
        ),
    )
    return (
        df.join(snapshot_calendar(df.sparkSession, days), "snapshot_date")
        .select(F.inline(sides), *df.drop("snapshot_date").columns)
        .dropna(subset="compared_on")
        .withColumnRenamed("compared_on", "snapshot_date")
    )


def _aggregate_side_presence(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.bool_or(~F.col("is_after")).alias("before"),
        F.bool_or("is_after").alias("after"),
    )


def _diff_two_versions(df: DataFrame) -> DataFrame:
    """List the columns that differ between a card's two versions. This common case avoids shuffling unpivoted rows."""
    version = F.struct(*_COMPARED_COLUMNS)
    min_version = F.col("one")
    max_version = F.col("other")
    changed_columns = (
        F.when(~min_version[name].eqNullSafe(max_version[name]), name)
        for name in _COMPARED_COLUMNS
    )
    return (
        df.groupBy(CARD_SNAPSHOT_KEY)
        .agg(F.min(version).alias("one"), F.max(version).alias("other"))
        .select(
            *CARD_SNAPSHOT_KEY,
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
    )


def _diff_multiple_versions(df: DataFrame) -> DataFrame:
    """List the columns with a value present in only one of the two snapshots, for any number of card versions."""
    serialized = df.withColumns(
        {name: serialize_for_comparison([name]) for name in _COMPARED_COLUMNS}
    )
    unpivoted = serialized.unpivot(
        [*CARD_SNAPSHOT_KEY, "is_after"], _COMPARED_COLUMNS, "column_name", "value"
    )
    return (
        _aggregate_side_presence(
            unpivoted, [*CARD_SNAPSHOT_KEY, "column_name", "value"]
        )
        .filter(F.col("before") != F.col("after"))
        .groupBy(CARD_SNAPSHOT_KEY)
        .agg(
            join_sorted_distinct(F.collect_set("column_name"), ",").alias(
                "changed_columns"
            )
        )
    )


def _find_consecutive_day_ranges(
    df: DataFrame, keys: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Return, per key, the ordered start and end calendar positions of each run of consecutive snapshots.

    Presence is encoded in 64-bit bitmasks, so Spark can use hash aggregation with fixed-width rows.
    """

    def mask_index(position: Column) -> Column:
        return F.floor(position / _DAYS_PER_MASK).cast("int")

    def bitmask(position: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(position, F.lit(_DAYS_PER_MASK)),
        )

    def is_present(position: Column) -> Column:
        return (
            F.get("masks", mask_index(position)).bitwiseAND(bitmask(position)) != 0
        ).eqNullSafe(True)

    row_position = F.col("position")
    positions = F.sequence(F.lit(0), F.lit(len(days) - 1))
    mask_indices = range(len(days) // _DAYS_PER_MASK + 1)
    masks = F.array(
        *(
            F.bit_or(F.when(mask_index(row_position) == i, bitmask(row_position)))
            for i in mask_indices
        )
    )
    return (
        df.join(snapshot_calendar(df.sparkSession, days), "snapshot_date")
        .groupBy(*keys)
        .agg(masks.alias("masks"))
        .select(
            *keys,
            F.filter(
                positions,
                lambda position: is_present(position) & ~is_present(position - 1),
            ).alias("firsts"),
            F.filter(
                positions,
                lambda position: is_present(position) & ~is_present(position + 1),
            ).alias("lasts"),
        )
    )


def _day_at(days: Sequence[date], position: Column) -> Column:
    return F.get(F.lit([day.isoformat() for day in days]).cast("array<date>"), position)
