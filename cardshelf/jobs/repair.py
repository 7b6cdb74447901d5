"""Build clean tables from the raw snapshots: one row per card and day, with no gaps or orphan translations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.functions.cards import has_image_in
from cardshelf.operators.catalog import filter_nonempty
from cardshelf.operators.joins import skew_join, can_broadcast_ids
from cardshelf.operators.snapshots import distinct_days
from cardshelf.schemas import CARD_COLUMNS, SERVED_LANGUAGE
from cardshelf.workspace import run_concurrently, materialize, store

_CARD_SOURCE_KEY = ["id", "source_date"]
_TRANSLATION_SNAPSHOT_KEY = ["cardid", "snapshot_date"]


@dataclass(frozen=True)
class RepairedSnapshots:
    """Output tables of the repair job, each with all raw columns and a ``snapshot_date``.

    Attributes:
        cards: adds ``copies`` (the raw row count for that day) and ``source_date`` (the snapshot its values came from).
        quarantined_cards: cards with a null id, with ``reason`` set to ``no_id``.
        quarantined_translations: translations with no matching card, with ``reason`` ``no_cardid`` or ``no_card``.
    """

    cards: DataFrame
    translations: DataFrame
    quarantined_cards: DataFrame
    quarantined_translations: DataFrame

    def summary(self) -> DataFrame:
        """Return each repaired card with its lineage, translation count and German image count."""
        counts = self.translations.groupBy(
            F.col("cardid").alias("id"), "snapshot_date"
        ).agg(
            F.count("*").alias("translation_rows"),
            F.count_if(has_image_in(SERVED_LANGUAGE)).alias("german_rows"),
        )
        cards = self.cards.select(
            "snapshot_date",
            "id",
            "copies",
            "source_date",
            "name",
            "multiverseid",
            "rarity",
        )
        return cards.join(counts, ["snapshot_date", "id"], "left").fillna(0)


def repair_snapshots(
    cards: DataFrame, translations: DataFrame, root: str
) -> RepairedSnapshots:
    """Overwrite the repaired tables under ``root``. The raw snapshots are not modified.

    Cards are deduplicated to the most complete record, which is also forward-filled into gaps between snapshots.
    A translation with a null card id is matched by image URL, provided exactly one card has that image.
    A card with no translations on a given day inherits those from its ``source_date``.
    """
    clean_cards = _replace(_deduplicate_and_fill_gaps(cards), f"{root}/cards")
    orphans = store(translations.filter(F.col("cardid").isNull()))
    image_owners = store(_find_image_owners(translations, orphans))
    reassigned = store(_reassign_orphan_translations(orphans, image_owners))
    matched = reassigned.dropna(subset="cardid")
    unmatched = reassigned.filter(F.col("cardid").isNull())
    with_card_id = translations.dropna(subset="cardid").unionByName(matched)
    translation_keys = image_owners.select(_TRANSLATION_SNAPSHOT_KEY).union(
        matched.select(_TRANSLATION_SNAPSHOT_KEY)
    )
    remapped_days = store(_find_remapped_days(translation_keys, clean_cards))
    affected, unaffected = can_broadcast_ids(
        with_card_id, remapped_days, _TRANSLATION_SNAPSHOT_KEY
    )
    remapped = store(
        skew_join(affected, remapped_days, _TRANSLATION_SNAPSHOT_KEY, "left")
    )
    valid = remapped.withColumn(
        "snapshot_date", F.explode(F.coalesce("stands_on", F.array("snapshot_date")))
    )
    quarantined = unmatched.unionByName(
        remapped.filter(F.size("stands_on") == 0).drop("stands_on")
    )
    reason = F.when(F.col("cardid").isNull(), "no_cardid").otherwise("no_card")
    tables = {
        "translations": unaffected.unionByName(valid.drop("stands_on"))
        .select(translations.columns)
        .distinct(),
        "quarantine/cards": cards.filter(F.col("id").isNull()).withColumn(
            "reason", F.lit("no_id")
        ),
        "quarantine/translations": quarantined.distinct().select(
            *translations.columns, reason.alias("reason")
        ),
    }
    written = run_concurrently(
        cards.sparkSession,
        lambda name: _replace(tables[name], f"{root}/{name}"),
        tables,
    )
    return RepairedSnapshots(clean_cards, *written)


def _deduplicate_and_fill_gaps(cards: DataFrame) -> DataFrame:
    """Deduplicate and forward-fill cards. Gaps are detected from keys alone, so full rows are shuffled only once."""
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in CARD_COLUMNS)
    sort_key = F.struct(
        non_null_count,
        "name",
        "multiverseid",
        "rarity",
        F.struct(*CARD_COLUMNS).alias("card"),
    )
    source_date = F.col("source_date")
    next_date = F.col("next_date")
    days = F.lit(distinct_days(cards, "snapshot_date")).cast("array<date>")
    valid_cards = cards.dropna(subset="id").withColumnRenamed(
        "snapshot_date", "source_date"
    )
    gaps = (
        valid_cards.select(_CARD_SOURCE_KEY)
        .distinct()
        .withColumn(
            "next_date",
            F.lead(source_date).over(Window.partitionBy("id").orderBy(source_date)),
        )
        .select(
            *_CARD_SOURCE_KEY,
            F.filter(days, lambda day: (day > source_date) & (day < next_date)).alias(
                "missed"
            ),
        )
        .filter(F.size("missed") > 0)
    )
    target_dates = F.coalesce(
        F.array_append("missed", source_date), F.array(source_date)
    )
    return (
        valid_cards.groupBy(_CARD_SOURCE_KEY)
        .agg(F.max(sort_key).alias("winner"), F.count("*").alias("copies"))
        .join(gaps.hint("merge"), _CARD_SOURCE_KEY, "left")
        .withColumn("snapshot_date", F.explode(target_dates))
        .withColumn(
            "copies",
            F.when(F.col("snapshot_date") == source_date, F.col("copies")).otherwise(0),
        )
        .select("snapshot_date", "winner.card.*", "copies", source_date)
    )


def _find_remapped_days(translations: DataFrame, clean_cards: DataFrame) -> DataFrame:
    """Return the (card, day) keys whose translations need remapping, with their target dates in ``stands_on``.

    The array is empty if the card is missing, and has several dates if later days inherit the translations.
    """
    card_days = clean_cards.select(
        F.col("id").alias("cardid"), "snapshot_date", "source_date"
    )
    translation_keys = (
        translations.select(_TRANSLATION_SNAPSHOT_KEY)
        .distinct()
        .withColumn("translated", F.lit(True))
    )
    day = F.col("snapshot_date")
    source_date = F.col("source_date")
    needs_fill = F.col("translated").isNull() & (source_date != day)
    target_dates = F.when(
        F.size("borrowers") > 0, F.array_append("borrowers", day)
    ).otherwise(F.col("borrowers"))
    return (
        translation_keys.join(card_days, _TRANSLATION_SNAPSHOT_KEY, "full")
        .filter(source_date.isNull() | needs_fill)
        .groupBy("cardid", F.coalesce(source_date, day).alias("snapshot_date"))
        .agg(F.collect_list(F.when(needs_fill, day)).alias("borrowers"))
        .select(*_TRANSLATION_SNAPSHOT_KEY, target_dates.alias("stands_on"))
    )


def _find_image_owners(translations: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return distinct (card, day, ``imageurl``) rows, with the URL set to null unless an orphan translation shares it.

    This finds both the candidate cards for the orphans and the days each card has translations in a single scan.
    """
    orphan_images = materialize(filter_nonempty(orphans).select("imageurl").distinct())
    images = translations.dropna(subset="cardid").select(
        *_TRANSLATION_SNAPSHOT_KEY, "imageurl"
    )
    return (
        skew_join(
            images,
            orphan_images.withColumn("shared", F.lit(True)),
            ["imageurl"],
            "left",
        )
        .select(
            *_TRANSLATION_SNAPSHOT_KEY,
            F.when(F.col("shared"), F.col("imageurl")).alias("imageurl"),
        )
        .distinct()
    )


def _reassign_orphan_translations(
    orphans: DataFrame, image_owners: DataFrame
) -> DataFrame:
    """Fill in ``cardid`` for orphan translations whose image matches exactly one card, leaving the rest null."""
    card_id_lookup = (
        image_owners.dropna(subset="imageurl")
        .groupBy("imageurl")
        .agg(
            F.when(F.min("cardid") == F.max("cardid"), F.min("cardid")).alias("cardid")
        )
    )
    return skew_join(
        orphans.drop("cardid"), materialize(card_id_lookup), ["imageurl"], "left"
    )


def _replace(df: DataFrame, path: str) -> DataFrame:
    writer = df.write.partitionBy("snapshot_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
