"""Data quality checks for missing, duplicate and ambiguous rows in the raw tables.

Each check aggregates per card before joining, so cards with many rows do not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.cards import fingerprint, has_image_in
from cardshelf.functions.text import is_nonempty
from cardshelf.operators.catalog import daily_catalogs, daily_pairs
from cardshelf.operators.records import union_pages
from cardshelf.schemas import (
    CARDS,
    DECLARED_FIELDS,
    SERVED_COLUMNS,
    SERVED_LANGUAGE,
    TRANSLATIONS,
)

_DIGEST_BYTES = 32


def refresh_funnel(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Count the rows remaining after each stage of the reduce step, per snapshot."""
    flagged = union_pages(
        cards.select("snapshot_date", "id", F.lit(True).alias("cards")),
        translations.select(
            "snapshot_date",
            F.col("cardid").alias("id"),
            F.lit(True).alias("translations"),
            (F.col("language") == language).alias("in_language"),
            has_image_in(language).alias("with_image"),
        ),
    )
    stage_flags = {
        "joined_rows": "translations",
        "german_rows": "in_language",
        "image_rows": "with_image",
    }
    flags = ("cards", *stage_flags.values())
    counts_per_card = flagged.groupBy("snapshot_date", "id").agg(
        *(F.count_if(flag).alias(flag) for flag in flags)
    )
    joinable_card_count = F.when(F.col("id").isNotNull(), F.col("cards")).otherwise(0)
    stage_counts = counts_per_card.groupBy("snapshot_date").agg(
        F.sum("cards").alias("card_rows"),
        F.sum("translations").alias("translation_rows"),
        *(
            F.sum(joinable_card_count * F.col(flag)).alias(stage)
            for stage, flag in stage_flags.items()
        ),
    )
    catalogs = daily_catalogs(cards, translations, language)
    served_counts = catalogs.groupBy("snapshot_date").agg(
        F.count("*").alias("served_rows")
    )
    return stage_counts.join(served_counts, "snapshot_date", "left").fillna(0)


def serving_drift(
    served: DataFrame,
    cards: DataFrame,
    translations: DataFrame,
    language: str = SERVED_LANGUAGE,
) -> DataFrame:
    """Return the ``(name, multiverseid)`` pairs whose served images differ from one snapshot's catalog.

    ``drift`` is ``unserved`` if the card is only in the catalog, ``withdrawn`` if it is only in the
    serving table, and ``outdated`` otherwise. Nulls are treated as empty strings. The result is empty
    after a successful publish.
    """
    catalog = daily_pairs(cards, translations, language).select(
        *SERVED_COLUMNS, F.lit(False).alias("is_served")
    )
    combined = catalog.unionByName(
        served.fillna("").withColumn("is_served", F.lit(True))
    )
    in_serving = F.col("in_service")
    in_catalog = F.col("in_catalog")
    drift = (
        F.when(~F.bool_or(in_serving), "unserved")
        .when(~F.bool_or(in_catalog), "withdrawn")
        .otherwise("outdated")
    )
    return (
        combined.groupBy(*SERVED_COLUMNS)
        .agg(
            F.bool_or("is_served").alias("in_service"),
            F.bool_or(~F.col("is_served")).alias("in_catalog"),
        )
        .groupBy("name", "multiverseid")
        .agg(
            drift.alias("drift"),
            F.count_if(in_serving & in_catalog).alias("current_images"),
            F.count_if(~in_catalog).alias("stale_images"),
            F.count_if(~in_serving).alias("missing_images"),
        )
        .filter(F.col("stale_images") + F.col("missing_images") > 0)
    )


def column_profile(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length of every text column, per snapshot."""
    unpivoted = _unpivot_text_columns(cards, CARDS).unionByName(
        _unpivot_text_columns(translations, TRANSLATIONS)
    )
    value = F.col("value")
    # Group long strings by their SHA-256 digest, which is far cheaper to shuffle.
    is_long = F.octet_length(value) > 2 * _DIGEST_BYTES
    value_key = F.when(is_long, F.unhex(F.sha2(value, 256))).otherwise(
        value.cast("binary")
    )
    keys = ["kind", "snapshot_date", "column_name"]
    value_counts = unpivoted.groupBy(
        *keys, value_key.alias("identity"), F.char_length(value).alias("chars")
    ).count()
    length, row_count = F.col("chars"), F.col("count")
    return value_counts.groupBy(keys).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(length.isNull(), row_count).otherwise(0)).alias("nulls"),
        F.sum(F.when(length == 0, row_count).otherwise(0)).alias("empties"),
        F.count(length).alias("distinct_values"),
        F.max(length).alias("max_chars"),
    )


def repeated_cards(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Return cards duplicated within a snapshot, with their version count and the extra rows from join fan-out."""
    keys = ["snapshot_date", "id"]
    duplicates = (
        cards.dropna(subset="id")
        .groupBy(*keys, fingerprint().alias("version"))
        .count()
        .groupBy(keys)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .filter(F.col("copies") > 1)
    )
    fanout = (
        translations.withColumnRenamed("cardid", "id")
        .groupBy(keys)
        .agg(F.count("*").alias("translation_rows"))
    )
    surplus_rows = (F.col("copies") - 1) * F.col("translation_rows")
    return (
        duplicates.join(fanout, keys, "left")
        .fillna(0)
        .withColumn("surplus_rows", surplus_rows)
    )


def orphan_translations(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Count translations whose card is missing from their snapshot, with the dates it was last and next seen."""
    translation_counts = translations.groupBy("snapshot_date", "cardid").agg(
        F.count("*").alias("orphan_rows"),
        F.count_if(has_image_in(language)).alias("german_images"),
    )
    # The collected set is bounded by the number of snapshots, regardless of a card's row count.
    card_days = cards.groupBy(F.col("id").alias("cardid")).agg(
        F.collect_set("snapshot_date").alias("days")
    )
    snapshot_date = F.col("snapshot_date")
    days = F.col("days")
    return (
        translation_counts.join(card_days, "cardid", "left")
        .filter(days.isNull() | ~F.array_contains(days, snapshot_date))
        .select(
            *translation_counts.columns,
            F.array_max(F.filter(days, lambda day: day < snapshot_date)).alias(
                "card_last_seen"
            ),
            F.array_min(F.filter(days, lambda day: day > snapshot_date)).alias(
                "card_next_seen"
            ),
        )
    )


def multiverseid_conflicts(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Return multiverse IDs that map to multiple cards in one snapshot, directly or through a translation."""
    id_mappings = union_pages(
        cards.select("multiverseid", "id", F.lit(True).alias("by_cards")),
        translations.select(
            "multiverseid",
            F.col("cardid").alias("id"),
            F.lit(True).alias("by_translations"),
        ),
    )
    source_flags = ("by_cards", "by_translations")
    return (
        id_mappings.filter(is_nonempty("multiverseid") & F.col("id").isNotNull())
        .groupBy("multiverseid", "id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in source_flags))
        .groupBy("multiverseid")
        .agg(
            F.count("*").alias("card_count"),
            *(F.count_if(flag).alias(flag) for flag in source_flags),
            F.min("id").alias("first_card"),
            F.max("id").alias("last_card"),
        )
        .filter(F.col("card_count") > 1)
    )


def _unpivot_text_columns(df: DataFrame, kind: str) -> DataFrame:
    columns = [
        key.lower()
        for key, data_type in DECLARED_FIELDS[kind].items()
        if data_type == "string"
    ]
    return df.unpivot("snapshot_date", columns, "column_name", "value").withColumn(
        "kind", F.lit(kind)
    )
