"""Join cards to their translations and build the published catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.text import is_nonempty
from cardshelf.operators.joins import skew_join
from cardshelf.schemas import SERVED_COLUMNS, SERVED_LANGUAGE
from cardshelf.workspace import materialize

# The high-cardinality column comes first because Spark sorts fastest when the first key has few ties.
CARD_SNAPSHOT_KEY = ["id", "snapshot_date"]

# Up to this many rows per card, a direct join is cheaper than pre-aggregating duplicates.
DUPLICATE_COUNT_THRESHOLD = 8

# Aligns the join key and prefixes the translation columns that would collide with card columns.
_TRANSLATION_COLUMN_ALIASES = {"cardid": "id"} | {
    name: f"local_{name}"
    for name in ("name", "text", "type", "flavor", "imageurl", "multiverseid")
}


def filter_language(
    translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Return the translations in ``language``. The match is case- and whitespace-sensitive."""
    return translations.filter(F.col("language") == language)


def filter_nonempty(df: DataFrame, column: str = "imageurl") -> DataFrame:
    """Return the rows where ``column`` is neither null nor empty."""
    return df.filter(is_nonempty(column))


def filter_translations_with_images(
    translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Return the translations in ``language`` that have an image."""
    return filter_nonempty(filter_language(translations, language))


def first_images(translations: DataFrame, language: str = SERVED_LANGUAGE) -> DataFrame:
    """Return the minimum ``imageurl`` for each card ``id`` that has an image in ``language``."""
    card_images = filter_translations_with_images(translations, language).dropna(
        subset="cardid"
    )
    return card_images.groupBy(F.col("cardid").alias("id")).agg(
        F.min("imageurl").alias("imageurl")
    )


def join_translations(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Inner join cards to their translations. Duplicates on either side multiply the output rows.

    Overlapping translation columns are prefixed, e.g. ``local_name``, ``local_text`` and
    ``local_imageurl``. If both sides have a ``snapshot_date``, it is part of the join key.
    """
    keys = _get_join_keys(cards, translations)
    translations = translations.withColumnsRenamed(_TRANSLATION_COLUMN_ALIASES)
    return skew_join(translations.dropna(subset="id"), cards.dropna(subset="id"), keys)


def count_pairs(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the distinct rows of :func:`join_translations`, with their counts in ``copies``.

    Duplicates are counted on each side and the counts multiplied, which avoids join fan-out. Select
    only the required columns before calling this.
    """
    keys = _get_join_keys(cards, translations)
    cards = cards.dropna(subset="id")
    translations = translations.withColumnsRenamed(_TRANSLATION_COLUMN_ALIASES).dropna(
        subset="id"
    )
    card_counts = cards.groupBy(cards.columns).agg(F.count("*").alias("_card_copies"))
    translation_counts = translations.groupBy(translations.columns).agg(
        F.count("*").alias("copies")
    )
    pairs = skew_join(
        translation_counts, materialize(card_counts), keys, left_keys=translations
    )
    return pairs.withColumn("copies", F.col("copies") * F.col("_card_copies")).drop(
        "_card_copies"
    )


def weighted_pairs(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Return weighted pairs for later aggregation. Unlike in :func:`count_pairs`, rows may not be distinct.

    Shuffles only the card keys to check whether the two full-row shuffles of pre-aggregation are needed.
    """
    rows_per_card = (
        cards.dropna(subset="id")
        .groupBy(F.xxhash64(*_get_join_keys(cards, translations)))
        .count()
    )
    if rows_per_card.filter(F.col("count") > DUPLICATE_COUNT_THRESHOLD).isEmpty():
        return join_translations(cards, translations).withColumn(
            "copies", F.lit(1).cast("bigint")
        )
    return count_pairs(cards, translations)


def project_reduced(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the published columns: the English name and multiverse ID, and the translation's image."""
    return pairs.select(
        *keep, "name", "multiverseid", F.col("local_imageurl").alias("imageurl")
    )


def localized_catalog(
    cards: DataFrame,
    translations: DataFrame,
    language: str = SERVED_LANGUAGE,
    require_image: bool = True,
) -> DataFrame:
    """Build one snapshot's reduced catalog: one row per card and translation in ``language``, keeping duplicates."""
    filtered = (
        filter_translations_with_images(translations, language)
        if require_image
        else filter_language(translations, language)
    )
    pairs = join_translations(
        cards.select("id", "name", "multiverseid"),
        filtered.select("cardid", "imageurl"),
    )
    return project_reduced(pairs)


def daily_pairs(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Return the reduced rows per ``snapshot_date``, weighted by ``copies``, with nulls as empty strings."""
    pairs = weighted_pairs(
        cards.select("snapshot_date", "id", "name", "multiverseid"),
        filter_translations_with_images(translations, language).select(
            "snapshot_date", "cardid", "imageurl"
        ),
    )
    return project_reduced(pairs, keep=("snapshot_date", "copies")).fillna("")


def daily_catalogs(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Return the distinct served rows and their ``copies`` per ``snapshot_date``, with nulls as empty strings."""
    pairs = daily_pairs(cards, translations, language)
    return pairs.groupBy("snapshot_date", *SERVED_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with their counts in ``copies``."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def group_by_collation(df: DataFrame, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Group rows of strings that are equal under ``collation``. The default is case- and accent-insensitive.

    Returns each group's minimum row, its row count (``copies``) and its number of exact variants (``spellings``).
    """
    keys = [F.collate(name, collation).alias(f"_{name}") for name in df.columns]
    return (
        count_duplicates(df)
        .groupBy(keys)
        .agg(
            F.min(F.struct(*df.columns)).alias("smallest"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("spellings"),
        )
        .select("smallest.*", "copies", "spellings")
    )


def deduplicate_rows(df: DataFrame, collation: str | None = None) -> DataFrame:
    """Deduplicate on all columns, comparing values exactly or under ``collation`` if given."""
    return (
        df.distinct()
        if collation is None
        else group_by_collation(df, collation).select(df.columns)
    )


def _get_join_keys(cards: DataFrame, translations: DataFrame) -> list[str]:
    both_have_date = (
        "snapshot_date" in cards.columns and "snapshot_date" in translations.columns
    )
    return CARD_SNAPSHOT_KEY if both_have_date else ["id"]
