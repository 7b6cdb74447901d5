"""Localized catalogs and translation coverage reports for a single snapshot."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.cards import has_image_in
from cardshelf.functions.text import is_nonempty
from cardshelf.operators.catalog import count_pairs, first_images, weighted_pairs
from cardshelf.operators.joins import skew_join
from cardshelf.schemas import NESTED_TRANSLATIONS, SERVED_LANGUAGE
from cardshelf.workspace import materialize

MAX_LANGUAGE_LIST_BYTES = 2**22
_LIST_ENTRY_BYTES = 16

NAME_ENTRIES = "array<struct<language:string,name:string>>"


def catalog_all_languages(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the deduplicated image catalog for all languages, with both English and translated names."""
    images = translations.filter(is_nonempty("language") & is_nonempty("imageurl"))
    pairs = weighted_pairs(
        cards.select("id", "name", "multiverseid"),
        images.select("cardid", "language", "name", "imageurl"),
    )
    image_url = F.col("local_imageurl").alias("imageurl")
    return pairs.select(
        "language", "name", "multiverseid", "local_name", image_url
    ).distinct()


def catalog_image_fallback(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Select each card's image in ``language``, falling back to a reprint's image and then to the English one."""
    english_image = F.min(F.when(is_nonempty("imageurl"), F.col("imageurl")))
    localized_images = first_images(translations, language).withColumnRenamed(
        "imageurl", "own"
    )
    printings = materialize(
        cards.dropna(subset="id")
        .groupBy("id")
        .agg(F.min("name").alias("name"), english_image.alias("english"))
        .join(localized_images, "id", "left")
    )
    reprint_images = (
        printings.dropna(subset=["name", "own"])
        .groupBy("name")
        .agg(F.min("own").alias("reprint"))
    )
    image_source = (
        F.when(F.col("own").isNotNull(), language.lower())
        .when(F.col("reprint").isNotNull(), "reprint")
        .when(F.col("english").isNotNull(), "english")
        .otherwise("none")
    )
    return skew_join(printings, materialize(reprint_images), ["name"], "left").select(
        "id",
        "name",
        image_source.alias("image_source"),
        F.coalesce("own", "reprint", "english").alias("imageurl"),
    )


def missing_cards(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Return the cards missing from the catalog for ``language``, each with a ``reason``."""
    translation_status = (
        translations.groupBy(F.col("cardid").alias("id"), "language")
        .agg(F.bool_or(has_image_in(language)).alias("shown"))
        .groupBy("id")
        .agg(
            F.bool_or("shown").alias("shown"),
            F.bool_or(F.col("language") == language).alias("translated"),
            F.bool_or(F.lower(F.trim("language")) == language.lower()).alias(
                "misspelled"
            ),
            F.count("language").alias("languages"),
        )
    )
    reason = (
        F.when(F.col("translated"), "no_image")
        .when(F.col("misspelled"), "language_spelling")
        .when(F.col("languages").isNotNull(), "other_languages")
        .otherwise("untranslated")
    )
    return (
        _card_names(cards)
        .join(translation_status, "id", "left")
        .filter(~F.col("shown").eqNullSafe(True))
        .select("id", "name", reason.alias("reason"), "languages")
        .fillna(0)
    )


def translation_coverage(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Compute the fraction of cards that have a translated image, for every set and language."""
    set_cards = materialize(cards.select("setname", "id").dropna().distinct())
    card_languages = materialize(
        translations.filter(is_nonempty("language"))
        .groupBy(F.col("cardid").alias("id"), "language")
        .agg(F.bool_or(is_nonempty("imageurl")).alias("has_image"))
    )
    coverage_counts = (
        skew_join(card_languages, set_cards, ["id"])
        .groupBy("setname", "language")
        .agg(
            F.count("*").alias("translated"),
            F.count_if("has_image").alias("illustrated"),
        )
    )
    set_sizes = set_cards.groupBy("setname").agg(F.count("*").alias("card_count"))
    return (
        _cross_join_languages(
            set_sizes, materialize(card_languages.select("language").distinct())
        )
        .join(coverage_counts, ["setname", "language"], "left")
        .fillna(0)
        .withColumn("coverage", F.col("illustrated") / F.col("card_count"))
    )


def name_glossary(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the most common translation per card name and language, counting each printing once per variant."""
    local_names = translations.filter(
        is_nonempty("language") & is_nonempty("name")
    ).select("cardid", "language", "name")
    name_pairs = count_pairs(
        cards.filter(is_nonempty("name")).select("id", "name"), local_names
    )
    return (
        name_pairs.groupBy("name", "language", "local_name")
        .agg(F.count("*").alias("votes"))
        .groupBy("name", "language")
        .agg(
            F.min_by("local_name", F.struct(-F.col("votes"), "local_name")).alias(
                "local_name"
            ),
            F.max("votes").alias("votes"),
            F.count("*").alias("variants"),
        )
    )


def card_documents(cards: DataFrame, translations: DataFrame) -> DataFrame:
    """Return one row per card, with its distinct translated names nested in a sorted array.

    Duplicates and extra images are dropped before aggregating, so only the final entries are collected.
    """
    entries = (
        translations.select(F.col("cardid").alias("id"), "language", "name")
        .dropna()
        .distinct()
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("language", "name"))).alias("entries")
        )
    )
    nested = F.coalesce("entries", F.array().cast(NAME_ENTRIES))
    return (
        _card_names(cards)
        .join(entries, "id", "left")
        .select("id", "name", nested.alias(NESTED_TRANSLATIONS))
    )


def _card_names(cards: DataFrame) -> DataFrame:
    return cards.dropna(subset="id").groupBy("id").agg(F.min("name").alias("name"))


def _cross_join_languages(sets: DataFrame, languages: DataFrame) -> DataFrame:
    """Return the Cartesian product of sets and languages that the coverage report requires.

    The language list is attached to every set and exploded. Languages are free text, so the list's
    size is estimated first, and an oversized list is split into chunks.
    """
    size_bytes = (
        languages.agg(F.sum(F.octet_length("language") + _LIST_ENTRY_BYTES)).first()[0]
        or 1
    )
    num_chunks = math.ceil(size_bytes / MAX_LANGUAGE_LIST_BYTES)

    def cross_join_chunk(index: int) -> DataFrame:
        chunk = languages.filter(
            F.pmod(F.hash("language"), F.lit(num_chunks)) == index
        ).agg(F.collect_list("language"))
        return sets.withColumn("language", chunk.scalar()).withColumn(
            "language", F.explode("language")
        )

    return reduce(DataFrame.unionByName, map(cross_join_chunk, range(num_chunks)))
