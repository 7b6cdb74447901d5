"""Localization queries over the latest snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.text import LIST_SEPARATOR
from cardshelf.jobs import exports
from cardshelf.models import lexicon
from cardshelf.operators import localization, sketches, variations
from cardshelf.schemas import NESTED_TRANSLATIONS, SERVED_LANGUAGE
from cardshelf.sources.tables import read_snapshot, read_table
from cardshelf.workspace import job_folder


def catalog_all_languages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the image catalogs of all languages as one table partitioned by language, and read it back."""
    path = job_folder(spark, root, "languages")
    exports.export_language_catalogs(*read_snapshot(spark, data_dir), path)
    return exports.read_language_catalogs(spark, path)


def catalog_image_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's German image, falling back to a reprint's German image, then to its English image."""
    return localization.catalog_image_fallback(*read_snapshot(spark, data_dir))


def nearest_german_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's nearest variation that has a German image to use as a fallback."""
    return variations.nearest_variation(*read_snapshot(spark, data_dir))


def missing_german_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards missing from the German catalog, with the reason for each."""
    return localization.missing_cards(*read_snapshot(spark, data_dir))


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of cards with a localized image per set and language."""
    return localization.translation_coverage(*read_snapshot(spark, data_dir))


def name_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent translation of each card name per language."""
    return localization.name_glossary(*read_snapshot(spark, data_dir))


def card_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export one JSON document per card, and return each with its translated names as a delimited string."""
    path = job_folder(spark, root, "documents")
    exports.export_card_documents(*read_snapshot(spark, data_dir), path)
    entries = F.transform(
        NESTED_TRANSLATIONS,
        lambda entry: F.concat_ws("=", entry["language"], entry["name"]),
    )
    return exports.read_card_documents(spark, path).select(
        "id",
        "name",
        F.size(NESTED_TRANSLATIONS).alias("entries"),
        F.array_join(entries, LIST_SEPARATOR).alias("foreign_names"),
    )


def approx_width_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate length quantiles and max lengths per language across all snapshots, for sizing columns."""
    return sketches.width_quantiles(read_table(spark, data_dir, "translations"))


def rules_lexicon(
    spark: SparkSession,
    data_dir: str,
    language: str = SERVED_LANGUAGE,
    root: str | None = None,
) -> DataFrame:
    """Export a table mapping each word in the translated rules text to its most likely English equivalent."""
    lexicon_df = lexicon.build_rules_lexicon(*read_snapshot(spark, data_dir), language)
    return exports.export_table(lexicon_df, job_folder(spark, root, "lexicon"))
