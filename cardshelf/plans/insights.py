"""Aggregations and ML models over the cards in the latest snapshot."""

from pyspark.sql import DataFrame, SparkSession

from cardshelf.models import cost, rarity, traits
from cardshelf.operators import insights, overlap, similarity, variations
from cardshelf.sources.tables import newest_cards, read_snapshot
from cardshelf.workspace import job_folder


def format_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legal, banned and restricted cards per play format, and how many have a German image."""
    return insights.format_pools(*read_snapshot(spark, data_dir))


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mana costs over a cube of set, rarity and colors."""
    return insights.cost_curve(newest_cards(spark, data_dir))


def reprint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card name with its distinct printing, set and artist counts."""
    return insights.reprint_summary(newest_cards(spark, data_dir))


def set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card names shared by each pair of sets."""
    return overlap.set_overlap(newest_cards(spark, data_dir))


def variation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group printings into the connected components of the variation graph."""
    return variations.variation_groups(newest_cards(spark, data_dir))


def similar_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five other names with near-duplicate rules text for each card name."""
    return similarity.similar_cards(newest_cards(spark, data_dir))


def trait_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of colors, types and legal formats as candidate search filters."""
    return traits.trait_itemsets(newest_cards(spark, data_dir))


def card_archetypes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster card names into archetypes by their colors, types and subtypes."""
    return traits.card_archetypes(
        newest_cards(spark, data_dir), job_folder(spark, root, "archetypes")
    )


def rarity_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train the rarity model and return the actual and predicted rarity of the held-out card names."""
    return rarity.train_rarity_model(
        newest_cards(spark, data_dir), job_folder(spark, root, "rarity")
    ).predictions


def cost_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train the cost model and return the actual and predicted cost of the held-out card names."""
    return cost.train_cost_model(
        newest_cards(spark, data_dir), job_folder(spark, root, "cost")
    ).predictions
