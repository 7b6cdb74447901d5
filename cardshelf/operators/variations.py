"""Graph operators over one snapshot's printings. Two share an edge if either lists the other as a variation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.operators.catalog import first_images
from cardshelf.operators.graph import connected_components, nearest_sources
from cardshelf.operators.joins import skew_join
from cardshelf.schemas import SERVED_LANGUAGE
from cardshelf.workspace import materialize


def variation_groups(cards: DataFrame) -> DataFrame:
    """Label each card with the minimum ID and the size of its connected component."""
    ids, edges = _build_variation_graph(cards)
    components = connected_components(edges).withColumnRenamed("node", "id")
    groups = components.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    card_groups = skew_join(components, materialize(groups), ["component"])
    return ids.join(card_groups, "id", "left").select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def nearest_variation(
    cards: DataFrame, translations: DataFrame, language: str = SERVED_LANGUAGE
) -> DataFrame:
    """Find each card's nearest printing with an image in ``language``. A card that has one maps to itself."""
    ids, edges = _build_variation_graph(cards)
    source_images = materialize(first_images(translations, language))
    nearest = nearest_sources(
        edges, source_images.select(F.col("id").alias("node"))
    ).select(
        F.col("node").alias("id"),
        F.col("hops").cast("int"),
        F.col("source").alias("donor_id"),
    )
    with_images = skew_join(
        nearest, source_images.withColumnRenamed("id", "donor_id"), ["donor_id"]
    )
    return ids.join(with_images, "id", "left").select(
        "id", "hops", "donor_id", "imageurl"
    )


def _build_variation_graph(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct card IDs and their bidirectional edges. Edges to IDs with no card row are dropped."""
    ids = materialize(cards.select("id").dropna().distinct())
    edges = cards.select(
        F.col("id").alias("node"), F.explode("variations").alias("neighbour")
    )
    edges = edges.filter(F.col("node") != F.col("neighbour"))
    valid_edges = skew_join(edges, ids.toDF("neighbour"), ["neighbour"], "left_semi")
    bidirectional = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return ids, materialize(valid_edges.select(bidirectional).distinct())
