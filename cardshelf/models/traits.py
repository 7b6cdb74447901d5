"""Frequent itemset mining and clustering over the traits of card names."""

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.cards import legal_formats, traits
from cardshelf.functions.text import join_sorted_distinct
from cardshelf.operators.joins import skew_join
from cardshelf.workspace import materialize

# Caps the length of the dense K-means centroids. With more traits than this, feature hashing is used.
MAX_DIMENSIONS = 2**18


def trait_itemsets(
    cards: DataFrame, min_share: Fraction = Fraction(2, 100), min_names: int = 5
) -> DataFrame:
    """Mine frequent itemsets of colors, types, subtypes and legal formats across card names with FP-growth."""
    name_traits = materialize(
        _explode_traits(cards, F.concat(traits(), legal_formats()))
    )
    total_names = name_traits.select("name").distinct().count()
    min_count = max(min_names, math.ceil(min_share * total_names))
    # Drop infrequent traits first to bound the basket size, regardless of how many printings a name has.
    frequent = (
        name_traits.dropna()
        .groupBy("trait")
        .count()
        .filter(F.col("count") >= min_count)
        .select("trait")
    )
    baskets = materialize(
        skew_join(name_traits, materialize(frequent), ["trait"], "left_semi")
        .groupBy("name")
        .agg(F.collect_list("trait").alias("items"))
        .drop("name")
    )
    # FP-growth rounds minSupport * basket count up, so subtract 0.5 to guard against floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=cards.sparkSession.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        join_sorted_distinct("items").alias("traits"),
        F.size("items").alias("trait_count"),
        F.col("freq").alias("name_count"),
        (F.col("freq") / max(total_names, 1)).alias("support"),
    )


def card_archetypes(
    cards: DataFrame, centroids_path: str, num_clusters: int = 12, seed: int = 7
) -> DataFrame:
    """Cluster card names by colors, types and subtypes, with each name's squared ``distance`` to its centroid.

    K-means runs on the distinct trait sets, weighted by name count. Exact centroids are then computed over
    all traits and written to ``centroids_path`` as the ``share`` of each ``cluster`` that has a ``trait``.
    """
    names = materialize(
        _explode_traits(cards, traits())
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("trait")).alias("traits"))
    )
    trait_sets = materialize(names.groupBy("traits").agg(F.count("*").alias("names")))
    clustered = materialize(_assign_clusters(trait_sets, num_clusters, seed))
    cluster_traits = clustered.withColumn("trait", F.explode_outer("traits"))

    # Tables with one row per cluster are small enough to broadcast.
    sizes = clustered.groupBy("cluster").agg(F.sum("names").alias("size"))
    counts = (
        cluster_traits.dropna(subset="trait")
        .groupBy("cluster", "trait")
        .agg(F.sum("names").alias("holders"))
    )
    share = (F.col("holders") / F.col("size")).alias("share")
    counts.join(F.broadcast(sizes), "cluster").select(
        "cluster", "trait", share
    ).write.parquet(centroids_path, "overwrite")
    centroids = cards.sparkSession.read.schema(
        "cluster int, trait string, share double"
    ).parquet(centroids_path)

    # For a binary vector x and a centroid m, |x - m|^2 is |m|^2 plus the sum of 1 - 2m over the traits of x.
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.col("share") ** 2).alias("norm")
    )
    distances = (
        skew_join(cluster_traits, centroids, ["cluster", "trait"], "left")
        .groupBy("traits", "cluster")
        .agg(F.sum(1 - 2 * F.col("share")).alias("own_part"))
        .join(F.broadcast(squared_norms), "cluster", "left")
        .fillna(0.0)
        .select(
            "traits",
            "cluster",
            F.greatest(F.col("norm") + F.col("own_part"), F.lit(0.0)).alias("distance"),
        )
    )
    return skew_join(names, materialize(distances), ["traits"]).select(
        "name", F.size("traits").alias("trait_count"), "cluster", "distance"
    )


def _explode_traits(cards: DataFrame, traits_col: Column) -> DataFrame:
    """Return distinct (``name``, ``trait``) pairs. A printing with no traits yields a null trait."""
    return (
        cards.dropna(subset="name")
        .select("name", F.explode_outer(traits_col).alias("trait"))
        .distinct()
    )


def _assign_clusters(trait_sets: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if len(trait_sets.take(2)) < 2:
        return trait_sets.withColumn("cluster", F.lit(0))
    if trait_sets.select(F.explode("traits")).distinct().count() <= MAX_DIMENSIONS:
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=MAX_DIMENSIONS
        ).fit(trait_sets)
    else:
        vectorizer = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=MAX_DIMENSIONS
        )
    vectors = vectorizer.transform(trait_sets)
    # The block solver fails if there are fewer distinct vectors than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="names",
        predictionCol="cluster",
        maxIter=50,
        solver="row",
    )
    return k_means.fit(vectors).transform(vectors).drop("features")
