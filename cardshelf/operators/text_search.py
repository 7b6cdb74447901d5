"""Full-text search over card rules text, ranked with Okapi BM25."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.text import words
from cardshelf.operators.joins import skew_join
from cardshelf.operators.ordering import top_per_group
from cardshelf.workspace import materialize

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Rank on scores rounded to this many decimals, so floating-point summation order does not break ties.
_SCORE_DECIMALS = 6


def rules_texts(cards: DataFrame) -> DataFrame:
    """Return one rules ``text`` per card ``name``, the lexicographically smallest across its printings."""
    return (
        cards.dropna(subset=["name", "text"])
        .groupBy("name")
        .agg(F.min("text").alias("text"))
    )


def rules_text_search(
    cards: DataFrame, queries: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` card names for each ``term_id``, with their rank (``place``) and BM25 ``score``."""
    documents = materialize(
        rules_texts(cards).select("name", words("text").alias("words"))
    )
    documents = documents.withColumn("length", F.size("words")).filter(
        F.col("length") > 0
    )
    document_count, mean_length = documents.agg(F.count("*"), F.avg("length")).first()

    query_tokens = materialize(
        queries.select(
            "term_id", F.explode(F.array_distinct(words("term"))).alias("word")
        )
    )
    document_tokens = documents.select(
        "name", "length", F.explode("words").alias("word")
    )
    postings = materialize(
        skew_join(
            document_tokens,
            query_tokens.select("word").distinct(),
            ["word"],
            "left_semi",
        )
        .groupBy("word", "name", "length")
        .agg(F.count("*").alias("frequency"))
    )

    doc_freq = F.col("count")
    term_freq = F.col("frequency")
    idf = F.log1p((document_count - doc_freq + 0.5) / (doc_freq + 0.5))
    idf_weights = postings.groupBy("word").count().select("word", idf.alias("rarity"))
    query_weights = materialize(
        skew_join(query_tokens, materialize(idf_weights), ["word"])
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / (mean_length or 1.0)
    )
    scores = (
        skew_join(postings, query_weights, ["word"])
        .groupBy("term_id", "name")
        .agg(
            F.sum(
                F.col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
            ).alias("score")
        )
        .withColumn("rounded", F.round("score", _SCORE_DECIMALS))
    )
    top_results = top_per_group(scores, ["term_id"], [F.desc("rounded"), "name"], top_k)
    return top_results.select("term_id", "place", "name", "score")
