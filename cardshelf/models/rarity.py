"""Predict a card's rarity from its rules text and attributes, to impute or validate catalog values."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.text import prefix_with_label, words
from cardshelf.models.training import (
    Evaluation,
    amount,
    aggregate_features_by_name,
    evaluate,
    fit_and_reload,
    min_token_share,
    load_model,
    rules_features,
    train_test_split_by_name,
)
from cardshelf.workspace import materialize

_DESCRIPTION = ("text", "type", "colors", "cmc", "power", "toughness")
_PENALTY = 0.04
# The error of a predicted probability lies between -1 and 1.
_ERROR_SPAN = 2.0


def train_rarity_model(cards: DataFrame, path: str) -> Evaluation:
    """Train a sparse logistic regression on one snapshot, save it, and evaluate it on the held-out names.

    Each name is labeled with the most common rarity among its printings. The baseline always predicts
    the most common rarity in the training set.
    """
    cards = cards.dropna(subset=["id", "name", "rarity"])
    features = _build_features(cards)
    train_df, test_df = train_test_split_by_name(
        materialize(features.join(_most_common_rarity(cards), "name"))
    )
    if train_df.isEmpty():
        majority_class = F.lit(None).cast("string")
        predictions = test_df.withColumn("predicted", majority_class)
    else:
        indexer = StringIndexer(inputCol="rarity", outputCol="label").fit(train_df)
        majority_class = F.lit(indexer.labels[0])
        stages = [
            LogisticRegression(regParam=_PENALTY, elasticNetParam=1.0, maxIter=30),
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
        numeric_cols = features.drop("name", "tokens").columns
        min_share = min_token_share(_PENALTY, _ERROR_SPAN)
        predictions = fit_and_reload(
            indexer.transform(train_df), numeric_cols, stages, path, min_share
        ).transform(test_df)
    prediction_cols = {"model": F.col("predicted"), "baseline": majority_class}
    is_correct = {
        predictor: (col == F.col("rarity")).cast("double")
        for predictor, col in prediction_cols.items()
    }
    return evaluate(
        predictions.select("name", "rarity", "predicted"), "accuracy", is_correct, path
    )


def predict_rarity(cards: DataFrame, path: str) -> DataFrame:
    """Return the ``predicted`` rarity for each name, using the model saved under ``path``."""
    return (
        load_model(path)
        .transform(_build_features(cards.dropna(subset="name")))
        .select("name", "predicted")
    )


def _most_common_rarity(cards: DataFrame) -> DataFrame:
    counts = cards.groupBy("name", "rarity").agg(
        F.count_distinct("id").alias("printings")
    )
    return counts.groupBy("name").agg(
        F.min_by("rarity", F.struct(-F.col("printings"), "rarity")).alias("rarity")
    )


def _build_features(cards: DataFrame) -> DataFrame:
    tokens = F.concat(
        prefix_with_label("word", words("text")),
        prefix_with_label("type", words("type")),
        prefix_with_label("color", "colors"),
    )
    numeric_features = rules_features() | {"cost": amount(F.col("cmc"))}
    features = aggregate_features_by_name(
        cards.select("name", *_DESCRIPTION), tokens, numeric_features
    )
    # Rarity is not linear in the numeric features, so also encode each rounded value as a token.
    numeric_tokens = F.array(
        *(F.hash(F.lit(name), F.round(name)) for name in numeric_features)
    )
    return features.withColumn("tokens", F.concat("tokens", numeric_tokens))
