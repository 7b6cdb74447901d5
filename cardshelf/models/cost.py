"""Predict a card's mana cost from its rules text and stats, to detect anomalous costs."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.text import prefix_with_label, words
from cardshelf.models.training import (
    Evaluation,
    aggregate_features_by_name,
    evaluate,
    fit_and_reload,
    min_token_share,
    load_model,
    rules_features,
    train_test_split_by_name,
)
from cardshelf.workspace import materialize

PLAUSIBLE_COSTS = (0, 20)

# Feature source columns. The printed mana cost is excluded to avoid target leakage.
_DESCRIPTION = ("text", "types", "colors", "rarity", "power", "toughness")
_PENALTY = 0.06


def train_cost_model(cards: DataFrame, path: str) -> Evaluation:
    """Train a sparse linear regression on one snapshot, save it, and evaluate it on the held-out names.

    Each name is labeled with the lowest plausible cost among its printings. The baseline always predicts
    the median cost of the training set.
    """
    cards = cards.filter(
        F.col("name").isNotNull() & F.col("cmc").between(*PLAUSIBLE_COSTS)
    )
    features = _build_features(cards)
    costs = cards.groupBy("name").agg(F.min("cmc").cast("double").alias("cmc"))
    train_df, test_df = train_test_split_by_name(
        materialize(features.join(costs, "name"))
    )
    median = train_df.agg(F.percentile_approx("cmc", 0.5)).first()[0]
    if median is None:
        predictions = test_df.withColumn("predicted", F.lit(None).cast("double"))
    else:
        model = _fit(train_df, features.drop("name", "tokens").columns, path)
        predictions = _clip_predictions(model.transform(test_df))
    prediction_cols = {
        "model": F.col("predicted"),
        "baseline": F.lit(median).cast("double"),
    }
    errors = {
        predictor: F.abs(col - F.col("cmc"))
        for predictor, col in prediction_cols.items()
    }
    return evaluate(
        predictions.select("name", "cmc", "predicted"),
        "mean absolute error",
        errors,
        path,
    )


def predict_cost(cards: DataFrame, path: str) -> DataFrame:
    """Return the ``predicted`` cost for each name, using the model saved under ``path``."""
    predictions = load_model(path).transform(
        _build_features(cards.dropna(subset="name"))
    )
    return _clip_predictions(predictions).select("name", "predicted")


def _fit(train_df: DataFrame, numeric_cols: Sequence[str], path: str) -> PipelineModel:
    """Fit assuming residuals span at most the cost range. Refit if they span more, as rarer tokens may matter."""
    regression = LinearRegression(
        labelCol="cmc",
        solver="l-bfgs",
        regParam=_PENALTY,
        elasticNetParam=1.0,
        maxIter=30,
    )
    residual = F.col("prediction") - F.col("cmc")
    assumed_span = PLAUSIBLE_COSTS[1] - PLAUSIBLE_COSTS[0]
    while True:
        model = fit_and_reload(
            train_df,
            numeric_cols,
            [regression],
            path,
            min_token_share(_PENALTY, assumed_span),
        )
        observed_span = (
            model.transform(train_df).agg(F.max(residual) - F.min(residual)).first()[0]
        )
        if not observed_span > assumed_span:
            return model
        assumed_span = 1.25 * observed_span


def _clip_predictions(predictions: DataFrame) -> DataFrame:
    min_cost, max_cost = map(F.lit, PLAUSIBLE_COSTS)
    return predictions.withColumn(
        "predicted", F.greatest(min_cost, F.least("prediction", max_cost))
    )


def _build_features(cards: DataFrame) -> DataFrame:
    tokens = F.concat(
        prefix_with_label("word", words("text")),
        prefix_with_label("type", "types"),
        prefix_with_label("color", "colors"),
        prefix_with_label("rarity", F.array("rarity")),
    )
    return aggregate_features_by_name(
        cards.select("name", *_DESCRIPTION), tokens, rules_features()
    )
