"""Shared utilities for supervised models: feature engineering, train/test split, persistence and evaluation."""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.text import null_to_empty
from cardshelf.sources.storage import Folder
from cardshelf.workspace import materialize

logger = logging.getLogger(__name__)

# Size of the token hash space, which bounds the number of tokens collected per name across its printings.
_TOKEN_HASHES = 2**20
# Hash buckets per distinct training token, to keep collisions rare. The total is capped at _TOKEN_HASHES.
_SLOTS_PER_TOKEN = 8

_HELD_OUT_DIGITS = ("0", "1", "2", "3")
# Scaling is roughly linear up to this value and logarithmic above it, so outliers on joke cards do not dominate.
_ORDINARY_AMOUNT = 10.0


@dataclass(frozen=True)
class QualityMetrics:
    """Test-set metrics for a model and a constant baseline. Both are ``None`` if the test set is empty."""

    metric: str
    held_out_names: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Evaluation:
    """The ``predicted`` value for each held-out name, and the resulting quality metrics."""

    predictions: DataFrame
    quality: QualityMetrics


def train_test_split_by_name(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deterministically into train and test sets (about 75/25) using a hash of the name."""
    is_held_out = F.substring(F.md5("name"), 1, 1).isin(*_HELD_OUT_DIGITS)
    return examples.filter(~is_held_out), examples.filter(is_held_out)


def amount(value: Column) -> Column:
    """Cast a value to double and apply asinh scaling. Null, non-numeric and non-finite values become 0."""
    number = value.try_cast("double")
    return F.when(
        F.abs(number) < math.inf, _ORDINARY_AMOUNT * F.asinh(number / _ORDINARY_AMOUNT)
    ).otherwise(0.0)


def aggregate_features_by_name(
    printings: DataFrame, tokens: Column, numeric_features: Mapping[str, Column]
) -> DataFrame:
    """Group distinct printings by ``name``, collecting hashed ``tokens`` and averaging ``numeric_features``."""
    features = {"tokens": tokens, **numeric_features}
    featurized = materialize(
        printings.distinct().withColumns(features).select("name", *features)
    )
    token_hash = F.pmod(F.hash("token"), F.lit(_TOKEN_HASHES))
    hashed_tokens = featurized.select(
        "name", F.explode("tokens").alias("token")
    ).select("name", token_hash.alias("token"))
    return (
        featurized.drop("tokens")
        .unionByName(hashed_tokens.distinct(), allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.collect_list("token").alias("tokens"),
            *(F.avg(name).alias(name) for name in numeric_features),
        )
    )


def rules_features() -> dict[str, Column]:
    """Return non-null numeric features derived from ``text``, ``power``, ``toughness`` and ``colors``."""
    text = null_to_empty("text")
    amounts = F.transform(F.regexp_extract_all(text, F.lit("[0-9]+"), 0), amount)
    total = F.aggregate(amounts, F.lit(0.0), lambda acc, value: acc + value)
    return {
        "text_size": F.log1p(F.char_length(text)),
        "line_count": amount(F.regexp_count(text, F.lit(r"[^\n]+"))),
        "amount_count": amount(F.size(amounts)),
        "amount_total": amount(total),
        "power_amount": amount(F.col("power")),
        "toughness_amount": amount(F.col("toughness")),
        "has_strength": F.col("power").isNotNull().cast("double"),
        "color_count": amount(F.array_size("colors")),
    }


def min_token_share(penalty: float, error_span: float) -> float:
    """Return the fraction of training names below which an L1 ``penalty`` forces a token's weight to zero.

    If all residuals lie within ``error_span`` of one another, the loss gradient for a standardized token
    is at most ``error_span * sqrt(share)``. The weight can become nonzero only if that exceeds the penalty.
    """
    return (penalty / error_span) ** 2


def fit_and_reload(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    stages: Sequence[Estimator | Transformer],
    path: str,
    min_share: float = 0.0,
) -> PipelineModel:
    """Fit ``stages`` on ``tokens`` and ``numeric_cols``, then save and reload the model.

    Each optimizer iteration handles the full weight vector in a single process. To shrink it, ``min_share``
    (see :func:`min_token_share`) prunes hash buckets below that frequency, whose weights can only be zero.
    """
    vocab_size = train_df.select(F.explode("tokens")).distinct().count()
    num_buckets = min(_TOKEN_HASHES, 2 ** (_SLOTS_PER_TOKEN * vocab_size).bit_length())
    if min_share:
        buckets_expr = (
            f"transform(tokens, token -> string(pmod(hash(token), {num_buckets})))"
        )
        min_doc_freq = max(1, math.ceil(min_share * train_df.count()))
        vectorizer_stages = [
            SQLTransformer(
                statement=f"SELECT *, {buckets_expr} AS slots FROM __THIS__"
            ),
            CountVectorizer(
                inputCol="slots",
                outputCol="bag",
                vocabSize=num_buckets,
                minDF=min_doc_freq,
                binary=True,
            ),
        ]
    else:
        vectorizer_stages = [
            HashingTF(
                inputCol="tokens", outputCol="bag", numFeatures=num_buckets, binary=True
            )
        ]
    feature_stages = [
        *vectorizer_stages,
        VectorAssembler(inputCols=[*numeric_cols, "bag"], outputCol="features"),
    ]
    Pipeline(stages=[*feature_stages, *stages]).fit(train_df).write().overwrite().save(
        f"{path}/model"
    )
    return load_model(path)


def load_model(path: str) -> PipelineModel:
    """Load the model that a training job saved under ``path``."""
    return PipelineModel.load(f"{path}/model")


def evaluate(
    predictions: DataFrame, metric: str, scores: Mapping[str, Column], path: str
) -> Evaluation:
    """Average the ``model`` and ``baseline`` scores over the predictions and write the metrics next to the model."""
    summary = predictions.agg(
        F.count("*"), F.avg(scores["model"]), F.avg(scores["baseline"])
    ).first()
    metrics = QualityMetrics(metric, *summary)
    _report_metrics(predictions.sparkSession, metrics, path)
    return Evaluation(predictions, metrics)


def _report_metrics(spark: SparkSession, metrics: QualityMetrics, path: str) -> None:
    Folder(spark, path).write("quality.json", json.dumps(asdict(metrics)).encode())
    logger.info("Trained %s: %s", path, metrics)
