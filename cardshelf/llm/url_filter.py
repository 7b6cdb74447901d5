"""Rule-based URL filtering that falls back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. Both use Witten-Bell
smoothing (1991): the more distinct characters follow a context, the more weight its lower-order context
gets, and an unseen context backs off entirely. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.corpus import materialize_with_row_ids
from cardshelf.operators.joins import skew_join
from cardshelf.workspace import store

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Control characters that mark where a URL starts and ends.
_START, _END = "\x02", "\x03"
# Uniform character probability, used as the base case for interpolation.
_UNIFORM = 1 / 256
# Log ratios are summed in fixed point at this resolution, so the result is independent of summation order.
_RESOLUTION = 2**-30
# One of this many folds of labelled URLs is held out and scored by an auxiliary model to fit the calibration.
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both Markov models, and the calibration that maps their log ratio to a probability.

    Args:
        order: the maximum context length in characters.
        grams: the count per verdict of each ``suffix`` (a context plus the next character).
        contexts: for each ``context`` and verdict, the total count and the number of distinct next characters.
        midpoint: the log ratio at which both verdicts are equally likely.
        slope: the decrease in the log odds of blocking per unit of log ratio.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    midpoint: float = 0.0
    slope: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's ``url`` by its matching rule, falling back to a model trained on the rule-labelled URLs.

    A null URL is treated as empty. Unless the rules allow at least one URL and block at least one,
    the model predicts a probability of 0.5. Duplicate rows get the same verdict and count once in
    training. Other columns are dropped.

    Returns:
        For each row: ``page_id``, ``host``, ``path``, ``rule`` (or null), ``verdict``, and the model's
        ``log_ratio`` and ``block_probability``. The model blocks when that probability exceeds ``block_threshold``.
    """
    labelled = apply_rules(
        pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")), rules
    )
    scores = store(score_urls(labelled, train_url_model(labelled, order)))
    prediction = F.when(F.col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    classified = skew_join(labelled, scores, ["url"], "left").withColumn(
        "verdict", F.coalesce("verdict", prediction)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues
    to ``?`` or ``#``. Both are empty if there is no ``://``. Ties on length go to the first rule listed.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule:string, verdict:string>")
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    return parsed.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def train_url_model(labelled: DataFrame, order: int = 4) -> UrlModel:
    """Train both models on all distinct ``url`` and ``verdict`` pairs, and calibrate their log ratio.

    Calibration fits two normal distributions of equal variance to the log ratios that an auxiliary
    model assigns to held-out URLs. If those do not separate the two classes, the raw log ratio is
    used as the log odds of allowing.
    """
    examples = store(
        labelled.select("url", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(*VERDICTS))
        .distinct()
    )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    ngrams = store(
        examples.withColumn("is_held_out", is_held_out)
        .select("verdict", "is_held_out", _explode_ngrams(order))
        .groupBy("gram", "is_held_out")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
    )
    model = _build_model(ngrams, order)
    train_ngrams = ngrams.filter(~F.col("is_held_out"))
    if _has_both_verdicts(train_ngrams):
        return _calibrate_model(
            model,
            _add_log_ratios(
                examples.filter(is_held_out), _build_model(train_ngrams, order)
            ),
        )
    return model if _has_both_verdicts(ngrams) else replace(model, slope=0.0)


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the ``log_ratio`` and resulting ``block_probability`` of each distinct ``url``.

    The log ratio is the URL's log-likelihood under the allow model minus that under the block model,
    divided by its length in characters plus one for the end marker.
    """
    ratios = _add_log_ratios(pages.select("url").dropna().distinct(), model)
    return ratios.withColumn(
        "block_probability",
        1 / (1 + F.exp(model.slope * (F.col("log_ratio") - model.midpoint))),
    )


def _build_model(ngrams: DataFrame, order: int) -> UrlModel:
    """Build a model by aggregating the highest-order n-gram counts into counts for every order."""
    sums = [F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    suffixes = store(
        ngrams.select(_explode_suffixes(order), *VERDICTS).groupBy("suffix").agg(*sums)
    )
    totals = [F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS]
    distinct_counts = [
        F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS
    ]
    return UrlModel(
        order,
        suffixes,
        store(suffixes.groupBy(_context()).agg(*totals, *distinct_counts)),
    )


def _has_both_verdicts(ngrams: DataFrame) -> bool:
    return all(ngrams.agg(*map(F.sum, VERDICTS)).first())


def _calibrate_model(model: UrlModel, held_out: DataFrame) -> UrlModel:
    ratios = [
        F.when(F.col("verdict") == verdict, F.col("log_ratio")) for verdict in VERDICTS
    ]
    variance = F.greatest(
        sum(F.var_pop(ratio) for ratio in ratios) / 2, F.lit(_MIN_VARIANCE)
    )
    moments = [F.round(moment, 9) for moment in (*map(F.avg, ratios), variance)]
    allow_mean, block_mean, variance = held_out.agg(*moments).first()
    if allow_mean is None or block_mean is None or allow_mean <= block_mean:
        return model
    return replace(
        model,
        midpoint=(allow_mean + block_mean) / 2,
        slope=(allow_mean - block_mean) / variance,
    )


def _add_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add the ``log_ratio`` of each ``url``. Each distinct n-gram is scored only once."""
    urls_with_ids = materialize_with_row_ids(urls)
    ngrams = urls_with_ids.select("row", _explode_ngrams(model.order))
    suffixes = store(ngrams.select("gram").distinct()).select(
        "gram", _explode_suffixes(model.order)
    )
    with_contexts = skew_join(
        suffixes.select("*", _context()), model.contexts, ["context"]
    )
    with_counts = skew_join(
        with_contexts, model.grams, ["suffix"], "left", left_keys=suffixes
    )
    counts = F.struct(
        F.length("suffix"), *with_counts.drop("gram", "suffix", "context").columns
    )
    log_ratio = F.log(_probability(ALLOW)) - F.log(_probability(BLOCK))
    ngram_ratios = store(
        with_counts.groupBy("gram")
        .agg(F.array_sort(F.collect_list(counts)).alias("steps"))
        .select("gram", F.round(log_ratio / _RESOLUTION).cast("bigint").alias("ratio"))
    )
    ratio_sums = (
        skew_join(ngrams, ngram_ratios, ["gram"])
        .groupBy("row")
        .agg(F.sum("ratio").alias("ratio"))
    )
    mean_log_ratio = F.zeroifnull("ratio") * _RESOLUTION / (F.length("url") + 1)
    return urls_with_ids.join(ratio_sums, "row", "left").select(
        *urls.columns, mean_log_ratio.alias("log_ratio")
    )


def _probability(verdict: str) -> Column:
    """Return the smoothed probability of an n-gram's last character from its ``steps`` counts, lowest order first."""

    def interpolate(backoff: Column, counts: Column) -> Column:
        total = counts[f"{verdict}_total"]
        n_distinct = counts[f"{verdict}_kinds"]
        return F.coalesce(
            F.try_divide(
                F.zeroifnull(counts[verdict]) + n_distinct * backoff, total + n_distinct
            ),
            backoff,
        )

    return F.aggregate("steps", F.lit(_UNIFORM), interpolate)


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into one n-gram per character and end marker, each with ``order`` characters of context."""
    padded = F.concat(F.lit(_START * order), _lower_ascii(F.col("url")), F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_suffixes(order: int) -> Column:
    return F.explode(
        F.array(*(F.right("gram", F.lit(length + 1)) for length in range(order + 1)))
    ).alias("suffix")


def _context() -> Column:
    return F.left("suffix", F.length("suffix") - 1).alias("context")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
