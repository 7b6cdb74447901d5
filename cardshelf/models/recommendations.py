"""Recommend served cards to a session based on searches that co-occur in other sessions.

Every settled search with a non-empty result counts, split equally among the names it returned.
Sessions and searches are clustered into *themes* by bipartite modularity (Barber, 2007), which uses
entire sessions without generating pairs of searches. A name's score for a session is a weighted average
of its share of the session's theme and its share of all searches. The blend weight is fitted on searches
held out from clustering, so the model falls back to popularity when the log has no cluster structure.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.functions.text import is_nonempty
from cardshelf.models.name_shares import (
    NO_THEME,
    Block,
    NameShares,
    build_name_blocks,
    name_shares,
)
from cardshelf.operators.joins import skew_join
from cardshelf.operators.ordering import number_rows, top_per_group
from cardshelf.operators.search import (
    SEARCH_KEY,
    classify_terms,
    collect_prefix_lengths,
    search_keys,
    explode_prefixes,
)
from cardshelf.operators.search_log import settled_searches
from cardshelf.workspace import run_concurrently, materialize, store

# For one in this many sessions, the last search is held out from clustering to fit the blend weight.
_BLEND_FOLDS = 3
_BLENDS = [step / 20 for step in range(20)]
# Each theme's ranking is truncated at a boundary between log-scale score bands, with this many bands per doubling.
_BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class RecommenderSettings:
    """Settings for the number of recommendations and for session clustering.

    Attributes:
        themes: the initial number of themes. Themes with no assigned sessions are dropped.
        passes: the number of iterations that reassign searches and sessions to themes.
        themes_per_session: the number of best-matching themes that a session's searches count towards.
    """

    recommendations: int = 5
    themes: int = 256
    passes: int = 2
    themes_per_session: int = 3


@dataclass(frozen=True)
class SearchLog:
    """Settled searches with non-empty results. Terms that return the same names share a ``result`` ID.

    Attributes:
        searches: one row per ``session_id`` and ``result``, with the earliest ``searched_at``. If the result
            has exactly one name, that name counts as *picked* and is stored lower-cased in ``search_name``.
        results: one row per ``result`` and ``search_name``, with that name's ``share`` of the result.
        names: each served ``search_name`` with its display ``name``.
    """

    searches: DataFrame
    results: DataFrame
    names: DataFrame


@dataclass(frozen=True)
class Recommender:
    """A fitted recommendation model.

    Attributes:
        sessions: the ``theme`` assigned to each ``session_id`` that has searches.
        names: each name's share of each theme's searches; theme -1 represents the entire log.
        blend: the weight of a session's theme in a score, from 0 to 1.
    """

    sessions: DataFrame
    names: NameShares
    blend: float

    @property
    def shares(self) -> DataFrame:
        """One row for each ``theme`` and ``search_name``, with its ``share``."""
        return self.names.of_themes(self.names.totals)


def search_recommendations(
    keystrokes: DataFrame,
    served_cards: DataFrame,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Return the top served names for every known session, excluding names it has already picked.

    Returns:
        ``session_id``, 1-based ``place``, ``name``, ``score``, and ``reason`` (``related`` or ``popular``).
    """
    log = build_search_log(keystrokes, served_cards)
    sessions = keystrokes.select("session_id").dropna().distinct()
    return recommend(log, learn(log, settings), sessions, settings.recommendations)


def recommendation_quality(
    keystrokes: DataFrame,
    served_cards: DataFrame,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Compute the hit rate on each session's last pick, with last searches held out from training.

    A session is evaluated only if it has multiple searches and the last one picked a name.

    Returns:
        ``held_out_sessions``, ``hits`` and ``hit_rate`` for each ``recommender``: one row for the
        ``related`` model and one for the ``popular`` baseline, which ignores themes.
    """
    log = build_search_log(keystrokes, served_cards)
    train_df, last_searches = _hold_out_last(log.searches)
    log, test_df = replace(log, searches=train_df), last_searches.dropna(
        subset="search_name"
    )
    model = learn(log, settings)
    recommenders = {"related": model, "popular": replace(model, blend=0.0)}

    def compute_hit_rate(model_name: str) -> DataFrame:
        top_k = recommend(
            log,
            recommenders[model_name],
            test_df.select("session_id"),
            settings.recommendations,
        )
        top_k = top_k.withColumn("search_name", F.lower("name")).hint("merge")
        return (
            test_df.join(top_k, ["session_id", "search_name"], "left")
            .groupBy(F.lit(model_name).alias("recommender"))
            .agg(
                F.count("*").alias("held_out_sessions"), F.count("place").alias("hits")
            )
            .withColumn("hit_rate", F.col("hits") / F.col("held_out_sessions"))
        )

    model_metrics, baseline_metrics = run_concurrently(
        keystrokes.sparkSession, compute_hit_rate, recommenders
    )
    return model_metrics.unionByName(baseline_metrics)


def build_search_log(keystrokes: DataFrame, served_cards: DataFrame) -> SearchLog:
    """Match each settled search against the served catalog, resolving each distinct prefix only once."""
    served_cards = served_cards.filter(is_nonempty("name")).withColumn(
        "search_name", F.lower("name")
    )
    settled = settled_searches(keystrokes).select(
        "session_id", "ended_at", F.col("final_term").alias("term")
    )
    queries = materialize(classify_terms(materialize(settled)).drop("term"))
    query_prefixes = materialize(queries.select(SEARCH_KEY).distinct())
    catalog_keys = materialize(
        search_keys(served_cards).select("mode", "key", "search_name").distinct()
    )
    catalog_prefixes = explode_prefixes(
        catalog_keys, "key", collect_prefix_lengths(query_prefixes)
    )
    matches = materialize(
        skew_join(catalog_prefixes, query_prefixes, SEARCH_KEY, "left_semi").distinct()
    )
    prefix_results = materialize(
        matches.groupBy(SEARCH_KEY).agg(
            F.bit_xor(F.xxhash64("search_name")).alias("result"),
            (1 / F.count("*")).alias("share"),
            F.when(F.count("*") == 1, F.min("search_name")).alias("picked"),
        )
    )
    searches = (
        skew_join(queries, prefix_results, SEARCH_KEY)
        .groupBy("session_id", "result", F.col("picked").alias("search_name"))
        .agg(F.min("ended_at").alias("searched_at"))
    )
    # Prefixes with the same result match the same names, so one prefix per result is enough.
    canonical_prefixes = prefix_results.groupBy("result", "share").agg(
        F.min(F.struct(*SEARCH_KEY)).alias("key")
    )
    canonical_prefixes = materialize(
        canonical_prefixes.select("result", "share", "key.*")
    )
    results = skew_join(matches, canonical_prefixes, SEARCH_KEY).select(
        "result", "search_name", "share"
    )
    return SearchLog(
        store(searches),
        store(results),
        served_cards.groupBy("search_name").agg(F.min("name").alias("name")),
    )


def learn(
    log: SearchLog, settings: RecommenderSettings = RecommenderSettings()
) -> Recommender:
    """Fit the themes and the blend weight, then compute the final name shares from the full search log."""
    train_df, validation_df = _hold_out_last(log.searches, _BLEND_FOLDS)
    by_popularity = number_rows(
        train_df.groupBy("result").count(), [F.desc("count"), "result"], "rank"
    )
    result_themes = by_popularity.select(
        "result", (F.col("rank") % settings.themes).cast("int").alias("theme")
    )
    for _ in range(settings.passes):
        session_themes = _best_themes(train_df, result_themes, "session_id", settings)
        result_themes = _best_themes(train_df, session_themes, "result", settings)
    blocks = build_name_blocks(log.results)

    def build_recommender(searches: DataFrame) -> Recommender:
        assignments = _best_themes(
            searches, result_themes, "session_id", settings, settings.themes_per_session
        )
        theme_searches = skew_join(
            searches.select("session_id", "result"), assignments, ["session_id"]
        )
        global_searches = searches.select(F.lit(NO_THEME).alias("theme"), "result")
        shares = name_shares(
            global_searches.unionByName(theme_searches.select(global_searches.columns)),
            blocks,
        )
        return Recommender(
            assignments.filter(F.col("place") == 0).drop("place"), shares, blend=0.0
        )

    tuning_model, final_model = run_concurrently(
        train_df.sparkSession, build_recommender, (train_df, log.searches)
    )
    return replace(final_model, blend=_fit_blend_weight(tuning_model, validation_df))


def recommend(
    log: SearchLog, recommender: Recommender, sessions: DataFrame, places: int
) -> DataFrame:
    """Return the exact top ``places`` names per session without scoring every (session, name) pair.

    Candidates come from two rankings: that of the session's theme and that of global popularity. In each,
    only the ``places`` entries at the top or directly after a name the session has picked can qualify.
    """
    session_themes = recommender.sessions.join(sessions, "session_id", "left_semi")
    assignments = materialize(
        sessions.withColumn("theme", F.lit(NO_THEME)).unionByName(session_themes)
    )
    picks = materialize(
        skew_join(
            log.searches.select("session_id", "search_name").dropna(),
            assignments,
            ["session_id"],
        )
    )
    pick_counts = picks.groupBy("session_id", "theme").count()
    depths = dict(pick_counts.groupBy("theme").agg(F.max("count") + places).collect())
    scores = store(_score_candidates(log, recommender, depths, places))
    ranked = number_rows(scores, ["theme", F.desc("score"), "search_name"], "rank")
    join_keys = ["session_id", "theme", "rank"]
    picked_ranks = materialize(
        skew_join(picks, ranked, ["theme", "search_name"]).select(join_keys)
    )
    offsets = assignments.join(
        F.broadcast(ranked.groupBy("theme").agg((F.min("rank") - 1).alias("rank"))),
        "theme",
    )
    next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + places))
    candidates = (
        picked_ranks.unionByName(offsets)
        .withColumn("rank", next_ranks)
        .join(picked_ranks, join_keys, "left_anti")
    )
    scored = (
        skew_join(materialize(candidates), ranked, ["theme", "rank"])
        .groupBy("session_id", "name")
        .agg(F.max("score").alias("score"), F.max("theme").alias("theme"))
    )
    reason = F.when(F.col("theme") == NO_THEME, "popular").otherwise("related")
    top_k = top_per_group(
        scored, ["session_id"], [F.desc("score"), F.lower("name")], places
    )
    return top_k.select("session_id", "place", "name", "score", reason.alias("reason"))


def _hold_out_last(
    searches: DataFrame, num_folds: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return (remaining, held-out) searches, holding out the last of one in ``num_folds`` multi-search sessions."""
    last_searches = store(
        searches.filter(F.pmod(F.xxhash64("session_id"), F.lit(num_folds)) == 0)
        .groupBy("session_id")
        .agg(
            F.max(F.struct("searched_at", "result", "search_name")).alias("last"),
            F.count("*").alias("searches"),
        )
        .filter(F.col("searches") > 1)
        .select("session_id", "last.*")
    )
    return (
        store(searches.join(last_searches, ["session_id", "result"], "left_anti")),
        last_searches,
    )


def _best_themes(
    searches: DataFrame,
    neighbor_themes: DataFrame,
    node: str,
    settings: RecommenderSettings,
    keep: int = 1,
) -> DataFrame:
    """For each session or result, return the ``keep`` themes whose count among its neighbors most exceeds chance."""
    neighbor_col = "result" if node == "session_id" else "session_id"
    edges = skew_join(
        searches.select(node, neighbor_col),
        neighbor_themes.select(neighbor_col, "theme"),
        [neighbor_col],
    )
    votes = materialize(edges.groupBy(node, "theme").count())
    # Both collections are bounded: the driver and each node's list get at most one entry per theme.
    totals = dict(votes.groupBy("theme").sum("count").collect())
    priors = _double_array_literal(
        [
            totals.get(theme, 0) / max(sum(totals.values()), 1)
            for theme in range(settings.themes)
        ]
    )
    negated_gains = F.transform(
        "votes",
        lambda vote: F.struct(
            F.col("links") * priors[vote["theme"]] - vote["count"],
            vote["theme"].alias("theme"),
        ),
    )
    return store(
        votes.groupBy(node)
        .agg(
            F.collect_list(F.struct("theme", "count")).alias("votes"),
            F.sum("count").alias("links"),
        )
        .select(
            node,
            F.posexplode(F.slice(F.array_sort(negated_gains), 1, keep)["theme"]).alias(
                "place", "theme"
            ),
        )
    )


def _fit_blend_weight(recommender: Recommender, validation_df: DataFrame) -> float:
    """Return the blend weight that maximizes validation log-likelihood, ignoring searches whose names have no share."""
    counts = materialize(
        validation_df.join(recommender.sessions, "session_id")
        .groupBy("theme", "result")
        .count()
    )
    log_likelihoods = (
        recommender.names.of_results(counts)
        .join(counts, ["theme", "result"])
        .agg(
            *(
                F.expr(f"sum(count * ln({blend} * in_theme + (1 - {blend}) * overall))")
                for blend in _BLENDS
            )
        )
        .first()
    )
    return max(
        zip(_BLENDS, log_likelihoods, strict=True),
        key=lambda trial: round(trial[1] or 0, 6),
    )[0]


def _score_candidates(
    log: SearchLog, recommender: Recommender, depths: Mapping[int, int], places: int
) -> DataFrame:
    """Score all names by popularity alone, plus as many of each theme's top names as a session could need.

    A theme's depth comes from ``depths``, defaulting to ``places`` if none of its sessions has picked a name.
    A first pass over the name blocks finds each theme's cutoff band, and a second emits the names at or above it.
    """
    blend = recommender.blend
    names = recommender.names
    popularity = names.of_themes([NO_THEME]).select(
        "search_name", F.col("share").alias("overall")
    )
    popular = log.names.join(popularity.hint("merge"), "search_name", "left").select(
        "search_name",
        "name",
        ((1 - blend) * F.zeroifnull("overall")).alias("score"),
        F.lit(NO_THEME).alias("theme"),
    )
    if blend <= 0:
        return popular

    def iter_banded_scores(
        block: Block,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        overall = block.shares(NO_THEME)
        for theme in block.totals.keys() - {NO_THEME}:
            shares = block.shares(theme)
            name_idx = np.flatnonzero(shares)
            scores = (1 - blend) * overall[name_idx] + blend * shares[name_idx]
            yield theme, name_idx, scores, np.floor(
                _BANDS_PER_DOUBLING * np.log2(np.maximum(scores, sys.float_info.min))
            )

    def count_top_bands(block: Block) -> Iterator[list]:
        for theme, _, _, bands in iter_banded_scores(block):
            depth = depths.get(theme, places)
            top_bands, counts = np.unique(
                np.sort(bands)[::-1][:depth], return_counts=True
            )
            yield [
                np.full(len(top_bands), theme),
                np.full(len(top_bands), depth),
                top_bands,
                counts,
            ]

    count_above = F.sum("count").over(
        Window.partitionBy("theme").orderBy(F.desc("band"))
    ) - F.col("count")
    cutoff_bands = dict(
        names.per_block(
            count_top_bands, "theme int, depth bigint, band double, count bigint"
        )
        .groupBy("theme", "depth", "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("better", count_above)
        .filter(F.col("better") < F.col("depth"))
        .groupBy("theme")
        .min("band")
        .collect()
    )

    def filter_by_cutoff(block: Block) -> Iterator[list]:
        for theme, name_idx, scores, bands in iter_banded_scores(block):
            selected_idx = np.flatnonzero(bands >= cutoff_bands.get(theme, np.inf))
            yield [
                np.full(len(selected_idx), theme),
                block.names.take(name_idx[selected_idx]),
                scores[selected_idx],
            ]

    theme_scores = names.per_block(
        filter_by_cutoff, "theme int, search_name string, score double"
    )
    return popular.unionByName(
        theme_scores.hint("merge")
        .join(log.names, "search_name")
        .select(popular.columns)
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")
