import hashlib
import json
import math
import random
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardshelf.functions.text import words
from cardshelf.models import traits as trait_models
from cardshelf.models.cost import predict_cost, train_cost_model
from cardshelf.models.rarity import predict_rarity, train_rarity_model
from cardshelf.models.recommendations import (
    learn,
    build_search_log,
    recommend,
    recommendation_quality,
    search_recommendations,
)
from cardshelf.models.training import amount, aggregate_features_by_name, fit_and_reload
from cardshelf.models.traits import card_archetypes
from cardshelf.sources.tables import newest_cards, read_table
from tests.samples import make_catalog_df, collect_sorted_rows


def is_held_out(name):
    return hashlib.md5(name.encode()).hexdigest()[0] in "0123"


HELD_OUT_NAME = next(name for name in "abcdefgh" if is_held_out(name))
TRAINING_NAME = next(name for name in "abcdefgh" if not is_held_out(name))


@pytest.fixture(scope="module")
def cards(spark, data_root):
    return newest_cards(spark, str(data_root / "sf0.1"))


def most_common_rarities(cards):
    rarity_counts = defaultdict(Counter)
    for name, rarity, _ in collect_sorted_rows(
        cards.select("name", "rarity", "id").dropna().distinct()
    ):
        rarity_counts[name][rarity] += 1
    return {
        name: min(counts, key=lambda rarity: (-counts[rarity], rarity))
        for name, counts in rarity_counts.items()
    }


def lowest_costs(cards):
    return {
        name: cmc
        for name, cmc in reversed(
            collect_sorted_rows(cards.select("name", "cmc").dropna())
        )
        if 0 <= cmc <= 20
    }


def held_out(labels):
    return {name: label for name, label in labels.items() if is_held_out(name)}


def test_rarity_model_beats_majority_class_baseline_on_holdout(cards, tmp_path):
    rarities = most_common_rarities(cards)
    majority_class = statistics.mode(
        rarity for name, rarity in rarities.items() if not is_held_out(name)
    )
    predictions = collect_sorted_rows(
        train_rarity_model(cards, str(tmp_path)).predictions
    )

    assert {name: rarity for name, rarity, _ in predictions} == held_out(rarities)
    accuracy = statistics.mean(
        rarity == predicted for _, rarity, predicted in predictions
    )
    baseline = statistics.mean(rarity == majority_class for _, rarity, _ in predictions)
    assert accuracy >= baseline + 0.1
    report = json.loads((tmp_path / "quality.json").read_text())
    assert (report["model"], report["baseline"]) == pytest.approx((accuracy, baseline))
    assert {
        row.predicted for row in predict_rarity(cards, str(tmp_path)).collect()
    } <= set(rarities.values())


def test_cost_model_beats_median_baseline_without_holdout_leakage(cards, tmp_path):
    costs = lowest_costs(cards)
    median = statistics.median(
        cost for name, cost in costs.items() if not is_held_out(name)
    )
    predictions = collect_sorted_rows(
        train_cost_model(cards, str(tmp_path)).predictions
    )

    assert {name: cost for name, cost, _ in predictions} == held_out(costs)
    mae = statistics.mean(abs(cost - predicted) for _, cost, predicted in predictions)
    assert mae <= 0.8 * statistics.mean(
        abs(cost - median) for _, cost, _ in predictions
    )
    assert predict_cost(cards, str(tmp_path)).filter(
        "predicted BETWEEN 0 AND 20"
    ).count() >= len(costs)

    should_perturb = F.col("name").isin(list(held_out(costs))) & F.col("cmc").between(
        0, 20
    )
    perturbed_df = cards.withColumn(
        "cmc", F.when(should_perturb, 20).otherwise(F.col("cmc"))
    ).drop("manacost")
    retrained_predictions = collect_sorted_rows(
        train_cost_model(perturbed_df, str(tmp_path)).predictions
    )
    assert [row[2] for row in retrained_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=1e-3
    )


def test_features_preserve_rare_tokens_reprints_and_large_values(table, tmp_path):
    common_text = " ".join(f"word{number}" for number in range(600))
    rows = [
        {"name": f"usual {number}", "text": common_text, "power": "25"}
        for number in range(300)
    ]
    rows += [
        {"name": "reprinted", "text": text, "power": "25"}
        for text in (common_text, "a unique phrase")
    ]
    rows += [{"name": "strong", "text": common_text, "power": "99"}]
    aggregated_df = aggregate_features_by_name(
        table("cards", rows), words("text"), {"strength": amount(F.col("power"))}
    )
    model = fit_and_reload(aggregated_df, ["strength"], [], str(tmp_path))
    features = dict(model.transform(aggregated_df).select("name", "features").collect())
    assert set(features["reprinted"].indices) > set(features["usual 0"].indices)
    assert features["usual 0"].numNonzeros() > 550
    assert features["strong"][0] > features["usual 0"][0]


def test_names_with_missing_or_extreme_features_are_not_dropped(
    spark, awkward_dir, tmp_path
):
    cards = newest_cards(spark, awkward_dir)
    rarities = collect_sorted_rows(
        train_rarity_model(cards, f"{tmp_path}/rarity").predictions
    )
    assert (
        {name: rarity for name, rarity, _ in rarities}
        == held_out(most_common_rarities(cards))
        != {}
    )
    assert all(predicted is not None for _, _, predicted in rarities)

    costs = collect_sorted_rows(train_cost_model(cards, f"{tmp_path}/cost").predictions)
    assert (
        {name: cost for name, cost, _ in costs} == held_out(lowest_costs(cards)) != {}
    )
    assert all(math.isfinite(predicted) for _, _, predicted in costs)


@pytest.mark.parametrize(
    ("training_names", "rarity", "cost"),
    [([], None, None), ([TRAINING_NAME], "Rare", 3.0)],
)
def test_models_handle_empty_or_single_name_training_set(
    table, tmp_path, training_names, rarity, cost
):
    rows = [
        {"id": name, "name": name, "rarity": "Rare", "cmc": 3.0}
        for name in training_names
    ]
    cards = table(
        "cards",
        [*rows, {"id": "x", "name": HELD_OUT_NAME, "rarity": "Unseen", "cmc": 1.0}],
    )
    assert collect_sorted_rows(
        train_rarity_model(cards, f"{tmp_path}/rarity").predictions
    ) == [(HELD_OUT_NAME, "Unseen", rarity)]
    assert collect_sorted_rows(
        train_cost_model(cards, f"{tmp_path}/cost").predictions
    ) == [(HELD_OUT_NAME, 1.0, cost)]


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_archetype_clustering_converges_with_exact_distances(
    spark, cards, awkward_dir, tmp_path, source
):
    cards = cards if source == "sample" else newest_cards(spark, awkward_dir)
    traits_by_name = defaultdict(set)
    for row in cards.dropna(subset="name").collect():
        values_by_kind = {
            "color": row.colors,
            "type": row.types,
            "subtype": row.subtypes,
        }
        traits_by_name[row.name] |= {
            f"{kind}:{x}"
            for kind, values in values_by_kind.items()
            for x in values or []
            if x is not None
        }

    names, trait_counts, clusters, distances = zip(
        *collect_sorted_rows(card_archetypes(cards, str(tmp_path))), strict=True
    )
    assert dict(zip(names, trait_counts, strict=True)) == {
        name: len(traits) for name, traits in traits_by_name.items()
    }
    assert set(clusters) <= set(range(12))

    vocabulary = sorted(set().union(*traits_by_name.values()))
    vectors = np.array(
        [[trait in traits_by_name[name] for trait in vocabulary] for name in names],
        float,
    )
    centroids = {
        cluster: vectors[np.array(clusters) == cluster].mean(axis=0)
        for cluster in set(clusters)
    }
    squared_distances = {
        cluster: ((vectors - centroid) ** 2).sum(axis=1)
        for cluster, centroid in centroids.items()
    }
    assert distances == pytest.approx(
        [squared_distances[cluster][index] for index, cluster in enumerate(clusters)],
        abs=1e-9,
    )
    assert (
        np.mean(
            np.array(distances)
            <= np.min(list(squared_distances.values()), axis=0) + 1e-9
        )
        >= 0.95
    )
    assert sum(distances) <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    for cluster, trait, share in spark.read.parquet(str(tmp_path)).collect():
        assert share == pytest.approx(centroids[cluster][vocabulary.index(trait)])


def test_rare_traits_distinguish_names_when_vocabulary_exceeds_max_dimensions(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(trait_models, "MAX_DIMENSIONS", 64)
    shared_types = [f"shared {number}" for number in range(64)]
    cards = table(
        "cards",
        [
            {"name": name, "types": shared_types, "subtypes": list(name)}
            for name in ("abc", "def", "ghi")
        ],
    )
    assert (
        card_archetypes(cards, str(tmp_path)).select("cluster").distinct().count() == 3
    )


def test_names_without_any_trait_form_one_cluster(table, tmp_path):
    cards = table("cards", [{"name": "a"}, {"name": "b", "colors": [None]}])
    assert collect_sorted_rows(card_archetypes(cards, str(tmp_path))) == [
        ("a", 0, 0, 0.0),
        ("b", 0, 0, 0.0),
    ]


@pytest.fixture
def themed_log(spark, table):
    """Build a synthetic log where each session searches within one of ten themes, holding out its last search."""
    rng = random.Random(1)
    start = datetime(2022, 1, 1, tzinfo=UTC)
    themes = [
        [f"Theme {theme} card {card}" for card in range(6)] for theme in range(10)
    ]
    rows, held_out_searches = [], {}
    for session_id in range(1000):
        *searched_names, held_out_searches[session_id] = rng.sample(
            rng.choice(themes), 4
        )
        for minute, name in enumerate(searched_names):
            typed_at = start + timedelta(minutes=minute)
            rows.append(
                {
                    "keystroke_id": len(rows),
                    "session_id": session_id,
                    "typed_at": typed_at,
                    "term": name,
                }
            )
    catalog_df = make_catalog_df(
        spark, [(name, "1", "i") for theme in themes for name in theme]
    )
    return table("keystrokes", rows), catalog_df, held_out_searches


def test_recommendations_include_held_out_search(themed_log):
    keystrokes, catalog_df, held_out_searches = themed_log
    recommendations = search_recommendations(keystrokes, catalog_df).collect()
    # A popularity baseline (top 5 of 60 names) would have a hit rate of about 10%.
    assert sum(
        row.name == held_out_searches[row.session_id] for row in recommendations
    ) >= 0.9 * len(held_out_searches)


def test_quality_report_distinguishes_model_from_popularity_baseline(themed_log):
    keystrokes, catalog_df, held_out_searches = themed_log
    quality = {
        row.recommender: row
        for row in recommendation_quality(keystrokes, catalog_df).collect()
    }
    assert (
        quality["related"].held_out_sessions
        == quality["popular"].held_out_sessions
        == len(held_out_searches)
    )
    assert quality["related"].hit_rate >= 0.9

    searches_by_session = defaultdict(list)
    for session_id, _, name in collect_sorted_rows(
        keystrokes.select("session_id", "typed_at", "term")
    ):
        searches_by_session[session_id].append(name)
    popularity = Counter(
        name for names in searches_by_session.values() for name in names[:-1]
    )
    ranking = sorted(popularity, key=lambda name: (-popularity[name], name))
    hits = sum(
        last in [name for name in ranking if name not in history][:5]
        for *history, last in searches_by_session.values()
    )
    assert quality["popular"].hits == hits


def test_recommender_is_no_worse_than_popularity_baseline_on_sample_log(
    spark, data_root
):
    tables = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("keystrokes", "serving_cards")
    )
    hits = {
        row.recommender: row.hits for row in recommendation_quality(*tables).collect()
    }
    assert hits["related"] >= 0.95 * hits["popular"] > 0


def test_ambiguous_search_weight_is_split_across_matching_names(spark, table):
    typed_at = datetime(2022, 1, 1, tzinfo=UTC)
    rows = [
        {"keystroke_id": n, "session_id": n, "typed_at": typed_at, "term": term}
        for n, term in enumerate("ab")
    ]
    log = build_search_log(
        table("keystrokes", rows),
        make_catalog_df(spark, [(name, "1", "i") for name in ("Ash", "Asp", "Bat")]),
    )
    overall_shares = learn(log).shares.filter("theme = -1").drop("theme")
    assert collect_sorted_rows(overall_shares) == [
        ("ash", 0.25),
        ("asp", 0.25),
        ("bat", 0.5),
    ]


@pytest.mark.parametrize("source", ["themed", "awkward"])
def test_recommendations_match_brute_force_top_k(
    spark, themed_log, awkward_dir, source
):
    edge_case_tables = (
        read_table(spark, awkward_dir, name) for name in ("keystrokes", "serving_cards")
    )
    keystrokes, catalog_df = themed_log[:2] if source == "themed" else edge_case_tables
    log = build_search_log(keystrokes, catalog_df)
    sessions = keystrokes.select("session_id").dropna().distinct()
    recommender = replace(learn(log), blend=0.3)
    searched_pairs = set(
        collect_sorted_rows(log.searches.select("session_id", "search_name"))
    )
    themes = dict(collect_sorted_rows(recommender.sessions))
    shares = Counter(
        {
            (theme, name): share
            for theme, name, share in collect_sorted_rows(recommender.shares)
        }
    )
    names = {row.name.lower() for row in catalog_df.collect() if row.name}

    expected = []
    for (session_id,) in collect_sorted_rows(sessions):
        candidates = (
            name for name in names if (session_id, name) not in searched_pairs
        )
        scores = [
            0.7 * shares[-1, name] + 0.3 * shares[themes.get(session_id), name]
            for name in candidates
        ]
        top_scores = enumerate(sorted(scores, reverse=True)[:5], start=1)
        expected += [
            (session_id, rank, pytest.approx(score)) for rank, score in top_scores
        ]

    recommendations = collect_sorted_rows(
        recommend(log, recommender, sessions, places=5)
    )
    assert [
        (session_id, rank, score) for session_id, rank, _, score, _ in recommendations
    ] == expected
    assert (
        not {
            (session_id, name.lower()) for session_id, _, name, _, _ in recommendations
        }
        & searched_pairs
    )
