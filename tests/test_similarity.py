import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from cardshelf.operators import similarity
from cardshelf.operators.overlap import set_overlap
from cardshelf.operators.similarity import SimilaritySettings, similar_cards
from cardshelf.sources.tables import newest_cards
from tests.samples import collect_sorted_rows


def exact_substitute_pairs(cards):
    def tokenize(text):
        return set(regex.findall(r"[\p{L}\p{Nd}]+", text.lower()))

    min_text_by_name = dict(
        reversed(collect_sorted_rows(cards.select("name", "text").dropna()))
    )
    tokens_by_name = {
        name: tokenize(text) - tokenize(name) for name, text in min_text_by_name.items()
    }
    pairs = {}
    for (name_a, tokens_a), (name_b, tokens_b) in combinations(
        tokens_by_name.items(), 2
    ):
        if tokens_a and 10 * len(tokens_a & tokens_b) >= 7 * len(tokens_a | tokens_b):
            pairs[name_a, name_b] = pairs[name_b, name_a] = len(
                tokens_a & tokens_b
            ) / len(tokens_a | tokens_b)
    return pairs


def assert_high_recall(cards, settings=SimilaritySettings()):
    expected = exact_substitute_pairs(cards)
    actual = collect_sorted_rows(similar_cards(cards, settings))
    max_matches = sum(
        min(count, 5) for count in Counter(name for name, _ in expected).values()
    )
    assert max_matches
    assert all(
        expected[name, other_name] == score for name, other_name, score in actual
    )
    assert len(set(actual)) == len(actual) >= 0.97 * max_matches
    assert max(Counter(name for name, _, _ in actual).values()) <= 5


def make_cards_with_boilerplate(table, num_cards, shared_words, own_words):
    boilerplate = [f"shared{i}" for i in range(shared_words)]
    texts = (
        " ".join(boilerplate + [f"own{card_index}x{i}" for i in range(own_words)])
        for card_index in range(num_cards)
    )
    return table(
        "cards", [{"name": f"card{i}", "text": text} for i, text in enumerate(texts)]
    )


@pytest.fixture
def pairs_compared(monkeypatch):
    pair_counts = []
    original_verify = similarity._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    return pair_counts


def test_high_recall_on_sample_cards(spark, data_root):
    assert_high_recall(newest_cards(spark, str(data_root / "sf0.1")))


def test_high_recall_on_edge_case_cards(spark, awkward_dir, as_if_large):
    assert_high_recall(newest_cards(spark, awkward_dir))


def test_prefix_filter_preserves_recall(table):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(22)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 14))) for _ in range(500)]
    cards = table(
        "cards", [{"name": f"card{i}", "text": text} for i, text in enumerate(texts)]
    )
    assert_high_recall(cards, SimilaritySettings(crowded=1))


def test_near_duplicates_are_matched_without_all_pairs_comparison(
    table, pairs_compared
):
    assert (
        similar_cards(
            make_cards_with_boilerplate(table, 2000, shared_words=18, own_words=1)
        ).count()
        == 5 * 2000
    )
    assert sum(pairs_compared) < 50 * 2000


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(
    table, pairs_compared
):
    assert similar_cards(
        make_cards_with_boilerplate(table, 2000, shared_words=15, own_words=5)
    ).isEmpty()
    assert sum(pairs_compared) < 50 * 2000


@pytest.mark.parametrize("codes_per_tile", [4, 512])
def test_set_overlap_is_independent_of_tile_size(table, codes_per_tile):
    rng = random.Random(2)
    codes = [f"S{i:02d}" for i in range(30)]
    printings = [rng.choices(codes, k=rng.randint(0, 6)) for _ in range(5000)] + [codes]
    expected = Counter(
        pair
        for card_sets in printings
        for pair in combinations(sorted(set(card_sets)), 2)
    )
    cards = table(
        "cards",
        [
            {"name": str(i), "printings": card_sets}
            for i, card_sets in enumerate(printings)
        ],
    )
    actual = set_overlap(cards, codes_per_tile).select("set_a", "set_b", "shared_names")
    assert collect_sorted_rows(actual) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
