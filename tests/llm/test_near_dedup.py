import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardshelf.llm import near_dedup
from cardshelf.llm.arrays import Ragged
from cardshelf.llm.linking import TILE, in_tiles, pairs_to_compare
from cardshelf.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cardshelf.llm.probminhash import Shingles, band_hashes
from cardshelf.llm.words import normalize_texts
from cardshelf.workspace import create_small_df
from tests.llm.samples import (
    collect_by_id,
    documents,
    replace_words,
    connected_component_labels,
    generate_text,
)
from tests.samples import collect_sorted_rows


def make_shingles(texts, words=5):
    return Shingles.of(normalize_texts(Ragged.of_texts(pa.array(texts))), words)


def counted_shingles(text, width=5):
    words = text.split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_probability_jaccard(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x & y)
    return sum(
        count / sum(max(x[j] / x_i, y[j] / y_i) for j in x | y)
        for (x_i, y_i), count in weight_pairs.items()
    )


def generate_near_duplicates():
    """Generate a corpus dominated by lightly edited copies of three texts, with many pairs on each side of the threshold."""
    rng = random.Random(1)
    texts = [
        replace_words(
            generate_text(100, seed % 3),
            *rng.sample(range(0, 100, 12), rng.randint(1, 5)),
        )
        for seed in range(120)
    ]
    edit_chain = [
        replace_words(generate_text(200, 7), *range(0, 20 * step, 10))
        for step in range(10)
    ]
    return rng.sample(
        [*texts, *edit_chain, *(generate_text(60, seed) for seed in range(10, 30))], 150
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "abcdefghi", "abcdefghj"])).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingles = make_shingles(texts, words=2)
    upper_bounds = shingles.similarity_ceilings(np.arange(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_probability_jaccard(
            counted_shingles(texts[i], 2), counted_shingles(texts[j], 2)
        )
        assert shingles.similarity(i, j) == pytest.approx(expected)
        assert expected <= upper_bounds[i, j] + 1e-9


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b b c d"),
        (generate_text(3000, 1), generate_text(2000, 1)),
    ],
    ids=["few", "many"],
)
def test_signature_collision_rate_matches_weighted_similarity(texts):
    shingles = make_shingles(texts, words=1)
    signature_a, signature_b = shingles.signatures(4096)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        shingles.similarity(0, 1), abs=0.03
    )
    assert np.array_equal(
        signature_a, make_shingles(texts[:1], words=1).signatures(4096)[0]
    )


def test_tiles_are_small_and_cover_each_pair_with_a_host_exactly_once(spark):
    members = [("big", node, node < 40) for node in range(100)] + [
        ("hosts", node, True) for node in range(100, 125)
    ]
    members += [("guests", 200, False), ("guests", 201, False), ("alone", 300, True)]
    tiles_df = in_tiles(
        create_small_df(spark, members, "name string, node bigint, is_host boolean"),
        ["name"],
        F.lit(0.1),
    )
    compared_pairs = []
    for _, tile in tiles_df.toPandas().groupby(["name", *TILE]):
        left_indices, pair_mask = pairs_to_compare(pa.Table.from_pandas(tile))
        nodes = tile["node"].tolist()
        compared_pairs += [
            tuple(sorted((nodes[left_indices[i]], nodes[j])))
            for i, j in np.argwhere(pair_mask)
        ]
        assert len(tile) < 40
    assert sorted(compared_pairs) == [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]


def test_duplicate_classes_match_brute_force(spark):
    texts = generate_near_duplicates()
    shingle_counts = list(enumerate(map(counted_shingles, texts)))
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_counts, 2)
        if reference_probability_jaccard(x, y) >= 0.8 - 1e-12
    ]
    expected = connected_component_labels(len(texts), links)
    actual = collect_by_id(near_duplicate_classes(documents(spark, enumerate(texts))))
    assert [(row.class_id, row.class_size) for row in actual] == [
        (class_id, expected.count(class_id)) for class_id in expected
    ]
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_pivots_and_tiling_preserve_links_in_skewed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    texts = generate_near_duplicates()
    similarity = Similarity(threshold=0.85, bands=2, band_size=1)
    shingles = make_shingles(texts)
    buckets = band_hashes(shingles.signatures(2), 2)
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (buckets[a] == buckets[b]).any()
    ]
    expected = connected_component_labels(
        len(texts),
        [pair for pair in candidate_pairs if shingles.similarity(*pair) >= 0.85],
    )
    actual = collect_by_id(
        near_duplicate_classes(documents(spark, enumerate(texts)), similarity)
    )
    assert [row.class_id for row in actual] == expected


@settings(deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from("abcdef")).map(lambda words: Counter(["a", *words]))] * 2
)
def test_unshared_shingle_weight_bounds_similarity(x, y):
    unshared_ratios = [
        weights.total() / sum(weights[shingle] for shingle in x & y) - 1
        for weights in (x, y)
    ]
    assert reference_probability_jaccard(x, y) <= 1 / (1 + sum(unshared_ratios)) + 1e-9


def test_avoids_all_pairs_comparison_for_templated_texts(spark, monkeypatch):
    template = generate_text(104, 1)
    shared_passage = generate_text(150, 2)
    # A text with up to 25 extra words is a near duplicate of the template itself, but not of any other text.
    texts = [
        f"{template} own{seed} {generate_text(14 + seed % 20, 100 + seed)}"
        for seed in range(200)
    ]
    texts += [
        f"{shared_passage} own{seed} {generate_text(45, 400 + seed)}"
        for seed in range(200)
    ]
    texts += [replace_words(texts[-1], 190), template]
    hosts_per_bucket = []

    def in_tiles_spy(members_df, *args):
        hosts_per_bucket.extend(
            n_hosts
            for _, n_hosts in members_df.where("is_host")
            .groupBy("bucket")
            .count()
            .collect()
        )
        return in_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(near_dedup, "in_tiles", in_tiles_spy)
    actual = collect_by_id(near_duplicate_classes(documents(spark, enumerate(texts))))
    templated_class_ids = [0 if seed % 20 <= 10 else seed for seed in range(200)]
    assert [row.class_id for row in actual] == [
        *templated_class_ids,
        *range(200, 400),
        399,
        0,
    ]
    assert max(hosts_per_bucket) <= near_dedup.CROWDED_BLOCKS * near_dedup.BLOCK_TEXTS


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text(150_000, 1)
    nine_words = "a b c d e f g h i"
    texts = [
        None,
        None,
        "",
        "",
        "?!",
        "...",
        "Hi there",
        "hi, THERE!",
        "hi",
        long_text,
        replace_words(long_text, 7, 140_000),
    ]
    texts += [
        f"{long_text[:400_000]} {generate_text(80_000, 2)}",
        nine_words,
        nine_words[:-2],
        nine_words[:-6],
    ]
    actual = collect_by_id(near_duplicate_classes(documents(spark, enumerate(texts))))
    assert [row.class_id for row in actual] == [
        0,
        1,
        2,
        2,
        4,
        5,
        6,
        6,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
    ]


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text_a = generate_text(100, 1)
    text_b = generate_text(100, 2)
    rows = [
        (5, text_a, "b"),
        (5, text_a, "a"),
        (5, text_a, "a"),
        (6, replace_words(text_a, 0), "c"),
        (None, text_a, "d"),
    ]
    rows += [(None, text_b, "e"), (None, text_b, "e"), (6, "alone", "f")]
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id bigint, text string, kept string")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, text_b, "e"),
        (5, text_a, "a"),
        (6, "alone", "f"),
    ]
