import math

import numpy as np
import pytest

from cardshelf.llm import embedding_dedup
from cardshelf.llm.binary_codes import encode, estimate_cosines, rotate, standard_errors
from cardshelf.llm.embedding_dedup import CosineSearch, link_embeddings
from cardshelf.workspace import create_small_df
from tests.llm.samples import collect_by_id, connected_component_labels
from tests.samples import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosines(vectors, cosines, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_adjacency(vectors, labels):
    return (
        (vectors @ vectors.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(vectors), dtype=bool)
    )


def run_link_embeddings(spark, vectors, labels, search):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    return collect_by_id(
        link_embeddings(create_small_df(spark, rows, SCHEMA), search), "vec_id"
    )


def test_rotation_preserves_inner_products():
    vectors = np.random.default_rng(1).normal(size=(20, 150))
    assert rotate(vectors) @ rotate(vectors).T == pytest.approx(vectors @ vectors.T)


@pytest.mark.parametrize("cosine", [0.0, 0.7, 0.98])
def test_cosine_estimates_are_unbiased_and_match_standard_errors(cosine):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    codes, factors = encode(vectors)
    estimates = estimate_cosines(
        random_vectors_at_cosines(vectors, cosine, rng), codes, factors
    ).diagonal()
    z_scores = (estimates - cosine) / standard_errors(codes, factors, cosine)
    assert (
        abs(z_scores.mean()) < 0.1
        and 0.9 < z_scores.std() < 1.1
        and np.abs(z_scores).max() < 5
    )


def test_links_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    scattered = normalize_vectors(rng.normal(size=(400, 4)))
    clustered = random_vectors_at_cosines(
        scattered[[0] * 200], rng.uniform(0.97, 1, 200), rng
    )
    vectors = np.vstack([scattered, clustered, scattered[[1, 1, 1, 2]], clustered[:20]])
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    expected = brute_force_adjacency(vectors, labels)
    actual = run_link_embeddings(
        spark, vectors, labels, CosineSearch(cell_vectors=20, probe=math.inf)
    )
    assert [row.n_links for row in actual] == expected.sum(axis=1).tolist()
    assert [row.component_id for row in actual] == connected_component_labels(
        len(vectors), np.argwhere(expected).tolist()
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_recall_near_threshold_with_many_cells(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            originals,
            random_vectors_at_cosines(originals, rng.uniform(0.978, 0.984, 1500), rng),
        ]
    )
    labels = np.zeros(len(vectors), int)
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    actual = np.array(
        [
            row.n_links
            for row in run_link_embeddings(
                spark, vectors, labels, CosineSearch(cell_vectors=10)
            )
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.995 * expected.sum() > 1000


@pytest.mark.parametrize("dimensions", [64, 768])
def test_finds_all_cross_cell_links_for_low_rank_embeddings(spark, dimensions):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(600, 6)))
    basis = np.linalg.qr(rng.normal(size=(dimensions, 6))).Q.T
    vectors = (
        np.vstack([originals, random_vectors_at_cosines(originals, 0.9801, rng)])
        @ basis
    )
    labels = np.zeros(len(vectors), int)
    expected = brute_force_adjacency(vectors, labels)
    actual = run_link_embeddings(spark, vectors, labels, CosineSearch(cell_vectors=10))
    assert sum(row.n_links for row in actual) == expected.sum()
    assert [row.n_links for row in actual] == expected.sum(axis=1).tolist()
    assert [row.component_id for row in actual] == connected_component_labels(
        len(vectors), np.argwhere(expected).tolist()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1)]
    rows += [(None, [1e-300, 2e-300], 1), (None, None, 1)]
    assert collect_sorted_rows(
        link_embeddings(
            create_small_df(spark, rows, SCHEMA), CosineSearch(cell_vectors=2)
        )
    ) == [
        (None, 0, None, True),
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
    ]
