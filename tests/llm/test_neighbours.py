"""Test multi-probe LSH nearest neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from aftergale.llm.index_shape import IndexSettings, tune_index_shape
from aftergale.llm.neighbours import nearest_neighbours
from aftergale.llm.stable_hashing import StableHashes
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_rows, rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
NAN, INF = float("nan"), float("inf")


def unit_vectors(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_probes_are_ordered_by_perturbation_cost():
    hashes = StableHashes.draw(dimensions=6, tables=1, projections=5, seed=0)
    vector = np.random.default_rng(1).normal(size=(1, 6))
    bucket_offsets = (vector @ hashes.directions[:, 0] % 1)[0]
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (perturbations == -1) @ bucket_offsets**2 + (perturbations == 1) @ (
        1 - bucket_offsets
    ) ** 2
    expected = (
        hashes.buckets(vector)[0]
        + perturbations[np.argsort(costs)] @ hashes.coefficients[0]
    )
    assert hashes.probes(vector, 40)[0, 0].tolist() == expected[:40].tolist()


@pytest.mark.parametrize("radius", [0.01, 0.4, 1.1])
def test_tuned_index_meets_target_recall_at_radius(radius):
    rng = np.random.default_rng(0)
    settings = IndexSettings(probes=32)
    queries, orthogonal = map(unit_vectors, rng.normal(size=(2, 1000, 200)))
    orthogonal = unit_vectors(
        orthogonal - np.vecdot(orthogonal, queries)[:, None] * queries
    )
    cosine = 1 - radius**2 / 2
    neighbours = cosine * queries + (1 - cosine**2) ** 0.5 * orthogonal
    shape = tune_index_shape(radius, np.full(100, 2**0.5), 10**6, settings)
    hashes = shape.hashes(200, seed=0)
    collisions = (
        hashes.probes(queries, shape.probes) == hashes.buckets(neighbours)[..., None]
    )
    assert settings.target_recall - 0.03 < collisions.any(axis=(1, 2)).mean() < 0.99


def test_index_scores_fewer_pairs_than_full_scan_on_unclustered_data():
    normalised = unit_vectors(np.random.default_rng(0).normal(size=(2000, 64)))
    distances = np.linalg.norm(normalised[:100, None] - normalised[100:], axis=2)
    nearest = np.argsort(distances, axis=1)[:, :5]
    radius = np.take_along_axis(distances, nearest, axis=1).max()
    shape = tune_index_shape(
        radius, distances.ravel(), len(normalised), IndexSettings()
    )
    hashes = shape.hashes(64, seed=0)
    buckets = hashes.buckets(normalised[100:])
    probes = hashes.probes(normalised[:100], shape.probes)
    collision_counts = np.stack(
        [np.isin(buckets, query_probes).sum(axis=1) for query_probes in probes]
    )
    assert collision_counts.mean() < 0.9
    assert (np.take_along_axis(collision_counts, nearest, axis=1) > 0).mean() >= 0.9


def test_meets_target_recall_for_outliers_and_mixed_dimensions(table):
    rng = np.random.default_rng(0)
    clustered = np.repeat(rng.normal(size=(50, 32)), 40, axis=0)
    clustered += 0.05 * rng.normal(size=clustered.shape)
    clustered[::20] = rng.normal(size=(100, 32))
    matrices = {
        0: unit_vectors(clustered),
        2000: unit_vectors(rng.normal(size=(400, 7))),
    }
    rows = [
        row
        for first_id, matrix in matrices.items()
        for row in enumerate(matrix.tolist(), first_id)
    ]
    vectors_df = table(VECTORS_SCHEMA, *rows, (3000, [1.0]), (3001, [-2.0]))
    actual = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5)
    pairs = set(rows_of(actual.select("query_id", "vec_id")))
    for first_id, matrix in matrices.items():
        exact = first_id + np.argsort(-matrix[::20] @ matrix.T, axis=1)[:, :6]
        assert (
            np.mean(
                [
                    (query_id, vec_id) in pairs
                    for query_id, *vec_ids in exact
                    for vec_id in vec_ids
                ]
            )
            >= 0.9
        )
    assert (3000, 3001) in pairs and len(pairs) == 5 * 240 + 1


@pytest.mark.parametrize("cell_rows", [8192, 100], ids=["whole cells", "cut cells"])
def test_recall_scores_and_tie_breaking_with_many_duplicate_vectors(table, cell_rows):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 16))[rng.integers(40, size=1500)]
    matrix += 0.3 * rng.normal(size=matrix.shape)
    matrix[::3] = matrix[0]
    vectors_df = table(VECTORS_SCHEMA, *enumerate(matrix.tolist()))
    settings = IndexSettings(probes=32, cell_rows=cell_rows)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    actual = sorted(rows_of(nearest_neighbours(vectors_df, queries_df, 5, settings)))

    normalised = unit_vectors(matrix)
    cosines = normalised @ normalised.T - 9 * np.eye(len(normalised))
    exact = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :5]
    assert [row[:2] for row in actual] == list(product(range(0, 1500, 2), range(1, 6)))
    assert all(
        abs(score - cosines[query_id, vec_id]) < 1e-12
        for query_id, _, vec_id, score in actual
    )
    assert all(
        vec_id == exact[query_id, rank - 1]
        for query_id, rank, vec_id, _ in actual
        if query_id % 3 == 0
    )
    assert (
        np.mean(
            [
                vec_id in exact[query_id]
                for query_id, _, vec_id, _ in actual
                if query_id % 3
            ]
        )
        >= 0.9
    )


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(table):
    duplicate_id_rows = [(2, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [5.0, 0.0])]
    valid_rows = [(1, [1e200, 0.0]), *duplicate_id_rows, (3, [-1e-200, 0.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, start=10), (None, [1.0, 0.0])]
    vectors_df = with_clashing_columns(
        table(VECTORS_SCHEMA, *rows), "id", "vector", "score"
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"), 5
    )
    assert_rows(actual, [(1, 1, 2, 0.5**0.5), (1, 2, 3, -1.0)])


def test_query_far_from_all_buckets_is_retried(table):
    cluster = [1.0, 0.0, 0.0] + 0.02 * np.random.default_rng(0).normal(size=(300, 3))
    vectors_df = table(VECTORS_SCHEMA, *enumerate(cluster.tolist()))
    query_df = table(VECTORS_SCHEMA, (-1, [-1.0, 0.1, 0.0]))
    assert nearest_neighbours(vectors_df, query_df, 3).count() == 3


def test_empty_input_or_single_vector_returns_no_neighbours(table):
    empty_df = table(VECTORS_SCHEMA)
    single_row_df = table(VECTORS_SCHEMA, (1, [1.0]))
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(vectors_df, queries_df, 5).isEmpty()
