"""Tests for near-duplicate vector detection and nearest-neighbour search against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from cartsift.llm import neighbours, similar_vectors, vectors
from cartsift.llm.neighbours import ForestSettings, nearest_neighbours
from cartsift.llm.similar_vectors import similar_vector_groups
from cartsift.llm.subspaces import Subspaces
from tests.llm.corpus import reference_connected_components, table
from tests.support import NAN, assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [NAN, 1.0],
    [float("-inf"), 1.0],
]


@pytest.mark.parametrize(
    ("dimension", "either_scale"),
    [(64, "small"), (13, "large")],
    indirect=["either_scale"],
)
def test_edge_counts_and_groups_match_brute_force(
    spark, monkeypatch, dimension, either_scale
):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", 12)
    monkeypatch.setattr(vectors, "_MAX_TILE_ROWS", 150)
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(0.3, size=(60, dimension))
    near_threshold = centroids[rng.integers(60, size=600)] + rng.normal(
        0, 0.26, (600, dimension)
    )
    dense_cluster = centroids[0] + rng.normal(0, 0.05, (300, dimension))
    points = np.vstack([near_threshold, dense_cluster]) * rng.uniform(0.1, 10, (900, 1))
    points = np.vstack([points, points[[700] * 50], points[:20]])

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    group_ids = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, group_id, group_id == n)
        for n, group_id in group_ids.items()
    ]
    assert_rows_equal(
        similar_vector_groups(table(spark, enumerate(points.tolist()), SCHEMA)),
        expected,
    )


def test_rounding_preserves_pairs_with_distance_spread_evenly_across_blocks():
    rng = np.random.default_rng(1)
    subspaces = Subspaces.plan(np.zeros(64), 0.95, 1, seed=0)
    offsets = rng.choice([-1, 1], (2_000, 64)) / 8 @ subspaces.rotation.T
    midpoints = rng.normal(size=(2_000, 64))
    midpoints = vectors.normalise_rows(
        midpoints - offsets * (midpoints * offsets).sum(axis=1, keepdims=True)
    )
    endpoints = (
        0.975**0.5 * midpoints + sign * 0.025**0.5 * offsets for sign in (1, -1)
    )
    left, right = (subspaces.encode(endpoint).astype(float) for endpoint in endpoints)
    assert all(
        block.is_near(left[:, block.axes], right[:, block.axes]).all()
        for block in subspaces.blocks
    )


def test_grouping_handles_edge_case_vectors_and_ids(spark):
    valid_rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200]),
        (22, [3.0, 0.1]),
        (22, [3.0, 0.1]),
        (23, [-1.0, 0.0]),
    ]
    rows = [*enumerate(INVALID_EMBEDDINGS * 2), *valid_rows, (None, [1.0, 0.0])]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, None)
    ]
    expected_group = [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)]
    assert_rows_equal(
        similar_vector_groups(table(spark, rows, SCHEMA)),
        expected_singletons + expected_group,
    )


def test_returns_no_groups_or_neighbours_without_candidates(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], SCHEMA)
    assert similar_vector_groups(empty_df).count() == 0
    for queries_df, corpus_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(queries_df, corpus_df, 3).neighbours.count() == 0


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths"])
def test_recall_meets_target_and_scores_are_exact(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "SEGMENT_ROWS", 500)
    monkeypatch.setattr(vectors, "_MAX_TILE_ROWS", 400)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(4_000, 32))
    if shape == "clustered":
        points = vectors.normalise_rows(
            points[rng.integers(80, size=4_000)] + 0.2 * points
        )
    if shape == "uneven lengths":
        points *= rng.lognormal(size=(4_000, 1))
    corpus_df = table(spark, enumerate(points.tolist()), SCHEMA)
    settings = ForestSettings(directory_rows=1_000, probes=100)
    result = nearest_neighbours(
        corpus_df.filter("vec_id % 8 = 0"), corpus_df, 10, settings
    )

    neighbours_by_query, hits = defaultdict(list), 0
    for row in result.neighbours.orderBy("rank").collect():
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(range(0, 4_000, 8))
    for query_id, rows in neighbours_by_query.items():
        scores = points @ points[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores[[row.vec_id for row in rows]], reverse=True)
        )
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:10]))
    assert hits / 5_000 >= 0.93 and result.probe_recall >= 0.95


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_vectors(spark):
    valid_vectors = [
        (10, [1.0, 0.0]),
        (11, [-2.0]),
        (12, [3.0, 1.0]),
        (12, [3.0, 1.0]),
        (13, [3.0, -1.0]),
        (None, [9.0]),
    ]
    corpus_df = table(spark, [*enumerate(INVALID_EMBEDDINGS), *valid_vectors], SCHEMA)
    result_df = nearest_neighbours(
        corpus_df.filter("vec_id <= 10"), corpus_df, 20
    ).neighbours
    assert_rows_equal(
        result_df, [(10, 1, 12, 3.0), (10, 2, 13, 3.0), (10, 3, 11, -2.0)]
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    other_vectors = vectors.normalise_rows(
        np.random.default_rng(0).normal(size=(100, 3))
    ).tolist()
    corpus_df = table(spark, enumerate([[0.1, 0.7, 2.0]] * 200 + other_vectors), SCHEMA)
    result_df = nearest_neighbours(
        corpus_df.filter("vec_id IN (1, 150)"), corpus_df, 3
    ).neighbours.drop("score")
    assert_rows_equal(
        result_df,
        [(1, 1, 0), (1, 2, 2), (1, 3, 3), (150, 1, 0), (150, 2, 1), (150, 3, 2)],
    )
