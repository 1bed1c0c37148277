"""Tests for top-k search, validated against brute force."""

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, collect_tuples
from tests.llm.corpus import documents, with_conflicting_columns
from tickstrata.llm import plans
from tickstrata.llm.kdtree import NO_ID, KDTree, TopK
from tickstrata.llm.search import top_k

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SCORE_FUNCTIONS = {
    "inner_product": lambda a, b: a @ b,
    "euclidean": lambda a, b: -((a - b) ** 2).sum(),
}


def brute_force(points: np.ndarray, query_ids, k: int, metric: str) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        candidates = sorted(
            (-SCORE_FUNCTIONS[metric](points[query_id], p), vec_id)
            for vec_id, p in enumerate(points)
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return neighbors


def empty_top_k(num_queries: int, k: int) -> TopK:
    return TopK(np.full(num_queries, -np.inf), np.full(num_queries, NO_ID), k)


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_sharded_search_matches_brute_force_with_ties_and_duplicates(spark, metric):
    points = np.random.default_rng(1).integers(-4, 5, (1500, 3)).astype(float)
    points[::3] = points[0]
    vectors = documents(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    neighbors = top_k(
        vectors, vectors.filter("vec_id % 10 = 0"), 7, metric, shard_values=1800
    )
    assert sorted(collect_tuples(neighbors)) == brute_force(
        points, range(0, 1500, 10), 7, metric
    )


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_bounding_box_pruning_improves_with_propagated_threshold(metric):
    points = np.random.default_rng(2).integers(-1000, 1000, (4000, 2)).astype(float)
    ids = np.arange(4000)
    query_ids = np.arange(0, 4000, 200)
    tree = KDTree(ids, points, leaf_rows=16)
    neighbors = empty_top_k(20, 3)
    num_scored = tree.search(query_ids, points[query_ids], neighbors, metric)
    assert neighbors.ids.ravel().tolist() == [
        row[2] for row in brute_force(points, query_ids, 3, metric)
    ]
    assert num_scored < 20 * 4000 / 2

    thresholded = TopK(neighbors.scores[:, -1], neighbors.ids[:, -1], 3)
    assert (
        tree.search(query_ids, points[query_ids], thresholded, metric) < num_scored / 2
    )
    assert (
        thresholded.ids[thresholded.above_bar()].tolist()
        == neighbors.ids[:, :2].ravel().tolist()
    )


def test_search_over_identical_vectors_scans_one_leaf():
    tree = KDTree(np.arange(1024)[::-1], np.ones((1024, 4)), leaf_rows=16)
    neighbors = empty_top_k(1, 3)
    assert tree.search(np.array([1]), np.ones((1, 4)), neighbors, "inner_product") == 16
    assert neighbors.ids.tolist() == [[0, 2, 3]]


def test_top_k_ignores_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
    ]
    rows += [
        (6, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
        (7, [0.0, 1.0]),
        (7, [2.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        documents(spark, rows, VECTORS_SCHEMA), "shard", "score", "rank"
    )
    neighbors = top_k(vectors, vectors.filter("vec_id IN (0, 5)"), 5)
    assert sorted(collect_tuples(neighbors)) == [
        (0, 1, 1, 3.0),
        (0, 2, 7, 2.0),
        (0, 3, 2, 0.0),
    ]
    assert (
        top_k(vectors.limit(0), vectors, 5).isEmpty()
        and top_k(vectors, vectors.limit(0), 5).isEmpty()
    )


def test_job_matches_reference_sql(spark, recorded_dir):
    assert_matches_sql(
        plans.nearest_embeddings(spark, recorded_dir),
        plans.NEAREST_EMBEDDINGS_SQL,
        recorded_dir,
    )
