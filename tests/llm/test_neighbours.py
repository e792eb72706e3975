"""Tests for cross-polytope LSH hash functions and for recall against brute-force cosine search."""

from collections import defaultdict

import numpy as np
import pytest

from sproutline.llm import queries
from sproutline.llm.neighbours import (
    LshIndexConfig,
    CrossPolytopeHasher,
    hadamard_transform,
    nearest_neighbours,
)
from tests.llm.samples import make_invalid_vectors, make_embeddings, with_dirty_rows
from tests.support import read_rows, collect_sorted_rows


def normalise(vectors):
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_neighbours(vectors, query_ids, k=5):
    unit_vectors = normalise(vectors)
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            i
            for i in np.argsort(-similarities, kind="stable").tolist()
            if i != query_id
        ]
        yield query_id, ranked_ids[:k]


def validate_and_compute_recall(neighbours_df, vectors, query_ids, k=5):
    """Validate ranks, ordering and scores, then return recall@k."""
    neighbours_by_query = defaultdict(list)
    unit_vectors = normalise(vectors)
    for query_id, rank, vec_id, score in collect_sorted_rows(
        neighbours_df, "query_id", "rank", "vec_id", "score"
    ):
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-14
        )
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
    assert list(neighbours_by_query) == list(query_ids)
    assert all(
        len(neighbours) == k and neighbours == sorted(set(neighbours))
        for neighbours in neighbours_by_query.values()
    )
    ground_truth = brute_force_neighbours(vectors, query_ids, k)
    return np.mean(
        [
            neighbour_id in expected_ids
            for query_id, expected_ids in ground_truth
            for _, neighbour_id in neighbours_by_query[query_id]
        ]
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for size in (1, 2, 4, 8, 16):
        assert hadamard_transform(np.eye(size)) == pytest.approx(matrix)
        matrix = np.kron([[1, 1], [1, -1]], matrix) / np.sqrt(2)


@pytest.mark.parametrize("count", [1, 7, 60, 2_000])
def test_probes_select_lowest_cost_buckets_including_primary_bucket(count):
    points = normalise(np.random.default_rng(0).normal(size=(20, 6)))
    hasher = CrossPolytopeHasher(tables=2, bits=10, seed=1)
    probes = hasher.probes(points, count).reshape(20, 2, -1)
    for table in range(2):
        costs = np.zeros((20, 1))
        for similarities in hasher._closeness(points, table):
            squared_gaps = (similarities.max(axis=1, keepdims=True) - similarities) ** 2
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(20, -1)
        assert (
            hasher.buckets(points)[:, table] == 1024 * table + costs.argmin(axis=1)
        ).all()
        probe_costs = np.take_along_axis(costs, probes[:, table] - 1024 * table, axis=1)
        assert np.allclose(np.sort(probe_costs), np.sort(costs)[:, :count], atol=1e-5)
        assert (np.diff(probes[:, table]) > 0).all()


def test_similar_vectors_collide_more_often_than_random_vectors():
    rng = np.random.default_rng(0)
    points, noise = rng.normal(size=(2, 500, 48))
    buckets = [
        CrossPolytopeHasher(8, 12, 0).buckets(normalise(vectors))
        for vectors in (points, points + noise / 4, noise)
    ]
    assert (
        (buckets[0] == buckets[1]).mean()
        > 0.25
        > 0.002
        > (buckets[0] == buckets[2]).mean()
    )


def test_tiling_skewed_buckets_preserves_results(spark):
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(rng.normal(size=(150, 24)), 10, axis=0)
        + rng.normal(size=(1_500, 24)) / 5
    )
    near_duplicates = vectors[0] + rng.normal(size=(700, 24)) / 100
    vectors = np.vstack(
        [vectors, near_duplicates, np.tile(vectors[50], (800, 1))]
    ).astype(np.float32)
    vectors = rng.permutation(vectors)
    df = make_embeddings(spark, vectors)
    query_ids = range(0, 3_000, 10)
    untiled_df, tiled_df = (
        nearest_neighbours(
            df, df.filter("vec_id % 10 = 0"), 5, LshIndexConfig(tile_rows=size)
        )
        for size in (10**6, 250)
    )
    assert validate_and_compute_recall(untiled_df, vectors, query_ids) >= 0.95
    assert collect_sorted_rows(tiled_df) == collect_sorted_rows(untiled_df)


def test_search_compensates_for_insufficient_probes(spark):
    vectors = np.random.default_rng(2).normal(size=(120, 8)).astype(np.float32)
    df = make_embeddings(spark, vectors)
    config = LshIndexConfig(tables=1, bucket_rows=8, aimed_recall=0.6)
    actual = nearest_neighbours(df, df, 5, config)
    assert (
        validate_and_compute_recall(actual, vectors, range(120)) >= 0.9
        and actual.first().recall >= 0.95
    )


def test_handles_ties_extreme_magnitudes_and_invalid_rows(spark):
    valid_vectors = [
        [1, 0, 0],
        [2, 0, 0],
        [1e300, 0, 0],
        [0, 1e-300, 0],
        [-1, 0, 0],
        [1, 0, 0],
    ]
    vectors = [list(map(float, vector)) for vector in valid_vectors] + [
        [0.0, -0.0, 0.0],
        *make_invalid_vectors(3),
    ]
    df = with_dirty_rows(make_embeddings(spark, vectors, kind="double"), "vec_id")
    actual = collect_sorted_rows(
        nearest_neighbours(df, df, 9), "query_id", "rank", "vec_id", "score"
    )
    assert [row[2:] for row in actual if row[0] == 1] == [
        (0, 1),
        (2, 1),
        (5, 1),
        (3, 0),
        (4, -1),
    ]
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(6) for rank in range(1, 6)
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [None, [0.0]]])
def test_returns_no_rows_when_no_neighbours_exist(spark, vectors):
    actual = nearest_neighbours(
        make_embeddings(spark, vectors), make_embeddings(spark, vectors)
    )
    assert actual.isEmpty() and actual.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_query_meets_recall_target_on_full_table(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = [row["embedding"] for row in rows]
    actual = queries.nearest_embeddings(spark, medium_dir)
    assert validate_and_compute_recall(actual, vectors, range(0, len(rows), 50)) >= 0.9
