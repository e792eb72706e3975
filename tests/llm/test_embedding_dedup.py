"""Test near-duplicate vector detection against the full cosine similarity matrix."""

from dataclasses import replace

import numpy as np
import pytest

from sproutline.llm import embedding_dedup, queries
from sproutline.llm.embedding_dedup import GraphIndexConfig, near_duplicate_vectors
from sproutline.llm.vector_graph import (
    build_graph,
    greedy_search,
    find_medoids,
    robust_prune,
)
from sproutline.sources.tables import create_small_df
from tests.llm.samples import with_dirty_rows
from tests.support import read_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalise(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_components(points, labels):
    points = normalise(np.asarray(points, np.float32).astype(float))
    adjacency = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    roots = np.arange(len(points))
    while (
        roots != (next_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
    ).any():
        roots = next_roots
    return adjacency.sum(axis=1) - 1, roots


def generate_near_duplicates(rng):
    """Generate random vectors, pairs around the threshold, a dense cluster and exact duplicates."""
    base = normalise(rng.normal(size=(900, 24)))
    perturbed = base[:300] + rng.normal(size=(300, 24)) * rng.uniform(
        0.01, 0.05, (300, 1)
    )
    cluster = base[-1] + rng.normal(size=(500, 24)) * 0.01
    points = np.concatenate([base, perturbed, cluster, [perturbed[0]] * 40])
    return rng.permutation(points), (rng.random(len(points)) < 0.15).astype(int)


def make_vectors_df(spark, points, labels):
    return create_small_df(
        spark, zip(range(len(points)), points.tolist(), labels.tolist()), VECTOR_SCHEMA
    )


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = robust_prune(points, np.tile([0, 1, 1, 2, 3, -1], (4, 1)), 1.2, 3)
    assert graph[0].tolist() == [1, 3, -1]


def test_greedy_search_from_medoids_finds_nearest_neighbour():
    rng = np.random.default_rng(0)
    points, query_points = (
        normalise(rng.normal(size=(count, 16))).astype(np.float32)
        for count in (800, 200)
    )
    graph = build_graph(points, 16, 24, 1.2, rng)
    neighbours = greedy_search(
        points, graph, query_points, np.tile(find_medoids(points, 4, rng), (200, 1)), 24
    )
    assert (neighbours[:, 0] == (query_points @ points.T).argmax(axis=1)).mean() > 0.95


def test_recall_over_many_small_shards(spark):
    points, labels = generate_near_duplicates(np.random.default_rng(1))
    links, roots = brute_force_components(points, labels)
    actual = near_duplicate_vectors(
        make_vectors_df(spark, points, labels), index=GraphIndexConfig(shard_size=128)
    )
    ids, actual_links, actual_roots, is_kept, recall = map(
        np.array, zip(*collect_sorted_rows(actual))
    )
    assert (actual_links <= links).all() and (roots[actual_roots] == roots).all()
    assert np.mean(actual_links[links > 0] / links[links > 0]) > 0.97
    assert (actual_roots == roots).mean() > 0.99 and (
        is_kept == (ids == actual_roots)
    ).all()
    assert actual_links.sum() % 2 == 0 and recall[0] >= 0.95


def test_audit_triggers_retry_when_recall_is_low(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = normalise(rng.normal(size=(300, 24)))
    points = np.concatenate([base, base + rng.normal(size=(300, 24)) * 0.03])
    vectors = make_vectors_df(spark, points, np.zeros(600, int))
    weak_config = GraphIndexConfig(
        shard_size=200, sample_rows=40, probes=1, least_recall=0.93
    )
    assert near_duplicate_vectors(vectors, index=weak_config).first().recall >= 0.93
    first_attempt = collect_sorted_rows(
        near_duplicate_vectors(vectors, index=replace(weak_config, least_recall=0))
    )
    true_recall = (
        sum(row[1] for row in first_attempt)
        / brute_force_components(points, np.zeros(600))[0].sum()
    )
    assert first_attempt[0][-1] == pytest.approx(true_recall) and true_recall < 0.93
    monkeypatch.setattr(embedding_dedup, "_MOST_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="recall of only"):
        near_duplicate_vectors(vectors, index=weak_config)


def test_audit_sample_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_ROWS_PER_TASK", 40)
    points = spark.range(1000).selectExpr(
        "id AS vec_id", "'all' AS shard", "array(id + 1D, 0D) AS vector", "2L AS copies"
    )
    ground_truth = embedding_dedup._compute_ground_truth(
        points, 0.98, GraphIndexConfig(audit_rows=5)
    ).collect()
    assert 30 < len(ground_truth) < 70 and {row.expected for row in ground_truth} == {
        2 * 999
    }


def test_recall_is_not_inflated_by_dense_cluster_and_is_none_without_links(spark):
    ground_truth = spark.range(102).selectExpr(
        "id AS vec_id", "if(id < 100, 99, 1) AS expected"
    )
    ground_truth = ground_truth.selectExpr("*", "expected AS partners")
    counts = spark.range(100).selectExpr("id AS vec_id", "99 AS links")
    assert embedding_dedup._measure_recall(counts, ground_truth) == 0
    assert embedding_dedup._measure_recall(counts, ground_truth.limit(0)) is None


def test_links_are_counted_once_across_shards(spark, monkeypatch):
    # 1 finds 0 but not vice versa; 2 and 3 share only a secondary shard; 4 and 5 share two shards.
    routes = ["a", "bca", "df", "ef", "gh", "hg"]
    rows = [
        (i, 1, *probe) for i, route in enumerate(routes) for probe in enumerate(route)
    ]
    probes = create_small_df(
        spark, rows, "vec_id bigint, copies bigint, rank int, shard string"
    )
    monkeypatch.setattr(embedding_dedup, "_visits", lambda *_: probes)
    points = np.repeat(np.eye(3), 2, axis=0) + 0.01 * np.arange(6)[:, None]
    actual = near_duplicate_vectors(make_vectors_df(spark, points, np.zeros(6, int)))
    assert collect_sorted_rows(actual) == [
        (i, 1, i - i % 2, i % 2 == 0, 1.0) for i in range(6)
    ]


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(vector, 1) for vector in invalid * 2] + [([1.0, 0.0], None)] * 2
    singletons += [
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
        ([-1.0, 0.0], 1),
        ([1.0, 0.21], 1),
    ]
    linked = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, -0.0],
        [3e38, 0.0],
        [1e-40, 0.0],
        [1.0, -0.2],
    ]
    rows = [
        (i, *row)
        for i, row in enumerate([(vector, 1) for vector in linked] + singletons)
    ]
    actual = near_duplicate_vectors(
        with_dirty_rows(create_small_df(spark, rows, VECTOR_SCHEMA), "vec_id")
    )
    assert collect_sorted_rows(actual, *RESULT_COLUMNS) == [
        (i, 5, 0, i == 0) if i < len(linked) else (i, 0, i, True)
        for i in range(len(rows))
    ]


def test_parallel_vectors_stay_fully_linked_across_shards(spark):
    points = np.arange(1.0, 151)[:, None] * [1, 2]
    actual = near_duplicate_vectors(
        make_vectors_df(spark, points, np.zeros(150, int)), 0.98, GraphIndexConfig(64)
    )
    assert set(collect_sorted_rows(actual, "n_links", "component_id")) == {(149, 0)}


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(create_small_df(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_similar_embeddings_matches_brute_force_on_full_table(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    labels = np.array([row["label"] for row in rows])
    links, _ = brute_force_components([row["embedding"] for row in rows], labels)
    actual = collect_sorted_rows(
        queries.similar_embeddings(spark, medium_dir), "vec_id", "n_links"
    )
    assert actual == [(row["vec_id"], count) for row, count in zip(rows, links)]
