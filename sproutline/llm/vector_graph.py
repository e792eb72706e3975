"""Vamana graph index (Subramanya et al. 2019) for one shard of unit vectors, built within a task.

A graph has one row of neighbours per point, padded with -1. Searches are vectorised across queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sproutline.llm.arrays import flatten

_POINTS_PER_BATCH = 256
_MAX_VALUES_PER_BATCH = 1 << 20


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-dimension vectors to a float64 matrix of L2-normalised rows."""
    vectors = flatten(column)[0].astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pair_cosines(left: np.ndarray, right: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the cosine similarity for each ``(left index, right index)`` row of ``pairs``."""
    chunks = np.array_split(
        pairs, len(pairs) * left.shape[1] // _MAX_VALUES_PER_BATCH + 1
    )
    return np.concatenate(
        [np.vecdot(left[chunk[:, 0]], right[chunk[:, 1]]) for chunk in chunks]
    )


def spherical_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return spherical k-means centroids. Random tie-breaking spreads duplicates over clusters."""
    centroids = points[
        rng.choice(len(points), n_clusters, replace=len(points) < n_clusters)
    ]
    noise = 1e-12 * rng.random((len(points), n_clusters))
    for _ in range(8):
        sums = (
            np.eye(n_clusters)[(points @ centroids.T + noise).argmax(axis=1)].T @ points
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_medoids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the indices of the points nearest the centroids, for use as search entry points."""
    return np.unique(
        (spherical_kmeans(points, n_clusters, rng) @ points.T).argmax(axis=1)
    )


def to_adjacency_lists(adjacency: np.ndarray, max_degree: int) -> np.ndarray:
    """Convert a boolean adjacency matrix to padded lists of at most ``max_degree`` neighbours."""
    neighbours = np.argsort(~adjacency, axis=1, kind="stable")[:, :max_degree]
    return np.where(np.take_along_axis(adjacency, neighbours, axis=1), neighbours, -1)


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest points found for each query by greedy best-first search."""
    best = np.full((len(queries), beam_width), -1)
    cosines = np.full(best.shape, -np.inf, np.float32)
    is_unexpanded = np.zeros(best.shape, bool)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        new_cosines = np.where(
            is_new, (points[candidates] @ queries[active, :, None])[:, :, 0], -np.inf
        )
        order = np.argsort(-np.hstack([cosines[active], new_cosines]), axis=1)[
            :, :beam_width
        ]
        for state, updates in (
            (best, candidates),
            (cosines, new_cosines),
            (is_unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], updates]), order, axis=1
            )
        active = active[is_unexpanded[active].any(axis=1)]
        nearest = is_unexpanded[active].argmax(axis=1)
        is_unexpanded[active, nearest] = False
        candidates = graph[best[active, nearest]]
    return np.where(np.isfinite(cosines), best, -1)


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, alpha: float, max_degree: int
) -> np.ndarray:
    """Prune each point's candidates to at most ``max_degree`` neighbours.

    Repeatedly selects the nearest remaining candidate, then drops candidates that are more than
    ``alpha`` times closer to it than to the point.
    """
    graph = np.full((len(points), max_degree), -1)
    for nodes in np.array_split(
        np.arange(len(points)), len(points) // _POINTS_PER_BATCH + 1
    ):
        candidate_ids = candidates[nodes]
        rows = np.arange(len(nodes))
        vectors = points[candidate_ids]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        scaled_pair_dists = alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
        node_dists = 1 - (vectors @ points[nodes, :, None])[:, :, 0]
        node_dists[(candidate_ids < 0) | (candidate_ids == nodes[:, None])] = np.inf
        for slot in range(max_degree):
            nearest = node_dists.argmin(axis=1)
            selected = candidate_ids[rows, nearest]
            graph[nodes, slot] = np.where(
                np.isfinite(node_dists[rows, nearest]), selected, -1
            )
            node_dists[
                (scaled_pair_dists[rows, nearest] < node_dists)
                | (candidate_ids == selected[:, None])
            ] = np.inf
    return graph


def build_graph(
    points: np.ndarray,
    max_degree: int,
    beam_width: int,
    alpha: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Build a Vamana graph by refining a random graph in two passes.

    Each pass searches for every point, prunes, adds reverse edges and prunes again.
    """
    graph = rng.integers(len(points), size=(len(points), max_degree))
    entry_points = np.tile(find_medoids(points, 1, rng), (len(points), 1))
    entry_points = np.column_stack([entry_points, np.arange(len(points))])
    for pass_alpha in (1.0, alpha):
        candidates = greedy_search(points, graph, points, entry_points, beam_width)
        graph = robust_prune(
            points, np.hstack([graph, candidates]), pass_alpha, max_degree
        )
        adjacency = np.zeros((len(points), len(points) + 1), bool)
        np.put_along_axis(adjacency, graph, True, axis=1)
        reverse_graph = to_adjacency_lists(adjacency[:, :-1].T, max_degree)
        graph = robust_prune(
            points, np.hstack([graph, reverse_graph]), pass_alpha, max_degree
        )
    return graph


def range_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return ``(query, point)`` pairs with a cosine similarity of at least ``min_cosine``.

    Runs a breadth-first search from the ``seeds`` found by greedy search, following the edges of
    every in-range point in both directions until no new points are found. The number of results
    is not capped.
    """
    undirected = (adjacency | adjacency.T).astype(np.float32)
    seen = np.zeros((len(queries), len(points)), bool)
    pairs = np.column_stack([np.nonzero(seeds >= 0)[0], seeds[seeds >= 0]])
    matches = [pairs[:0]]
    while len(pairs):
        seen[pairs[:, 0], pairs[:, 1]] = True
        pairs = pairs[pair_cosines(queries, points, pairs) >= min_cosine]
        matches.append(pairs)
        active, row_idx = np.unique(pairs[:, 0], return_inverse=True)
        frontier = np.zeros((len(active), len(points)), np.float32)
        frontier[row_idx, pairs[:, 1]] = 1
        pairs = np.argwhere((frontier @ undirected > 0) & ~seen[active])
        pairs[:, 0] = active[pairs[:, 0]]
    return np.concatenate(matches)
