"""A ball tree over one block of integer points, built middle-out from anchors (Moore 2000).

Each node covers a contiguous range of the tree's points and caches their sum. When searching for
each point's nearest codebook entry, a node inherits its parent's candidates and prunes those that
cannot be nearest to any point in its ball. Once a single candidate remains, all of the node's
points are assigned to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Widen the pruning bound by more than its rounding error, so tied entries are never pruned.
_ROUNDING_MARGIN = 1 + 1e-9
# Header column indices of a node row; the pivot and sum follow. Leaves have child indices of 0.
_START, _END, _LEFT, _RIGHT, _SQUARED_RADIUS, _HEAD = range(6)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class _BallNode(NamedTuple):
    rows: np.ndarray
    total: np.ndarray
    pivot: np.ndarray
    squared_radius: int
    children: tuple[_BallNode, ...]


def _make_node(points: np.ndarray, rows: np.ndarray, *children: _BallNode) -> _BallNode:
    node_points = points[rows]
    total = node_points.sum(axis=0)
    pivot = total // len(rows)
    return _BallNode(
        rows, total, pivot, int(squared_norms(node_points - pivot).max()), children
    )


def partition_by_anchors(points: np.ndarray, max_anchors: int) -> list[np.ndarray]:
    """Partition points among up to ``max_anchors`` anchors and return each group's row indices.

    Uses farthest-first traversal: the point farthest from its anchor becomes the next anchor, and
    points closer to it are reassigned. By the triangle inequality, points within half the
    distance from their current anchor to the new one can be skipped.
    """
    anchors, labels = [0], np.zeros(len(points), int)
    sq_dists = squared_norms(points - points[0])
    while len(anchors) < max_anchors and sq_dists[farthest := sq_dists.argmax()]:
        sq_half_dists = squared_norms(points[anchors] - points[farthest]) // 4
        candidates = np.flatnonzero(sq_dists > sq_half_dists[labels])
        new_sq_dists = squared_norms(points[candidates] - points[farthest])
        is_closer = new_sq_dists < sq_dists[candidates]
        labels[candidates[is_closer]], sq_dists[candidates[is_closer]] = (
            len(anchors),
            new_sq_dists[is_closer],
        )
        anchors.append(farthest)
    return np.split(
        np.argsort(labels, kind="stable"), np.cumsum(np.bincount(labels))[:-1]
    )


def _merge_nodes(points: np.ndarray, nodes: list[_BallNode]) -> _BallNode:
    """Build a subtree by repeatedly merging the two nodes with the smallest enclosing ball."""
    pivots = np.array([node.pivot for node in nodes], float)
    radii = np.sqrt([float(node.squared_radius) for node in nodes])

    def compute_merge_costs(i: int) -> np.ndarray:
        diameters = np.sqrt(squared_norms(pivots - pivots[i])) + radii + radii[i]
        diameters[i] = np.inf
        return diameters

    cost_matrix = np.array([compute_merge_costs(i) for i in range(len(nodes))])
    for _ in range(len(nodes) - 1):
        i, j = divmod(int(cost_matrix.argmin()), len(nodes))
        pair = nodes[i], nodes[j]
        nodes[i] = _make_node(
            points, np.concatenate([node.rows for node in pair]), *pair
        )
        pivots[i], radii[i] = nodes[i].pivot, math.sqrt(nodes[i].squared_radius)
        radii[j] = cost_matrix[j] = cost_matrix[:, j] = np.inf
        cost_matrix[i] = cost_matrix[:, i] = compute_merge_costs(i)
    return nodes[i]


def _build_middle_out(
    points: np.ndarray, rows: np.ndarray, leaf_size: int
) -> _BallNode:
    """Partition rows by anchor, recursively build a subtree per group, then merge bottom-up."""
    max_anchors = min(math.isqrt(len(rows)) + 1, math.ceil(len(rows) / leaf_size))
    if (
        max_anchors == 1
        or len(groups := partition_by_anchors(points[rows], max_anchors)) == 1
    ):
        return _make_node(points, rows)
    return _merge_nodes(
        points, [_build_middle_out(points, rows[group], leaf_size) for group in groups]
    )


class Codebook:
    """Code vectors and their pairwise distances. Among duplicates, only the first is a candidate."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.squares = squared_norms(entries)
        self.gaps = np.sqrt([squared_norms(entries - entry) for entry in entries])
        self.candidates = np.unique((self.gaps == 0).argmax(axis=1))

    def nearest(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each point's nearest candidate, breaking ties by candidate order."""
        entries = self.entries[candidates].T
        sq_norms = self.squares[candidates]
        # Doubles are much faster, and exact as long as no partial sum reaches 2 ** 53.
        if max(sq_norms.max(), squared_norms(points).max()) < 2**50:
            points = points.astype(float)
            entries = entries.astype(float)
        return candidates[(sq_norms - (2 * points) @ entries).argmin(axis=1)]


class BallTree(NamedTuple):
    """A flat ball tree: ``points`` in tree order, their input ``rows``, and nodes in ``balls``."""

    points: np.ndarray
    rows: np.ndarray
    balls: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> BallTree:
        root = _build_middle_out(points, np.arange(len(points)), leaf_size)
        queue, flat_nodes = [(root, 0)], []
        for node, start in queue:
            child_indices = (len(queue), len(queue) + 1) if node.children else (0, 0)
            header = start, start + len(node.rows), *child_indices, node.squared_radius
            flat_nodes.append(np.concatenate([header, node.pivot, node.total]))
            for child in node.children:
                queue.append((child, start))
                start += len(child.rows)
        return cls(points[root.rows], root.rows, np.array(flat_nodes))

    def owners(
        self, codebook: Codebook
    ) -> Iterator[tuple[np.ndarray, int | np.ndarray]]:
        """Yield ``(node, assignment)`` pairs that cover every point exactly once.

        The assignment is one entry index for the whole node, or one per point for a leaf that
        still has several candidates.
        """
        dim = self.points.shape[1]
        stack = [(0, codebook.candidates)]
        while stack:
            node_index, candidates = stack.pop()
            node = self.balls[node_index]
            sq_dists = squared_norms(
                codebook.entries[candidates] - node[_HEAD : _HEAD + dim]
            )
            closest = sq_dists.argmin()
            # Prune an entry if the whole ball lies on the closest entry's side of their bisector.
            diameter = 2 * _ROUNDING_MARGIN * math.sqrt(node[_SQUARED_RADIUS])
            entry_dists = codebook.gaps[candidates[closest]][candidates]
            remaining = candidates[
                sq_dists - sq_dists[closest] <= diameter * entry_dists
            ]
            if len(remaining) == 1 or not diameter:
                yield node, int(candidates[closest])
            elif node[_LEFT]:
                stack += [(node[_LEFT], remaining), (node[_RIGHT], remaining)]
            else:
                yield node, codebook.nearest(
                    self.points[node[_START] : node[_END]], remaining
                )

    def tally(self, codebook: Codebook) -> np.ndarray:
        """Return one row per entry: the count of its assigned points, followed by their sum."""
        dim = self.points.shape[1]
        cluster_stats = np.zeros((len(codebook.entries), 1 + dim), np.int64)
        leaf_labels = np.full(len(self.points), -1)
        for node, assignment in self.owners(codebook):
            if isinstance(assignment, int):
                cluster_stats[assignment, 0] += node[_END] - node[_START]
                cluster_stats[assignment, 1:] += node[_HEAD + dim :]
            else:
                leaf_labels[node[_START] : node[_END]] = assignment
        leaf_rows = np.flatnonzero(leaf_labels >= 0)
        np.add.at(
            cluster_stats,
            leaf_labels[leaf_rows],
            np.insert(self.points[leaf_rows], 0, 1, axis=1),
        )
        return cluster_stats

    def assign(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and the squared distance to it, in input order."""
        labels = np.zeros(len(self.points), int)
        for node, assignment in self.owners(codebook):
            labels[node[_START] : node[_END]] = assignment
        input_order = np.argsort(self.rows)
        return (
            labels[input_order],
            squared_norms(self.points - codebook.entries[labels])[input_order],
        )
