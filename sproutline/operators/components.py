"""Connected components for graphs of any size, degree and diameter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.operators.joins import look_up
from sproutline.sources.storage import materialize

# Number of Arrow batches of edges a task merges at a time, which bounds its memory use.
_BATCHES_PER_MERGE = 100


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest linking each node to the smallest in its component."""
    codes, nodes = pd.factorize(np.concatenate([left, right]), sort=True)
    endpoints = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]


def _merge_partition_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce a partition's edges to stars before the shuffle, like a map-side combine."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pd.concat(chunk)
        nodes, parents = star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pd.DataFrame({"node": nodes, "parent": parents})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, has_parent)")
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("up"), F.count("*").alias("all")
    )
    return degrees.where("up = 1 AND all > 1").isEmpty()


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return look_up(edges, min_parents, join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    with_grandparent = _with_min_parent(edges, "parent")
    return with_grandparent.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_parent = _with_min_parent(edges, "node")
    relinked = with_min_parent.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return relinked.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` has two columns of the same orderable type. Each task first merges its local edges,
    so it helps to partition related edges together. Components that span partitions are merged by
    the alternating star algorithm (Kiveris et al. 2014), whose iteration count is logarithmic in
    the longest chain. Each iteration is materialized, and none collects all of a node's neighbours
    in one task.
    """
    edges = edges.toDF("node", "parent")
    edges = materialize(edges.mapInPandas(_merge_partition_edges, edges.schema))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
