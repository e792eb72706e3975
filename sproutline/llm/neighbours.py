"""Approximate cosine nearest-neighbour search with cross-polytope LSH (Andoni et al. 2015).

Each hash table assigns every vector to one *bucket*. A query *probes* the buckets most likely to
contain its neighbours and is scored exactly against all of their vectors. Buckets with a common id
prefix form a *shard*, and a query is sent to a shard once however many of its buckets it probes.
Each shard's vectors and queries are salted into *tiles* of bounded size, so that a skewed bucket
cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.llm.arrays import to_list_array, flatten, owners
from sproutline.llm.corpus import deduplicate_by_id, seeded_uniform
from sproutline.llm.vectors import (
    matrix_to_column,
    column_to_matrix,
    is_whole,
    rebatch,
    filter_valid_vectors,
)
from sproutline.operators.joins import explode_salts, assign_salt, salt_count
from sproutline.sources.storage import keeps_only_its_result, materialize

_NUM_ROTATIONS = 3
_SHARD_BITS = 8
_MAX_VALUES_PER_BATCH = 1 << 20
# Well above the floating-point difference between cosines from a matrix product and pairwise ones.
_ROUNDING_TOLERANCE = 1e-11

_IS_NONZERO_VECTOR = "exists(embedding, x -> x != 0)"
_PROBES_SCHEMA = "array<struct<shard: bigint, buckets: array<bigint>>>"
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class LshIndexConfig:
    """LSH index parameters and recall targets.

    Each of the ``tables`` has about one bucket per ``bucket_rows`` vectors. Ground truth is
    computed by brute force for at most ``sample_rows`` queries. Half of them are used to tune the
    probe count for ``aimed_recall``; the held-out half must reach ``least_recall``.
    ``tile_rows`` bounds both the vectors and the queries per tile and does not affect results.
    """

    tables: int = 12
    bucket_rows: int = 64
    sample_rows: int = 1_000
    aimed_recall: float = 0.98
    least_recall: float = 0.95
    tile_rows: int = 25_000
    seed: int = 0


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column, whose length must be a power of 2."""
    size = len(columns)
    columns = np.array(columns, order="C")
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(size >> (level + 1), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return columns / math.sqrt(size)


def _rescale_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two so that squaring cannot overflow. Preserves cosines."""
    vectors = column_to_matrix(column)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """Cross-polytope hash functions for ``tables`` hash tables of ``2 ** bits`` buckets each.

    Each function rotates a vector with random sign flips and Hadamard transforms, then hashes it
    to the nearest signed axis. A bucket id concatenates the table index with as many hash values
    as are needed to fill ``bits``; the last function uses only the axes that fit in the bits left.
    """

    tables: int
    bits: int
    seed: int

    @property
    def shard_bits(self) -> int:
        """Number of low bucket id bits that vary within a shard. A shard never spans tables."""
        return min(self.bits, _SHARD_BITS)

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto the signed axes of each hash function in a table."""
        padded_dim = 1 << (unit_vectors.shape[1] - 1).bit_length()
        rng = np.random.default_rng([self.seed, table])
        remaining_bits = self.bits
        columns = np.zeros((padded_dim, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        while remaining_bits:
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (_NUM_ROTATIONS, padded_dim, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            axes = rotated[: 1 << (remaining_bits - 1)]
            remaining_bits -= len(axes).bit_length()
            yield np.vstack([axes, -axes]).T

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        bucket_ids = np.tile(np.arange(self.tables), (len(unit_vectors), 1))
        for table, bucket in enumerate(bucket_ids.T):
            for projections in self._closeness(unit_vectors, table):
                bucket[:] = bucket * projections.shape[1] + projections.argmax(axis=1)
        return bucket_ids

    def probes(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` lowest-cost buckets per table, sorted by bucket id.

        The cost of an axis is the squared difference between its projection and the largest one.
        """
        table_probes = []
        for table in range(self.tables):
            buckets, costs = np.full((len(unit_vectors), 1), table), np.zeros(
                (len(unit_vectors), 1), np.float32
            )
            for projections in self._closeness(unit_vectors, table):
                axes = np.argsort(-projections, axis=1, kind="stable")[:, :count]
                top_projections = np.take_along_axis(projections, axes, axis=1)
                # Prune: the i-th best prefix with the j-th best axis ranks no better than i * j.
                ranks = [np.arange(1, arr.shape[1] + 1) for arr in (costs, axes)]
                prefix_idx, axis_idx = np.nonzero(np.outer(*ranks) <= count)
                costs = (
                    costs[:, prefix_idx]
                    + (top_projections[:, :1] - top_projections[:, axis_idx]) ** 2
                )
                best_idx = np.argsort(costs, axis=1, kind="stable")[:, :count]
                buckets = (
                    buckets[:, prefix_idx] * projections.shape[1] + axes[:, axis_idx]
                )
                buckets, costs = (
                    np.take_along_axis(arr, best_idx, axis=1)
                    for arr in (buckets, costs)
                )
            table_probes.append(np.sort(buckets, axis=1))
        return np.hstack(table_probes)


class _Reranker:
    """Tracks the top ``count`` candidate vectors for each query by exact cosine similarity."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table | pa.RecordBatch, count: int
    ):
        self.query_ids = queries["query_id"].to_numpy()
        self.ids = candidates["vec_id"].to_numpy()
        self.queries = _rescale_vectors(queries["embedding"])
        self.vectors = _rescale_vectors(candidates["embedding"])
        self.unit_queries, self.unit_vectors = _l2_normalise(
            self.queries
        ), _l2_normalise(self.vectors)
        self.count = count
        self.best = np.full((len(self.queries), count), -2.0)
        self.found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self.pending = 0

    def compare(self, query_indices: np.ndarray, rows: slice) -> None:
        """Score distinct queries against a slice of vectors and buffer potential top-k matches."""
        chunk_size = _MAX_VALUES_PER_BATCH // (rows.stop - rows.start) + 1
        for chunk in (
            query_indices[start : start + chunk_size]
            for start in range(0, len(query_indices), chunk_size)
        ):
            cosines = self.unit_queries[chunk] @ self.unit_vectors[rows].T
            cosines[self.query_ids[chunk, None] == self.ids[rows]] = -3
            merged_scores = np.hstack([self.best[chunk], cosines])
            self.best[chunk] = np.partition(merged_scores, -self.count, axis=1)[
                :, -self.count :
            ]
            query_idx, vector_idx = np.nonzero(
                cosines >= self.best[chunk, :1] - _ROUNDING_TOLERANCE
            )
            self.found.append(
                (
                    chunk[query_idx],
                    rows.start + vector_idx,
                    cosines[query_idx, vector_idx],
                )
            )
            self.pending += len(query_idx)
            if self.pending > _MAX_VALUES_PER_BATCH:
                self._settle()

    def _settle(self) -> None:
        """Rescore each pair individually, so scores do not depend on tiling, and keep the top k."""
        query_idx, vector_idx, scores = map(np.concatenate, zip(*self.found))
        keep_mask = scores >= self.best[query_idx, 0] - _ROUNDING_TOLERANCE
        query_idx, vector_idx, scores = (
            query_idx[keep_mask],
            vector_idx[keep_mask],
            scores[keep_mask],
        )
        chunk_size = _MAX_VALUES_PER_BATCH // self.vectors.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(scores), chunk_size)
        ):
            left = self.queries[query_idx[chunk]]
            right = self.vectors[vector_idx[chunk]]
            scores[chunk] = (left * right).sum(axis=1) / (
                _l2_norms(left) * _l2_norms(right)
            )
        order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.count]
        self.found, self.pending = [
            (query_idx[top_k], vector_idx[top_k], scores[top_k])
        ], 0

    def finds(self) -> pa.Table:
        self._settle()
        query_idx, vector_idx, scores = self.found[0]
        id_columns = {
            "query_id": self.query_ids[query_idx],
            "vec_id": self.ids[vector_idx],
        }
        return pa.table(id_columns | {"score": scores})


def _top_k_per_query(candidates: DataFrame, count: int) -> DataFrame:
    """Return the top distinct candidates per query. Each task prunes its rows before shuffling."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return materialize(ranked.filter(F.col("rank") <= count).distinct())


def _compute_ground_truth(points: DataFrame, sample: pa.Table, count: int) -> DataFrame:
    """Compute exact nearest neighbours for a bounded sample of queries by brute force."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            reranker = _Reranker(sample, batch, count)
            reranker.compare(np.arange(len(sample)), slice(0, len(batch)))
            yield from reranker.finds().to_batches()

    return _top_k_per_query(
        points.select("vec_id", "embedding").mapInArrow(
            score_batches, _CANDIDATE_SCHEMA
        ),
        count,
    )


def _assign_buckets(
    points: DataFrame, hasher: CrossPolytopeHasher, dimensions: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _MAX_VALUES_PER_BATCH // (8 * dimensions) + 1):
            buckets = hasher.buckets(
                _l2_normalise(_rescale_vectors(batch["embedding"]))
            )
            yield batch.append_column("buckets", matrix_to_column(buckets))

    return materialize(
        points.mapInArrow(
            hash_batches, f"{points.schema.toDDL()}, buckets array<bigint>"
        )
    )


def _visits(
    queries: DataFrame, hasher: CrossPolytopeHasher, num_probes: int, dimensions: int
) -> DataFrame:
    """Return one row per query and probed ``shard``, listing the ``buckets`` to probe in it."""
    batch_size = (
        _MAX_VALUES_PER_BATCH // max(hasher.tables * num_probes, 2 * dimensions) + 1
    )

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_size):
            buckets = hasher.probes(
                _l2_normalise(_rescale_vectors(batch["embedding"])), num_probes
            )
            shards = buckets >> hasher.shard_bits
            starts = np.flatnonzero(np.diff(shards, axis=1, prepend=-1))
            bucket_lists = to_list_array(
                buckets.ravel(), np.append(starts, buckets.size)
            )
            shard_probes = pa.StructArray.from_arrays(
                [shards.flat[starts], bucket_lists], ["shard", "buckets"]
            )
            offsets = np.searchsorted(
                starts, np.arange(len(batch) + 1) * buckets.shape[1]
            )
            yield batch.append_column("visits", to_list_array(shard_probes, offsets))

    probe_plan = materialize(
        queries.mapInArrow(
            plan_probes, f"{queries.schema.toDDL()}, visits {_PROBES_SCHEMA}"
        )
    )
    return probe_plan.select("query_id", "embedding", F.inline("visits"))


def _search_buckets(
    index_entries: DataFrame, shard_probes: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Return each query's nearest neighbours among the vectors in its probed buckets."""

    def search_tile(candidates: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(tile_queries):
            return pa.table({})
        candidates = candidates.sort_by("bucket")
        reranker = _Reranker(tile_queries, candidates, count)
        probed_buckets, offsets = flatten(tile_queries["buckets"])
        order = np.argsort(probed_buckets, kind="stable")
        buckets, bucket_starts = np.unique(
            candidates["bucket"].to_numpy(), return_index=True
        )
        starts, ends = (
            np.searchsorted(probed_buckets[order], buckets, side)
            for side in ("left", "right")
        )
        query_indices = owners(offsets)[order]
        for row_range, start, end in zip(
            pairwise([*bucket_starts, len(candidates)]), starts, ends
        ):
            reranker.compare(query_indices[start:end], slice(*row_range))
        return reranker.finds()

    vector_salt_counts, query_salt_counts = (
        df.groupBy("shard").agg(salt_count(F.count("*"), tile_rows).alias(name))
        for df, name in ((index_entries, "across"), (shard_probes, "down"))
    )
    salt_counts = materialize(vector_salt_counts.join(query_salt_counts, "shard"))

    def assign_tiles(
        df: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        df = df.join(salt_counts, "shard").withColumn(
            salt_col, assign_salt(F.col(salt_col), key)
        )
        return df.withColumn(replica_col, explode_salts(F.col(replica_col)))

    tile_keys = ["shard", "across", "down"]
    vector_tiles = assign_tiles(index_entries, "vec_id", "across", "down").groupBy(
        tile_keys
    )
    query_tiles = assign_tiles(shard_probes, "query_id", "down", "across").groupBy(
        tile_keys
    )
    return _top_k_per_query(
        vector_tiles.cogroup(query_tiles).applyInArrow(search_tile, _CANDIDATE_SCHEMA),
        count,
    )


def _estimate_probe_count(
    sample: pa.Table,
    ground_truth: pa.Table,
    hasher: CrossPolytopeHasher,
    target_recall: float,
) -> int:
    """Estimate the smallest probe count that reaches ``target_recall`` on the sampled queries."""
    unit_vectors = _l2_normalise(_rescale_vectors(sample["embedding"]))
    neighbour_buckets = column_to_matrix(ground_truth["buckets"], np.int64)
    query_ids = ground_truth["query_id"].to_numpy()
    misses = [
        neighbour_buckets[query_ids == query_id]
        for query_id in sample["query_id"].to_numpy()
    ]
    allowed_misses = (1 - target_recall) * sum(map(len, misses))
    num_probes = 0
    while not num_probes or sum(map(len, misses)) > allowed_misses:
        num_probes = min(num_probes + num_probes // 4 + 1, 2**hasher.bits)
        pending = np.flatnonzero([len(query_misses) for query_misses in misses])
        chunk_size = _MAX_VALUES_PER_BATCH // (hasher.tables * num_probes) + 1
        for chunk in (
            pending[start : start + chunk_size]
            for start in range(0, len(pending), chunk_size)
        ):
            for query_idx, probed_buckets in zip(
                chunk, hasher.probes(unit_vectors[chunk], num_probes)
            ):
                misses[query_idx] = misses[query_idx][
                    ~np.isin(misses[query_idx], probed_buckets).any(axis=1)
                ]
    return num_probes


def _measure_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float | None:
    joined = ground_truth.select("query_id", "vec_id").join(
        neighbours, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("try_divide(count(rank), count(*))").first()[0]


@keeps_only_its_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    index: LshIndexConfig = LshIndexConfig(),
) -> DataFrame:
    """Find the ``count`` nearest ``vectors`` for each query, excluding the query's own id.

    Both inputs have ``(vec_id, embedding)``. Returns ``(query_id, rank, vec_id, score, recall)``,
    where ``score`` is the double-precision cosine similarity and ties go to the smaller id.
    ``recall`` is measured against brute force on sampled queries held out from probe tuning. The
    probe count is doubled while recall is too low, and also for any query with too few results.
    Doubling eventually probes every bucket, so both retries converge.

    Duplicate vectors are detected by a 128-bit digest, and only those with the smallest ids are
    indexed, since the rest can never be returned. Vectors are skipped if they are null, empty or
    zero, contain a null or non-finite value, or do not have the most common dimension. Rows with a
    null id are dropped, rows are deduplicated by id, and other columns are ignored. A query with
    no other vector to match produces no rows.
    """
    valid_vectors = filter_valid_vectors(vectors)
    digest = [F.xxhash64(F.lit(seed), "embedding") for seed in range(2)]
    duplicate_rank = F.row_number().over(Window.partitionBy(digest).orderBy("vec_id"))
    points = valid_vectors.rows.filter(_IS_NONZERO_VECTOR).withColumn(
        "copy", duplicate_rank
    )
    points = materialize(points.filter(F.col("copy") <= count + 1).drop("copy"))
    queries = deduplicate_by_id(queries, "vec_id", "embedding").toDF(
        "query_id", "embedding"
    )
    is_valid_query = is_whole() & (F.size("embedding") == valid_vectors.dimensions)
    queries = materialize(queries.filter(is_valid_query).filter(_IS_NONZERO_VECTOR))

    num_points = points.count()
    shuffled_queries = queries.orderBy(
        seeded_uniform("query_id", index.seed), "query_id"
    )
    sample = shuffled_queries.limit(index.sample_rows).toArrow().combine_chunks()
    if (
        not num_points
        or not len(sample)
        or (ground_truth := _compute_ground_truth(points, sample, count)).isEmpty()
    ):
        columns = (
            "query_id",
            "0 AS rank",
            "query_id AS vec_id",
            "0D AS score",
            "0D AS recall",
        )
        return queries.limit(0).selectExpr(*columns)

    hasher = CrossPolytopeHasher(
        index.tables, max(num_points // index.bucket_rows, 1).bit_length(), index.seed
    )
    hashed_points = _assign_buckets(points, hasher, valid_vectors.dimensions)
    neighbour_buckets = (
        hashed_points.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "buckets")
        .toArrow()
    )
    midpoint = len(sample) // 2
    num_probes = _estimate_probe_count(
        sample[: midpoint or 1], neighbour_buckets, hasher, index.aimed_recall
    )
    held_out_ids = constant_array(sample["query_id"][midpoint:].to_pylist(), "bigint")
    held_out_truth = ground_truth.filter(
        F.array_contains(held_out_ids, F.col("query_id"))
    )

    index_entries = hashed_points.select(
        "vec_id", "embedding", F.explode("buckets").alias("bucket")
    )
    index_entries = index_entries.withColumn(
        "shard", F.shiftright("bucket", hasher.shard_bits)
    )

    def search(pending_queries: DataFrame, num_probes: int) -> DataFrame:
        shard_probes = _visits(
            pending_queries, hasher, num_probes, valid_vectors.dimensions
        )
        neighbours = _search_buckets(
            index_entries, shard_probes, count, index.tile_rows
        )
        retry_queries = materialize(
            pending_queries.join(
                neighbours.filter(F.col("rank") == count), "query_id", "anti"
            )
        )
        if num_probes >= 2 ** hasher.bits or retry_queries.isEmpty():
            return neighbours
        return neighbours.join(retry_queries, "query_id", "anti").union(
            search(retry_queries, 2 * num_probes)
        )

    neighbours = search(queries, num_probes)
    while (
        recall := _measure_recall(neighbours, held_out_truth)
    ) is not None and recall < index.least_recall:
        if num_probes >= 2**hasher.bits:
            raise RuntimeError(
                f"Probing every bucket gave a recall of only {recall:.3f}."
            )
        num_probes *= 2
        neighbours = search(queries, num_probes)
    return neighbours.withColumn("recall", F.lit(recall).cast("double"))
