"""Product quantisation of integer vectors to one byte per subvector, using ball trees.

A ``BallTree`` is built once per block of vectors and subspace, and the trees are materialised. Each
k-means iteration scans the trees once and shuffles only the per-centroid counts and sums. All
arithmetic is exact, so results do not depend on how vectors are partitioned into blocks or tasks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.ball_tree import BallTree, Codebook
from sproutline.llm.vectors import (
    VectorDataset,
    matrix_to_column,
    column_to_matrix,
    rebatch,
)
from sproutline.sources.storage import materialize


@dataclass(frozen=True)
class ProductQuantiserConfig:
    """Product quantisation settings.

    Vectors are split into ``parts`` subvectors, each with a codebook of ``entries`` centroids
    trained for ``rounds`` k-means iterations.

    A block holds up to ``block_values`` components, and a tree leaf up to ``leaf_size`` distinct
    points. These two limit each task's memory and work, and do not affect the result.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    block_values: int = 1 << 19
    leaf_size: int = 48

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256:
            raise ValueError("A code is one byte, so a codebook has 1 to 256 entries.")

    def cut(self, column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Split vectors into contiguous subvectors. In an uneven split, the first are longer."""
        vectors = column_to_matrix(column, np.int64)
        if 4 * (vectors.astype(float) ** 2).max(axis=0).sum() >= 2.0**63:
            raise ValueError(
                "The squared distances of these vectors do not fit in 64 bits."
            )
        return [
            np.ascontiguousarray(part)
            for part in np.array_split(vectors, self.parts, axis=1)
        ]


class QuantisedVectors(NamedTuple):
    """Encoded vectors and their codebooks (one per subspace, with one row per centroid).

    ``codes`` has columns ``(vec_id, code, error)``. ``code`` is binary, with one byte per
    subvector. ``error`` is the squared distance between the vector and its reconstruction.
    """

    codes: DataFrame
    codebooks: list[np.ndarray]

    def fingerprint(self) -> str:
        """Return the SHA-256 of all centroid components, in order, as comma-separated decimals."""
        serialised = ",".join(
            str(value)
            for codebook in self.codebooks
            for value in codebook.ravel().tolist()
        )
        return hashlib.sha256(serialised.encode()).hexdigest()

    def decoded(self) -> DataFrame:
        """Return ``(vec_id, embedding)`` with each vector reconstructed from its code."""
        codebooks = self.codebooks

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8)
                subvectors = [
                    codebook[idx]
                    for codebook, idx in zip(codebooks, codes.reshape(len(batch), -1).T)
                ]
                vectors = matrix_to_column(np.hstack(subvectors))
                yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": vectors})

        return self.codes.mapInArrow(decode, "vec_id bigint, embedding array<bigint>")


def _serialise_block(vec_ids: np.ndarray, trees: list[BallTree]) -> bytes:
    """Serialise a block, downcasting each tree array to the smallest signed dtype that fits."""
    arrays = [array for tree in trees for array in tree]
    downcast = [
        array.astype(np.min_scalar_type(-np.abs(array).max(initial=0) - 1))
        for array in arrays
    ]
    np.savez(buffer := io.BytesIO(), vec_ids, *downcast)
    return buffer.getvalue()


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[BallTree]]]:
    for block in (value for batch in batches for value in batch["block"]):
        with np.load(io.BytesIO(block.as_py())) as archive:
            vec_ids, *arrays = (array.astype(np.int64) for array in archive.values())
        yield vec_ids, [
            BallTree(*fields) for fields in batched(arrays, len(BallTree._fields))
        ]


def _build_ball_trees(
    rows: DataFrame, config: ProductQuantiserConfig, block_rows: int
) -> DataFrame:
    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            subvectors = config.cut(block["embedding"])
            trees = [BallTree.build(part, config.leaf_size) for part in subvectors]
            yield pa.record_batch(
                {"block": [_serialise_block(block["vec_id"].to_numpy(), trees)]}
            )

    return materialize(rows.mapInArrow(build_trees, "block binary"))


def _update_codebooks(
    tree_blocks: DataFrame, codebooks: list[np.ndarray]
) -> list[np.ndarray]:
    """Move each centroid to the floored mean of its cluster, leaving unused centroids unchanged."""

    def init_stats() -> list[np.ndarray]:
        return [
            np.zeros((len(codebook), 1 + codebook.shape[1]), np.int64)
            for codebook in codebooks
        ]

    def accumulate_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared_codebooks = list(map(Codebook, codebooks))
        cluster_stats = init_stats()
        for _, trees in _blocks(batches):
            for tree, codebook, stats in zip(trees, prepared_codebooks, cluster_stats):
                stats += tree.tally(codebook)
        totals = np.hstack(cluster_stats).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    cells = tree_blocks.mapInArrow(
        accumulate_stats, "cell bigint, total bigint"
    ).groupBy("cell")
    cells = cells.agg(F.sum("total").alias("total")).toArrow()
    totals = np.hstack(init_stats())
    totals.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    cluster_stats = np.split(
        totals,
        np.cumsum([1 + codebook.shape[1] for codebook in codebooks])[:-1],
        axis=1,
    )
    return [
        np.where(
            stats[:, :1] > 0, stats[:, 1:] // np.maximum(stats[:, :1], 1), codebook
        )
        for codebook, stats in zip(codebooks, cluster_stats)
    ]


def _encode_vectors(tree_blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared_codebooks = list(map(Codebook, codebooks))
        for vec_ids, trees in _blocks(batches):
            assignments, errors = zip(*map(BallTree.assign, trees, prepared_codebooks))
            codes = pa.array(
                map(bytes, np.column_stack(assignments).astype(np.uint8)), pa.binary()
            )
            yield pa.record_batch(
                {"vec_id": vec_ids, "code": codes, "error": sum(errors)}
            )

    return materialize(
        tree_blocks.mapInArrow(encode, "vec_id bigint, code binary, error bigint")
    )


def quantise_vectors(
    vectors: VectorDataset, config: ProductQuantiserConfig = ProductQuantiserConfig()
) -> QuantisedVectors:
    """Train codebooks on all vectors and encode them.

    Expects vectors from ``filter_valid_vectors``, converted to integers by ``quantise_to_grid``.

    Codebooks are initialised from the vectors with the smallest ids, and have fewer centroids if
    there are too few vectors. Each subvector is assigned to its nearest centroid, with ties going
    to the lowest index, so a centroid that duplicates an earlier one is unused. Input vectors are
    not deduplicated. Empty input gives no codes and no codebooks. Raises ValueError if squared
    distances could overflow 64 bits.
    """
    rows = vectors.rows.select("vec_id", "embedding")
    if not vectors.size:
        return QuantisedVectors(
            rows.limit(0).selectExpr("vec_id", "X'' AS code", "0L AS error"), []
        )
    initial_vectors = rows.orderBy("vec_id").limit(config.entries).toArrow()
    codebooks = config.cut(initial_vectors["embedding"])
    tree_blocks = _build_ball_trees(
        rows, config, max(config.block_values // vectors.dimensions, 1)
    )
    for _ in range(config.rounds):
        codebooks = _update_codebooks(tree_blocks, codebooks)
    return QuantisedVectors(_encode_vectors(tree_blocks, codebooks), codebooks)
