"""Validation and conversion helpers shared by the operators on embedding tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.llm.arrays import to_list_array, flatten
from sproutline.llm.corpus import deduplicate_by_id

# Above this value, doubles cannot represent every integer exactly.
_MAX_EXACT_INTEGER = 2.0**53


class VectorDataset(NamedTuple):
    """A DataFrame of ``size`` rows, each with a unique ``vec_id`` and a finite ``embedding``."""

    rows: DataFrame
    size: int
    dimensions: int

    def mapped(self, embedding: Column) -> VectorDataset:
        """Return a copy with ``embedding`` replaced by a vector of the same dimension."""
        return self._replace(rows=self.rows.withColumn("embedding", embedding))


def is_whole() -> Column:
    """Return whether ``embedding`` is non-empty and contains only finite values."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return (F.size("embedding") > 0) & is_finite


def filter_valid_vectors(df: DataFrame, *extra_columns: str) -> VectorDataset:
    """Return the valid rows, keeping only ``vec_id``, ``embedding`` and ``extra_columns``.

    Drops rows without an id, and vectors that are null, empty, contain a null or non-finite
    value, or do not have the most common length (ties go to the greater length). Rows are
    deduplicated by id.
    """
    df = deduplicate_by_id(df, "vec_id", "embedding", *extra_columns)
    length = F.when(is_whole(), F.size("embedding")).alias("length")
    length_counts = (
        df.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).take(2)
    )
    dimensions, size = next((row for row in length_counts if row.length), (0, 0))
    if size and len(length_counts) == 1:
        return VectorDataset(df, size, dimensions)
    return VectorDataset(
        df.filter(is_whole() & (F.size("embedding") == dimensions)), size, dimensions
    )


def quantise_to_grid(scale: int, offset: int = 0) -> Column:
    """Quantise each component c of ``embedding`` to the integer ``floor(scale * c) + offset``.

    The product is clamped to a magnitude of 2 ** 53.
    """

    def quantise(component: Column) -> Column:
        scaled = F.least(scale * component.cast("double"), F.lit(_MAX_EXACT_INTEGER))
        return F.floor(F.greatest(scaled, F.lit(-_MAX_EXACT_INTEGER))) + offset

    return F.transform("embedding", quantise)


def column_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return flatten(column)[0].astype(dtype).reshape(len(column), -1)


def matrix_to_column(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``batch_size`` rows. The last may be smaller but is never empty."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            rows_needed = batch_size - sum(map(len, buffer))
            buffer.append(batch[:rows_needed])
            if len(batch) >= rows_needed:
                yield pa.concat_batches(buffer)
                buffer = []
            batch = batch[min(rows_needed, len(batch)) :]
    if buffer:
        yield pa.concat_batches(buffer)
