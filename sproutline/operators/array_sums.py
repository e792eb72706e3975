"""Tree aggregation of fixed-size arrays, used to compute statistics for model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 32

BatchStatistic = Callable[[pa.RecordBatch], np.ndarray]


def column_to_matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column of equal-length arrays of doubles to a matrix with one row per array."""
    values = batch[column].flatten().to_numpy()
    return values.reshape(len(batch), len(values) // len(batch))


def _sum_partition(
    of: BatchStatistic, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(of(batch) for batch in batches if len(batch))
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})


def _merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
    return sum(map(np.frombuffer, batch["total"].to_pylist()))


def tree_sum(df: DataFrame, of: BatchStatistic) -> np.ndarray:
    """Sum the per-batch statistic ``of`` by tree aggregation and return it as a flat array."""
    partial_sums = df.mapInArrow(partial(_sum_partition, of), "total binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        repartitioned = partial_sums.repartition(num_partitions)
        partial_sums = repartitioned.mapInArrow(
            partial(_sum_partition, _merge_partial_sums), "total binary"
        )
    total = sum(np.frombuffer(row.total) for row in partial_sums.collect())
    if not np.isfinite(total).all():
        raise ValueError("A model cannot be fitted to rows that hold NaN or infinity.")
    return total
