"""Gapless row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.sources.storage import materialize

# monotonically_increasing_id stores the row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], column_name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order``, which must uniquely identify each row.

    Rows are range-partitioned and numbered within each partition. The result is materialized so
    that losing an executor cannot change the numbering. Only the partition sizes are collected.
    """
    indexed_df = materialize(
        df.orderBy(*order).withColumn(column_name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(column_name, _PARTITION_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = constant_array(accumulate(preceding_sizes, initial=start), "bigint")
    return indexed_df.withColumn(
        column_name,
        offsets[partition_id]
        + F.col(column_name).bitwiseAND(2**_PARTITION_OFFSET_BITS - 1),
    )
