"""Repartitioning to increase parallelism when the input is a few small files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores before expensive work if the scan would leave most cores idle.

    ``source_df`` is the plain file scan that ``df`` derives from, and defaults to ``df``. Large
    inputs already have enough partitions and are not shuffled.
    """
    source_df = df if source_df is None else source_df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # The splits of a small file are mostly empty, since a row group cannot be divided.
    has_low_parallelism = (
        source_df.rdd.getNumPartitions() <= num_cores
        and 2 * len(source_df.inputFiles()) <= num_cores
    )
    return df.repartition(num_cores) if has_low_parallelism else df
