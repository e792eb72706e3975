"""Deduplication by key and point-in-time snapshots of soft-deleted tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, ranking nulls lowest.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("chosen")
    )
    return latest_df.select(
        *[name if name in keys else f"chosen.{name}" for name in df.columns]
    )


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the ``deleted_at`` column."""
    return df.filter(F.col("deleted_at").isNull()).drop("deleted_at")


def snapshot_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table at ``as_of``, excluding later inserts and reverting later soft deletes."""
    if "entered_at" in df.columns:
        df = df.filter(F.col("entered_at") <= as_of)
    deleted_at = F.col("deleted_at")
    return df.withColumn("deleted_at", F.when(deleted_at <= as_of, deleted_at))
