"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 500


def look_up(
    rows: DataFrame, entries: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed ``rows`` to ``entries`` that were just grouped or joined by the same key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle, but ``entries`` would reuse its existing partitioning. Rebalancing
    adds that shuffle and provides size statistics, so it is broadcast if and only if it is small.
    """
    return rows.join(
        entries.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def detach_partitioning(key: str) -> Column:
    """Wrap a join key so that Catalyst no longer associates it with the join's partitioning.

    A skewed partition is not split if a later step, such as grouping by the key, could reuse the
    partitioning.
    """
    return F.greatest(key, key)


def salt_count(rows: Column, rows_per_slice: int = ROWS_PER_SALT) -> Column:
    """Return the number of salts needed for a group whose row count is ``rows``."""
    return F.ceil(rows / rows_per_slice)


def assign_salt(num_salts: Column, *hash_columns: Column | str) -> Column:
    """Assign a deterministic salt to each row on the salted side of a join."""
    return F.pmod(F.xxhash64(*hash_columns), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt for the replicated side of a join."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def join_on_salt(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join salted DataFrames using a fixed number of partitions.

    Otherwise AQE would coalesce partitions with little input back into one task, regardless of
    their output size.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(num_partitions, *keys) for side in (left, right))
    return left.join(right.hint("merge"), list(keys))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    AQE measures skew by input bytes, so it misses keys with small input but large output. Every
    key with more than ``rows_per_slice`` rows in ``left`` is salted to spread it across tasks.
    """
    hot_key_counts = left.groupBy(key).count().filter(F.col("count") > rows_per_slice)
    hot_keys = hot_key_counts.select(
        key, salt_count(F.col("count"), rows_per_slice).alias("_cut")
    )
    num_salts = F.coalesce("_cut", F.lit(1))
    salted_df = look_up(left, hot_keys, key).withColumn(
        "_slice", assign_salt(num_salts, *left.columns)
    )
    replicated_df = look_up(right, hot_keys, key).withColumn(
        "_slice", explode_salts(num_salts)
    )
    return join_on_salt(
        salted_df.drop("_cut"), replicated_df.drop("_cut"), [key, "_slice"]
    ).drop("_slice")
