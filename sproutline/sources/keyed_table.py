"""Atomic, idempotent upserts on plain Parquet, with cost proportional to the change size."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sproutline.operators.joins import look_up
from sproutline.operators.latest import latest_per_key
from sproutline.sources.batch_log import BatchLog
from sproutline.sources.storage import read_marker, write_marker
from sproutline.sources.tables import to_struct_type

# Lookup key hashes are bucketed by their top _RANGE_BITS bits, then merged into <= _MAX_RANGES ranges.
_RANGE_BITS = 12
_MAX_RANGES = 48
# Keep row groups and pages small, since they set the granularity of data skipping.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(64 << 10),
}


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ranges into at most ``_MAX_RANGES`` covering ranges, preserving the widest gaps."""
    ranges = sorted(ranges)
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return (
        list(batched([ranges[0][0], *chain(*widest_gaps), ranges[-1][1]], 2))
        if ranges
        else []
    )


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a ``key_hash`` range filter as a balanced OR tree for Parquet predicate pushdown."""
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return f"({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
    return (
        "(key_hash >= {} AND key_hash <= {})".format(*ranges[0]) if ranges else "false"
    )


class KeyedTable:
    """A merge-on-read table stored as a log: a base snapshot followed by delta batches.

    After ``most_changes`` deltas, the table is compacted into a new snapshot, alternating between
    two logs. A batch becomes visible only once a commit marker references it, so an interrupted
    write leaves the table unchanged. Concurrent writers are not supported.

    Without ``order``, each key keeps the rows from its latest upsert. With ``order``, it keeps the
    single row that ranks highest by those columns, regardless of arrival order.

    Rows are sorted by a hash of the ``found_by`` lookup columns, which default to all keys. Lookups
    can then use Parquet statistics to skip files, row groups and pages. With ``is_wide``, rows are
    sorted only within each file to avoid shuffling wide rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        most_changes: int = 50,
        found_by: Sequence[str] = (),
        is_wide: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = to_struct_type(schema)
        self.keys = list(keys)
        self.order = list(order)
        self.most_changes = most_changes
        self.found_by = list(found_by or keys)
        self.is_wide = is_wide

    def exists(self) -> bool:
        return max(self._markers()) != ()

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame remains valid during the next upsert."""
        return self._rows_where("true")

    def rows_for(self, keys: DataFrame, **derived_cols: Column) -> DataFrame:
        """Return rows matching ``keys`` on the ``found_by`` columns. Evaluates ``keys`` twice.

        ``derived_cols`` are computed at scan time, so their source columns need not be shuffled.
        """
        hashes_df = keys.select(self._key_hash())
        ranges = hashes_df.groupBy(F.shiftright("key_hash", 64 - _RANGE_BITS))
        ranges = [
            row[1:]
            for row in ranges.agg(F.min("key_hash"), F.max("key_hash")).collect()
        ]
        candidates_df = self._rows_where(
            f"key_hash IS NULL OR {_build_range_predicate(_merge_ranges(ranges))}",
            **derived_cols,
        )
        return self._by_key(candidates_df, keys, "left_semi", self.found_by)

    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key, and delete any ``cleared`` keys that are not in ``rows``."""
        changes_df = rows.select(*self.schema.names, F.lit(True).alias("is_row"))
        if cleared is not None:
            if self.order:
                raise ValueError(
                    "A table that keeps the greatest row of each key cannot lose one."
                )
            changes_df = changes_df.unionByName(
                cleared.select(self.keys), allowMissingColumns=True
            )

        markers = self._markers()
        generation, last_batch_id = max(markers) or (-1, self.most_changes)
        if last_batch_id < self.most_changes:
            batch_id = last_batch_id + 1
            changes_df = changes_df.select("*", self._key_hash()).sortWithinPartitions(
                "key_hash"
            )
        else:
            if generation < 0 and not self.order:
                snapshot_df = changes_df.filter("is_row").drop("is_row")
            else:
                snapshot_df = self._applied(
                    self.read(), changes_df.withColumn("batch", F.lit(1))
                )
            generation, batch_id = generation + 1, 0
            snapshot_df = snapshot_df.select("*", self._key_hash())
            changes_df = (
                snapshot_df.sortWithinPartitions
                if self.is_wide
                else snapshot_df.orderBy
            )("key_hash")
        self._log(generation).put(changes_df, batch_id, **_PARQUET_OPTIONS)
        write_marker(
            self.spark,
            self._marker(markers.index(min(markers))),
            f"{generation} {batch_id}\n",
        )

    def _rows_where(self, condition: str, **derived_cols: Column) -> DataFrame:
        generation, last_batch_id = max(self._markers()) or (0, -1)
        log_df = (
            self._log(generation).read().filter(condition).withColumns(derived_cols)
        )
        snapshot_df = log_df.filter(F.col("batch") == min(last_batch_id, 0)).select(
            *self.schema.names, *derived_cols
        )
        return (
            self._applied(
                snapshot_df, log_df.filter(f"batch BETWEEN 1 AND {last_batch_id}")
            )
            if last_batch_id > 0
            else snapshot_df
        )

    def _key_hash(self) -> Column:
        typed_keys = [
            F.col(name).cast(self.schema[name].dataType) for name in self.found_by
        ]
        return F.xxhash64(*typed_keys).alias("key_hash")

    def _log(self, generation: int) -> BatchLog:
        schema = StructType(
            [*self.schema, *to_struct_type("is_row boolean, key_hash bigint")]
        )
        return BatchLog(self.spark, f"{self.folder}/rows-{generation % 2}", schema)

    def _marker(self, number: int) -> str:
        return f"{self.folder}/committed-{number}"

    def _markers(self) -> list[tuple[int, ...]]:
        """Read ``(generation, batch_id)`` from both commit markers.

        A commit overwrites the older marker, so one always remains intact.
        """
        contents = [
            read_marker(self.spark, self._marker(number)) for number in range(2)
        ]
        return [
            tuple(map(int, text.split())) if text.endswith("\n") else ()
            for text in contents
        ]

    def _keyed(self, rows: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
        """Pack the key columns into a ``_key`` struct for null-safe joins."""
        return rows.withColumn("_key", F.struct(*key_cols or self.keys))

    def _by_key(
        self, rows: DataFrame, keys: DataFrame, how: str, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        distinct_keys_df = self._keyed(keys, key_cols).select("_key").distinct()
        return look_up(self._keyed(rows, key_cols), distinct_keys_df, "_key", how).drop(
            "_key"
        )

    def _applied(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.order:
            candidates_df = self._by_key(snapshot_df, changes_df, "left_semi").union(
                changes_df.select(snapshot_df.columns)
            )
            current_df = latest_per_key(candidates_df, self.keys, self.order)
        else:
            latest_batches_df = (
                self._keyed(changes_df)
                .groupBy("_key")
                .agg(F.max("batch").alias("batch"))
            )
            current_df = look_up(
                self._keyed(changes_df),
                latest_batches_df,
                ["_key", "batch"],
                "left_semi",
            )
            current_df = current_df.filter("is_row")
        return self._by_key(snapshot_df, changes_df, "left_anti").union(
            current_df.select(snapshot_df.columns)
        )
