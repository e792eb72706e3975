"""Incremental maintenance of a snowflake join, at a cost proportional to the changes.

Changed keys are detected from each row's entry and deletion timestamps, and propagated up the join
to the affected root rows. The tables are then filtered, from the root down, to the rows those
reference, and the regular join over the filtered tables rebuilds them. Every step is a semi-join
with a materialized key set, so a small change does not shuffle any table.

Timestamps miss in-place updates, hard deletes and late-arriving rows, so each table is also
summarised by a fixed number of checksums, one per hash *bucket* of keys. When a bucket's recomputed
historical checksum differs from the saved one, a *ledger* identifies the keys responsible. A key's
ledger entries XOR to its own checksum, so the ledger is append-only and grows by one entry per
change.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

BUCKETS = 1 << 12
CHECKSUM_SCHEMA = (
    "source string, bucket int, checksum bigint, size bigint, latest bigint"
)
LEDGER_SCHEMA = "source string, bucket int, key string, checksum bigint, size bigint"

_TIMESTAMP_COLUMNS = ("entered_at", "deleted_at")
# Minimum and maximum timestamps, in microseconds since the Unix epoch.
_DAWN, _END = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class SourceTable:
    """A table in the join, the join ``key`` that references it, and the tables it references."""

    name: str
    key: str
    refers_to: tuple[SourceTable, ...] = ()

    def walk(self) -> Iterator[SourceTable]:
        yield self
        for source in self.refers_to:
            yield from source.walk()


def _timestamp_expressions(rows: DataFrame) -> dict[str, str]:
    return {
        name: f"unix_micros({name})"
        for name in _TIMESTAMP_COLUMNS
        if name in rows.columns
    }


def _row_hash_as_of(rows: DataFrame, as_of: int) -> Column:
    """Return the hash of a row as of a timestamp, or null if it had not been entered yet."""
    timestamps = _timestamp_expressions(rows)
    data_columns = [name for name in rows.columns if name not in _TIMESTAMP_COLUMNS]
    # xxhash64 skips nulls, so add an explicit null indicator for each column.
    hash_inputs = [*data_columns, *[f"isnull({name})" for name in data_columns]]
    hash_inputs += [f"coalesce({ts} <= {as_of}, false)" for ts in timestamps.values()]
    is_entered = F.expr(f"{timestamps.get('entered_at', _DAWN)} <= {as_of}")
    return F.when(is_entered, F.expr(f"xxhash64({', '.join(hash_inputs)})"))


def changed_between(rows: DataFrame, start: int, end: int) -> Column:
    """Match rows entered or deleted in ``(start, end]``, in a form Parquet can push down."""
    bounds = {">": start, "<=": end}
    conditions = [
        f"{op} timestamp_micros({ts})" for op, ts in bounds.items() if _DAWN < ts < _END
    ]
    predicates = [
        " AND ".join(f"{name} {cond}" for cond in ["IS NOT NULL", *conditions])
        for name in _timestamp_expressions(rows)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _build_ledger_entries(
    hashes_df: DataFrame, old_hash: str, new_hash: str
) -> DataFrame:
    """Build a ledger entry for each row's hash change. A null hash means the row is absent."""
    return hashes_df.selectExpr(
        "source",
        "bucket",
        "key",
        f"coalesce({old_hash}, 0L) ^ coalesce({new_hash}, 0L) AS checksum",
        f"bigint(isnull({old_hash})) - bigint(isnull({new_hash})) AS size",
    )


class ChangeSet:
    """The changes between a previous state and the tables at ``as_of`` (all data if None).

    ``previous_checksums`` holds the ``checksums`` saved with that state, and ``ledger`` holds all
    the ``ledger_entries`` saved up to it. Without checksums there is no known previous state, so
    ``has_past`` is false and the join needs a full rebuild.
    """

    def __init__(
        self,
        tables: Tables,
        root: SourceTable,
        previous_checksums: DataFrame,
        ledger: DataFrame,
        as_of: datetime | None,
    ):
        self.tables, self.root = tables, root
        watermark, self.has_past = previous_checksums.agg(
            F.max("latest"), F.count("*") > 0
        ).first()
        self._since = _DAWN if watermark is None else watermark
        self._until = _END
        if as_of:
            since_epoch = as_of.astimezone(UTC) - datetime.fromtimestamp(0, UTC)
            self._until = since_epoch // timedelta(microseconds=1)

        bucket_stats = (
            self._marks()
            .groupBy("source", "bucket")
            .agg(
                F.bit_xor("now").alias("checksum"),
                F.count("now").alias("size"),
                F.max("latest").alias("latest"),
                F.bit_xor("past").alias("past_checksum"),
                F.count("past").alias("past_size"),
            )
        )
        bucket_stats = materialize(bucket_stats)
        self.checksums = bucket_stats.select(previous_checksums.columns)

        self._suspect = defaultdict(list)
        if self.has_past:
            joined_df = bucket_stats.drop("checksum", "size").join(
                previous_checksums, ["source", "bucket"], "full"
            )
            is_match = "checksum <=> past_checksum AND coalesce(size, 0) = coalesce(past_size, 0)"
            for row in (
                joined_df.filter(f"NOT ({is_match})")
                .select("source", "bucket")
                .collect()
            ):
                self._suspect[row.source].append(row.bucket)
        self._corrections = (
            self._reconciled(ledger) if self._suspect else ledger.limit(0)
        )

    def affected(self) -> DataFrame:
        """Materialize the keys of root rows whose join output may change, including removed rows."""
        return materialize(self._changed(self.root))

    def ledger_entries(self) -> DataFrame:
        """Return the entries to append to the ledger, sorted so bucket reads can skip pages."""
        if self.has_past:
            entries = _build_ledger_entries(
                self._marks(self._is_dated), "past", "now"
            ).union(self._corrections)
        else:
            entries = _build_ledger_entries(self._marks(), "NULL", "now")
        return entries.filter("checksum != 0 OR size != 0").sortWithinPartitions(
            "source", "bucket"
        )

    def _marks(
        self, row_filter: Callable[[SourceTable], Column] = lambda _: F.lit(True)
    ) -> DataFrame:
        """Return the ``past`` and ``now`` hashes of rows matching ``row_filter`` in all tables."""

        def hash_rows(source: SourceTable) -> DataFrame:
            rows = self.tables[source.name].filter(row_filter(source))
            visible_timestamps = [
                f"if({ts} <= {self._until}, {ts}, NULL)"
                for ts in _timestamp_expressions(rows).values()
            ]
            return rows.select(
                F.lit(source.name).alias("source"),
                F.expr(f"int(pmod(xxhash64({source.key}), {BUCKETS})) AS bucket"),
                F.col(source.key).cast("string").alias("key"),
                _row_hash_as_of(rows, self._since).alias("past"),
                _row_hash_as_of(rows, self._until).alias("now"),
                F.expr(
                    f"bigint(array_max(array({', '.join(visible_timestamps)}))) AS latest"
                ),
            )

        return reduce(DataFrame.union, map(hash_rows, self.root.walk()))

    def _is_dated(self, source: SourceTable) -> Column:
        return changed_between(
            self.tables[source.name], *sorted((self._since, self._until))
        )

    def _reconciled(self, ledger: DataFrame) -> DataFrame:
        """Materialize the corrections that reconcile the ledger with the recomputed past hashes."""
        in_mismatched_bucket = " OR ".join(
            f"source = '{name}' AND bucket IN ({', '.join(map(str, buckets))})"
            for name, buckets in self._suspect.items()
        )
        expected_entries = _build_ledger_entries(
            self._marks().filter(in_mismatched_bucket), "NULL", "past"
        )
        negated_entries = ledger.filter(in_mismatched_bucket).withColumn(
            "size", -F.col("size")
        )
        by_key = expected_entries.unionByName(negated_entries).groupBy(
            "source", "bucket", "key"
        )
        deltas = by_key.agg(
            F.bit_xor("checksum").alias("checksum"), F.sum("size").alias("size")
        )
        return materialize(deltas.filter("checksum != 0 OR size != 0"))

    def _changed(self, source: SourceTable) -> DataFrame:
        """Return the keys of rows that changed or that transitively reference a changed row."""
        rows = self.tables[source.name]
        key = F.col("key").try_cast(rows.schema[source.key].dataType).alias(source.key)
        corrected_keys = self._corrections.filter(
            F.col("source") == source.name
        ).select(key)
        changed_dfs = [rows.filter(self._is_dated(source)), corrected_keys]
        for referenced in source.refers_to:
            if (
                referenced.refers_to
                or _timestamp_expressions(self.tables[referenced.name])
                or referenced.name in self._suspect
            ):
                changed_dfs.append(
                    rows.join(
                        materialize(self._changed(referenced)),
                        referenced.key,
                        "left_semi",
                    )
                )
        return reduce(
            DataFrame.union, [df.select(source.key) for df in changed_dfs]
        ).distinct()


def filter_tables_by_keys(
    tables: Tables, source: SourceTable, keys: DataFrame
) -> Tables:
    """Filter ``source`` to ``keys``, and recursively filter other tables to the referenced rows."""
    rows = tables[source.name].join(keys.select(source.key), source.key, "left_semi")
    if source.refers_to:
        rows = materialize(rows)
    for referenced in source.refers_to:
        tables = filter_tables_by_keys(
            tables, referenced, rows.select(referenced.key).distinct()
        )
    return tables.replace(**{source.name: rows})
