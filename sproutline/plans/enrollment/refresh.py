"""Incremental student table refresh that applies late-arriving data and deletes to all past months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.operators.incremental import (
    CHECKSUM_SCHEMA,
    LEDGER_SCHEMA,
    ChangeSet,
    SourceTable,
    filter_tables_by_keys,
)
from sproutline.plans.enrollment.jobs import STUDENT_SCHEMA
from sproutline.plans.enrollment.students import (
    STUDENT_COLUMNS,
    snapshot_tables_as_of,
    build_student_months,
)
from sproutline.session import changed_settings, run_concurrently
from sproutline.sources.batch_log import BatchLog
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import (
    exists,
    get_file_sizes,
    read_marker,
    scratch_scope,
    write_marker,
)
from sproutline.sources.tables import Tables

REFRESHED_TABLE = "refreshed_students"
MERGE_KEYS = ["funding_id", "reporting_period"]
REFRESH_TIMESTAMPS = tuple(
    datetime(2021, *month_day, tzinfo=UTC) for month_day in ((4, 1), (4, 2), (5, 1))
)
# Student rows expand to about 20x their on-disk size and must be sorted without spilling.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# Dependency tree of the source tables for a student row, rooted at fundings.
_FAMILIES = SourceTable(
    "families", "family_id", (SourceTable("income_determinations", "family_id"),)
)
_CHILDREN = SourceTable("children", "child_id", (_FAMILIES,))
_ENROLLMENTS = SourceTable(
    "enrollments", "enrollment_id", (_CHILDREN, SourceTable("sites", "site_id"))
)
_SPACES = SourceTable("funding_spaces", "funding_space_id")
FUNDINGS = SourceTable("fundings", "funding_id", (_ENROLLMENTS, _SPACES))


class StudentStore:
    """The stored student table and its per-refresh change log. The initial load is batch 0.

    A refresh rebuilds only the fundings affected by source table changes and diffs them against
    the stored rows. It logs the changes, writes a ``planned`` marker, applies the changes and
    writes a ``finished`` marker. Applying changes is idempotent, so an interrupted refresh is
    completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(
            spark,
            folder,
            STUDENT_SCHEMA,
            MERGE_KEYS,
            found_by=[FUNDINGS.key],
            is_wide=True,
        )
        self.checksums = BatchLog(spark, f"{folder}/checksums", CHECKSUM_SCHEMA)
        self.ledger = BatchLog(spark, f"{folder}/ledger", LEDGER_SCHEMA)
        self.changes = BatchLog(
            spark, f"{folder}/changes", f"change string, {STUDENT_SCHEMA}"
        )

    def finished(self) -> int:
        """Return the number of completed refreshes, including the initial load."""
        marker_dir = f"{self.folder}/finished"
        return (
            len(get_file_sizes(self.spark, marker_dir))
            if exists(self.spark, marker_dir)
            else 0
        )

    def refreshed_to(self) -> datetime | None:
        """Return the as-of timestamp of the last completed refresh, if any."""
        timestamp = self._planned(self.finished() - 1).strip()
        return datetime.fromisoformat(timestamp) if timestamp else None

    def resume(self) -> None:
        """Complete a refresh that was interrupted after writing its ``planned`` marker."""
        if self._planned(self.finished()).endswith("\n"):
            self._apply(self.finished())

    def refresh(self, tables: Tables, as_of: datetime | None = None) -> int:
        """Refresh the table to the source snapshot at ``as_of``, defaulting to the latest data.

        Returns the number of fundings rebuilt.
        """
        self.resume()
        number = self.finished()
        timestamp = as_of or datetime.now(UTC)
        snapshot = snapshot_tables_as_of(tables, as_of) if as_of else tables
        previous_checksums = self.checksums.read_batch(number - 1).drop("batch")
        ledger = self.ledger.read().filter(F.col("batch") < number).drop("batch")
        with scratch_scope(self.spark):
            change_set = ChangeSet(tables, FUNDINGS, previous_checksums, ledger, as_of)
            affected_fundings = snapshot[FUNDINGS.name]
            stored = self.table.read().withColumn("digest", _row_digest())
            if change_set.has_past:
                affected_fundings = change_set.affected()
                snapshot = filter_tables_by_keys(snapshot, FUNDINGS, affected_fundings)
                stored = self.table.rows_for(affected_fundings, digest=_row_digest())
            rebuilt_count, *_ = run_concurrently(
                self.spark,
                affected_fundings.count,
                lambda: self.changes.put(
                    _diff_rows(stored, build_student_months(snapshot)), number
                ),
                lambda: self.checksums.put(change_set.checksums, number),
                lambda: self.ledger.put(change_set.ledger_entries(), number),
            )
        write_marker(
            self.spark, f"{self.folder}/planned/{number}", f"{timestamp.isoformat()}\n"
        )
        self._apply(number)
        return rebuilt_count

    def _planned(self, number: int) -> str:
        return read_marker(self.spark, f"{self.folder}/planned/{number}")

    def _apply(self, number: int) -> None:
        changes = self.changes.read_batch(number)
        is_deleted = F.col("change") == "deleted"
        with changed_settings(self.spark, _SMALL_SPLIT_CONF):
            self.table.upsert(changes.filter(~is_deleted), changes.filter(is_deleted))
        write_marker(self.spark, f"{self.folder}/finished/{number}", "")


def _row_digest() -> Column:
    """Return a 128-bit hash of a student row's values and null positions."""
    hash_inputs = [*STUDENT_COLUMNS, *map(F.isnull, STUDENT_COLUMNS)]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("one"),
        F.xxhash64(*reversed(hash_inputs)).alias("other"),
    )


def _diff_rows(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return each changed row with its ``change`` type and new values (only the key for deletes).

    Only the merge keys and ``digest`` are read from ``stored``.
    """
    old = stored.select(*MERGE_KEYS, F.col("digest").alias("old"))
    new = rebuilt.withColumn("new", _row_digest())
    return (
        old.join(new, MERGE_KEYS, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
            " AS change",
            *STUDENT_COLUMNS,
        )
    )


def student_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[datetime] = REFRESH_TIMESTAMPS,
    to_latest: bool = True,
) -> DataFrame:
    """Refresh the student table as of each timestamp, then to the latest data; return all changes.

    Only affected fundings are rebuilt, and only changed rows are written. Timestamps at or before
    the table's watermark are skipped, so an interrupted run can safely be restarted. The initial
    load is excluded from the returned changes.
    """
    tables = Tables(spark, data_dir)
    store = StudentStore(spark, Outputs(spark, out_dir).personal.path(REFRESHED_TABLE))
    store.resume()
    for as_of in moments:
        watermark = store.refreshed_to()
        if watermark is None or watermark < as_of:
            store.refresh(tables, as_of)
    if to_latest:
        store.refresh(tables)
    return (
        store.changes.read()
        .filter(f"batch BETWEEN 1 AND {store.finished() - 1}")
        .selectExpr(
            "int(batch) AS refresh_no",
            *MERGE_KEYS,
            *("change", "family_determination_id", "family_size", "family_income"),
        )
    )
