"""Streaming jobs for the enrollment database, where rows are often entered months late.

No watermark is used, so late-arriving rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import utc_date
from sproutline.operators import linkage
from sproutline.operators.latest import exclude_deleted
from sproutline.plans.dedup import matching
from sproutline.plans.enrollment.students import (
    DETERMINATION_ORDER,
    FIRST_MONTH,
    LAST_MONTH,
    join_enrollment_details,
    build_funded_months,
    filter_valid_determinations,
)
from sproutline.sources.batch_log import BatchLog, ShardedLog
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables
from sproutline.streaming.runner import catch_up

COUNT_KEYS = ("reporting_period", "organization_id", "funding_source")
COUNT_SCHEMA = """
    reporting_period date, organization_id bigint, funding_source string,
    funding_count bigint, late_count bigint, last_batch bigint"""
ALERT_SCHEMA = "child_id string, earlier_child_id string, score int"


def _merge_counts(stored_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Add a batch's counts to the stored counts, skipping keys that already include the batch."""
    combined = stored_counts.selectExpr("*", "false AS is_new").unionByName(
        batch_counts.selectExpr("*", "true AS is_new")
    )
    is_replay = F.expr("count(*) = 2 AND min(last_batch) = max(last_batch)")

    def merge_column(name: str):
        return (
            F.when(is_replay, F.min_by(name, "is_new"))
            .otherwise(F.sum(name))
            .alias(name)
        )

    return combined.groupBy(*COUNT_KEYS).agg(
        merge_column("funding_count"),
        merge_column("late_count"),
        F.max("last_batch").alias("last_batch"),
    )


def funded_month_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update monthly counts of fundings and of those entered after month end."""
    tables = Tables(spark, data_dir)
    output_path = Outputs(spark, out_dir).path("funded_month_counts")
    table = KeyedTable(spark, output_path, COUNT_SCHEMA, COUNT_KEYS)
    enrollments = join_enrollment_details(tables, exclude_deleted(tables["families"]))
    enrollments = materialize(
        enrollments.select("enrollment_id", "exit_date", "organization_id")
    )

    def process_batch(fundings: DataFrame, batch_id: int) -> None:
        months = build_funded_months(
            tables.replace(fundings=fundings), enrollments, FIRST_MONTH, LAST_MONTH
        )
        counts = months.groupBy(*COUNT_KEYS).agg(
            F.count("*").alias("funding_count"),
            F.count_if(utc_date(F.col("entered_at")) > F.col("period_end")).alias(
                "late_count"
            ),
        )
        counts = materialize(
            counts.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        )
        table.upsert(_merge_counts(table.rows_for(counts), counts))

    catch_up(tables.stream("fundings", files_per_batch), output_path, process_batch)
    return table.read().drop("last_batch")


def latest_income(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest income determination for each family, regardless of arrival order."""
    source = Tables(spark, data_dir).stream("income_determinations", files_per_batch)
    determinations = filter_valid_determinations(source).select(
        "family_id",
        "determination_id",
        "determination_date",
        "income",
        "number_of_people",
    )
    output_path = Outputs(spark, out_dir).personal.path("latest_income")
    table = KeyedTable(
        spark, output_path, determinations.schema, ["family_id"], DETERMINATION_ORDER
    )
    catch_up(determinations, output_path, lambda batch_df, _: table.upsert(batch_df))
    return table.read()


def _find_new_matches(people: DataFrame) -> DataFrame:
    """Return matching pairs that share a birthdate and have at least one ``is_new`` record."""
    people = matching.prepare_records(people)
    blocked_records = people.selectExpr(
        "*", "birthdate AS place", f"array({matching.MATCH_SCORE - 1}) AS widths"
    )
    members = matching.build_birthdate_memberships(blocked_records, "is_new")
    links = materialize(
        linkage.build_cell_links(members).filter("a.cell.is_new OR b.cell.is_new")
    )
    return matching.build_scored_pairs(people, members, links, "entered_at").selectExpr(
        "if(a.entered_at > b.entered_at, a.id, b.id) AS child_id",
        "if(a.entered_at > b.entered_at, b.id, a.id) AS earlier_child_id",
        "score",
    )


def duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert when a new child record matches a stored record with the same birthdate.

    Records are stored in a table because a placeholder date would overflow per-birthdate state.
    Each pair is reported exactly once, by the batch in which its second record arrives.
    """
    tables = Tables(spark, data_dir)
    output_path = Outputs(spark, out_dir).personal.path("duplicate_alerts")
    schema = matching.normalise_identities(tables, "entered_at").schema
    child_log = ShardedLog(spark, f"{output_path}/children", schema, "birthdate")
    alerts = BatchLog(spark, f"{output_path}/rows", ALERT_SCHEMA)

    def process_batch(children: DataFrame, batch_id: int) -> None:
        new_records = matching.normalise_identities(
            tables.replace(children=children), "entered_at"
        )
        child_log.put(new_records.filter(F.col("birthdate") != ""), batch_id)
        candidates = child_log.sharing_keys_with(batch_id)
        alerts.put(
            _find_new_matches(
                candidates.withColumn("is_new", F.col("batch") == batch_id)
            ),
            batch_id,
        )

    catch_up(tables.stream("children", files_per_batch), output_path, process_batch)
    return alerts.read().drop("batch")
