"""Jobs that export each town's capacity above expectation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.plans.supply.capacity import (
    DEFAULT_SEED,
    compute_capacity_metrics,
    parse_supply_report,
    parse_preschool_report,
    pivot_age_groups,
)
from sproutline.sources.feeds import (
    PRESCHOOL_REPORT,
    SUPPLY_REPORT,
    get_rejected_records,
)
from sproutline.sources.outputs import Outputs
from sproutline.sources.tables import Tables

NEEDS_EXPORT = "unmet_needs"
TOWN_NEEDS_EXPORT = "unmet_needs_by_town"
PRESCHOOL_EXPORT = "preschool_needs"


def unmet_needs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute missing supply report values and export capacity metrics by town and age group."""
    records = Tables(spark, data_dir)["feed_records"]
    outputs = Outputs(spark, out_dir)
    outputs.quarantine(NEEDS_EXPORT, get_rejected_records(SUPPLY_REPORT.parse(records)))
    return outputs.csv(
        NEEDS_EXPORT, compute_capacity_metrics(parse_supply_report(records), seed)
    )


def unmet_needs_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export unmet needs for the dashboard: one row per town, with columns for both age groups."""
    records = Tables(spark, data_dir)["feed_records"]
    outputs = Outputs(spark, out_dir)
    outputs.quarantine(
        TOWN_NEEDS_EXPORT, get_rejected_records(SUPPLY_REPORT.parse(records))
    )
    metrics = compute_capacity_metrics(parse_supply_report(records), seed)
    return outputs.csv(TOWN_NEEDS_EXPORT, pivot_age_groups(metrics, records))


def preschool_needs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute missing public preschool report values and export capacity metrics by town."""
    records = Tables(spark, data_dir)["feed_records"]
    outputs = Outputs(spark, out_dir)
    outputs.quarantine(
        PRESCHOOL_EXPORT, get_rejected_records(PRESCHOOL_REPORT.parse(records))
    )
    return outputs.csv(
        PRESCHOOL_EXPORT,
        compute_capacity_metrics(parse_preschool_report(records), seed).drop(
            "age_group"
        ),
    )
