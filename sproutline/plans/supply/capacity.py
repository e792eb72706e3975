"""Imputation and supply-versus-demand metrics for the town supply reports.

A town's *expected slots* are its share of total supply when allocated in proportion to demand.
Its *capacity above expectation* is the percentage by which its supply exceeds its expected slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import seeded_normal, truncate
from sproutline.functions.text import to_number
from sproutline.operators.joins import look_up
from sproutline.plans.census.demand import compute_town_demand
from sproutline.sources.feeds import PRESCHOOL_REPORT, SUPPLY_REPORT, CsvFeed
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

DEFAULT_SEED = 2021

# The label of the report's statewide total row, and its placeholder for suppressed small demand.
STATEWIDE_LABEL = "Total"
PLACEHOLDER_DEMAND = 5.0

# Maps each age group to its column prefix in the report.
AGE_GROUPS = {"infantstoddlers": "infant", "preschoolers": "preschool"}

# Maps dashboard headers to SQL expression templates. Each block is repeated per age group.
DASHBOARD_BLOCKS = (
    {
        "children_needing_care_demandestimated": "{age}.demand",
        "available_spaces_for_children_supply": "{age}.supply",
        "percent_of_need_met": "{report}_percent_met",
        "shortage_of_care": "{report}_shortage",
    },
    {"is_imputed": "int({age}.is_imputed)"},
    {
        "expected_slots_by_need": "{age}.expected_slots",
        "delta_slots": "{age}.delta_slots",
        "capacity_above_expectation": "{age}.capacity_above_expectation",
    },
)


def _get_town_rows(report: CsvFeed, records: DataFrame) -> DataFrame:
    return report.current(records).filter(F.col("city") != STATEWIDE_LABEL)


def _parse_demand_and_supply(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: to_number(F.col(name)) for name in ("demand", "supply")}
    )


def parse_supply_report(records: DataFrame) -> DataFrame:
    """Parse the overall supply report into ``(city, age_group, demand, supply)``."""
    stack_args = ", ".join(
        f"'{age}', {prefix}_demand, {prefix}_supply"
        for age, prefix in AGE_GROUPS.items()
    )
    stack_expr = (
        f"stack({len(AGE_GROUPS)}, {stack_args}) AS (age_group, demand, supply)"
    )
    return _parse_demand_and_supply(
        _get_town_rows(SUPPLY_REPORT, records).selectExpr("city", stack_expr)
    )


def parse_preschool_report(records: DataFrame) -> DataFrame:
    """Parse the public school preschool report into ``(city, age_group, demand, supply)``."""
    town_rows = _get_town_rows(PRESCHOOL_REPORT, records)
    return _parse_demand_and_supply(
        town_rows.selectExpr(
            "city", "'public preschool' AS age_group", "demand", "supply"
        )
    )


def _with_statewide_aggregates(df: DataFrame, *aggregates: str) -> DataFrame:
    """Add aggregates over all towns. The broadcast side has only one row per age group."""
    statewide = df.groupBy("age_group").agg(*map(F.expr, aggregates))
    joined = df.join(F.broadcast(statewide), "age_group")
    return joined.select(*df.columns, *statewide.columns[1:])


def impute_missing_values(report_df: DataFrame, seed: int) -> DataFrame:
    """Impute missing supply and demand, flagging imputed demand with ``is_imputed``.

    Null supply is filled with the age group's mean. Null, zero or placeholder demand is sampled
    from a normal distribution fitted to the supply of the affected towns, which are mostly small.
    """
    demand = F.col("demand")
    filled = _with_statewide_aggregates(
        report_df, "avg(supply) AS mean_supply"
    ).withColumns(
        {
            "supply": F.coalesce("supply", truncate(F.col("mean_supply"))),
            "is_imputed": demand.isNull() | demand.isin(0, PLACEHOLDER_DEMAND),
        }
    )
    with_stats = _with_statewide_aggregates(
        filled,
        "avg(supply) FILTER (WHERE is_imputed) AS centre",
        "stddev_pop(supply) FILTER (WHERE is_imputed) AS spread",
    )
    sample = truncate(
        F.col("centre") + F.col("spread") * seeded_normal(seed, "age_group", "city")
    )
    imputed_demand = F.when(
        F.col("is_imputed"), F.greatest(sample, F.lit(PLACEHOLDER_DEMAND))
    )
    return with_stats.select(
        "city",
        "age_group",
        imputed_demand.otherwise(demand).alias("demand"),
        "supply",
        "is_imputed",
    )


def _with_capacity_metrics(df: DataFrame) -> DataFrame:
    """Add capacity metrics. Requires the ``total_supply`` and ``total_demand`` columns."""
    return df.selectExpr(
        "* EXCEPT (total_supply, total_demand)",
        "try_divide(demand * total_supply, total_demand) AS expected_slots",
        "supply - expected_slots AS delta_slots",
        "try_divide(100 * delta_slots, expected_slots) AS capacity_above_expectation",
    )


def compute_capacity_metrics(report_df: DataFrame, seed: int) -> DataFrame:
    """Impute missing values and compute each town's capacity above expectation by age group."""
    imputed = impute_missing_values(materialize(report_df), seed)
    return _with_capacity_metrics(
        _with_statewide_aggregates(
            imputed, "sum(supply) AS total_supply", "sum(demand) AS total_demand"
        )
    )


def pivot_age_groups(metrics: DataFrame, records: DataFrame) -> DataFrame:
    """Pivot both age groups' metrics into one row per town, using the dashboard's headers.

    Percent met and shortage are passed through unchanged from the source report.
    """
    age_structs = [
        F.max(F.when(F.col("age_group") == age, F.struct(*metrics.columns))).alias(age)
        for age in AGE_GROUPS
    ]
    towns = (
        metrics.groupBy("city")
        .agg(*age_structs)
        .join(_get_town_rows(SUPPLY_REPORT, records), "city")
    )
    columns = [
        f"{template.format(age=age, report=prefix)} AS {header}_{age}"
        for block in DASHBOARD_BLOCKS
        for age, prefix in AGE_GROUPS.items()
        for header, template in block.items()
    ]
    return towns.selectExpr("city", *columns)


def compute_supply_gaps(tables: Tables) -> DataFrame:
    """Compare each town's supply across all ages with its estimated demand and eligible children."""
    combined_supply = to_number(F.col("infant_supply")) + to_number(
        F.col("preschool_supply")
    )
    reported_supply = _get_town_rows(SUPPLY_REPORT, tables["feed_records"]).select(
        F.col("city").alias("town"), combined_supply.alias("supply")
    )
    mean_supply = reported_supply.agg(F.avg("supply")).scalar()
    imputed_supply = reported_supply.withColumn(
        "supply", F.coalesce("supply", mean_supply)
    )
    towns = materialize(
        look_up(
            compute_town_demand(tables), imputed_supply, "town", "inner"
        ).selectExpr(
            "geo_name",
            "geo_id",
            "town",
            "supply",
            "demand",
            "eligible",
            "supply - demand AS need_gap",
            "supply - eligible AS eligibility_gap",
        )
    )
    totals = {
        f"total_{name}": towns.agg(F.sum(name)).scalar()
        for name in ("supply", "demand")
    }
    return _with_capacity_metrics(towns.withColumns(totals)).drop(
        "expected_slots", "delta_slots"
    )
