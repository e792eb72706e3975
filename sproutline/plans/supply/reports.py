"""Reports on child care supply and service coverage by town."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sproutline.plans.census.demand import compute_town_demand
from sproutline.plans.dedup import matching
from sproutline.plans.enrollment.students import LAST_MONTH, build_student_months
from sproutline.plans.geography import geocoding
from sproutline.plans.geography.boundaries import TOWN
from sproutline.plans.supply.capacity import (
    DEFAULT_SEED,
    compute_capacity_metrics,
    parse_supply_report,
    compute_supply_gaps,
)
from sproutline.session import run_concurrently
from sproutline.sources.tables import Tables


def town_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each town's care supply with its estimated demand and eligible children."""
    return compute_supply_gaps(Tables(spark, data_dir))


def worst_best_towns(
    spark: SparkSession,
    data_dir: str,
    length: int = 40,
    exclude_imputed: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """List the worst- and best-served towns in each age group.

    Towns are ranked by supply-to-demand ratio. This gives the same order as capacity above
    expectation, but does not depend on the values imputed for other towns.
    """
    towns = compute_capacity_metrics(
        parse_supply_report(Tables(spark, data_dir)["feed_records"]), seed
    )
    if exclude_imputed:
        towns = towns.filter("NOT is_imputed")
    candidates = towns.filter("demand > 0 AND supply IS NOT NULL").selectExpr(
        "*",
        "stack(2, 'worst', supply / demand, 'best', -supply / demand) AS (side, standing)",
    )
    # The filter on position lets each task shuffle only its local top N rows per group.
    position = F.row_number().over(
        Window.partitionBy("age_group", "side").orderBy("standing", "city")
    )
    return (
        candidates.withColumn("position", position)
        .filter(F.col("position") <= length)
        .select(
            "age_group",
            "side",
            "position",
            "city",
            "demand",
            "supply",
            "capacity_above_expectation",
        )
    )


def town_service_coverage(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH
) -> DataFrame:
    """Compute the share of each town's demand and eligible children served in the given month."""
    tables = Tables(spark, data_dir)
    canonical_ids, child_towns = run_concurrently(
        spark,
        lambda: matching.originals(
            matching.prepare_records(matching.normalise_identities(tables))
        ),
        lambda: geocoding.assign_child_areas(
            tables, geocoding.materialise_latest_replies(tables), [TOWN]
        ),
    )
    funded = build_student_months(tables, month, month).selectExpr(
        "source_child_id AS child_id"
    )
    served_counts = (
        funded.distinct()
        .join(child_towns, "child_id")
        .join(canonical_ids, "child_id")
        .withColumn("geo_id", F.explode(geocoding.GEOID_COLUMNS[TOWN]))
        .groupBy("geo_id")
        .agg(F.count_distinct("original_id").alias("served"))
    )
    towns = (
        compute_town_demand(tables)
        .join(served_counts, "geo_id", "left")
        .fillna({"served": 0})
    )
    return towns.selectExpr(
        "geo_name",
        "geo_id",
        "town",
        "served",
        "demand",
        "eligible",
        "try_divide(served, demand) AS share_of_demand",
        "try_divide(served, eligible) AS share_of_eligible",
    )
