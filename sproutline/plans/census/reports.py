"""Reports on census variables, income and demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.plans.census import demand
from sproutline.plans.census.areas import (
    codes,
    estimates_array,
    last_label_segment,
    filter_towns,
)
from sproutline.plans.census.variables import parse_field_mappings
from sproutline.sources.feeds import SMI_GUIDELINE, VARIABLE_CATALOG
from sproutline.sources.tables import Tables

# Family households of 2 to 7 people.
HOUSEHOLD_SIZES = range(2, 8)
HOUSEHOLD_COUNT_CODES = codes("b11016", range(3, 9))


def census_field_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the two mapping files and list the census variables that each field requires."""
    tables = Tables(spark, data_dir)
    return parse_field_mappings(tables["feed_records"], tables["census_areas"])


def catalog_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("income", "poverty")
) -> DataFrame:
    """Find catalog concepts matching each search term, with their variable count and first code."""
    return (
        VARIABLE_CATALOG.current(Tables(spark, data_dir)["feed_records"])
        .withColumn("term", F.explode(constant_array(terms, "string")))
        .filter(F.lower("concept").contains(F.lower("term")))
        .groupBy("term", "concept")
        .agg(
            F.count("*").alias("variables"),
            F.min("code").alias("first_code"),
            last_label_segment(F.min_by("label", "code")).alias("first_label"),
        )
    )


def poverty_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the poverty columns into labelled income buckets for each state and area."""
    tables = Tables(spark, data_dir)
    return demand.build_income_buckets(tables["census_areas"], tables["feed_records"])


def eligible_children(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = demand.CUTOFF,
    share: float = demand.CUTOFF_SHARE,
) -> DataFrame:
    """Return min, mid and max estimates of each town's young children under the income limit."""
    estimates = demand.interpolate_eligible_children(
        poverty_buckets(spark, data_dir), cutoff, share
    )
    return filter_towns(estimates).select(
        "geo_name", "town", "min_estimate", "mid_estimate", "max_estimate"
    )


def demand_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four demand estimates for each town, with one column per formula."""
    return demand.compute_demand_estimates(Tables(spark, data_dir)["census_areas"])


def _count_households_by_size(areas: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``households`` by area and household size, with income limits and their ``ratio``."""
    # Safe to broadcast: at most one row for each of the six household sizes.
    income_limits = F.broadcast(
        SMI_GUIDELINE.current(records)
        .filter(F.col("household_size").isin(*HOUSEHOLD_SIZES))
        .withColumn("smi_75", 1.5 * F.col("smi_50"))
        .withColumn("ratio", F.try_divide("smi_75", "poverty_line"))
    )
    counts = F.posexplode(estimates_array(areas, HOUSEHOLD_COUNT_CODES)).alias(
        "place", "households"
    )
    return (
        areas.select("geo_name", counts)
        .withColumn("household_size", F.col("place") + HOUSEHOLD_SIZES.start)
        .join(income_limits, "household_size", "left")
    )


def income_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express 75% of state median income as a multiple of the poverty line for each area.

    Both limits depend on household size, so the result is an average of their ratio, weighted by
    the population in households of each size.
    """
    tables = Tables(spark, data_dir)
    return (
        _count_households_by_size(tables["census_areas"], tables["feed_records"])
        .withColumn(
            "weight", F.expr("if(ratio IS NULL, NULL, household_size * households)")
        )
        .groupBy("geo_name")
        .agg(
            F.expr("coalesce(sum(weight), 0D) AS people"),
            F.expr("try_divide(sum(weight * ratio), sum(weight)) AS income_ratio"),
        )
    )


def income_ratio_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income ratio and total population across towns for each household size."""
    tables = Tables(spark, data_dir)
    return (
        _count_households_by_size(
            filter_towns(tables["census_areas"]), tables["feed_records"]
        )
        .groupBy("household_size", "poverty_line", "smi_75", "ratio")
        .agg(F.sum("households").alias("households"))
        .withColumn("people", F.expr("household_size * households"))
    )
