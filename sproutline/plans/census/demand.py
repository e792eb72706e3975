"""Estimate child care demand and subsidy eligibility among each town's young children."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import ceiling, constant_array
from sproutline.functions.text import to_number, zero_pad
from sproutline.plans.census.areas import (
    codes,
    estimates_array,
    last_label_segment,
    sum_estimates,
    filter_towns,
)
from sproutline.plans.geography.boundaries import TOWN
from sproutline.sources.feeds import VARIABLE_CATALOG
from sproutline.sources.tables import Tables

# Children under 6 by family income as a multiple of the poverty line, from "under .50" upwards.
POVERTY_BUCKET_CODES = codes("b17024", range(3, 15))

# Census variables summed for each input to the demand formulas. Low income means
# under twice the poverty line.
UNDER_FIVE_CODES = codes("b01001", (3, 27))
POPULATION_CODES = codes("b01003", (1,))
HOUSING_UNIT_CODES = codes("b25001", (1,))
LOW_INCOME_FAMILY_CODES = codes("b17026", range(2, 10))
LOW_INCOME_CHILD_CODES = codes("b17024", range(3, 11))
UNDER_SIX_CODES = codes("b23008", (2,))
WORKING_PARENT_CODES = codes("b23008", (4, 10, 13))

# Eligibility ends at 75% of state median income, which is about 3.44 times the poverty line:
# all buckets below 3.0, and this share of the bucket from 3.00 to 3.99.
CUTOFF, CUTOFF_SHARE = 3.0, 0.44
BELOW_CUTOFF = codes("b17024", range(3, 12))
AT_CUTOFF = codes("b17024", (12,))

COUNTY_WIDTH, TOWN_WIDTH = 3, 5


def _working_parent_demand(areas: DataFrame) -> Column:
    """Multiply low-income young children by the share of young children whose parents all work."""
    share = F.try_divide(
        sum_estimates(areas, WORKING_PARENT_CODES),
        sum_estimates(areas, UNDER_SIX_CODES),
    )
    return ceiling(sum_estimates(areas, LOW_INCOME_CHILD_CODES) * share)


def compute_demand_estimates(areas: DataFrame) -> DataFrame:
    """Compute four demand estimates per town, from the simplest formula to the published one."""

    def compute_per_capita(columns: list[str]) -> Column:
        return F.try_divide(
            sum_estimates(areas, columns), sum_estimates(areas, POPULATION_CODES)
        )

    under_five = sum_estimates(areas, UNDER_FIVE_CODES)
    return filter_towns(areas).select(
        "geo_name",
        "town",
        ceiling(0.5 * under_five).alias("lower_quintiles"),
        ceiling(compute_per_capita(LOW_INCOME_FAMILY_CODES) * under_five).alias(
            "poverty_ratio"
        ),
        ceiling(compute_per_capita(HOUSING_UNIT_CODES) * 0.5 * under_five).alias(
            "income_housing"
        ),
        _working_parent_demand(areas).alias("working_parents"),
    )


def compute_town_demand(tables: Tables) -> DataFrame:
    """Estimate ``demand`` and ``eligible`` children, one row per town and same-named boundary."""
    areas = tables["census_areas"]
    boundaries = tables["boundaries"]
    below_cutoff = sum_estimates(areas, BELOW_CUTOFF, skip_missing=True)
    estimates = filter_towns(areas).select(
        "geo_name",
        "town",
        _working_parent_demand(areas).alias("demand"),
        (below_cutoff + CUTOFF_SHARE * sum_estimates(areas, AT_CUTOFF)).alias(
            "eligible"
        ),
    )
    town_boundaries = boundaries.filter(F.col("geo_level") == TOWN).select(
        F.col("geo_name").alias("town"),
        "geo_id",
        zero_pad(F.col("county_id"), COUNTY_WIDTH).alias("county_code"),
        zero_pad(F.col("town_id"), TOWN_WIDTH).alias("sub_county_code"),
    )
    return estimates.join(town_boundaries, "town").select(
        "geo_name",
        "geo_id",
        "county_code",
        "sub_county_code",
        "town",
        "demand",
        "eligible",
    )


def build_income_buckets(areas: DataFrame, records: DataFrame) -> DataFrame:
    """Return young child counts by area and income bucket, labelled from the variable catalog."""
    bucket_codes = [code.upper() for code in POVERTY_BUCKET_CODES]
    label = last_label_segment("label")
    first_number = to_number(F.substring_index(label, " ", 1))
    lower_bound = F.when(label.contains("Under"), 0.0).otherwise(first_number)
    # Safe to broadcast: at most one row for each of the twelve codes.
    labels = F.broadcast(
        VARIABLE_CATALOG.current(records)
        .filter(F.col("code").isin(bucket_codes))
        .select("code", label.alias("label"), lower_bound.alias("lower_bound"))
    )
    buckets = areas.select(
        "geo_name",
        sum_estimates(areas, POVERTY_BUCKET_CODES, skip_missing=True).alias("everyone"),
        estimates_array(areas, POVERTY_BUCKET_CODES).alias("counts"),
    )
    return (
        buckets.selectExpr(
            "geo_name", "everyone", "posexplode(counts) AS (place, children)"
        )
        .withColumn("code", constant_array(bucket_codes, "string")[F.col("place")])
        .withColumn("share", F.try_divide("children", "everyone"))
        .join(labels, "code", "left")
        .select("geo_name", "code", "label", "lower_bound", "children", "share")
    )


def interpolate_eligible_children(
    buckets: DataFrame, cutoff: float, share: float
) -> DataFrame:
    """Estimate the number of children below an income limit by interpolating within a bucket.

    The min, mid and max estimates include none, ``share`` and all of the bucket starting at ``cutoff``.
    """
    lower_bound = F.col("lower_bound")
    children = F.col("children")
    below_cutoff = F.zeroifnull(F.sum(F.when(lower_bound < cutoff, children)))
    at_cutoff = F.sum(F.when(lower_bound == cutoff, children))
    return buckets.groupBy("geo_name").agg(
        below_cutoff.alias("min_estimate"),
        (below_cutoff + share * at_cutoff).alias("mid_estimate"),
        (below_cutoff + F.zeroifnull(at_cutoff)).alias("max_estimate"),
    )
