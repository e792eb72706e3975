"""Helpers for the census table, which has one row per area and one column per variable code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import known_estimate
from sproutline.functions.text import remove, trim
from sproutline.sources.tables import require_columns


def codes(table: str, numbers: Iterable[int]) -> list[str]:
    """Return the column names for the given variable numbers of a census table."""
    return [f"{table}_{number:03d}e" for number in numbers]


def estimates_array(areas: DataFrame, columns: Iterable[str]) -> Column:
    """Build an array of estimates, with null for missing values. Raises if a column is absent."""
    columns = list(columns)
    require_columns(areas.columns, columns, "Table census_areas")
    return F.transform(F.array(*columns).cast("array<double>"), known_estimate)


def sum_estimates(
    areas: DataFrame, columns: Iterable[str], skip_missing: bool = False
) -> Column:
    """Sum the columns row-wise. A missing estimate makes the sum null unless ``skip_missing``."""
    estimates = estimates_array(areas, columns)
    terms = F.array_compact(estimates) if skip_missing else estimates
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def filter_towns(areas: DataFrame) -> DataFrame:
    """The areas that are towns, with their bare name: "Ash town, Elm County, State" is ``Ash``."""
    subdivision = F.substring_index("geo_name", ",", 1)
    with_town = areas.withColumn("town", trim(remove(subdivision, " town")))
    return with_town.filter(subdivision.contains("town"))


def last_label_segment(label: Column | str) -> Column:
    """Extract the last segment of a label: "Estimate!!Total!!Under 5" gives ``Under 5``."""
    return F.substring_index(label, "!!", -1)
