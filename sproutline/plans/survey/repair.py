"""Fallbacks for surveyed children with unmatched facility codes and sites without coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.text import trim
from sproutline.operators.joins import look_up
from sproutline.plans.geography.boundaries import TOWN, with_centres
from sproutline.plans.survey.cleaning import CODE_WIDTH, is_site_row, with_clean_code
from sproutline.plans.survey.lookups import LOCATION_COLUMNS, geocode_sites
from sproutline.sources.tables import Tables

# The normalised form of a blank facility code.
BLANK_CODE = "FC" + "0" * CODE_WIDTH
SITE_ATTRIBUTES = ("site_row_id", "facility_code", "located_by", *LOCATION_COLUMNS)


def _normalise_name(column_name: str) -> Column:
    return F.nullif(F.lower(trim(F.translate(column_name, "_", " "))), F.lit(""))


def _with_match_keys(df: DataFrame) -> DataFrame:
    return with_clean_code(df).withColumns(
        {
            "code": F.nullif("facility_code", F.lit(BLANK_CODE)),
            "name": _normalise_name("site_name"),
            "town": _normalise_name("site_town"),
        }
    )


def locate_sites(tables: Tables) -> DataFrame:
    """Return site rows with geocoded coordinates, falling back to the town centre."""
    towns = with_centres(tables["boundaries"].filter(F.col("geo_level") == TOWN))
    centres = towns.dropna(subset=LOCATION_COLUMNS).groupBy(
        _normalise_name("geo_name").alias("town")
    )
    centres = centres.agg(
        F.max_by(F.struct(LOCATION_COLUMNS), "geo_id").alias("centre")
    )
    sites = _with_match_keys(
        geocode_sites(tables["survey_rows"], tables["feed_records"])
    )
    return look_up(sites, centres, "town").selectExpr(
        *("code", "name", "town", "row_id AS site_row_id", "facility_code"),
        """CASE WHEN latitude IS NOT NULL THEN 'geocoder' WHEN centre IS NOT NULL THEN 'town_centre'
            END AS located_by""",
        *[f"coalesce({axis}, centre.{axis}) AS {axis}" for axis in LOCATION_COLUMNS],
    )


def match_children_to_sites(survey_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Match each child row to a site by facility code, falling back to site name and town.

    Ties are broken by the lowest ``site_row_id``.
    """
    children = _with_match_keys(survey_rows.filter(~is_site_row()))
    for strategy, join_keys in {
        "by_code": ["code"],
        "by_name": ["name", "town"],
    }.items():
        site_lookup = sites.groupBy(join_keys).agg(
            F.min(F.struct(*SITE_ATTRIBUTES)).alias(strategy)
        )
        children = look_up(children, site_lookup, join_keys)
    matched_by = F.expr(
        """CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_name IS NOT NULL THEN 'name'
            ELSE 'none' END"""
    )
    site = F.coalesce("by_code", "by_name")
    return children.select(
        "row_id",
        matched_by.alias("matched_by"),
        *[site[name].alias(name) for name in SITE_ATTRIBUTES],
    )
