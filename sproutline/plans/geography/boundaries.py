"""Derive centroids, largest polygons, names and legislators for map boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.geometry import shape_centroid, polygon_area, polygon_wkt
from sproutline.functions.projection import STATE_PLANE, LambertConic
from sproutline.functions.text import trim, zero_pad
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.sources.feeds import LEGISLATOR_ROSTER, get_accepted_records

TOWN = "county subdivision"
SENATE = "sldu"
HOUSE = "sldl"
BLOCK = "block"
BOUNDARY_KEY = ("geo_level", "geo_id")

# The census placeholder name for open water, and the EPSG code for census coordinates.
UNDEFINED_TOWN = "County subdivisions not defined"
NAD83_SRID = 4269
DISTRICT_ID_WIDTH = 3


def with_centres(boundaries: DataFrame, plane: LambertConic = STATE_PLANE) -> DataFrame:
    """Add ``area_m2`` and the centroid's ``latitude`` and ``longitude``, computed in ``plane``."""
    projected = F.transform(
        "polygons",
        lambda polygon: F.transform(
            polygon, lambda ring: F.transform(ring, plane.project)
        ),
    )
    centroid = plane.unproject(F.col("mass"))
    return with_columns_evaluated_once(
        boundaries, mass=shape_centroid(projected)
    ).select(
        *boundaries.columns,
        F.coalesce("mass.area", F.lit(0.0)).alias("area_m2"),
        centroid.y.alias("latitude"),
        centroid.x.alias("longitude"),
    )


def with_main_polygon(boundaries: DataFrame) -> DataFrame:
    """Add the largest polygon as ``polygon_no``, ``main`` and ``wkt``; nulls if there is none."""
    sort_keys = F.transform(
        "polygons",
        lambda polygon, index: F.struct(-polygon_area(polygon), index.alias("place")),
    )
    return (
        with_columns_evaluated_once(boundaries, polygon_no=F.array_min(sort_keys).place)
        .withColumn("main", F.get("polygons", "polygon_no"))
        .withColumn("srid", F.lit(NAD83_SRID))
        .withColumn(
            "wkt", F.when(F.col("polygon_no").isNotNull(), polygon_wkt(F.col("main")))
        )
    )


def with_members(boundaries: DataFrame, records: DataFrame) -> DataFrame:
    """Left join boundaries to the roster: one row per legislator, or one with nulls if unmatched."""
    chamber = F.col("chamber")
    legislators = get_accepted_records(LEGISLATOR_ROSTER.parse(records)).select(
        F.when(chamber == "lower", HOUSE)
        .when(chamber == "upper", SENATE)
        .alias("geo_level"),
        F.col("record_key").alias("state_id"),
        zero_pad(F.col("district"), DISTRICT_ID_WIDTH).alias("district_id"),
        "legislator_name",
        "legislator_party",
    )
    return boundaries.join(
        legislators.distinct(), ["geo_level", "state_id", "district_id"], "left"
    )


def normalise_town_name(column_name: str) -> Column:
    """Trim and lowercase a town name for use as a join key."""
    return F.lower(trim(F.col(column_name))).alias("town")


def get_official_towns(boundaries: DataFrame) -> DataFrame:
    """Map each normalised ``town`` name to its ``geo_id``, taking the maximum for duplicate names."""
    towns = boundaries.filter(
        (F.col("geo_level") == TOWN) & (F.col("geo_name") != UNDEFINED_TOWN)
    )
    return towns.groupBy(normalise_town_name("geo_name")).agg(
        F.max("geo_id").alias("geo_id")
    )
