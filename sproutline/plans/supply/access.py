"""Geospatial jobs for child care supply: distance to care and supply by legislative district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.text import to_whole_number
from sproutline.operators.joins import look_up
from sproutline.operators.nearest import (
    LOCATION,
    has_valid_coordinates,
    compute_nearest_distances,
)
from sproutline.operators.overlay import compute_intersection_areas
from sproutline.plans.geography import geocoding
from sproutline.plans.geography.boundaries import (
    BLOCK,
    BOUNDARY_KEY,
    HOUSE,
    SENATE,
    TOWN,
    with_members,
)
from sproutline.plans.supply.capacity import compute_supply_gaps
from sproutline.plans.survey.lookups import get_named_sites
from sproutline.session import run_concurrently
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

ACCESS_EXPORT = "care_access"
DISTRICT_EXPORT = "district_needs"

CARE_TYPES = {"infant": "infant_spaces", "preschool": "preschool_spaces"}
ALLOCATED_METRICS = ("supply", "demand", "eligible")
# Overlaps below this fraction of a town's area are just slivers along a shared boundary.
MIN_AREA_SHARE = 1e-6


def _get_home_locations(tables: Tables) -> DataFrame:
    """Return each geocoded home location with its count of active ``children``."""
    responses = geocoding.materialise_latest_replies(tables)
    matched = responses.filter(
        (F.col("indicator") == geocoding.MATCH) & has_valid_coordinates()
    )
    active = matched.join(
        geocoding.get_child_addresses(tables), "child_id", "left_semi"
    )
    return materialize(active.groupBy(LOCATION).agg(F.count("*").alias("children")))


def _get_site_offerings(tables: Tables) -> DataFrame:
    """Return surveyed site locations, with one row per site and care type (``kind``) offered."""
    care_types = [
        F.when(to_whole_number(F.col(spaces_col)) > 0, care_type)
        for care_type, spaces_col in CARE_TYPES.items()
    ]
    sites = get_named_sites(tables["survey_rows"], tables["feed_records"])
    return sites.select(
        *LOCATION, F.explode(F.array_compact(F.array(care_types))).alias("kind")
    )


def care_access(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export distances from homes to the nearest infant and preschool care, by census block.

    Distances are great-circle distances in metres, and null if no site offers the care type.
    A child on a boundary is counted in every covering block, and children outside all blocks are
    grouped under a null block. The output is aggregated and contains no child-level records,
    addresses or coordinates.
    """
    tables = Tables(spark, data_dir)
    homes, block_index = run_concurrently(
        spark,
        lambda: _get_home_locations(tables),
        lambda: geocoding.build_boundary_index(tables, [BLOCK]),
    )
    home_blocks = block_index.covering(
        homes.selectExpr(*LOCATION, "longitude AS x", "latitude AS y")
    )
    distances, home_blocks = run_concurrently(
        spark,
        lambda: compute_nearest_distances(homes, _get_site_offerings(tables)),
        lambda: materialize(home_blocks.select(*LOCATION, "geo_id").distinct()),
    )
    by_block = (
        homes.join(home_blocks, LOCATION, "left")
        .withColumn("kind", F.explode(F.lit(list(CARE_TYPES))))
        .join(distances, [*LOCATION, "kind"], "left")
        .groupBy(F.col("geo_id").alias("block_geoid"), F.col("kind").alias("care_type"))
        .agg(
            F.sum("children").alias("children"),
            F.expr("sum(children * distance_m) / sum(children) AS mean_distance_m"),
            F.max("distance_m").alias("max_distance_m"),
        )
    )
    return Outputs(spark, out_dir).csv(ACCESS_EXPORT, by_block)


def compute_town_area_shares(boundaries: DataFrame) -> DataFrame:
    """Compute the area ``share`` of each town (``town_geo_id``) in each overlapping district."""
    level = F.col("geo_level")
    towns = boundaries.filter(level == TOWN).selectExpr(
        "geo_id AS town_geo_id", "polygons"
    )
    districts = boundaries.filter(level.isin(HOUSE, SENATE)).select(
        *BOUNDARY_KEY, "polygons"
    )
    shares = compute_intersection_areas(towns, districts).withColumn(
        "share", F.col("shared") / F.col("area")
    )
    return shares.filter(F.col("share") >= MIN_AREA_SHARE).drop("shared", "area")


def district_needs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export care supply, demand and eligible children for each legislator's district.

    Town metrics are allocated to each chamber's districts by area weighting. Every legislator in
    a multi-member district gets the full totals. Metrics are null if a district overlaps no town.
    """
    tables = Tables(spark, data_dir)
    shares, towns = run_concurrently(
        spark,
        lambda: compute_town_area_shares(tables.spread("boundaries")),
        lambda: compute_supply_gaps(tables),
    )
    weighted_sums = [
        F.sum(F.col("share") * F.col(name)).alias(name) for name in ALLOCATED_METRICS
    ]
    district_metrics = (
        shares.join(
            towns.selectExpr("geo_id AS town_geo_id", *ALLOCATED_METRICS), "town_geo_id"
        )
        .groupBy(*BOUNDARY_KEY)
        .agg(F.count("*").alias("towns"), *weighted_sums)
    )
    districts = tables["boundaries"].filter(F.col("geo_level").isin(HOUSE, SENATE))
    legislators = with_members(districts, tables["feed_records"])
    legislators = legislators.select(
        *BOUNDARY_KEY, "legislator_name", "legislator_party"
    )
    legislator_metrics = look_up(legislators, district_metrics, BOUNDARY_KEY).fillna(
        {"towns": 0}
    )
    return Outputs(spark, out_dir).csv(DISTRICT_EXPORT, legislator_metrics)
