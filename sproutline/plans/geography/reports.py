"""Reports on geographic boundaries and the children and families within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.projection import STATE_PLANE
from sproutline.functions.similarity import SimilarityThreshold, levenshtein_similarity
from sproutline.operators.latest import latest_per_key, exclude_deleted
from sproutline.operators.partitions import spread
from sproutline.operators.similarity_join import join_similar_texts
from sproutline.plans.enrollment.students import build_student_months
from sproutline.plans.geography import boundaries, geocoding
from sproutline.plans.geography.boundaries import BOUNDARY_KEY, HOUSE, SENATE
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

TOWN_SIMILARITY_THRESHOLD = SimilarityThreshold(85)


def boundary_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all boundary vertices from degrees to state plane metres."""
    return (
        Tables(spark, data_dir)
        .spread("boundaries")
        .selectExpr(*BOUNDARY_KEY, "posexplode(polygons) AS (polygon_no, polygon)")
        .selectExpr("* EXCEPT (polygon)", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (vertex_no, vertex)")
        .withColumn("vertex", STATE_PLANE.project(F.col("vertex")))
        .selectExpr("* EXCEPT (vertex)", "vertex.x AS easting", "vertex.y AS northing")
    )


def boundary_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boundary's area and centroid for map labels."""
    centroids = boundaries.with_centres(Tables(spark, data_dir).spread("boundaries"))
    return centroids.select(*BOUNDARY_KEY, "area_m2", "latitude", "longitude")


def boundary_main_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boundary's largest polygon as well-known text (WKT), dropping islands."""
    shapes = Tables(spark, data_dir).spread("boundaries").filter(F.size("polygons") > 0)
    return boundaries.with_main_polygon(shapes).selectExpr(
        *BOUNDARY_KEY,
        "polygon_no",
        "coalesce(array_size(main), 0) AS ring_count",
        "coalesce(array_size(flatten(array_compact(main))), 0) AS vertex_count",
        "size(polygons) - 1 AS dropped_polygons",
        "srid",
        "wkt",
    )


def district_legislators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every house and senate district to its sitting legislators."""
    tables = Tables(spark, data_dir)
    districts = tables["boundaries"].filter(F.col("geo_level").isin(HOUSE, SENATE))
    return boundaries.with_members(districts, tables["feed_records"]).select(
        *BOUNDARY_KEY, "district_id", "legislator_name", "legislator_party"
    )


def points_in_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join every geocoded point to all the boundaries that cover it."""
    tables = Tables(spark, data_dir)
    replies = geocoding.materialise_latest_replies(tables)
    covering_boundaries = geocoding.find_covering_boundaries(
        replies, geocoding.build_boundary_index(tables)
    )
    points = replies.filter(F.col("indicator") == geocoding.MATCH).select("child_id")
    return points.join(covering_boundaries, "child_id", "left").distinct()


def children_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funded children each month by the town, districts and block where they live."""
    tables = Tables(spark, data_dir)
    child_areas = geocoding.assign_child_areas(
        tables, geocoding.materialise_latest_replies(tables)
    )
    # Collect months into a set (bounded by the date range) and explode only after the last shuffle.
    enrollments = (
        build_student_months(tables)
        .groupBy(F.col("source_child_id").alias("child_id"), "site_id")
        .agg(F.collect_set("reporting_period").alias("months"))
    )
    areas_expr = " || ".join(
        f"""transform(if(size({geoid_column}) > 0, {geoid_column}, array(string(NULL))),
            geo_id -> ('{level}' AS geo_level, geo_id AS geo_id))"""
        for level, geoid_column in geocoding.GEOID_COLUMNS.items()
    )
    # Aggregate to one row per child to avoid a distinct count on child_id.
    children = materialize(
        enrollments.join(child_areas, "child_id", "left")
        .groupBy("child_id")
        .agg(
            F.expr(f"array_distinct(flatten(collect_set({areas_expr}))) AS places"),
            F.expr("collect_set((site_id, months)) AS stays"),
        )
        .drop("child_id")
    )
    area_enrollments = children.selectExpr("inline(places)", "stays")
    distinct_months_expr = "sort_array(array_distinct(flatten({}))) AS months".format
    child_counts = area_enrollments.selectExpr(
        *BOUNDARY_KEY,
        distinct_months_expr("stays.months"),
        "1L AS children",
        "0L AS sites",
    )
    site_counts = (
        area_enrollments.selectExpr(*BOUNDARY_KEY, "inline(stays)")
        .groupBy(*BOUNDARY_KEY, "site_id")
        .agg(F.expr(distinct_months_expr("collect_set(months)")))
        .selectExpr(*BOUNDARY_KEY, "months", "0L AS children", "1L AS sites")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("children", "sites")]
    return (
        child_counts.union(site_counts)
        .groupBy(*BOUNDARY_KEY, "months")
        .agg(*sum_exprs)
        .repartition(*BOUNDARY_KEY)
        .withColumn("reporting_period", F.explode("months"))
        .groupBy(*BOUNDARY_KEY, "reporting_period")
        .agg(*sum_exprs)
    )


def town_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each town name entered by families to the most similar official town."""
    tables = Tables(spark, data_dir)
    official_towns = materialize(boundaries.get_official_towns(tables["boundaries"]))
    entered_towns = materialize(
        exclude_deleted(tables["families"])
        .groupBy(boundaries.normalise_town_name("town"))
        .agg(F.count("*").alias("family_count"))
        .filter(F.col("town") != "")
        .join(official_towns.withColumnRenamed("geo_id", "exact_id"), "town", "left")
    )

    def prepare_join_input(towns: DataFrame, *extra_columns: str) -> DataFrame:
        return spread(
            towns.selectExpr("'town' AS field", "town AS text", *extra_columns)
        )

    unmatched_towns = prepare_join_input(entered_towns.filter("exact_id IS NULL"))
    candidates = join_similar_texts(
        unmatched_towns,
        prepare_join_input(official_towns, "geo_id"),
        {"town": TOWN_SIMILARITY_THRESHOLD},
    ).select(
        F.col("text").alias("town"),
        "other.geo_id",
        levenshtein_similarity(F.col("text"), F.col("other.text")).alias("similarity"),
    )
    best_matches = latest_per_key(candidates, ["town"], ["similarity", "geo_id"])
    return entered_towns.join(best_matches, "town", "left").selectExpr(
        "town AS written_town",
        "family_count",
        "coalesce(exact_id, geo_id) AS geo_id",
        "if(exact_id IS NULL, similarity, 1D) AS similarity",
    )
