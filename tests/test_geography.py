"""Tests for geometry calculations and geocoding jobs.

Geometry results are checked against exact arithmetic. All addresses are synthetic.
"""

import csv
import math
import re

import pytest
from pyspark.sql import functions as F

from sproutline.functions.projection import STATE_PLANE, LambertConic
from sproutline.plans.geography import jobs, reports
from sproutline.plans.geography.boundaries import BLOCK, HOUSE, TOWN, UNDEFINED_TOWN
from sproutline.sources.tables import create_small_df
from tests import brute_force
from tests.brute_force import make_ring, make_square
from tests.support import (
    assert_same_rows,
    make_feed_records,
    read_csv_output,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


def make_boundary(geo_id, polygons, level=TOWN, **overrides):
    return {
        "geo_id": geo_id,
        "geo_level": level,
        "state_id": "09",
        "polygons": polygons,
        **overrides,
    }


def test_projection_matches_published_example_and_round_trips_far_from_origin(spark):
    # The worked example for the Clarke 1866 ellipsoid in Snyder's manual.
    projection = LambertConic(6378206.4, 294.978698, (33, 45), 23, -96, 0, 0)
    coordinates = [
        (-75.0, 35.0),
        (-72.75, 40 + 50 / 60),
        (100.0, -60.0),
        (-179.0, 89.0),
    ]
    points_df = create_small_df(spark, coordinates, "x double, y double").select(
        F.struct("x", "y").alias("point")
    )
    assert tuple(
        points_df.select(projection.project(F.col("point"))).first()[0]
    ) == pytest.approx((1894410.9, 1564649.5), abs=0.1)
    round_trip_df = points_df.select(
        STATE_PLANE.unproject(STATE_PLANE.project(F.col("point")))
    )
    assert [tuple(row[0]) for row in round_trip_df.collect()] == [
        pytest.approx(point, abs=1e-11) for point in coordinates
    ]


def test_projected_centroids_match_exact_arithmetic(spark, any_dir):
    geometries = {
        (row["geo_level"], row["geo_id"]): row["polygons"] or []
        for row in read_rows(any_dir, "boundaries")
    }
    projected = reports.boundary_projection(spark, any_dir).collect()
    for level, geo_id, polygon_no, ring_no, vertex_no, x, y in projected:
        geometries[level, geo_id][polygon_no][ring_no][vertex_no] = {"x": x, "y": y}
    centroid = STATE_PLANE.project(F.expr("(longitude AS x, latitude AS y)"))
    actual_df = reports.boundary_centroids(spark, any_dir).select(
        "geo_level", "geo_id", "area_m2", centroid.x, centroid.y
    )
    expected = [
        (*key, *brute_force.area_and_centroid(polygons))
        for key, polygons in geometries.items()
    ]
    assert_same_rows(actual_df.collect(), expected, tolerance=1e-11)


def test_largest_polygon_round_trips_through_wkt(spark, any_dir):
    geometries = {
        (row["geo_level"], row["geo_id"]): row["polygons"]
        for row in read_rows(any_dir, "boundaries")
    }
    actual = reports.boundary_main_polygons(spark, any_dir).collect()
    assert len(actual) == sum(map(bool, geometries.values()))
    for row in actual:
        polygons = geometries[row.geo_level, row.geo_id]
        largest_polygon = max(
            polygons, key=lambda polygon: brute_force.area_and_centroid([polygon])[0]
        )
        rings = [text.split(",") for text in re.findall(r"\(([^()]+)\)", row.wkt)]
        parsed_polygon = [
            [dict(zip("xy", map(float, pair.split()))) for pair in ring]
            for ring in rings
        ]
        assert parsed_polygon == largest_polygon
        assert row[2:7] == (
            polygons.index(largest_polygon),
            len(largest_polygon),
            sum(map(len, largest_polygon)),
            len(polygons) - 1,
            4269,
        )


def test_handles_degenerate_geometries_and_polygons_with_large_holes(spark, tmp_path):
    polygon_with_hole = [make_square(-73, 41, 1), make_square(-72.9375, 41.0625, 0.875)]
    island = [make_square(-71, 41, 0.5)[::-1]]
    ring_with_invalid_vertices = [
        *island[0][:2],
        {"x": None, "y": 41.0},
        None,
        {"x": math.nan, "y": 41.0},
        *island[0][2:],
    ]
    data_dir = write_tables(
        tmp_path,
        boundaries=[
            make_boundary("cancelled", [[island[0], island[0][::-1]]]),
            make_boundary("framed", [polygon_with_hole, island, island]),
            make_boundary("gappy", [None, [ring_with_invalid_vertices]]),
            make_boundary("hollow", [[], [[]]]),
            make_boundary("island", [island]),
            make_boundary("line", [[make_ring((-73, 41), (-72, 42))]]),
        ],
    )
    centroids = {
        row.geo_id: row[2:]
        for row in reports.boundary_centroids(spark, data_dir).collect()
    }
    assert (
        centroids["cancelled"]
        == centroids["hollow"]
        == centroids["line"]
        == (0.0, None, None)
    )
    assert centroids["gappy"] == centroids["island"]
    main_polygons = {
        row.geo_id: row
        for row in reports.boundary_main_polygons(spark, data_dir).collect()
    }
    assert (
        main_polygons["framed"].polygon_no == 1
        and main_polygons["hollow"].wkt == "POLYGON EMPTY"
    )


def test_writes_one_map_table_per_geo_level(spark, small_dir, tmp_path):
    for _ in range(2):
        actual_df = jobs.geography_tables(spark, small_dir, str(tmp_path))
    join_keys = ["geo_level", "geo_id"]
    expected_df = (
        reports.boundary_centroids(spark, small_dir)
        .join(reports.boundary_main_polygons(spark, small_dir), join_keys, "left")
        .join(reports.district_legislators(spark, small_dir), join_keys, "left")
    )
    columns = [*join_keys, *jobs.LEGISLATOR_COLUMNS, "latitude", "longitude", "wkt"]
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
    for level, (table_name, level_columns) in jobs.MAP_TABLES.items():
        level_df = spark.read.parquet(str(tmp_path / table_name))
        assert level_df.columns == ["geo_id", *level_columns, *jobs.GEOMETRY_COLUMNS]
        assert (
            level_df.count()
            == actual_df.filter(F.col("geo_level") == level).count()
            > 0
        )


def test_geocoding_handles_boundary_points_ties_and_town_name_fallback(spark, tmp_path):
    def make_match_record(child_id, location):
        return (
            "geocode_batch",
            "f",
            f'{child_id},"1 Test St",Match,Exact,x,"{location}",1,L',
        )

    town_by_child = {
        "border": "Elm",
        "named": " ASH ",
        "tie": "Ash",
        "off": "Ash",
        "lake": UNDEFINED_TOWN,
        "silent": "Ash",
    }
    data_dir = write_tables(
        tmp_path / "in",
        children=[
            {"child_id": child_id, "family_id": n}
            for n, child_id in enumerate(town_by_child)
        ],
        families=[
            {"family_id": n, "town": town}
            for n, town in enumerate(town_by_child.values())
        ],
        boundaries=[
            make_boundary("1", [[make_square(0, 0, 1)]], geo_name="Ash"),
            make_boundary("2", [[make_square(1, 0, 1)]], geo_name="ash"),
            make_boundary("3", None, geo_name=UNDEFINED_TOWN),
            make_boundary("1", [[make_square(0, 0, 2)]], HOUSE),
            make_boundary("9", [[make_square(5, 5, 1)]], BLOCK),
        ],
        feed_records=make_feed_records(
            make_match_record("border", "1,1"),
            make_match_record("border", "1,1,1"),
            make_match_record("named", "0.5,0.5"),
            make_match_record("off", "-9,-9"),
            make_match_record("stranger", "1,1"),
            *[
                ("geocode_batch", "f", line)
                for line in ("named,,No_Match", "lake,,No_Match", "tie,,Tie")
            ],
        ),
    )
    jobs.child_geocode(spark, data_dir, str(tmp_path))
    assert read_csv_output(tmp_path / "pii" / jobs.GEOCODE_EXPORT) == [
        [
            "county_subdivision_geoid",
            "sldu_geoid",
            "sldl_geoid",
            "block_geoid",
            "child_id",
        ],
        ["", "", "", "", "lake"],
        ["", "", "", "", "off"],
        ["", "", "", "", "tie"],
        ["1", "", "1", "", "border"],
        ["2", "", "", "", "named"],
        ["2", "", "1", "", "border"],
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/pii/quarantine/{jobs.REPLY_TABLE}")
    assert collect_sorted_rows(quarantined_df, "record_id", "reject_reason") == [
        (2, "bad_coordinates")
    ]


def test_upload_files_have_full_batches_five_columns_and_no_header(
    spark, odd_dir, tmp_path
):
    summary = collect_sorted_rows(
        jobs.upload_batches(spark, odd_dir, str(tmp_path), batch_size=50)
    )
    assert len(summary) > 5
    assert [row[:2] for row in summary[:-1]] == [
        (n, 50) for n in range(len(summary) - 1)
    ]
    seen_ids = set()
    for batch_no, count, first_id in summary:
        (path,) = (tmp_path / "pii" / jobs.UPLOAD_FOLDER / f"batch_no={batch_no}").glob(
            "*.csv"
        )
        with path.open(newline="", encoding="utf-8") as file:
            records = list(csv.reader(file))
        assert {len(record) for record in records} == {5}
        assert (len(records), records[0][0]) == (count, first_id)
        seen_ids |= {record[0] for record in records}
    assert len(seen_ids) == sum(row[1] for row in summary)


@pytest.mark.parametrize(
    "content", ["a,,,,\nb,,,\n", "a,,,,\nb,,,,,x\n", "a,,,,\nb,,,,\nc,,,,\n"]
)
def test_rejects_upload_file_with_invalid_column_or_row_count(spark, tmp_path, content):
    (tmp_path / "batch_no=0").mkdir()
    (tmp_path / "batch_no=0" / "part.csv").write_text(content)
    with pytest.raises(jobs.UploadValidationError):
        jobs.check_uploads(spark, str(tmp_path), batch_size=2)
