"""Test nearest-site search against brute force and intersection areas against exact clipping."""

import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from sproutline.operators.nearest import (
    EARTH_RADIUS_M,
    find_candidate_pairs,
    compute_nearest_distances,
)
from sproutline.operators.overlay import compute_intersection_areas
from sproutline.plans.geography.sql import (
    CHILD_GEOGRAPHY,
    CURRENT_REPLIES,
    DISTRICT_LEGISLATORS,
)
from sproutline.plans.supply import access
from sproutline.plans.supply.sql import TOWN_SUPPLY_GAP
from sproutline.plans.survey.cleaning import SITE_MARKER
from sproutline.plans.survey.sql import SURVEY_SITES
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables, create_small_df
from tests.brute_force import area_and_centroid, make_ring, make_square
from tests.support import (
    assert_same_rows,
    make_feed_records,
    read_csv_output,
    collect_sorted_rows,
    run_sql,
    get_shuffled_columns,
    write_tables,
)

POLYGONS = "polygons array<array<array<struct<x: double, y: double>>>>"


def nearest(point, targets):
    (lat, lon), (target_lats, target_lons) = np.radians(point), np.radians(targets).T
    lon_term = np.cos(lat) * np.cos(target_lats) * np.sin((target_lons - lon) / 2) ** 2
    haversine = np.sin((target_lats - lat) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_M * math.asin(min(haversine.min(), 1) ** 0.5)


def query_as_dicts(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def test_finds_nearest_target_at_city_and_global_scales(spark):
    rng = random.Random(0)

    def sample_points(count):
        city_points = [
            (rng.gauss(41, 0.01), rng.gauss(-72, 0.01)) for _ in range(count)
        ]
        return city_points + [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)
        ]

    points = sample_points(4_000) + [(90.0, 0.0), (0.0, 180.0), (-41.0, 108.0)]
    targets = {
        "many": [*sample_points(2_000), (0.0, -179.999)],
        "one": [(-33.9, 151.2)],
    }
    invalid = [(91.0, 0.0), (None, 1.0), (0.0, math.nan)]
    points_df = create_small_df(
        spark, points * 2 + invalid, "latitude double, longitude double"
    )
    target_rows = [
        (*point, kind)
        for kind, coords in targets.items()
        for point in coords * 2 + invalid
    ]
    target_rows = create_small_df(
        spark, target_rows, "latitude double, longitude double, kind string"
    )
    expected = [
        (*point, kind, nearest(point, coords))
        for kind, coords in targets.items()
        for point in points
    ]
    assert_same_rows(
        compute_nearest_distances(points_df, target_rows).collect(), expected, 1e-7
    )
    assert find_candidate_pairs(points_df, target_rows, 32).count() < 60 * len(points)


def test_care_access_by_block_matches_brute_force(spark, any_dir):
    def get_valid_point(row):
        point = row["latitude"], row["longitude"]
        return (
            point
            if None not in point and abs(point[0]) <= 90 and abs(point[1]) <= 180
            else None
        )

    points = {
        row["child_id"]: get_valid_point(row)
        for row in query_as_dicts(any_dir, CURRENT_REPLIES)
    }
    children_by_block = defaultdict(set)
    for row in query_as_dicts(any_dir, CHILD_GEOGRAPHY):
        if points[row["child_id"]]:
            children_by_block[row["block_geoid"]].add(row["child_id"])
    expected = []
    survey_sites = list(filter(get_valid_point, query_as_dicts(any_dir, SURVEY_SITES)))
    for care_type, spaces_column in access.CARE_TYPES.items():
        sites = [
            get_valid_point(row)
            for row in survey_sites
            if (row[spaces_column] or 0) > 0
        ]
        for block, children in children_by_block.items():
            distances = [nearest(points[child], sites) for child in children if sites]
            mean = sum(distances) / len(distances) if distances else None
            expected.append(
                (block, care_type, len(children), mean, max(distances, default=None))
            )
    assert_same_rows(access.care_access(spark, any_dir).collect(), expected, 1e-7)


def test_export_has_null_distance_for_unavailable_care_and_omits_child_ids(
    spark, tmp_path
):
    site = {
        "row_id": 1,
        "subsidy_region": SITE_MARKER,
        "site_name": "Nest",
        "site_town": "Ash",
    }
    data_dir = write_tables(
        tmp_path / "in",
        children=[{"child_id": "a"}, {"child_id": "b"}],
        survey_rows=[site | {"infant_spaces": "3", "preschool_spaces": "0"}],
        feed_records=make_feed_records(
            *[
                ("geocode_batch", "f", f'{child},x,Match,Exact,x,"-72,41",1,L')
                for child in "abc"
            ],
            (
                "address_cache",
                "1 Main Ash CT",
                json.dumps({"coordinates": {"x": -72, "y": 41}}),
            ),
        ),
    )
    access.care_access(spark, data_dir, str(tmp_path))
    assert read_csv_output(tmp_path / access.ACCESS_EXPORT) == [
        ["block_geoid", "care_type", "children", "mean_distance_m", "max_distance_m"],
        ["", "infant", "2", "0.0", "0.0"],
        ["", "preschool", "2", "", ""],
    ]


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def fan_triangulate(vertices):
    return [(vertices[0], b, c) for b, c in zip(vertices[1:], vertices[2:])]


def signed_triangles(shape):
    """Decompose a shape into anticlockwise triangles, each with a +1 or -1 area sign."""
    for polygon in shape:
        for ring_index, ring in enumerate(polygon):
            triangles = fan_triangulate(
                [(Fraction(vertex["x"]), Fraction(vertex["y"])) for vertex in ring]
            )
            is_oriented = (
                sum(cross_product(*triangle) for triangle in triangles) > 0
            ) == (ring_index == 0)
            for triangle in triangles:
                if cross := cross_product(*triangle):
                    yield triangle if cross > 0 else triangle[::-1], (
                        1 if (cross > 0) == is_oriented else -1
                    )


def clipped_area(vertices, clip_triangle):
    for a, b in zip(clip_triangle, clip_triangle[1:] + clip_triangle[:1]):
        clipped = []
        for p, q in zip(vertices, vertices[1:] + vertices[:1]):
            p_side, q_side = cross_product(a, b, p), cross_product(a, b, q)
            clipped += [p] * (p_side >= 0)
            if p_side * q_side < 0:
                clipped.append(
                    tuple(
                        s + (t - s) * p_side / (p_side - q_side) for s, t in zip(p, q)
                    )
                )
        vertices = clipped
    return sum(cross_product(*triangle) for triangle in fan_triangulate(vertices)) / 2


def test_intersection_areas_match_exact_clipping(spark):
    rng = random.Random(0)

    def make_multipolygon(size):
        x, y = rng.uniform(-3, 3), rng.uniform(-3, 3)
        polar_coords = [(size * rng.uniform(0.4, 1), n * math.pi / 3) for n in range(6)]
        exterior = make_ring(
            *[
                (x + r * math.cos(angle), y + r * math.sin(angle))
                for r, angle in polar_coords
            ]
        )
        hole = make_square(x, y, size / 9)
        disjoint_ring = make_square(50, 50, size)
        return [[exterior[:: rng.choice([1, -1])], hole], [disjoint_ring]]

    left = [make_multipolygon(size) for size in (0.3, 2, 3, 20)] + [
        [[make_square(0, 0, 1)]]
    ]
    right = [make_multipolygon(size) for size in (0.2, 3, 9)] + [
        left[1],
        [[make_square(1, 0, 1)]],
    ]
    degenerate_shapes = [
        None,
        [],
        [None],
        [[]],
        [[None]],
        [[make_ring((0, 0), (1, 1), (2, 2))]],
    ]
    result_df = compute_intersection_areas(
        create_small_df(
            spark, enumerate(left + degenerate_shapes), f"one int, {POLYGONS}"
        ),
        create_small_df(
            spark, enumerate(right + degenerate_shapes), f"another int, {POLYGONS}"
        ),
    )
    expected = []
    for left_id, a in enumerate(left):
        for right_id, b in enumerate(right):
            pairs = [
                (*first, *second)
                for first in signed_triangles(a)
                for second in signed_triangles(b)
            ]
            if intersection_area := sum(
                s * t * Fraction(clipped_area(p, q)) for p, s, q, t in pairs
            ):
                expected.append(
                    (
                        left_id,
                        right_id,
                        float(intersection_area),
                        area_and_centroid(a)[0],
                    )
                )
    assert_same_rows(result_df.filter("abs(shared) > 1e-10").collect(), expected)


def test_town_metrics_are_fully_allocated_to_districts_by_area(spark, medium_dir):
    shares = collect_sorted_rows(
        access.compute_town_area_shares(Tables(spark, medium_dir)["boundaries"])
    )
    totals = Counter()
    for town, level, _, share in shares:
        totals[town, level] += share
    assert list(totals.values()) == pytest.approx([1] * len(totals)) and len(
        totals
    ) < len(shares)

    towns = query_as_dicts(medium_dir, TOWN_SUPPLY_GAP)
    expected = []
    for level, district, _, *legislator in run_sql(medium_dir, DISTRICT_LEGISLATORS)[1]:
        weights = {
            town: share for town, *key, share in shares if key == [level, district]
        }
        district_towns = [town for town in towns if town["geo_id"] in weights]
        allocations = [
            [
                weights[town["geo_id"]] * town[metric]
                for town in district_towns
                if town[metric] is not None
            ]
            for metric in access.ALLOCATED_METRICS
        ]
        sums = [sum(terms) if terms else None for terms in allocations]
        expected.append((level, district, *legislator, len(district_towns), *sums))
    assert_same_rows(access.district_needs(spark, medium_dir).collect(), expected)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_district_needs_has_one_row_per_seat_regardless_of_geometry(
    spark, request, kind
):
    data_dir = request.getfixturevalue(f"{kind}_dir")
    seats = [(*row[:2], *row[3:]) for row in run_sql(data_dir, DISTRICT_LEGISLATORS)[1]]
    assert_same_rows(
        [row[:4] for row in access.district_needs(spark, data_dir).collect()], seats
    )


def test_candidates_are_not_shuffled_per_cell(spark, monkeypatch):
    shuffles = []

    def materialize_spy(df):
        shuffles.extend(get_shuffled_columns(df))
        return materialize(df)

    monkeypatch.setattr("sproutline.operators.nearest.materialize", materialize_spy)
    points_df = spark.range(20).selectExpr(
        "41 + id / 20 AS latitude", "-72 - id / 30 AS longitude"
    )
    distances_df = compute_nearest_distances(
        points_df, points_df.selectExpr("*", "'infant' AS kind")
    )
    assert collect_sorted_rows(distances_df, "distance_m") == [(0.0,)] * 20
    target_shuffles = [columns for columns in shuffles if "target" in columns]
    assert target_shuffles and not any(
        "diameter" in columns for columns in target_shuffles
    )
