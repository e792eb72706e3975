"""Test town and area reports against hand-computed results. All places and responses are synthetic."""

import pytest

from sproutline.plans.geography import jobs as geography_jobs
from sproutline.plans.geography import reports as geography
from sproutline.plans.models import reports as models
from sproutline.plans.supply import jobs as supply_jobs
from sproutline.plans.supply import reports as supply
from tests.brute_force import make_square
from tests.support import (
    assert_same_rows,
    make_feed_records,
    collect_sorted_rows,
    write_rows,
    write_tables,
)
from tests.test_enrollment import APRIL, MAR
from tests.test_enrollment_reports import write_funded_children

TOWN_GEO_LEVEL = "county subdivision"
TOWN_NAMES = ("Ash", "Bay", "Cove")


def town(geo_id, name, polygons=None):
    return {
        "geo_id": geo_id,
        "geo_level": TOWN_GEO_LEVEL,
        "geo_name": name,
        "polygons": polygons,
    }


@pytest.fixture(scope="module")
def three_towns(tmp_path_factory):
    """Write a dataset of three adjacent towns (demand 10, 30 and 0) and five funded children."""
    data_dir = tmp_path_factory.mktemp("towns")
    duplicate_child = {"middle_name": "Lee", "last_name": "Roe"}
    write_funded_children(data_dir, [duplicate_child, duplicate_child, {}, {}, {}])
    geocode_responses = [
        'c0, 1 Oak ,Match,Exact,x,"0.5,0.5",1,L',
        'c0,,Match,Exact,x,"far away",1,L',
        'c1,,Match,,x,"1,0.5",1,L',
        'c2,,Match,Exact,x,"9,9",1,L',
        'c3,,Match,Exact,x,"0.5,0.5",1,L',
        "c3,moved,Tie",
    ]
    report_lines = [
        "Ash,,9,,,,9,,",
        "Ash,,8,,,,12,,",
        'Bay,,"1,234",,,,1,,',
        "Cove,,0,,,,30,,",
    ]
    report_lines += ["Elsewhere,,0,,,,40,,", "Total,,999,,,,999,,"]
    census_fields = {
        "year built": ("b25035_001e", 1950, 1980, 0),
        "quintile - fourth": ("b19081_004e", 9, 9, None),
        "quintile - second": ("b19081_002e", 4, 2, 1),
        "race - a": ("b02009_001e", 1, 2, 0),
        "race - b": ("b02010_001e", 2, 1, 3),
        "median earnings": ("b20002_002e", 1, 2, 3),
    }
    census_areas = [
        {f"b17024_{n:03d}e": 0.0 for n in range(4, 13)}
        | {
            "b23008_002e": 1.0,
            "b23008_004e": 1.0,
            "b23008_010e": 0.0,
            "b23008_013e": 0.0,
        }
        | {
            "geo_name": f"{name} town",
            "b17024_003e": (10.0, 30.0, 0.0)[i],
            "b17024_011e": 10.0,
        }
        | {code: values[i] for code, *values in census_fields.values()}
        for i, name in enumerate(TOWN_NAMES)
    ]
    tables = {
        "boundaries": [
            town(str(i), name, [[make_square(i, 0, 1)]])
            for i, name in enumerate(TOWN_NAMES)
        ],
        "census_areas": census_areas,
        "feed_records": make_feed_records(
            *[("geocode_batch", "file", line) for line in geocode_responses],
            *[("supply_report", "09", line) for line in report_lines],
            *[
                ("single_fields", None, f"{name}: {code}")
                for name, (code, *_) in census_fields.items()
            ],
        ),
    }
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def test_keeps_latest_valid_geocode_response_even_if_unmatched(spark, three_towns):
    assert collect_sorted_rows(geography_jobs.geocode_replies(spark, three_towns)) == [
        ("c0", 1, " 1 Oak ", "Match", "Exact", 0.5, 0.5),
        ("c1", 3, None, "Match", None, 1.0, 0.5),
        ("c2", 4, None, "Match", "Exact", 9.0, 9.0),
        ("c3", 6, "moved", "Tie", None, None, None),
    ]


def test_child_on_shared_boundary_is_counted_in_both_areas(spark, three_towns):
    assert collect_sorted_rows(geography.points_in_boundaries(spark, three_towns)) == [
        ("c0", TOWN_GEO_LEVEL, "0"),
        ("c1", TOWN_GEO_LEVEL, "0"),
        ("c1", TOWN_GEO_LEVEL, "1"),
        ("c2", None, None),
    ]
    assert collect_sorted_rows(geography.children_by_area(spark, three_towns)) == [
        ("block", None, MAR, 5, 1),
        (TOWN_GEO_LEVEL, None, MAR, 3, 1),
        (TOWN_GEO_LEVEL, "0", MAR, 2, 1),
        (TOWN_GEO_LEVEL, "1", MAR, 1, 1),
        ("sldl", None, MAR, 5, 1),
        ("sldu", None, MAR, 5, 1),
    ]


def test_coverage_counts_deduplicated_children_per_town(spark, three_towns):
    assert collect_sorted_rows(supply.town_service_coverage(spark, three_towns)) == [
        ("Ash town", "0", "Ash", 1, 10.0, 20.0, 1 / 10, 1 / 20),
        ("Bay town", "1", "Bay", 1, 30.0, 40.0, 1 / 30, 1 / 40),
        ("Cove town", "2", "Cove", 0, 0.0, 10.0, None, 0.0),
    ]


def test_missing_supply_is_imputed_with_mean_of_all_reported_towns(spark, three_towns):
    assert collect_sorted_rows(supply.town_supply_gap(spark, three_towns)) == [
        ("Ash town", "0", "Ash", 20.0, 10.0, 20.0, 10.0, 0.0, 0.0),
        ("Bay town", "1", "Bay", 30.0, 30.0, 40.0, 0.0, -10.0, -50.0),
        ("Cove town", "2", "Cove", 30.0, 0.0, 10.0, 30.0, 20.0, None),
    ]


def test_census_fields_are_combined_into_features_and_standardized(spark, three_towns):
    def unpivot_by_town(columns):
        return [
            (f"{name} town", feature, values[i])
            for feature, values in columns.items()
            for i, name in enumerate(TOWN_NAMES)
        ]

    features = {
        "year built": (0.0, 30.0, 0.0),
        "quintile gap": (5.0, 7.0, None),
        "non-white population": (3.0, 3.0, 3.0),
        "costly homes": (None,) * 3,
        "supplemental income": (None,) * 3,
    }
    assert_same_rows(
        models.town_features(spark, three_towns).collect(), unpivot_by_town(features)
    )
    zscores = {
        "year built": (-(0.5**0.5), 2**0.5, -(0.5**0.5)),
        "quintile gap": (-1.0, 1.0, 0.0),
    }
    expected = [(*row, row[2] == 0) for row in unpivot_by_town(zscores)]
    assert_same_rows(models.feature_zscores(spark, three_towns).collect(), expected)


def test_raw_town_names_are_fuzzy_matched_to_official_names(spark, tmp_path):
    raw_names = [" ASHINGTON ", "ashington", "Ashinton", "Bey", "", None]
    families = [{"family_id": n, "town": name} for n, name in enumerate(raw_names)]
    families.append({"family_id": 9, "town": "Bay", "deleted_at": APRIL})
    towns = list(map(town, "1234", ["Ashington", "Ashington", "Washington", "Bay"]))
    data_dir = write_tables(tmp_path, families=families, boundaries=towns)
    assert_same_rows(
        geography.town_name_matches(spark, data_dir).collect(),
        [
            ("ashington", 2, "2", 1.0),
            ("ashinton", 1, "2", 8 / 9),
            ("bey", 1, None, None),
        ],
    )


def test_needs_export_pivots_age_groups_to_one_row_per_town(spark, tmp_path):
    lines = ['Ash,10,30,300%,"-1,020",20,10, 50% ,', "Bay,30,10,,20,20,30,150%,-10"]
    records = make_feed_records(
        *[("supply_report", "09", line) for line in [*lines, "Total,1,1,,,1,1,,"]]
    )
    data_dir = write_tables(tmp_path, feed_records=records)
    export_df = supply_jobs.unmet_needs_export(spark, data_dir)
    assert export_df.columns[8:12] == [
        "shortage_of_care_preschoolers",
        "is_imputed_infantstoddlers",
        "is_imputed_preschoolers",
        "expected_slots_by_need_infantstoddlers",
    ]
    ash_row, bay_row = collect_sorted_rows(export_df)
    assert ash_row[:9] == (
        "Ash",
        10.0,
        30.0,
        "300%",
        "-1,020",
        20.0,
        10.0,
        " 50% ",
        None,
    )
    assert ash_row[9:] == (0, 0, 10.0, 20.0, 200.0, 20.0, -10.0, -50.0)
    assert bay_row[9:] == pytest.approx((0, 0, 30, -20, -200 / 3, 20, 10, 50))
