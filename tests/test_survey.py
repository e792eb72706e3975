"""Tests for survey cleaning and lookups. All people, places and responses are synthetic."""

import json

import pytest

from sproutline.plans.survey import jobs, reports
from sproutline.plans.survey.cleaning import SITE_MARKER
from sproutline.sources.keyed_table import KeyedTable
from tests.brute_force import make_square
from tests.support import (
    make_feed_records,
    read_csv_output,
    collect_sorted_rows,
    write_tables,
)

ENTRY_SCHEMA = "lookup_key string, payload string"


def make_site(row_id, address, facility_code="1"):
    address_fields = {"site_address": address, "site_town": "Ash", "site_zip": "06001"}
    return {
        "row_id": row_id,
        "subsidy_region": SITE_MARKER,
        "site_name": "Nest",
        "facility_code": facility_code,
        **address_fields,
    }


def make_address_cache_entry(address, longitude):
    return (
        "address_cache",
        address,
        json.dumps(
            {
                "coordinates": {"x": longitude, "y": 41},
                "addressComponents": {"city": "ASH"},
            }
        ),
    )


def entry(lookup_key, longitude, facility_code, *titles):
    legislators = [
        {"id": str(n), "name": f"P{n}", "current_role": {"title": title, "district": n}}
        for n, title in enumerate(titles)
    ]
    return (
        "legislator_cache",
        lookup_key,
        json.dumps(
            {
                "facility_code": facility_code,
                "lat": 41,
                "lon": longitude,
                "raw_result": {"results": legislators},
            }
        ),
    )


def test_facility_codes(spark, tmp_path):
    cases = {
        "Annex to 123 ? or 456": "FC0000000123",
        "0280411 / 0280341": "FC0000280341",
        " 0146341?": "FC0001460341",
        "123456789012": "FC123456789012",
        "?": "FC0000000000",
        None: None,
    }
    data_dir = write_tables(
        tmp_path,
        survey_rows=[
            {"row_id": n, "facility_code": code} for n, code in enumerate(cases)
        ],
    )
    codes_df = reports.facility_codes(spark, data_dir)
    assert dict(collect_sorted_rows(codes_df, "raw_code", "facility_code")) == cases


def test_geocoding_falls_back_to_main_street_and_worklist_skips_cached_addresses(
    spark, tmp_path
):
    sites = [
        make_site(1, "2 Oak"),
        make_site(2, "3 Elm"),
        make_site(3, None),
        make_site(4, "3 Elm") | {"site_town": "Bay"},
    ]
    records = make_feed_records(
        make_address_cache_entry("2 Oak Ash CT 06001", -72),
        ("address_cache", "2 Oak Ash CT 06001", '{"coordinates": {"x": 1'),
        make_address_cache_entry("3 Elm Ash CT 06001", -70),
        ("address_cache", "3 Elm Ash CT 06001", "null"),
        ("address_cache", "3 Elm Bay CT 06001", "null"),
        make_address_cache_entry("1 Main Ash CT", -73),
    )
    data_dir = write_tables(tmp_path / "in", survey_rows=sites, feed_records=records)
    geocoded_df = reports.site_geocodes(spark, data_dir)
    assert collect_sorted_rows(
        geocoded_df, "row_id", "matched_by", "longitude", "census_town"
    ) == [
        (1, "address", -72.0, "ASH"),
        (2, "town", -73.0, "ASH"),
        (3, "town", -73.0, "ASH"),
        (4, "none", None, ""),
    ]
    jobs.address_worklist(spark, data_dir, str(tmp_path))
    assert read_csv_output(tmp_path / jobs.ADDRESS_WORKLIST)[1:] == [
        ["1 Main Ash CT 06001", "1"],
        ["1 Main Bay CT", "1"],
    ]


def test_selects_last_legislator_per_title(spark, tmp_path):
    records = make_feed_records(
        entry(
            "a",
            -72,
            "FC1",
            "Senator",
            "Representative",
            "State Senator",
            None,
            "senator",
            "Governor",
        ),
        ("legislator_cache", "a", "[]"),
        ("legislator_cache", "b", "{}"),
    )
    legislators_df = reports.site_legislators(
        spark, write_tables(tmp_path, feed_records=records)
    )
    columns = (
        "lookup_key",
        "person_id",
        "senator_district",
        "representative_full_name",
    )
    assert collect_sorted_rows(legislators_df, *columns) == [
        ("a", "2", "2", "P1"),
        ("b", None, None, None),
    ]


def test_lookup_refresh_preserves_responses_and_is_idempotent(spark, tmp_path):
    sites = [
        make_site(n, f"{n} Oak", code)
        for n, code in ((1, "1"), (2, "2"), (3, None), (4, "4"))
    ]
    cache_entries = [entry(f"k{n}", n, "FC0000000001", "Senator") for n in (1, 2, 3, 5)]
    records = make_feed_records(
        *[make_address_cache_entry(f"{n} Oak Ash CT 06001", n) for n in (1, 2, 3, 4)],
        *cache_entries,
    )
    initial_dir = write_tables(
        tmp_path / "first", survey_rows=sites, feed_records=records
    )
    no_legislator_feed_dir = write_tables(
        tmp_path / "second", survey_rows=sites, feed_records=records[:4]
    )

    def refresh_and_get_statuses(data_dir):
        return [
            row[1]
            for row in collect_sorted_rows(
                jobs.legislator_lookup(spark, data_dir, str(tmp_path)),
                "longitude",
                "status",
            )
        ]

    assert refresh_and_get_statuses(initial_dir) == [
        "kept",
        "updated",
        "updated",
        "pending",
        "unused",
    ]
    assert (
        refresh_and_get_statuses(initial_dir)
        == refresh_and_get_statuses(no_legislator_feed_dir)
        == [
            "kept",
            "kept",
            "kept",
            "pending",
            "unused",
        ]
    )
    stored_df = KeyedTable(
        spark, f"{tmp_path}/{jobs.LEGISLATOR_TABLE}", ENTRY_SCHEMA, ["lookup_key"]
    ).read()
    assert collect_sorted_rows(stored_df, "lookup_key", "payload") == [
        cache_entry[1:] for cache_entry in cache_entries
    ]
    assert read_csv_output(tmp_path / jobs.LOCATION_WORKLIST)[1:] == [
        ["41.0", "4.0", "FC0000000004"]
    ]


def test_upserts_only_responses_newer_than_stored_entries(spark, tmp_path):
    old_entries = [entry(f"k{n}", n, "FC0000000001", "Senator") for n in range(5)]
    new_entries = [
        entry("k1", 7, "FC0000000002", "Senator"),
        ("legislator_cache", "k2", "{"),
    ]
    initial_dir = write_tables(
        tmp_path / "first", feed_records=make_feed_records(*old_entries)
    )
    jobs.legislator_lookup(spark, initial_dir, str(tmp_path))

    updated_dir = write_tables(
        tmp_path / "later",
        feed_records=make_feed_records(*old_entries, *new_entries) * 2,
    )
    table = KeyedTable(
        spark, f"{tmp_path}/{jobs.LEGISLATOR_TABLE}", ENTRY_SCHEMA, ["lookup_key"]
    )
    files_before = set(tmp_path.rglob("rows-*/*/*.parquet"))
    lookup_df = jobs.legislator_lookup(spark, updated_dir, str(tmp_path))
    assert [
        row[1] for row in collect_sorted_rows(lookup_df, "lookup_key", "longitude")
    ] == [0, 7, 2, 3, 4]
    added_files = map(str, set(tmp_path.rglob("rows-*/*/*.parquet")) - files_before)
    assert collect_sorted_rows(spark.read.parquet(*added_files), "payload") == [
        new_entries[0][2:]
    ]
    assert table.read().count() == 5


def test_student_export_excludes_direct_identifiers(spark, tmp_path):
    pii_fields = dict.fromkeys(
        ("first_name", "middle_name", "last_name", "sasid", "street_address"), "Secret"
    )
    data_dir = write_tables(
        tmp_path / "in",
        survey_rows=[{"row_id": 1, "birth_date": "5/23/2017", **pii_fields}],
    )
    jobs.survey_students(spark, data_dir, str(tmp_path))
    _, record = read_csv_output(tmp_path / "pii" / jobs.STUDENT_EXPORT)
    assert [value for value in record if value] == [
        "1",
        "2017-05-01",
        "0",
        "false",
        "false",
    ]


def add_row_ids(*rows):
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, 1)]


def test_duplicate_flags_ignore_case_but_not_whitespace(spark, tmp_path):
    rows = add_row_ids(
        {"first_name": "Bo", "last_name": "Roe"},
        {"first_name": "BOR", "middle_name": "oe"},
        {"first_name": "Bo ", "last_name": "Roe"},
        {},
        make_site(0, None) | {"first_name": "Bo ", "last_name": "Roe"},
    )
    flags_df = reports.duplicate_flags(spark, write_tables(tmp_path, survey_rows=rows))
    assert collect_sorted_rows(flags_df) == [
        (1, 2, True),
        (2, 2, True),
        (3, 1, False),
        (4, 0, False),
    ]


def test_children_are_reconciled_with_sites_by_code(spark, tmp_path):
    rows = add_row_ids(
        make_site(0, None, "1") | {"total_spaces": "4"},
        make_site(0, None, "01") | {"total_spaces": "9"},
        make_site(0, None, "2") | {"total_spaces": "0"},
        make_site(0, None, None),
        *[{"facility_code": code} for code in ("Annex to 1", "1 or 2", "3", None)],
    )
    assert collect_sorted_rows(
        reports.site_matching(spark, write_tables(tmp_path, survey_rows=rows))
    ) == [
        (None, 0, 1, "no_site", None, None),
        ("FC0000000001", 2, 2, "matched", 4, 0.5),
        ("FC0000000002", 1, 0, "no_children", 0, None),
        ("FC0000000003", 0, 1, "no_site", None, None),
    ]


def test_bad_values_reports_only_unparseable_fields_relevant_to_row_type(
    spark, tmp_path
):
    invalid_row = {
        "birth_date": "2/30/2016",
        "household_income": "SPED",
        "household_size": "9 OR MORE",
    }
    valid_row = {
        "birth_date": " 02/9/2016",
        "household_income": "$1,234",
        "household_size": "9 or more",
    }
    rows = add_row_ids(
        invalid_row,
        invalid_row,
        valid_row | {"town_code": "x"},
        make_site(0, None) | invalid_row | {"total_spaces": "1.5", "town_code": "7"},
    )
    assert collect_sorted_rows(
        reports.bad_values(spark, write_tables(tmp_path, survey_rows=rows))
    ) == [
        ("birth_date", "2/30/2016", 2),
        ("household_income", "SPED", 2),
        ("household_size", "9 OR MORE", 2),
        ("total_spaces", "1.5", 1),
    ]


def test_town_flows_use_normalized_town_names(spark, tmp_path):
    trips = [
        ("a", "new_ash", "New Ash "),
        ("a", "NEW ASH", "new ash"),
        ("b", "New Ash", "Bay"),
    ]
    trips += [("c", "New Ash", None), ("d", None, None)]
    rows = add_row_ids(
        *[dict(zip(("first_name", "family_town", "site_town"), trip)) for trip in trips]
    )
    assert collect_sorted_rows(
        reports.town_flows(spark, write_tables(tmp_path, survey_rows=rows))
    ) == [
        (None, None, 1, 1, 1.0, False),
        ("New Ash", None, 1, 1, 0.25, False),
        ("New Ash", "Bay", 1, 1, 0.25, False),
        ("New Ash", "New Ash", 2, 1, 0.5, True),
    ]


def test_counts_distinct_children_per_legislator(spark, tmp_path):
    children = [("a", "1", "100")] * 2 + [
        ("b", "1", "101"),
        ("c", "2", None),
        ("d", "3", "1"),
    ]
    columns = ("first_name", "facility_code", "household_income")
    rows = add_row_ids(
        *[dict(zip(columns, child), household_size="2") for child in children]
    )
    records = make_feed_records(
        entry("k1", 1, "FC0000000001", "Senator", "Representative"),
        entry("k2", 2, "FC0000000002", "Senator"),
        ("income_guideline", None, "2,100,50,1,1"),
    )
    data_dir = write_tables(tmp_path, survey_rows=rows, feed_records=records)
    assert collect_sorted_rows(reports.children_by_legislator(spark, data_dir)) == [
        ("lower", "1", "P1", 1, 2, 1),
        ("upper", "0", "P0", 2, 3, 1),
    ]


def test_survey_repair_falls_back_to_name_match_and_town_centroid(spark, tmp_path):
    rows = add_row_ids(
        make_site(0, "1 Oak", "1"),
        make_site(0, "2 Oak", "1"),
        make_site(0, "3 Oak", "") | {"site_name": "Little Den"},
        make_site(0, None, "4") | {"site_name": " ", "site_town": "Nowhere"},
        {"facility_code": "1 ?", "site_name": "Little Den", "site_town": "Ash"},
        {"facility_code": "9", "site_name": "little_den_", "site_town": " ASH"},
        {"facility_code": "4"},
        {"facility_code": "0", "site_name": "", "site_town": "Nowhere"},
    )
    polygons_by_geo_id = {
        "1": [[make_square(-73, 41, 0.01)]],
        "2": [[make_square(-72, 41, 0.02)]],
        "3": None,
    }
    towns = [
        {
            "geo_id": geo_id,
            "geo_level": "county subdivision",
            "geo_name": "Ash",
            "polygons": polygons,
        }
        for geo_id, polygons in polygons_by_geo_id.items()
    ]
    records = make_feed_records(make_address_cache_entry("1 Oak Ash CT 06001", -70))
    data_dir = write_tables(
        tmp_path / "in", survey_rows=rows, boundaries=towns, feed_records=records
    )
    centroid = pytest.approx(41.01, abs=1e-4), pytest.approx(-71.99, abs=1e-4)
    assert collect_sorted_rows(jobs.survey_repair(spark, data_dir, str(tmp_path))) == [
        (5, "code", 1, "FC0000000001", "geocoder", 41.0, -70.0),
        (6, "name", 3, "FC0000000000", "town_centre", *centroid),
        (7, "code", 4, "FC0000000004", None, None, None),
        (8, "none", None, None, None, None, None),
    ]
    assert read_csv_output(tmp_path / "pii" / jobs.UNMATCHED_CHILDREN_EXPORT) == [
        ["row_id"],
        ["8"],
    ]
    assert [
        line[0] for line in read_csv_output(tmp_path / jobs.UNLOCATED_SITES_EXPORT)[1:]
    ] == ["4"]
