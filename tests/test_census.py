"""Test census field mappings, API responses and demand estimates on handwritten rows."""

import json
import math

import pyarrow.parquet as pq
import pytest

from sproutline.operators import wide_tables
from sproutline.plans.census import area_table, jobs, reports
from sproutline.plans.census.chunks import merge_chunks, parse_chunks
from sproutline.plans.census.demand import POVERTY_BUCKET_CODES
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import get_file_sizes
from sproutline.sources.tables import SchemaError, Tables
from tests.support import (
    Stopped,
    assert_same_rows,
    get_final_plan,
    make_feed_records,
    read_csv_output,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

ASH = "Ash town, Elm County, State"


def test_mappings_become_columns_and_invalid_lines_are_quarantined(spark, tmp_path):
    areas = [
        {
            "geo_name": ASH,
            "b01001_003e": 3.0,
            "b01001_027e": 4.0,
            "b25001_001e": -666666666.0,
        },
        {"geo_name": "Bay city, Newtown County, State", "b25001_001e": 1.0},
    ]
    single_field_lines = (
        "# comment",
        " ",
        "homes: B01001_003E",
        "homes: b25001_001e",
        "Town: B01001_003E",
        "gone: B01003_001E",
    )
    records = make_feed_records(
        *[
            ("single_fields", None, line)
            for line in (*single_field_lines, "a: b: c", "who: geo_name")
        ],
        (
            "combination_fields",
            None,
            "u. 5; B01001; x; 27; girls; 3, 27 + 3,3; all, `twice`",
        ),
        ("combination_fields", None, "r; B01001; 1; 3,27; one; ;"),
        ("combination_fields", None, "r; B01001; 1; ; unused; ; names"),
    )
    data_dir = write_tables(tmp_path / "in", census_areas=areas, feed_records=records)
    jobs.census_variables(spark, data_dir, str(tmp_path))
    assert read_csv_output(tmp_path / jobs.VARIABLE_EXPORT) == [
        [
            "geo_name",
            "town",
            "Town (2)",
            "homes",
            "u. 5 - `twice`",
            "u. 5 - all",
            "u. 5 - girls",
        ],
        [ASH, "Ash", "3.0", "", "6.0", "7.0", "4.0"],
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/{jobs.VARIABLE_EXPORT}")
    assert collect_sorted_rows(quarantined_df, "record_id", "status") == [
        (7, "malformed"),
        (8, "unknown_code"),
        (10, "count_mismatch"),
    ]


def test_merges_chunks_regardless_of_column_order(spark, tmp_path):
    responses = [
        (
            "1",
            [
                ["NAME", "A", "state"],
                ["Ash", "1", "09"],
                ["Bay", "-5", "09"],
                [None, "7", "09"],
            ],
        ),
        ("2", [["B", "NAME", "A"], ["2", "Ash", "8"], ["3", "Ash", "n/a"]]),
        ("2", [["NAME", "B"], ["Ash"]]),
        ("3", [["NAME", "C"]]),
        ("4", {"error": "busy"}),
    ]
    records = make_feed_records(
        *[("census_chunk", key, json.dumps(response)) for key, response in responses]
    )
    jobs.census_chunk_merge(
        spark, write_tables(tmp_path / "in", feed_records=records), str(tmp_path)
    )
    assert read_csv_output(tmp_path / jobs.CHUNK_EXPORT) == [
        ["geo_name", "A", "B", "C"],
        ["Ash", "", "3.0", ""],
        ["Bay", "-5.0", "", ""],
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/{jobs.CHUNK_EXPORT}")
    assert collect_sorted_rows(quarantined_df, "record_id", "reject_reason") == [
        (3, "ragged_rows"),
        (5, "not_a_table"),
    ]


def test_demand_is_exported_with_padded_codes(spark, tmp_path):
    employment_estimates = {
        "b23008_002e": 7.0,
        "b23008_004e": 1.0,
        "b23008_010e": 1.0,
        "b23008_013e": 1.0,
    }
    town = {
        "geo_id": "1",
        "geo_level": "county subdivision",
        "geo_name": "Ash",
        "county_id": "3",
        "town_id": "123456",
    }
    data_dir = write_tables(
        tmp_path / "in",
        census_areas=[
            {
                "geo_name": ASH,
                **dict.fromkeys(POVERTY_BUCKET_CODES, 25.0),
                **employment_estimates,
            }
        ],
        boundaries=[town],
    )
    jobs.town_demand(spark, data_dir, str(tmp_path))
    assert read_csv_output(tmp_path / jobs.DEMAND_EXPORT)[1:] == [
        ["003", "123456", "Ash", "86.0", "236.0"]
    ]

    areas_path = f"{data_dir}/census_areas.parquet"
    pq.write_table(pq.read_table(areas_path).drop_columns("b23008_010e"), areas_path)
    with pytest.raises(SchemaError, match="b23008_010e"):
        jobs.town_demand(spark, data_dir)


def test_income_cutoff_is_configurable(spark, tmp_path):
    labels = {
        "B17024_003E": "Under .50",
        "B17024_004E": ".50 to .74",
        "B17024_005E": ".75 to .99",
    }
    data_dir = write_tables(
        tmp_path,
        census_areas=[{"geo_name": ASH, **dict.fromkeys(POVERTY_BUCKET_CODES, 8.0)}],
        feed_records=make_feed_records(
            *[
                ("variable_catalog", None, f"{code},c,All!!{label}")
                for code, label in labels.items()
            ]
        ),
    )
    assert collect_sorted_rows(
        reports.eligible_children(spark, data_dir, cutoff=0.5, share=0.25)
    ) == [(ASH, "Ash", 8.0, 10.0, 16.0)]
    assert collect_sorted_rows(reports.eligible_children(spark, data_dir)) == [
        (ASH, "Ash", 24.0, None, 24.0)
    ]


def land_census_chunks(*responses):
    return make_feed_records(
        *[
            ("census_chunk", str(n), json.dumps(response))
            for n, response in enumerate(responses)
        ]
    )


def test_keeps_area_when_chunk_has_no_variable_codes(spark, tmp_path):
    records = land_census_chunks(
        [["NAME", "A"], ["Ash", "1"]], [["NAME", "state"], ["Bay", "09"]]
    )
    merged_df = jobs.census_chunk_merge(
        spark, write_tables(tmp_path, feed_records=records)
    )
    assert collect_sorted_rows(merged_df) == [
        ("Ash", "A", None, 1.0),
        ("Bay", "A", None, None),
    ]


def test_returns_all_variables_when_column_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide_tables, "MOST_COLUMNS", 2)
    records = land_census_chunks([["NAME", "A", "B", "C"], ["Ash", "1", "2", "3"]])
    lines = [("single_fields", None, f"{name}: B01003_001E") for name in "abc"]
    records += make_feed_records(*lines, first_id=9)
    areas = [{"geo_name": ASH, "b01003_001e": 5.0}]
    data_dir = write_tables(tmp_path / "in", feed_records=records, census_areas=areas)
    merged_df = jobs.census_chunk_merge(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(merged_df, "code", "estimate") == [
        ("A", 1.0),
        ("B", 2.0),
        ("C", 3.0),
    ]
    assert read_csv_output(tmp_path / f"{jobs.CHUNK_EXPORT}_2")[0] == ["geo_name", "C"]
    fields = collect_sorted_rows(
        jobs.census_variables(spark, data_dir), "field", "value"
    )
    assert fields == [("a", 5.0), ("b", 5.0), ("c", 5.0)]


def test_upserts_non_null_estimates_into_area_table(spark, tmp_path):
    existing_areas = [
        {
            "geo_name": ASH,
            "b01003_001e": 5.0,
            "b25001_001e": 6.0,
            "b01001_003e": math.nan,
        }
    ]
    response = [
        ["NAME", "B01003_001E", "B25001_001E", "NEW1_002E", "b01001_003e"],
        [ASH, "-1", "n/a", "7", "8"],
        ["Bay", "9", None, None, "8"],
    ]
    data_dir = write_tables(
        tmp_path / "in",
        census_areas=existing_areas,
        feed_records=land_census_chunks(response),
    )
    for _ in range(2):
        estimates_df = jobs.census_areas(spark, data_dir, str(tmp_path))
    assert estimates_df.count() == 2 * 109
    assert_same_rows(
        estimates_df.filter("estimate IS NOT NULL").collect(),
        [
            (ASH, "b01003_001e", -1.0),
            (ASH, "b25001_001e", 6.0),
            (ASH, "b01001_003e", math.nan),
            (ASH, "new1_002e", 7.0),
            ("Bay", "b01003_001e", 9.0),
        ],
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/census_codes")
    ) == [("b01001_003e",)]
    assert collect_sorted_rows(
        reports.demand_estimates(spark, str(tmp_path)), "town"
    ) == [("Ash",)]


@pytest.mark.parametrize("stopped_at", [area_table.AREA_TABLE, "staged"])
def test_areas_load_from_responses_alone_and_recover_after_crash(
    spark, tmp_path, monkeypatch, stopped_at
):
    def run_job(name, *response):
        write_rows(
            tmp_path / name / "feed_records.parquet",
            "feed_records",
            land_census_chunks(response),
        )
        return collect_sorted_rows(
            jobs.census_areas(spark, str(tmp_path / name), str(tmp_path / "out"))
        )

    def fail_during_move(spark, source, target, move=area_table.move_files):
        if not source.endswith(stopped_at):
            return move(spark, source, target)
        move(spark, min(get_file_sizes(spark, source)), target)
        raise Stopped

    def write_spy(outputs, name, rows, write=Outputs.table):
        written_tables.append(name)
        return write(outputs, name, rows)

    assert run_job("first", ["NAME", "A_001E"], ["Ash", "1"]) == [
        ("Ash", "a_001e", 1.0)
    ]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(area_table, "move_files", fail_during_move)
        run_job("second", ["NAME", "A_001E"], ["Bay", "2"])
    written_tables = []
    monkeypatch.setattr(Outputs, "table", write_spy)
    assert run_job("third", ["NAME"]) == [
        ("Ash", "a_001e", 1.0),
        ("Bay", "a_001e", 2.0),
    ]
    assert sum(name.startswith("census_areas") for name in written_tables) == 1


def test_builds_long_format_without_collecting_codes(spark, tmp_path, monkeypatch):
    codes = [f"C{n:03}" for n in range(300)]
    records = land_census_chunks(
        [["NAME", *codes], ["Ash", *map(str, range(300))]], [["NAME"], ["Bay"]]
    )
    tables = Tables(spark, write_tables(tmp_path, feed_records=records))
    merged = merge_chunks(parse_chunks(tables["feed_records"]))
    assert "C299" not in get_final_plan(merged.long())
    assert collect_sorted_rows(merged.long()) == [
        (area, code, n if area == "Ash" else None)
        for area in ("Ash", "Bay")
        for n, code in enumerate(codes)
    ]
    monkeypatch.setattr(wide_tables, "MOST_COLUMNS", 200)
    _, second_table = merged.wide()
    assert second_table.names == codes[200:] and collect_sorted_rows(second_table.rows)[
        0
    ][1] == list(range(200, 300))
