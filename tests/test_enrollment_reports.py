"""Tests for the student table's reports and incremental refresh.

Expected values are computed by hand. All personal data is synthetic.
"""

import math
from datetime import UTC, date, datetime

import pytest

from sproutline.plans.dedup import reports as dedup
from sproutline.plans.enrollment import refresh, reports
from sproutline.plans.enrollment.students import build_student_months
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.tables import Tables
from tests.support import (
    Stopped,
    assert_same_rows,
    make_feed_records,
    collect_sorted_rows,
    write_rows,
)
from tests.test_enrollment import APRIL, FEB, JAN, MAR, write_funded_child


def write_funded_children(data_dir, children, first_period=MAR, **overrides):
    """Write one enrollment and one funding per child, using its zero-based index as their ID."""
    indices = range(len(children))
    tables = {
        "children": [{"child_id": f"c{n}"} | child for n, child in enumerate(children)],
        "enrollments": [{"enrollment_id": n, "child_id": f"c{n}"} for n in indices],
        "fundings": [
            {"funding_id": n, "enrollment_id": n, "first_period": first_period}
            for n in indices
        ],
    }
    for name, rows in tables.items():
        for row, override in zip(rows, overrides.pop(name, ())):
            row |= override
    return write_funded_child(data_dir, **tables, **overrides)


def test_selects_latest_and_monthly_as_of_income_determinations(spark, tmp_path):
    latest_date = date(2021, 3, 2)
    income_rows = [(1, FEB, 10.0), (2, FEB, 20.0), (3, MAR, None), (9, None, 90.0)]
    determinations = [
        {"determination_id": n, "determination_date": day, "income": income}
        for n, day, income in income_rows
    ]
    determinations.append(
        {"determination_id": 4, "determination_date": latest_date, "deleted_at": APRIL}
    )
    data_dir = write_funded_child(
        tmp_path,
        income_determinations=determinations,
        families=[{}, {"family_id": 2}, {"family_id": 3, "deleted_at": APRIL}],
    )
    assert collect_sorted_rows(
        reports.latest_income_determination(spark, data_dir)
    ) == [
        (1, 3, MAR, None, 4, None),
        (2, None, None, None, None, None),
    ]
    assert collect_sorted_rows(reports.income_as_of_month(spark, data_dir)) == [
        (1, JAN, None, None, None, True),
        (1, FEB, 2, 20.0, 4, True),
        (1, MAR, 3, None, 4, False),
    ]


def test_flags_exit_before_month_and_double_funded_enrollments(spark, tmp_path):
    data_dir = write_funded_child(
        tmp_path,
        enrollments=[{"exit_date": date(2021, 1, 30)}],
        funding_spaces=[{}, {"funding_space_id": 2, "funding_source": None}],
        fundings=[
            {},
            {"funding_id": 5, "last_period": JAN},
            {"funding_id": 7, "funding_space_id": 2},
        ],
    )
    assert collect_sorted_rows(reports.student_quality_checks(spark, data_dir)) == [
        (JAN, 3, 0, 2, 0, 0, True),
        (FEB, 2, 0, 1, 2, 0, False),
    ]
    assert collect_sorted_rows(reports.double_funded_enrollments(spark, data_dir)) == [
        (1, JAN, 3, 2, 1, 1, 7),
        (1, FEB, 2, 2, 1, 1, 7),
    ]


def test_duplicate_funding_fails_quality_check_without_raising(spark, tmp_path):
    data_dir = write_funded_child(
        tmp_path, sites=[{}, {}], fundings=[{"first_period": MAR}]
    )
    assert collect_sorted_rows(reports.student_quality_checks(spark, data_dir)) == [
        (MAR, 2, 1, 1, 0, 0, False)
    ]


def test_funding_exclusions_use_first_matching_reason(spark, tmp_path):
    fundings = [
        {},
        {"deleted_at": APRIL, "first_period": None},
        {"funding_space_id": 9},
        {"funding_space_id": 2},
        {"first_period": None, "last_period": JAN},
        {"last_period": FEB, "enrollment_id": 9},
        *[{"enrollment_id": n} for n in (9, 2, 3, 4, 5)],
    ]
    data_dir = write_funded_child(
        tmp_path,
        fundings=[row | {"funding_id": n} for n, row in enumerate(fundings)],
        funding_spaces=[{}, {"funding_space_id": 2, "periods": []}],
        enrollments=[
            {},
            {"enrollment_id": 2, "exit_date": MAR, "site_id": None},
            {"enrollment_id": 3, "site_id": None, "child_id": None},
            {"enrollment_id": 4, "child_id": "unknown"},
            {"enrollment_id": 5, "child_id": "alone"},
        ],
        children=[{}, {"child_id": "alone", "family_id": None}],
    )
    reasons = """deleted ended exited included
        no_child no_enrollment no_family no_period no_site not_started"""
    assert collect_sorted_rows(reports.funding_exclusions(spark, data_dir)) == [
        (None, "no_space", 1),
        *[("CDC", reason, 1) for reason in reasons.split()],
    ]


def test_utilisation_and_turnover_count_distinct_children(spark, tmp_path):
    data_dir = write_funded_children(
        tmp_path,
        [{}, {}, {}],
        first_period=JAN,
        fundings=[{}, {"first_period": FEB, "last_period": FEB}, {"enrollment_id": 0}],
        funding_spaces=[{}, {"funding_space_id": 2, "capacity": 0}],
    )
    utilisation = collect_sorted_rows(
        reports.space_utilisation(spark, data_dir).drop("organization_id")
    )
    assert len(utilisation) == 18 and utilisation[5:10] == [
        (1, date(2020, 12, 1), 1, 0, 0.0, False),
        (1, JAN, 1, 1, 1.0, False),
        (1, FEB, 1, 2, 2.0, True),
        (1, MAR, 1, 1, 1.0, False),
        (2, date(2020, 7, 1), 0, 0, None, False),
    ]
    assert collect_sorted_rows(reports.enrollment_turnover(spark, data_dir)) == [
        (JAN, "CDC", 1, 1, 0),
        (FEB, "CDC", 2, 1, 1),
        (MAR, "CDC", 1, 0, None),
    ]


def test_income_band_limits_are_inclusive(spark, tmp_path):
    income_rows = [
        (50.0, 4),
        (-1.0, 4),
        (100.0, 4),
        (100.5, 4),
        (math.nan, 4),
        (None, 4),
        (1.0, 5),
    ]
    households = [{"family_id": n} for n in range(len(income_rows))]
    data_dir = write_funded_children(
        tmp_path,
        households,
        families=households,
        income_determinations=[
            {
                "determination_id": n,
                "family_id": n,
                "income": income,
                "number_of_people": size,
            }
            for n, (income, size) in enumerate(income_rows)
        ],
    )
    limits = make_feed_records(
        *[("income_guideline", None, line) for line in ("4,1,1,1,1", "4,100,50,1,1")]
    )
    write_rows(tmp_path / "feed_records.parquet", "feed_records", limits)
    assert collect_sorted_rows(
        reports.income_bands(spark, data_dir), "band", "children"
    ) == [
        ("above", 1),
        ("unknown", 3),
        ("within_fpl_200", 2),
        ("within_smi_75", 1),
    ]


def test_dedup_merges_twin_siblings_and_flags_possible_false_match(spark, tmp_path):
    shared_names = {"middle_name": "Lee", "last_name": "Roe"}
    children = [
        shared_names | {"first_name": "Ann", "sasid": "1"},
        shared_names | {"first_name": "ANN"},
        shared_names | {"first_name": "Zoe", "sasid": "2"},
        {"birthdate": date(2019, 1, 1)},
        {"birthdate": None},
    ]
    data_dir = write_funded_children(
        tmp_path, children, enrollments=[{"site_id": 2}], sites=[{}, {"site_id": 2}]
    )
    assert collect_sorted_rows(dedup.candidate_blocks(spark, data_dir)) == [
        ("2017-05-23", 3, "2019-01-01", 6),
        ("2019-01-01", 1, None, 0),
    ]
    assert collect_sorted_rows(dedup.unduplicated_children(spark, data_dir)) == [
        (MAR, 5, 5, 3, 1)
    ]
    assert collect_sorted_rows(dedup.doubtful_groups(spark, data_dir)) == [
        ("c0", 3, 1, 1)
    ]


def test_refresh_reports_changes_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    may, june, july = (datetime(2021, month, 1, tzinfo=UTC) for month in (5, 6, 7))
    data_dir = write_funded_child(
        tmp_path / "in",
        fundings=[
            {"first_period": MAR},
            {
                "funding_id": 2,
                "first_period": MAR,
                "entered_at": may,
                "deleted_at": june,
            },
            {"funding_id": 3, "entered_at": june, "deleted_at": july},
        ],
        income_determinations=[
            {"income": math.nan},
            {"determination_id": 2, "deleted_at": may},
        ],
    )
    upsert_results = []

    def fail_after_third_upsert(*args, upsert=KeyedTable.upsert):
        upsert_results.append(upsert(*args))
        if len(upsert_results) == 3:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", fail_after_third_upsert)
        refresh.student_refresh(spark, data_dir, str(tmp_path))
    expected = [
        (2, 1, MAR, "updated", 1, 4, math.nan),
        (2, 2, MAR, "inserted", 1, 4, math.nan),
        (3, 2, MAR, "deleted", None, None, None),
    ]
    for _ in range(2):
        assert_same_rows(
            refresh.student_refresh(spark, data_dir, str(tmp_path)).collect(), expected
        )
    store = refresh.StudentStore(spark, f"{tmp_path}/pii/{refresh.REFRESHED_TABLE}")
    assert_same_rows(
        store.table.read().collect(),
        build_student_months(Tables(spark, data_dir)).collect(),
    )
    assert store.refreshed_to() > july
