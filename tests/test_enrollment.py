"""Tests for the student table's business rules and job outputs. All personal data is synthetic."""

from bisect import bisect_left, bisect_right
from datetime import UTC, date, datetime

import pytest

from sproutline.plans.enrollment import reports, students
from sproutline.plans.enrollment.sql import STUDENT_MONTHS
from sproutline.sources.tables import Tables
from tests.support import collect_sorted_rows, run_sql, write_tables

JAN, FEB, MAR = (date(2021, month, 1) for month in (1, 2, 3))
APRIL = datetime(2021, 4, 1, tzinfo=UTC)


def write_funded_child(data_dir, **overrides):
    """Write source tables for one child funded from January onward.

    ``overrides`` maps a table name to a list of dicts. Each dict is merged into that table's
    default row to produce one row.
    """
    periods = [
        {"reporting_period": JAN, "period_start": JAN},
        {"reporting_period": FEB, "period_start": date(2021, 1, 29)},
        {"reporting_period": FEB, "period_start": date(2021, 2, 3)},
        None,
        {"reporting_period": MAR, "period_start": MAR},
    ]
    defaults = {
        "fundings": {
            "funding_id": 1,
            "enrollment_id": 1,
            "funding_space_id": 1,
            "first_period": JAN,
        },
        "funding_spaces": {
            "funding_space_id": 1,
            "funding_source": "CDC",
            "capacity": 1,
            "periods": periods,
        },
        "enrollments": {"enrollment_id": 1, "child_id": "c", "site_id": 1},
        "sites": {
            "site_id": 1,
            "organization_id": 7,
            "site_name": 'The "Nest", Inc.\nAnnex',
        },
        "children": {
            "child_id": "c",
            "family_id": 1,
            "first_name": "Secret",
            "birthdate": date(2017, 5, 23),
        },
        "families": {
            "family_id": 1,
            "street_address": "1 Secret St",
            "zip_code": "06001",
        },
        "income_determinations": {
            "determination_id": 1,
            "family_id": 1,
            "income": 9.0,
            "number_of_people": 4,
        },
    }
    return write_tables(
        data_dir,
        **{
            name: [row | override for override in overrides.get(name, [{}])]
            for name, row in defaults.items()
        },
    )


@pytest.mark.parametrize(
    ("changes", "months"),
    [
        ({}, [JAN, FEB, MAR]),
        ({"fundings": [{"first_period": FEB, "last_period": FEB}]}, [FEB]),
        ({"fundings": [{"first_period": MAR, "last_period": JAN}]}, []),
        ({"enrollments": [{"exit_date": date(2021, 1, 29)}]}, [JAN]),
        ({"enrollments": [{"exit_date": date(2021, 1, 30)}]}, [JAN, FEB]),
        ({"families": [{"deleted_at": APRIL}]}, []),
        ({"income_determinations": []}, [JAN, FEB, MAR]),
    ],
)
def test_student_months_cover_active_funding_periods(spark, tmp_path, changes, months):
    students_df = students.build_student_months(
        Tables(spark, write_funded_child(tmp_path, **changes))
    )
    assert collect_sorted_rows(students_df, "reporting_period") == [
        (month,) for month in months
    ]


def test_foster_child_has_family_size_one_and_zero_income(spark, tmp_path):
    students_df = students.build_student_months(
        Tables(spark, write_funded_child(tmp_path, children=[{"foster": "Yes"}])),
        MAR,
        MAR,
    )
    assert collect_sorted_rows(
        students_df, "family_size", "family_income", "family_determination_id"
    ) == [(1, 0.0, 1)]


@pytest.mark.parametrize(
    "table", ["fundings", "funding_spaces", "enrollments", "children", "families"]
)
def test_duplicate_id_in_any_source_table_raises(spark, tmp_path, table):
    tables = Tables(spark, write_funded_child(tmp_path, **{table: [{}, {}]}))
    with pytest.raises(students.DuplicateFundingError, match="Funding 1 has 2 rows"):
        students.build_validated_student_months(tables, JAN, MAR)


def test_late_arriving_inserts_and_deletes_are_reported_as_changes(spark, tmp_path):
    data_dir = write_funded_child(
        tmp_path,
        fundings=[
            {},
            {"funding_id": 2, "entered_at": APRIL},
            {"funding_id": 3, "deleted_at": APRIL},
        ],
        income_determinations=[{}, {"determination_id": 2, "entered_at": APRIL}],
    )
    expected = [
        (1, "redetermined", 1, 2),
        (2, "added", None, 2),
        (3, "removed", 1, None),
    ]
    assert collect_sorted_rows(reports.students_as_known(spark, data_dir)) == expected
    as_of_april_df = reports.students_as_known(spark, data_dir, FEB, APRIL)
    assert collect_sorted_rows(as_of_april_df, "change") == [("same",)] * 2


@pytest.mark.parametrize("kind", ["medium", "odd"])
def test_approx_distinct_child_counts_are_within_tolerance(spark, request, kind):
    data_dir = request.getfixturevalue(f"{kind}_dir")
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT ['organization', 'source', 'all'][grouping(organization_id, funding_source)],
            organization_id, funding_source, count(*), count(DISTINCT source_child_id)
        FROM ({STUDENT_MONTHS}) GROUP BY GROUPING SETS (organization_id, funding_source, ())""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(reports.approx_children_served(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, rel=0.03, abs=1
    )


@pytest.mark.parametrize("kind", ["medium", "odd"])
def test_approx_income_quantiles_are_within_rank_tolerance(spark, request, kind):
    data_dir = request.getfixturevalue(f"{kind}_dir")
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT reporting_period, funding_source, list(family_income ORDER BY family_income)
        FROM ({STUDENT_MONTHS}) WHERE family_income::VARCHAR <> 'nan' GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_income_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact_rows)
    for month, source, incomes in exact_rows:
        count, *quantiles = estimates[month, source]
        assert count == len(incomes)
        for probability, value in zip(reports.INCOME_QUANTILES.values(), quantiles):
            tolerance = 0.002 * count + 1
            min_rank = bisect_left(incomes, value) + 1
            max_rank = bisect_right(incomes, value)
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
