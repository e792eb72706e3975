"""Build the student table, with one row per funding and active reporting month."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.operators.joins import detach_partitioning, look_up
from sproutline.operators.latest import snapshot_as_of, latest_per_key, exclude_deleted
from sproutline.operators.partitions import spread
from sproutline.sources.tables import Tables

FIRST_MONTH = date(2020, 7, 1)
LAST_MONTH = date(2021, 3, 1)

# Funding sources with reliable capacity figures, and the sentinel value for unknown capacity.
TRUSTED_SOURCES = ("CDC", "SS")
UNKNOWN_CAPACITY = -1

DETERMINATION_ORDER = ("determination_date", "determination_id")

# Dashboard table schema. Excludes personal names, street addresses, SASIDs and full birthdates.
STUDENT_COLUMNS = {
    "source_child_id": "varchar(100)",
    "funding_id": "bigint",
    "organization_id": "bigint",
    "organization_name": "varchar(255)",
    "site_id": "bigint",
    "site_name": "varchar(255)",
    "facility_code": "int",
    "site_region": "varchar(20)",
    "title_one": "boolean",
    "site_license_number": "int",
    "enrollment_id": "bigint",
    "family_determination_id": "bigint",
    "family_id": "bigint",
    "reporting_period": "date",
    "reporting_period_start": "date",
    "reporting_period_end": "date",
    "has_sasid": "boolean",
    "funding_space_id": "bigint",
    "first_reporting_period": "date",
    "last_reporting_period": "date",
    "family_det_id": "bigint",
    "birth_month": "date",
    "is_born_in_ct": "boolean",
    "foster": "varchar(20)",
    "american_indian_or_alaska_native": "boolean",
    "asian": "boolean",
    "black_or_african_american": "boolean",
    "native_hawaiian_or_pacific_islander": "boolean",
    "white": "boolean",
    "hispanic_or_latinx_ethnicity": "varchar(20)",
    "gender": "varchar(20)",
    "dual_language_learner": "varchar(20)",
    "receives_disability_services": "varchar(20)",
    "family_town": "varchar(255)",
    "family_state": "varchar(255)",
    "family_zip_code": "varchar(255)",
    "family_homelessness": "varchar(20)",
    "funding_space_time": "varchar(50)",
    "funding_space_age_group": "varchar(50)",
    "funding_source": "varchar(20)",
    "enrollment_age_group": "string",
    "enrollment_entry": "date",
    "enrollment_exit": "date",
    "family_size": "int",
    "family_income": "double",
    "family_income_not_disclosed": "boolean",
}

# Primary key of each source table that contributes one row to a student row.
SOURCE_ID_COLUMNS = {
    "fundings": "funding_id",
    "funding_spaces": "funding_space_id",
    "enrollments": "enrollment_id",
    "sites": "site_id",
    "children": "child_id",
    "families": "family_id",
}


class DuplicateFundingError(ValueError):
    """Raised when a funding is duplicated within a month, which would inflate downstream counts."""


def filter_trusted_spaces(funding_spaces: DataFrame) -> DataFrame:
    """Return the funding spaces whose capacity is known and reliable."""
    is_trusted = F.col("funding_source").isin(*TRUSTED_SOURCES)
    return funding_spaces.filter(
        is_trusted & (F.col("capacity") != UNKNOWN_CAPACITY)
    ).selectExpr(
        "funding_space_id",
        "funding_source",
        "age_group AS funding_space_age_group",
        "care_time AS funding_space_time",
        "organization_id",
        "capacity",
    )


def filter_valid_determinations(determinations: DataFrame) -> DataFrame:
    """Return non-deleted income determinations with a non-null ``family_id``."""
    return (
        exclude_deleted(determinations)
        .filter(F.col("family_id").isNotNull())
        .drop("entered_at")
    )


def join_latest_income(tables: Tables) -> DataFrame:
    """Left join each non-deleted family to its latest income determination."""
    determinations = filter_valid_determinations(tables["income_determinations"])
    latest = latest_per_key(determinations, ["family_id"], DETERMINATION_ORDER)
    return exclude_deleted(tables["families"]).join(latest, "family_id", "left")


def filter_active_children(children: DataFrame, families: DataFrame) -> DataFrame:
    """Return non-deleted children whose family is either missing or not deleted."""
    deleted_families = families.filter(F.col("deleted_at").isNotNull()).select(
        "family_id"
    )
    return exclude_deleted(children).join(deleted_families, "family_id", "left_anti")


def periods_in_range(first_month: date, last_month: date) -> Column:
    """Filter a funding space's ``periods`` to a month range, keeping the first entry per month."""
    months = F.col("periods.reporting_period")

    def should_keep(period: Column, index: Column) -> Column:
        month = period.reporting_period
        is_first = F.array_position(months, month) == index + 1
        return month.between(first_month, last_month) & is_first

    return F.filter("periods", should_keep)


def join_enrollment_details(tables: Tables, families: DataFrame) -> DataFrame:
    """Inner join non-deleted enrollments to their sites, non-deleted children and ``families``."""
    children = exclude_deleted(tables["children"]).drop("organization_id", "entered_at")
    return (
        exclude_deleted(tables["enrollments"])
        .drop("entered_at")
        .join(tables["sites"], "site_id")
        .join(look_up(children, families, "family_id", "inner"), "child_id")
    )


def drop_ended_enrollments(
    tables: Tables, first_month: date, last_month: date
) -> DataFrame:
    """Drop enrollments that ended on or before the earliest period start in the month range."""
    periods = tables["funding_spaces"].select(
        F.inline(periods_in_range(first_month, last_month))
    )
    earliest_start = periods.agg(F.min("period_start")).scalar()
    exit_date = F.col("exit_date")
    return tables["enrollments"].filter(
        exit_date.isNull() | (exit_date > earliest_start)
    )


def snapshot_tables_as_of(tables: Tables, as_of: datetime) -> Tables:
    """Snapshot the enrollment tables at ``as_of``, ignoring later inserts and deletes."""
    table_names = (
        "fundings",
        "enrollments",
        "children",
        "families",
        "income_determinations",
    )
    return tables.replace(
        **{name: snapshot_as_of(tables[name], as_of) for name in table_names}
    )


def build_funded_months(
    tables: Tables, enrollment_details: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Join fundings to their spaces and enrollments, returning one row per active month.

    All months are built in one pass. Fundings are joined before their space's periods are
    exploded, so the number of shuffled rows does not multiply with the month range.
    The wide ``enrollment_details`` are joined last, so the joined rows are never shuffled.
    """
    first_period = F.col("first_period")
    last_period = F.col("last_period")

    def is_active(start: Column | date, end: Column | date) -> Column:
        return (first_period <= end) & (last_period.isNull() | (last_period >= start))

    fundings = exclude_deleted(tables["fundings"]).filter(
        is_active(first_month, last_month)
    )
    spaces = tables["funding_spaces"].select(
        "funding_space_id",
        "funding_source",
        "care_time",
        F.col("age_group").alias("funding_space_age_group"),
        periods_in_range(first_month, last_month).alias("periods"),
    )
    month = F.col("reporting_period")
    exit_date = F.col("exit_date")
    return (
        spread(fundings)
        .join(spaces, "funding_space_id")
        .join(enrollment_details, "enrollment_id")
        .select("*", F.inline("periods"))
        .filter(
            is_active(month, month)
            & (exit_date.isNull() | (exit_date > F.col("period_start")))
        )
        .withColumns(
            {
                key: detach_partitioning(key)
                for key in ("funding_space_id", "enrollment_id")
            }
        )
        .drop("periods")
    )


def build_student_months(
    tables: Tables, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """Build the student table for a month range. Foster children get family size 1 and income 0."""
    column_exprs = {
        "source_child_id": "child_id",
        "site_license_number": "license_number",
        "family_determination_id": "determination_id",
        "reporting_period_start": "period_start",
        "reporting_period_end": "period_end",
        "has_sasid": "sasid IS NOT NULL",
        "first_reporting_period": "first_period",
        "last_reporting_period": "last_period",
        "family_det_id": "determination_id",
        "birth_month": "trunc(birthdate, 'month')",
        "is_born_in_ct": "birth_state <=> 'CT'",
        "family_town": "town",
        "family_state": "state_code",
        "family_zip_code": "zip_code",
        "family_homelessness": "homelessness",
        "funding_space_time": "care_time",
        "enrollment_age_group": "age_group",
        "enrollment_entry": "entry_date",
        "enrollment_exit": "exit_date",
        "family_size": "if(foster = 'Yes', 1, number_of_people)",
        "family_income": "if(foster = 'Yes', 0D, income)",
        "family_income_not_disclosed": "income_not_disclosed",
    }
    tables = tables.replace(
        enrollments=drop_ended_enrollments(tables, first_month, last_month)
    )
    enrollment_details = join_enrollment_details(tables, join_latest_income(tables))
    df = build_funded_months(tables, enrollment_details, first_month, last_month)
    return df.selectExpr(
        *[f"{column_exprs.get(name, name)} AS {name}" for name in STUDENT_COLUMNS]
    )


def check_unique_fundings(students: DataFrame) -> None:
    """Raise ``DuplicateFundingError`` if any funding appears more than once in a month."""
    duplicate = (
        students.groupBy("funding_id", "reporting_period")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise DuplicateFundingError(
            f"Funding {duplicate.funding_id} has {duplicate['count']} rows in {duplicate.reporting_period}."
        )


def _may_have_duplicate_ids(tables: Tables) -> bool:
    hashes = [
        tables[name].select(F.xxhash64(F.lit(name), id_col).alias("hash"))
        for name, id_col in SOURCE_ID_COLUMNS.items()
    ]
    return (
        not reduce(DataFrame.union, hashes)
        .groupBy("hash")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def build_validated_student_months(
    tables: Tables, first_month: date, last_month: date
) -> DataFrame:
    """Build the student table and validate that fundings are unique within each month.

    Periods are deduplicated per month and determinations per family, so only a duplicate source
    ID can duplicate a funding. The joined rows are checked only if a source table may have one.
    """
    students = build_student_months(tables, first_month, last_month)
    if _may_have_duplicate_ids(tables):
        check_unique_fundings(students)
    return students
