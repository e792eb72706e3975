"""Parsing and cleaning of the survey spreadsheet's manually entered values.

The spreadsheet mixes two row types: one row per site and one row per child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.text import (
    clean_label,
    or_empty,
    remove,
    replace_values,
    to_money,
    to_whole_number,
    trim,
    zero_pad,
)
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.joins import look_up
from sproutline.operators.numbering import add_row_numbers
from sproutline.sources.feeds import INCOME_GUIDELINE

# The value of subsidy_region that marks a site row.
SITE_MARKER = "x_ECE Site Details"

# Maps facility codes mistyped in the spreadsheet to their correct values.
CODE_CORRECTIONS = {
    "0280411 / 0280341": "280341",
    "0146341": "1460341",
    "0571941": "571841",
    "0103211": "1032111",
}
CODE_WIDTH = 10

SPACE_COUNTS = (
    "preschool_spaces",
    "infant_spaces",
    "school_age_spaces",
    "total_spaces",
)
LABEL_COLUMNS = ("race", "ethnicity", "family_town", "site_town")
IDENTITY_COLUMNS = ("first_name", "middle_name", "last_name", "birth_date")


def is_site_row() -> Column:
    """Return a predicate that matches site rows. All other rows are child rows."""
    return F.col("subsidy_region").eqNullSafe(SITE_MARKER)


def household_size(text: Column) -> Column:
    """Parse the household size, treating the form's "9 or more" option as 9."""
    return to_whole_number(replace_values(text, {"9 or more": "9"}))


def with_clean_code(rows: DataFrame) -> DataFrame:
    """Normalise ``facility_code`` for use as a join key, keeping the original as ``raw_code``."""
    first_code = F.substring_index("raw_code", " or ", 1)
    stripped_code = trim(remove(remove(first_code, "Annex to"), "?"))
    rows = with_columns_evaluated_once(
        rows.withColumnRenamed("facility_code", "raw_code"), bare_code=stripped_code
    )
    corrected_code = replace_values(F.col("bare_code"), CODE_CORRECTIONS)
    code = F.concat(F.lit("FC"), zero_pad(corrected_code, CODE_WIDTH))
    return rows.withColumn("facility_code", code).drop("bare_code")


def with_clean_labels(children: DataFrame) -> DataFrame:
    """Normalise category and town labels, and flag children attending a site in their home town."""
    same_town = F.coalesce(F.col("family_town") == F.col("site_town"), F.lit(False))
    cleaned = children.withColumns(
        {name: clean_label(F.col(name)) for name in LABEL_COLUMNS}
    )
    return cleaned.withColumn("attends_in_hometown", same_town)


def with_income_limits(children: DataFrame, records: DataFrame) -> DataFrame:
    """Parse household income and size, and join the income limits for that size."""
    households = children.withColumns(
        {
            "household_income": to_money(F.col("household_income")),
            "household_size": household_size(F.col("household_size")),
        }
    )
    limits = INCOME_GUIDELINE.current(records).withColumnRenamed(
        "family_size", "household_size"
    )
    return look_up(households, limits, "household_size")


def child_identity_key() -> Column:
    """Build a case-insensitive deduplication key from a child's raw names and birth date."""
    return F.concat(*[F.lower(or_empty(column)) for column in IDENTITY_COLUMNS])


def with_duplicate_flags(children: DataFrame) -> DataFrame:
    """Add ``name_id``, the dense rank of the identity key, and an ``is_duplicate`` flag."""
    children = children.withColumn("identity", child_identity_key())
    identities = children.groupBy("identity").agg(
        (F.count("*") > 1).alias("is_duplicate")
    )
    numbered = add_row_numbers(identities, ["identity"], "name_id")
    return children.join(numbered, "identity").drop("identity")
