"""Source tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sproutline.operators.partitions import spread

SURVEY_TEXT_COLUMNS = (
    "subsidy_region",
    "submitted_by",
    "first_name",
    "middle_name",
    "last_name",
    "birth_date",
    "sasid",
    "street_address",
    "family_town",
    "race",
    "ethnicity",
    "gender",
    "household_income",
    "household_size",
    "facility_code",
    "site_name",
    "site_town",
    "site_address",
    "site_zip",
    "town_code",
    "preschool_spaces",
    "infant_spaces",
    "school_age_spaces",
    "total_spaces",
)

SCHEMAS = {
    "fundings": """
        funding_id bigint, enrollment_id bigint, funding_space_id bigint,
        first_period date, last_period date, entered_at timestamp, deleted_at timestamp""",
    "enrollments": """
        enrollment_id bigint, child_id string, site_id bigint, age_group string,
        entry_date date, exit_date date, entered_at timestamp, deleted_at timestamp""",
    "children": """
        child_id string, family_id bigint, organization_id bigint, unique_id string, sasid string,
        first_name string, middle_name string, last_name string, birthdate date,
        birth_state string, foster string, american_indian_or_alaska_native boolean,
        asian boolean, black_or_african_american boolean,
        native_hawaiian_or_pacific_islander boolean, white boolean,
        hispanic_or_latinx_ethnicity string, gender string, dual_language_learner string,
        receives_disability_services string, entered_at timestamp, deleted_at timestamp""",
    "families": """
        family_id bigint, street_address string, town string, state_code string, zip_code string,
        homelessness string, deleted_at timestamp""",
    "income_determinations": """
        determination_id bigint, family_id bigint, income double, number_of_people int,
        income_not_disclosed boolean, determination_date date,
        entered_at timestamp, deleted_at timestamp""",
    "funding_spaces": """
        funding_space_id bigint, organization_id bigint, funding_source string, age_group string,
        care_time string, capacity int,
        periods array<struct<reporting_period: date, period_start: date, period_end: date>>""",
    "sites": """
        site_id bigint, site_name string, facility_code int, site_region string,
        title_one boolean, license_number int, organization_id bigint, organization_name string""",
    "survey_rows": "row_id bigint, "
    + ", ".join(f"{name} string" for name in SURVEY_TEXT_COLUMNS),
    "boundaries": """
        geo_id string, geo_level string, geo_name string, state_id string, county_id string,
        town_id string, district_id string, tract_id string, block_id string,
        polygons array<array<array<struct<x: double, y: double>>>>""",
    "census_areas": "geo_name string",
    "report_cells": "file_name string, sheet_no int, row_no int, col_no int, cell_text string",
    "feed_records": """
        record_id bigint, feed string, record_key string, received_at timestamp, payload string""",
}

# These tables extend their declared schema with one column per census variable fetched.
OPEN_SCHEMA_TABLES = {"census_areas"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise SchemaError(f"{source} lacks these columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: str, source: str) -> DataFrame:
    """Select and cast the columns in ``schema``, matching names case-insensitively."""
    target_schema = to_struct_type(schema)
    require_columns(map(str.lower, df.columns), target_schema.names, source)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows held on the driver, such as model weights."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a stream."""
    # By default, Spark skips files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class Tables:
    """Tables under one directory, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        reader = (
            self.spark.read
            if name in OPEN_SCHEMA_TABLES
            else self.spark.read.schema(SCHEMAS[name])
        )
        return reader.parquet(self.path(name))

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(self.spark, self.folder, {**self.replaced, **overrides})

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioned for transforms that are expensive per row."""
        return spread(self[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its arriving files."""
        return stream_files(self.spark, self.path(name), SCHEMAS[name], files_per_batch)

    def check_schemas(self, names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Validate that the stored tables have every declared column with its declared type."""
        for name in names:
            actual = self.spark.read.parquet(self.path(name)).dtypes
            expected = (
                self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).dtypes
            )
            require_columns(
                map(" ".join, actual), map(" ".join, expected), f"Table {name}"
            )
