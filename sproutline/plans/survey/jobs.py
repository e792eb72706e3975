"""Jobs that build site and student tables from the survey and refresh its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.text import (
    concat_null_as_empty,
    or_empty,
    to_typed_date,
    to_whole_number,
)
from sproutline.plans.survey import lookups, repair
from sproutline.plans.survey.cleaning import (
    SPACE_COUNTS,
    is_site_row,
    with_clean_code,
    with_clean_labels,
    with_duplicate_flags,
    with_income_limits,
)
from sproutline.session import run_concurrently
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

SITE_EXPORT = "survey_sites"
STUDENT_EXPORT = "survey_students"
ADDRESS_WORKLIST = "address_worklist"
LOCATION_WORKLIST = "location_worklist"
LEGISLATOR_TABLE = "legislator_lookup"
REPAIR_EXPORT = "survey_child_sites"
UNMATCHED_CHILDREN_EXPORT = "children_without_site"
UNLOCATED_SITES_EXPORT = "sites_without_location"

SITE_COLUMNS = (
    "row_id",
    "site_name",
    "full_address",
    *SPACE_COUNTS,
    "facility_code",
    "town_code",
    "site_address",
    "site_town",
    "site_zip",
    "latitude",
    "longitude",
    "census_town",
    "lookup_key",
    *lookups.LEGISLATOR_COLUMNS,
)

# Allow-list that excludes names, full birth dates, student IDs and street addresses.
STUDENT_COLUMNS = (
    "row_id",
    "subsidy_region",
    "submitted_by",
    "birth_month",
    "name_id",
    "is_duplicate",
    "race",
    "ethnicity",
    "gender",
    "family_town",
    "site_town",
    "attends_in_hometown",
    "household_income",
    "household_size",
    "facility_code",
    "smi_75",
    "fpl_200",
    "median_income",
    "poverty_line",
    "lookup_key",
    *lookups.LEGISLATOR_COLUMNS,
)


def survey_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export cleaned survey site rows, enriched with coordinates and legislators."""
    tables = Tables(spark, data_dir)
    records = tables["feed_records"]
    address = concat_null_as_empty(
        " ", "site_address", "site_town", F.lit(lookups.STATE), "site_zip"
    )
    numeric_columns = {
        name: to_whole_number(F.col(name)) for name in ("town_code", *SPACE_COUNTS)
    }
    sites = lookups.get_named_sites(tables["survey_rows"], records).withColumns(
        numeric_columns | {"full_address": address, "site_zip": or_empty("site_zip")}
    )
    sites = lookups.with_legislators(sites, records).select(*SITE_COLUMNS)
    return Outputs(spark, out_dir).csv(SITE_EXPORT, sites)


def survey_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export de-identified survey child rows, enriched with income limits and legislators."""
    tables = Tables(spark, data_dir)
    records = tables["feed_records"]
    students = (
        tables.spread("survey_rows")
        .filter(~is_site_row())
        .transform(with_duplicate_flags)
        .transform(with_clean_code)
        .transform(with_clean_labels)
        .transform(with_income_limits, records)
        .withColumn("birth_month", F.trunc(to_typed_date(F.col("birth_date")), "month"))
        .transform(lookups.with_legislators, records)
        .select(*STUDENT_COLUMNS)
    )
    return Outputs(spark, out_dir).personal.csv(STUDENT_EXPORT, students)


def address_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the site addresses to geocode next, skipping cached ones to avoid repeat requests."""
    tables = Tables(spark, data_dir)
    addresses = lookups.get_pending_addresses(
        tables["survey_rows"], tables["feed_records"]
    )
    return Outputs(spark, out_dir).csv(ADDRESS_WORKLIST, addresses)


def legislator_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the legislator lookup table and export locations pending lookup.

    Existing entries keep their raw payloads and are never deleted. A newer response in the feed
    replaces its entry, and an entry takes the facility code of the site at its location. Only the
    payloads of new or updated entries are parsed, shuffled or written.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    records = tables["feed_records"]
    table = KeyedTable(
        spark,
        outputs.path(LEGISLATOR_TABLE),
        lookups.CACHE_ENTRY_SCHEMA,
        ["lookup_key"],
    )
    existing = table.read().drop("payload")
    new_records = (
        lookups.get_legislator_updates(records, existing) if table.exists() else records
    )
    incoming = materialize(lookups.get_legislator_entries(new_records))
    entries = existing.join(incoming, "lookup_key", "left_anti").unionByName(
        incoming.drop("payload")
    )

    sites = lookups.get_named_sites(tables["survey_rows"], records)
    locations = materialize(lookups.compare_locations(sites, entries))
    code_updates = locations.filter("status = 'updated'").selectExpr(
        "lookup_key", "struct(facility_code) AS site"
    )
    entries_to_update = table.rows_for(
        code_updates.join(incoming, "lookup_key", "left_anti")
    )
    upserts = (
        incoming.unionByName(entries_to_update)
        .join(code_updates, "lookup_key", "left")
        .withColumn(
            "facility_code",
            F.expr("if(site IS NULL, facility_code, site.facility_code)"),
        )
    )
    pending = locations.filter("status = 'pending'").select(
        *lookups.LOCATION_COLUMNS, "facility_code"
    )
    run_concurrently(
        spark,
        lambda: table.upsert(upserts),
        lambda: outputs.csv(LOCATION_WORKLIST, pending),
    )
    return locations


def survey_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each surveyed child a site and location, and export unresolved children and sites.

    Children whose facility code matches no site fall back to matching on site name and town.
    Sites that could not be geocoded fall back to their town centre.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    sites = materialize(repair.locate_sites(tables))
    children = repair.match_children_to_sites(tables.spread("survey_rows"), sites)
    children = outputs.personal.csv(REPAIR_EXPORT, children)
    outputs.personal.csv(
        UNMATCHED_CHILDREN_EXPORT,
        children.filter("site_row_id IS NULL").select("row_id"),
    )
    unlocated = sites.filter("located_by IS NULL")
    outputs.csv(
        UNLOCATED_SITES_EXPORT,
        unlocated.select("site_row_id", "facility_code", "name", "town"),
    )
    return children
