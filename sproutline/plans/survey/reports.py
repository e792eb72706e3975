"""Survey reports on data quality, record linkage and where children attend care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.text import to_money, to_typed_date, to_whole_number
from sproutline.operators import linkage
from sproutline.operators.joins import look_up
from sproutline.plans.dedup.matching import (
    MATCH_SCORE,
    TEXT_FIELDS,
    comparable,
    normalise_identities,
)
from sproutline.plans.survey import cleaning, lookups
from sproutline.plans.survey.cleaning import is_site_row, with_clean_code
from sproutline.sources.tables import Tables

# The survey did not collect the organizations' internal IDs.
SURVEYED_FIELDS = {
    name: rule for name, rule in TEXT_FIELDS.items() if name != "unique_id"
}


def _get_child_rows(tables: Tables) -> DataFrame:
    return tables.spread("survey_rows").filter(~is_site_row())


def facility_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise manually entered facility codes into join keys for children, sites and lookups."""
    rows = with_clean_code(Tables(spark, data_dir)["survey_rows"])
    return rows.select("row_id", "raw_code", "facility_code")


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace names and birth dates with a surrogate ID, and flag exact duplicates."""
    flagged = cleaning.with_duplicate_flags(_get_child_rows(Tables(spark, data_dir)))
    return flagged.select("row_id", "name_id", "is_duplicate")


def site_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each surveyed site from the address cache, falling back to its town's main street."""
    tables = Tables(spark, data_dir)
    return lookups.geocode_sites(tables["survey_rows"], tables["feed_records"]).select(
        "row_id",
        "lookup_address",
        "fallback_address",
        "matched_by",
        *lookups.LOCATION_COLUMNS,
        "census_town",
    )


def site_legislators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each cached legislator response into one senator and one representative."""
    return lookups.flatten_legislators(
        lookups.get_legislator_entries(Tables(spark, data_dir)["feed_records"])
    )


def site_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile children with sites, reporting match status and occupancy per facility code."""
    is_site = is_site_row()
    spaces = to_whole_number(F.col("total_spaces"))
    rows = with_clean_code(Tables(spark, data_dir)["survey_rows"])
    by_code = (
        rows.filter(~is_site | F.col("raw_code").isNotNull())
        .groupBy("facility_code")
        .agg(
            F.count_if(is_site).alias("site_rows"),
            F.count_if(~is_site).alias("child_rows"),
            F.min_by(spaces, F.when(is_site, F.col("row_id"))).alias("total_spaces"),
        )
    )
    return by_code.selectExpr(
        "facility_code",
        "site_rows",
        "child_rows",
        """CASE WHEN site_rows = 0 THEN 'no_site' WHEN child_rows = 0 THEN 'no_children'
            ELSE 'matched' END AS status""",
        "total_spaces",
        "if(total_spaces > 0, child_rows / total_spaces, NULL) AS occupancy",
    )


def bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable raw values that cleaning would silently convert to null."""
    site_parsers = dict.fromkeys(("town_code", *cleaning.SPACE_COUNTS), to_whole_number)
    child_parsers = {
        "birth_date": to_typed_date,
        "household_income": to_money,
        "household_size": cleaning.household_size,
    }
    invalid_values = [
        F.when(row_filter & parse(F.col(name)).isNull(), F.col(name)).alias(name)
        for row_filter, parsers in (
            (is_site_row(), site_parsers),
            (~is_site_row(), child_parsers),
        )
        for name, parse in parsers.items()
    ]
    return (
        Tables(spark, data_dir)["survey_rows"]
        .select(*invalid_values)
        .unpivot([], None, "column_name", "raw_text")
        .groupBy("column_name", "raw_text")
        .agg(F.count("raw_text").alias("row_count"))
        .filter("row_count > 0")
    )


def town_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children for each pair of home town and care site town."""
    flows = (
        cleaning.with_clean_labels(_get_child_rows(Tables(spark, data_dir)))
        .groupBy("family_town", "site_town", "attends_in_hometown")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(cleaning.child_identity_key()).alias("children"),
        )
        # Wrap the join key in a struct to make the join null-safe.
        .withColumn("home", F.struct("family_town"))
    )
    totals = flows.groupBy("home").agg(F.sum("row_count").alias("home_rows"))
    return look_up(flows, totals, "home").selectExpr(
        "family_town",
        "site_town",
        "row_count",
        "children",
        "row_count / home_rows AS share_of_home_town",
        "attends_in_hometown AS in_hometown",
    )


def children_by_legislator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the children attending sites in each legislator's district."""
    tables = Tables(spark, data_dir)
    records = tables["feed_records"]
    children = cleaning.with_income_limits(
        with_clean_code(_get_child_rows(tables)), records
    ).select(
        "facility_code",
        cleaning.child_identity_key().alias("child"),
        (F.col("household_income") <= F.col("smi_75")).alias("has_low_income"),
    )
    legislators = lookups.flatten_legislators(
        lookups.get_legislator_entries(records)
    ).selectExpr(
        "facility_code",
        """stack(2, 'upper', senator_district, senator_full_name,
            'lower', representative_district, representative_full_name
        ) AS (chamber, district, legislator_name)""",
    )
    # Deduplicate both sides before the join to avoid fan-out.
    return (
        children.distinct()
        .join(
            legislators.filter("legislator_name IS NOT NULL").distinct(),
            "facility_code",
        )
        .groupBy("chamber", "district", "legislator_name")
        .agg(
            F.count_distinct("facility_code").alias("facilities"),
            F.count_distinct("child").alias("children"),
            F.expr(
                "count(DISTINCT child) FILTER (WHERE has_low_income) AS low_income_children"
            ),
        )
    )


def child_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each surveyed child to the best-matching enrolled child with the same birth date.

    A row's best score comes from the largest subset of fields on which it matches any child.
    Each link already carries its minimum child ID, so candidate pairs are never enumerated.
    """
    tables = Tables(spark, data_dir)
    rows = _get_child_rows(tables)
    surveyed = rows.select(
        F.concat(F.lit("row "), "row_id").alias("id"),
        F.lit(True).alias("is_surveyed"),
        to_typed_date(F.col("birth_date")).cast("string").alias("birthdate"),
        *map(comparable, SURVEYED_FIELDS),
    )
    enrolled = normalise_identities(tables).selectExpr(
        "'child ' || child_id AS id",
        "false AS is_surveyed",
        "birthdate",
        *SURVEYED_FIELDS,
    )
    subset_sizes_expr = f"sequence({MATCH_SCORE - 1}, {len(SURVEYED_FIELDS)}) AS widths"
    combined = surveyed.unionByName(enrolled).filter("birthdate != ''")
    combined = linkage.with_spelling_variants(
        combined, SURVEYED_FIELDS, within="birthdate"
    )
    blocking_input = combined.selectExpr("*", "birthdate AS place", subset_sizes_expr)
    memberships = linkage.build_block_memberships(
        blocking_input, list(SURVEYED_FIELDS), ["is_surveyed"]
    )
    links = linkage.build_cell_links(memberships).filter(
        "b.cell.is_surveyed AND NOT a.cell.is_surveyed"
    )
    best_matches = (
        linkage.find_min_partners(memberships.filter("cell.is_surveyed"), links)
        .groupBy(F.substring_index("id", " ", -1).cast("bigint").alias("row_id"))
        .agg(
            F.expr(
                "substr(min_by(partner, (-width, partner)), length('child ') + 1) AS child_id"
            ),
            F.expr("max(width) + 1 AS score"),
        )
    )
    return rows.select("row_id").join(best_matches, "row_id", "left")
