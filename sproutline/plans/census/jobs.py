"""Jobs that publish town demographics and demand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.operators.joins import look_up
from sproutline.operators.wide_tables import VariableTable
from sproutline.plans.census import area_table, demand, requests
from sproutline.plans.census.chunks import merge_chunks, parse_chunks
from sproutline.plans.census.variables import (
    parse_field_mappings,
    build_town_variable_pages,
)
from sproutline.plans.geography.boundaries import TOWN
from sproutline.sources.feeds import VARIABLE_CATALOG, get_rejected_records
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import exists, materialize
from sproutline.sources.tables import Tables, create_small_df

DEMAND_EXPORT = "town_demand"
VARIABLE_EXPORT = "town_variables"
CHUNK_EXPORT = "census_estimates"
REQUEST_EXPORT = "census_requests"

DEMAND_HEADERS = {
    "demand": "estimated_demand_by_care_availability",
    "eligible": "children_eligible_for_care_services",
}


def town_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate for each town how many young children need care and how many are eligible."""
    estimates = materialize(demand.compute_town_demand(Tables(spark, data_dir)))
    estimates = estimates.withColumnsRenamed(DEMAND_HEADERS)
    Outputs(spark, out_dir).csv(DEMAND_EXPORT, estimates.drop("geo_name", "geo_id"))
    return estimates


def _export_wide(
    outputs: Outputs, name: str, pages: list[VariableTable], keys: list[str]
) -> None:
    """Write one wide CSV per page of columns, named ``<name>``, ``<name>_2`` and so on."""
    for page_number, page in enumerate(pages, 1):
        outputs.csv(
            name if page_number == 1 else f"{name}_{page_number}", page.wide(keys)
        )


def _unpivot_pages(
    pages: list[VariableTable], keys: list[str], name: str, value: str
) -> DataFrame:
    return reduce(DataFrame.union, [page.long(keys, name, value) for page in pages])


def census_variables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the town demographics defined in the mapping files and quarantine invalid mappings."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    areas = tables["census_areas"]
    mappings = materialize(parse_field_mappings(tables["feed_records"], areas))
    outputs.quarantine(VARIABLE_EXPORT, mappings.filter(F.col("status") != "ok"))
    pages = build_town_variable_pages(areas, mappings)
    _export_wide(outputs, VARIABLE_EXPORT, pages, ["geo_name", "town"])
    return _unpivot_pages(pages, ["geo_name", "town"], "field", "value")


def census_chunk_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the chunked census responses into one table of estimates by area."""
    records = Tables(spark, data_dir)["feed_records"]
    outputs = Outputs(spark, out_dir)
    parsed = parse_chunks(records)
    outputs.quarantine(CHUNK_EXPORT, get_rejected_records(parsed))
    merged = merge_chunks(parsed)
    _export_wide(outputs, CHUNK_EXPORT, merged.wide(), ["geo_name"])
    enriched = look_up(merged.long(), VARIABLE_CATALOG.current(records), "code")
    return enriched.select("geo_name", "code", "concept", "estimate")


def census_request_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = 50,
    year: int = 2019,
    data_set: str = "acs/acs5",
) -> DataFrame:
    """Export the census requests required by the mapping files and quarantine invalid lines.

    The plan covers each mapped code once per county, in chunks of ``chunk_size``. Nothing is sent.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    mappings = materialize(
        parse_field_mappings(tables["feed_records"], _create_empty_areas(spark))
    )
    outputs.quarantine(REQUEST_EXPORT, mappings.filter("codes IS NULL"))
    plan = requests.build_request_plan(mappings, tables["boundaries"], chunk_size)
    source_columns = {
        "year": F.lit(year),
        "data_set": F.lit(data_set),
        "geo_level": F.lit(TOWN),
    }
    return outputs.csv(REQUEST_EXPORT, plan.withColumns(source_columns)).drop(
        *source_columns
    )


def _create_empty_areas(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, [], "geo_name string")


def census_areas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ingested census responses into the stored area table and return it in long format.

    The table is ``census_areas.parquet`` in ``out_dir``, where the other jobs can read it. It is
    initialized from the table in ``data_dir``, or empty if there is none. Only non-null estimates
    overwrite stored values. The previous version of the table is archived alongside it.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    parsed = parse_chunks(tables["feed_records"])
    merged = merge_chunks(parsed)
    invalid_codes = merged.codes.filter(
        ~F.col("code").rlike(rf"\A{area_table.ESTIMATE_CODE_PATTERN}\z")
    )
    outputs.quarantine("census_replies", get_rejected_records(parsed))
    outputs.quarantine("census_codes", invalid_codes.select("code"))

    areas = area_table.load_area_table(outputs)
    if areas is None:
        source_exists = exists(spark, tables.path("census_areas"))
        areas = tables["census_areas"] if source_exists else _create_empty_areas(spark)
    updated = area_table.replace_area_table(
        outputs, reduce(area_table.fold_in, merged.wide(), areas)
    )
    names = updated.drop("geo_name").columns
    values = (
        F.array(*[f"`{name}`" for name in names]).cast("array<double>").alias("values")
    )
    return VariableTable(updated.select("geo_name", values), names).long(
        ["geo_name"], "column_name", "estimate"
    )
