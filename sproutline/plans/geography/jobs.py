"""Jobs that prepare geocoder uploads, process the replies, and publish the map tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.operators.numbering import add_row_numbers
from sproutline.plans.geography import geocoding
from sproutline.plans.geography.boundaries import (
    BLOCK,
    BOUNDARY_KEY,
    HOUSE,
    SENATE,
    TOWN,
    with_centres,
    with_main_polygon,
    with_members,
)
from sproutline.plans.geography.geocoding import ADDRESS_FIELDS, GEOID_COLUMNS
from sproutline.session import run_concurrently
from sproutline.sources.outputs import CSV_DIALECT, Outputs, read_csv
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

GEOCODE_EXPORT = "child_geography"
REPLY_TABLE = "geocode_replies"
GEOCODE_WORKLIST = "geocode_worklist"
UPLOAD_FOLDER = "geocoder_uploads"

# The maximum number of records the bulk geocoder accepts per file.
MAX_UPLOAD_ROWS = 10_000

LEGISLATOR_COLUMNS = ("legislator_name", "legislator_party")
GEOMETRY_COLUMNS = ("latitude", "longitude", "srid", "wkt")
MAP_TABLES = {
    TOWN: ("town_map", ("geo_name", "state_id", "county_id", "town_id")),
    HOUSE: ("house_map", ("state_id", "district_id", *LEGISLATOR_COLUMNS)),
    SENATE: ("senate_map", ("state_id", "district_id", *LEGISLATOR_COLUMNS)),
    BLOCK: ("block_map", ("state_id", "county_id", "tract_id", "block_id")),
}


class UploadValidationError(ValueError):
    """Raised when an upload file does not meet the geocoder's requirements."""


def _get_validated_replies(tables: Tables, personal_outputs: Outputs) -> DataFrame:
    replies, invalid_records = geocoding.validate_replies(tables.spread("feed_records"))
    personal_outputs.quarantine(REPLY_TABLE, invalid_records)
    return replies


def geocode_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the bulk geocoder's replies and keep the latest valid reply for each child."""
    replies = _get_validated_replies(
        Tables(spark, data_dir), Outputs(spark, out_dir).personal
    )
    return replies.select(*geocoding.REPLY_COLUMNS)


def child_geocode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each active child's town, senate and house districts and block, omitting addresses."""
    tables = Tables(spark, data_dir)
    personal_outputs = Outputs(spark, out_dir).personal
    child_areas = geocoding.assign_child_areas(
        tables, _get_validated_replies(tables, personal_outputs)
    )
    for column in GEOID_COLUMNS.values():
        child_areas = child_areas.withColumn(column, F.explode_outer(column))
    return personal_outputs.csv(
        GEOCODE_EXPORT, child_areas.select(*GEOID_COLUMNS.values(), "child_id")
    )


def geocode_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the child addresses that still need geocoding, so uploads can be incremental."""
    pending_addresses = geocoding.find_addresses_to_geocode(
        Tables(spark, data_dir)
    ).drop(*ADDRESS_FIELDS)
    return Outputs(spark, out_dir).personal.csv(GEOCODE_WORKLIST, pending_addresses)


def with_batch_numbers(addresses: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no``, assigning rows to consecutive batches in ``child_id`` order."""
    numbered = add_row_numbers(addresses, ["child_id"], "batch_no")
    return numbered.withColumn("batch_no", F.expr(f"int(batch_no DIV {batch_size:d})"))


def check_uploads(spark: SparkSession, folder: str, batch_size: int) -> DataFrame:
    """Read back and summarise each upload file. Raise on a wrong field count or too many rows."""
    columns = ("child_id", *ADDRESS_FIELDS)
    schema = (
        ", ".join(f"{name} string" for name in (*columns, "unparsed"))
        + ", batch_no int"
    )
    records = read_csv(
        spark,
        folder,
        schema,
        header=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="unparsed",
    )
    batch_stats = materialize(
        records.groupBy("batch_no").agg(
            F.count("*").alias("row_count"),
            F.min("child_id").alias("first_child_id"),
            F.count("unparsed").alias("misshapen"),
        )
    )
    invalid_batch = batch_stats.filter(
        (F.col("misshapen") > 0) | (F.col("row_count") > batch_size)
    ).first()
    if invalid_batch:
        raise UploadValidationError(
            f"Batch {invalid_batch.batch_no} has {invalid_batch.row_count} records (at most {batch_size}), "
            f"of which {invalid_batch.misshapen} do not have {len(columns)} fields."
        )
    return batch_stats.drop("misshapen")


def upload_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = MAX_UPLOAD_ROWS,
) -> DataFrame:
    """Write all active children's addresses for the bulk geocoder, one CSV file per batch."""
    folder = Outputs(spark, out_dir).personal.path(UPLOAD_FOLDER)
    batched = with_batch_numbers(
        geocoding.get_child_addresses(Tables(spark, data_dir)), batch_size
    )
    partitioned = batched.repartition("batch_no").sortWithinPartitions(
        "batch_no", "child_id"
    )
    partitioned.write.partitionBy("batch_no").options(**CSV_DIALECT).csv(
        folder, mode="overwrite"
    )
    return check_uploads(spark, folder, batch_size)


def geography_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a map table for each level, with centroids, largest polygons and legislators."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    geo_level = F.col("geo_level")
    id_columns = (
        "geo_name",
        "state_id",
        "county_id",
        "town_id",
        "district_id",
        "tract_id",
        "block_id",
    )
    enriched = materialize(
        tables.spread("boundaries")
        .filter(geo_level.isin(*MAP_TABLES))
        .transform(with_centres)
        .transform(with_main_polygon)
        .transform(with_members, tables["feed_records"])
        .select(*BOUNDARY_KEY, *id_columns, *LEGISLATOR_COLUMNS, *GEOMETRY_COLUMNS)
    )
    write_tasks = [
        partial(
            outputs.table,
            table_name,
            enriched.filter(geo_level == level).select(
                "geo_id", *level_columns, *GEOMETRY_COLUMNS
            ),
        )
        for level, (table_name, level_columns) in MAP_TABLES.items()
    ]
    run_concurrently(spark, *write_tasks)
    return enriched
