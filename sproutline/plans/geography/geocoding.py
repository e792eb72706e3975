"""Parse bulk geocoder replies and assign children to geographic areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.payloads import csv_fields
from sproutline.functions.text import concat_null_as_empty, to_number
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.joins import look_up
from sproutline.operators.latest import exclude_deleted
from sproutline.operators.spatial import ShapeIndex
from sproutline.plans.geography.boundaries import (
    BLOCK,
    BOUNDARY_KEY,
    HOUSE,
    SENATE,
    TOWN,
    get_official_towns,
    normalise_town_name,
)
from sproutline.sources.feeds import (
    ARRIVAL_ORDER,
    RECORD_COLUMNS,
    get_accepted_records,
    feed,
    get_latest_records,
    get_rejected_records,
)
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

GEOCODE_FEED = "geocode_batch"

# Field order of the headerless CSV reply. Unmatched records end after the indicator.
REPLY_FIELDS = (
    "child_id",
    "input_address",
    "indicator",
    "match_type",
    "matched_address",
    "location",
    "line_id",
    "side",
)
MATCH, NO_MATCH, TIE = "Match", "No_Match", "Tie"

ADDRESS_FIELDS = ("street_address", "town", "state_code", "zip_code")
REPLY_COLUMNS = (
    "child_id",
    "record_id",
    "input_address",
    "indicator",
    "match_type",
    "longitude",
    "latitude",
)
GEOID_COLUMNS = {
    TOWN: "county_subdivision_geoid",
    SENATE: "sldu_geoid",
    HOUSE: "sldl_geoid",
    BLOCK: "block_geoid",
}


def parse_replies(records: DataFrame) -> DataFrame:
    """Parse geocoder records into columns and set ``reject_reason`` on invalid records."""
    csv_rows = with_columns_evaluated_once(
        feed(records, GEOCODE_FEED), fields=csv_fields(F.col("payload"))
    )
    parsed = csv_rows.selectExpr(
        *RECORD_COLUMNS,
        "array_size(fields) AS width",
        *[f"get(fields, {index}) AS {name}" for index, name in enumerate(REPLY_FIELDS)],
    )
    coordinates = F.split("location", ",", 2)
    with_coordinates = with_columns_evaluated_once(
        parsed,
        longitude=to_number(F.get(coordinates, 0)),
        latitude=to_number(F.get(coordinates, 1)),
    )
    field_count = F.col("width")
    indicator = F.col("indicator")
    is_short = field_count == REPLY_FIELDS.index("indicator") + 1
    is_full = field_count == len(REPLY_FIELDS)
    is_valid_indicator = (is_short & indicator.isin(NO_MATCH, TIE)) | (
        is_full & (indicator == MATCH)
    )
    reject_reason = (
        F.when(field_count.isNull() | ~(is_short | is_full), "wrong_field_count")
        .when(F.col("child_id").isNull(), "no_child_id")
        .when(indicator.isNull() | ~is_valid_indicator, "wrong_indicator")
        .when(
            is_full & (F.col("longitude") + F.col("latitude")).isNull(),
            "bad_coordinates",
        )
    )
    return with_coordinates.withColumn("reject_reason", reject_reason).drop("width")


def get_latest_replies(parsed: DataFrame) -> DataFrame:
    """Return each child's latest valid reply, even if it is unmatched and an older one matched."""
    return get_latest_records(
        get_accepted_records(parsed).select(
            *dict.fromkeys(REPLY_COLUMNS + ARRIVAL_ORDER)
        ),
        "child_id",
    )


def validate_replies(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each child's latest valid reply and the invalid records, scanning the feed once."""
    is_invalid = F.col("reject_reason").isNotNull()
    flagged = parse_replies(records).select(
        *REPLY_COLUMNS,
        "feed",
        "record_key",
        "received_at",
        "reject_reason",
        F.when(is_invalid, F.col("payload")).alias("payload"),
        F.when(is_invalid, F.col("record_id")).alias("invalid_id"),
    )
    # Key invalid records by id, so they never replace a valid reply and only duplicates are dropped.
    deduplicated = materialize(get_latest_records(flagged, "child_id", "invalid_id"))
    return get_accepted_records(deduplicated).select(
        *REPLY_COLUMNS, "received_at"
    ), get_rejected_records(deduplicated)


def materialise_latest_replies(tables: Tables) -> DataFrame:
    """Materialise each child's latest geocoding result so downstream steps do not reparse it."""
    replies = get_latest_replies(parse_replies(tables.spread("feed_records")))
    return materialize(replies.select("child_id", "indicator", "longitude", "latitude"))


def get_child_addresses(tables: Tables) -> DataFrame:
    """Return each active child's address, with null fields if the child has no family record."""
    children = exclude_deleted(tables["children"]).select("child_id", "family_id")
    with_families = exclude_deleted(
        children.join(tables["families"], "family_id", "left")
    )
    return with_families.select("child_id", *ADDRESS_FIELDS)


def find_addresses_to_geocode(tables: Tables) -> DataFrame:
    """Return the child addresses that have no usable geocoder reply, with the ``reason``."""
    replies = get_latest_replies(parse_replies(tables.spread("feed_records")))
    indicator = F.col("indicator")
    reason = (
        F.when(indicator.isNull(), "no_reply")
        .when(~F.col("input_address").eqNullSafe(F.col("address")), "address_changed")
        .when(indicator == NO_MATCH, "no_match")
        .when(indicator == TIE, "tie")
    )
    return (
        get_child_addresses(tables)
        .withColumn("address", concat_null_as_empty(", ", *ADDRESS_FIELDS))
        .join(replies, "child_id", "left")
        .select("child_id", *ADDRESS_FIELDS, "address", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def build_boundary_index(
    tables: Tables, levels: Sequence[str] | None = None
) -> ShapeIndex:
    """Build a spatial index of ``levels`` (default: all) for ``find_covering_boundaries``."""
    boundaries = tables.spread("boundaries").select(*BOUNDARY_KEY, "polygons")
    return ShapeIndex(
        boundaries.filter(F.col("geo_level").isin(*levels)) if levels else boundaries
    )


def find_covering_boundaries(
    replies: DataFrame, boundary_index: ShapeIndex
) -> DataFrame:
    """Return ``(child_id, geo_level, geo_id)`` for each boundary covering a matched reply's point."""
    matched = replies.filter(F.col("indicator") == MATCH)
    return boundary_index.covering(
        matched.selectExpr("child_id", "longitude AS x", "latitude AS y")
    )


def assign_child_areas(
    tables: Tables, replies: DataFrame, levels: Sequence[str] = tuple(GEOID_COLUMNS)
) -> DataFrame:
    """Return each active child that has a reply, with an array of ``geo_id`` values per level.

    An array has multiple values only if the point is on a border or in overlapping boundaries.
    Unmatched addresses fall back to the town name in the family record.
    """
    geo_level = F.col("geo_level")
    covering_boundaries = find_covering_boundaries(
        replies, build_boundary_index(tables, levels)
    )
    geo_ids_by_child = covering_boundaries.groupBy("child_id").agg(
        *[
            F.collect_set(F.when(geo_level == level, F.col("geo_id"))).alias(
                GEOID_COLUMNS[level]
            )
            for level in levels
        ]
    )
    children = (
        get_child_addresses(tables)
        .select("child_id", normalise_town_name("town"))
        .transform(look_up, get_official_towns(tables["boundaries"]), "town")
        .join(replies.select("child_id", "indicator"), "child_id")
        .join(geo_ids_by_child, "child_id", "left")
    )
    fallback_town_ids = F.when(F.col("indicator") == NO_MATCH, F.array("geo_id"))
    town_column = GEOID_COLUMNS[TOWN]
    child_areas = children.withColumn(
        town_column, F.coalesce(fallback_town_ids, town_column)
    )
    return child_areas.select("child_id", *[GEOID_COLUMNS[level] for level in levels])
