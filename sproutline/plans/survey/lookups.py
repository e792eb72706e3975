"""Site enrichment using cached responses from the geocoding and legislator services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.payloads import is_json, is_json_object, parse_json
from sproutline.functions.text import concat_null_as_empty, to_number
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.joins import look_up
from sproutline.operators.latest import latest_per_key
from sproutline.plans.survey.cleaning import is_site_row, with_clean_code
from sproutline.sources.feeds import ARRIVAL_ORDER, feed, get_latest_records
from sproutline.sources.storage import materialize

ADDRESS_CACHE = "address_cache"
LEGISLATOR_CACHE = "legislator_cache"

ADDRESS_SCHEMA = (
    "coordinates struct<x: string, y: string>, addressComponents struct<city: string>"
)
LEGISLATOR_SCHEMA = """
    facility_code string, lat string, lon string,
    raw_result struct<results: array<struct<
        id: string, name: string, given_name: string, family_name: string, party: string,
        current_role: struct<title: string, district: string>>>>"""
CACHE_ENTRY_SCHEMA = """
    lookup_key string, facility_code string, latitude double, longitude double, payload string,
    received_at timestamp, record_id bigint"""

# The surveyed state, and the fallback street address used to approximate a town centre.
STATE = "CT"
FALLBACK_STREET = "1 Main"

# The title keyword for each legislator role, and the response path of each output field.
LEGISLATOR_TITLES = {"senator": "Senator", "representative": "Representative"}
LEGISLATOR_FIELD_PATHS = {
    "district": "current_role.district",
    "full_name": "name",
    "first_name": "given_name",
    "last_name": "family_name",
    "party": "party",
}
LEGISLATOR_COLUMNS = (
    "person_id",
    *[
        f"{role}_{field}"
        for role in LEGISLATOR_TITLES
        for field in LEGISLATOR_FIELD_PATHS
    ],
)
LOCATION_COLUMNS = ["latitude", "longitude"]


def get_cached_addresses(records: DataFrame) -> DataFrame:
    """Return each cached ``address`` with its geocoding result (``hit``), null if unmatched."""
    payload = F.col("payload")
    responses = feed(records, ADDRESS_CACHE).filter(
        F.col("record_key").isNotNull() & is_json(payload)
    )
    entries = with_columns_evaluated_once(
        get_latest_records(responses, "record_key"),
        reply=parse_json(payload, ADDRESS_SCHEMA),
    )
    latitude, longitude = (
        to_number(F.col(f"reply.coordinates.{axis}")) for axis in "yx"
    )
    geocode = F.struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        F.col("reply.addressComponents.city"),
    )
    return entries.select(
        F.col("record_key").alias("address"),
        F.when(latitude.isNotNull() & longitude.isNotNull(), geocode).alias("hit"),
    )


def geocode_sites(survey_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Geocode site rows from the address cache, falling back to the town's main street.

    ``unasked_address`` is whichever of the two addresses should be geocoded next, if any.
    """
    street = F.coalesce("site_address", F.lit(FALLBACK_STREET))
    sites = survey_rows.filter(is_site_row()).withColumns(
        {
            "lookup_address": concat_null_as_empty(
                " ", street, "site_town", F.lit(STATE), "site_zip"
            ),
            "fallback_address": concat_null_as_empty(
                " ", F.lit(FALLBACK_STREET), "site_town", F.lit(STATE)
            ),
        }
    )
    cache = get_cached_addresses(records)
    for kind in ("lookup", "fallback"):
        entries = cache.selectExpr(
            f"address AS {kind}_address", f"struct(hit) AS {kind}"
        )
        sites = look_up(sites, entries, f"{kind}_address")
    return sites.withColumn("hit", F.coalesce("lookup.hit", "fallback.hit")).selectExpr(
        "* EXCEPT (lookup, fallback, hit)",
        """CASE WHEN hit IS NULL THEN 'none' WHEN lookup.hit IS NULL THEN 'town' ELSE 'address' END
            AS matched_by""",
        "hit.latitude",
        "hit.longitude",
        "if(hit IS NULL, '', hit.city) AS census_town",
        """CASE WHEN lookup IS NULL THEN lookup_address
            WHEN hit IS NULL AND fallback IS NULL THEN fallback_address END AS unasked_address""",
    )


def get_named_sites(survey_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Return sites that have a non-null name, with geocodes and normalised facility codes."""
    named_rows = survey_rows.filter(F.col("site_name").isNotNull())
    return with_clean_code(geocode_sites(named_rows, records))


def get_pending_addresses(survey_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Return the addresses to geocode next, with the number of site rows for each."""
    pending = (
        geocode_sites(survey_rows, records)
        .selectExpr("unasked_address AS address")
        .dropna()
    )
    return pending.groupBy("address").agg(F.count("*").alias("site_rows"))


def get_legislator_entries(records: DataFrame) -> DataFrame:
    """Return the latest entry per ``lookup_key``, with its facility, location and raw payload."""
    payload = F.col("payload")
    is_valid = F.col("record_key").isNotNull() & is_json_object(payload)
    latest = get_latest_records(
        feed(records, LEGISLATOR_CACHE).filter(is_valid), "record_key"
    )
    return with_columns_evaluated_once(
        latest, entry=parse_json(payload, LEGISLATOR_SCHEMA)
    ).select(
        F.col("record_key").alias("lookup_key"),
        "entry.facility_code",
        to_number(F.col("entry.lat")).alias("latitude"),
        to_number(F.col("entry.lon")).alias("longitude"),
        payload,
        *ARRIVAL_ORDER,
    )


def get_legislator_updates(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return legislator records that have a new key or are newer than their key's stored entry.

    Records are selected by arrival order only. Record IDs increase with ingestion, so filtering
    on the minimum selected ID skips older files when reading the payloads.
    """
    responses = feed(records, LEGISLATOR_CACHE)
    arrival = F.struct(*ARRIVAL_ORDER)
    stored_arrivals = entries.select(
        F.col("lookup_key").alias("record_key"), arrival.alias("known")
    )
    candidates = responses.select("record_key", *ARRIVAL_ORDER).filter(
        "record_key IS NOT NULL"
    )
    is_newer = F.col("known").isNull() | (arrival > F.col("known"))
    new_ids = materialize(
        look_up(candidates, stored_arrivals, "record_key")
        .filter(is_newer)
        .select("record_id")
    )
    min_id = new_ids.agg(F.min("record_id")).first()[0]
    return responses.filter(F.col("record_id") >= F.lit(min_id)).join(
        new_ids, "record_id", "left_semi"
    )


def flatten_legislators(entries: DataFrame) -> DataFrame:
    """Flatten each entry's payload into columns for the last senator and representative listed."""

    def find_last_by_title(*titles: str) -> Column:
        pattern = "|".join(titles)
        matches = F.filter(
            "people", lambda person: person.current_role.title.rlike(pattern)
        )
        return F.try_element_at(matches, F.lit(-1))

    people = parse_json(F.col("payload"), LEGISLATOR_SCHEMA).raw_result.results
    legislator_columns = {
        role: find_last_by_title(title) for role, title in LEGISLATOR_TITLES.items()
    }
    legislator_columns["person_id"] = find_last_by_title(*LEGISLATOR_TITLES.values()).id
    field_exprs = [
        f"{role}.{path} AS {role}_{name}"
        for role in LEGISLATOR_TITLES
        for name, path in LEGISLATOR_FIELD_PATHS.items()
    ]
    return (
        with_columns_evaluated_once(entries, people=people)
        .withColumns(legislator_columns)
        .selectExpr(
            "lookup_key", "facility_code", *LOCATION_COLUMNS, "person_id", *field_exprs
        )
    )


def with_legislators(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Left join legislator entries on ``facility_code``, repeating rows with multiple matches."""
    return look_up(
        rows,
        flatten_legislators(get_legislator_entries(records)).drop(*LOCATION_COLUMNS),
        "facility_code",
    )


def compare_locations(sites: DataFrame, entries: DataFrame) -> DataFrame:
    """Full outer join sites and cache entries on location, and add each location's ``status``."""

    def deduplicate_by_location(
        rows: DataFrame, order_col: str, code_alias: str
    ) -> DataFrame:
        projected = rows.selectExpr(
            *LOCATION_COLUMNS, order_col, f"facility_code AS {code_alias}"
        )
        return latest_per_key(
            projected.dropna(subset=LOCATION_COLUMNS), LOCATION_COLUMNS, [order_col]
        )

    site_locations = deduplicate_by_location(sites, "row_id", "site_code")
    entry_locations = deduplicate_by_location(entries, "lookup_key", "entry_code")
    return site_locations.join(entry_locations, LOCATION_COLUMNS, "full").selectExpr(
        *LOCATION_COLUMNS,
        "lookup_key",
        "if(row_id IS NULL, entry_code, site_code) AS facility_code",
        """CASE
            WHEN lookup_key IS NULL THEN 'pending'
            WHEN row_id IS NULL THEN 'unused'
            WHEN site_code <=> entry_code THEN 'kept'
            ELSE 'updated'
        END AS status""",
    )
