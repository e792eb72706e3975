"""Build requests to external services and convert their replies to feed records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote, urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.functions.payloads import is_json_object, parse_json
from sproutline.operators.wide_tables import collect_column_labels
from sproutline.plans.census.chunks import CHUNK_FEED, NAME
from sproutline.plans.census.requests import get_counties
from sproutline.plans.census.variables import parse_field_mappings
from sproutline.plans.geography import geocoding
from sproutline.plans.geography.boundaries import TOWN
from sproutline.plans.geography.jobs import MAX_UPLOAD_ROWS, with_batch_numbers
from sproutline.plans.history.links import extract_workbook_links
from sproutline.plans.survey import lookups
from sproutline.session import run_concurrently
from sproutline.sources.landing import as_feed_records, next_record_id
from sproutline.sources.outputs import CSV_DIALECT, Outputs
from sproutline.sources.services import Service, send_pending_requests
from sproutline.sources.tables import Tables

# Geocoder query parameters for single-address lookups, and form fields for bulk uploads.
ADDRESS_PARAMETERS = {"benchmark": "2020", "format": "json"}
UPLOAD_FIELDS = {"benchmark": "Public_AR_Current", "vintage": "Current_Current"}

# The maximum number of fields per census API reply, and the format of a variable code.
CENSUS_FIELD_LIMIT = 50
VARIABLE_CODE_PATTERN = r"\A[A-Z]\d{5}[A-Z]*_\d{3}E\z"


def _build_url(base: str, query_params: Mapping[str, Column | str]) -> Column:
    encoded_params = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.lit(value).cast("string")))
        for name, value in query_params.items()
    ]
    return F.concat(F.lit(f"{base}?"), F.concat_ws("&", *encoded_params)).alias("url")


def address_requests(tables: Tables, url: str) -> DataFrame:
    """Build one request for each uncached site address."""
    pending_addresses = lookups.get_pending_addresses(
        tables["survey_rows"], tables["feed_records"]
    )
    address = F.col("address")
    return pending_addresses.select(
        address.alias("key"),
        _build_url(url, {"address": address, **ADDRESS_PARAMETERS}),
    )


def legislator_requests(tables: Tables, url: str) -> DataFrame:
    """Build one request for each site location that has no legislator entry."""
    records = tables["feed_records"]
    sites = lookups.get_named_sites(tables["survey_rows"], records)
    locations = lookups.compare_locations(
        sites, lookups.get_legislator_entries(records)
    )
    return locations.where("status = 'pending'").select(
        F.concat_ws("----", *lookups.LOCATION_COLUMNS).alias("key"),
        _build_url(url, {"lat": F.col("latitude"), "lng": F.col("longitude")}),
        F.expr(
            "to_json(struct(facility_code, latitude AS lat, longitude AS lon)) AS site"
        ),
    )


def upload_requests(
    tables: Tables, url: str, batch_size: int = MAX_UPLOAD_ROWS
) -> DataFrame:
    """Build one multipart upload request for each batch of child addresses to geocode.

    Batches are keyed by content hash, so a restarted run can skip those already answered.
    """
    csv_line = F.to_csv(F.struct("child_id", *geocoding.ADDRESS_FIELDS), CSV_DIALECT)
    batch_files = (
        with_batch_numbers(geocoding.find_addresses_to_geocode(tables), batch_size)
        .groupBy("batch_no")
        .agg(F.array_join(F.sort_array(F.collect_list(csv_line)), "\n").alias("text"))
        .withColumn("key", F.sha2("text", 256))
    )
    part_template = (
        '--%1$s\r\nContent-Disposition: form-data; name="{}"{}\r\n\r\n{}\r\n'
    )
    body_template = "".join(
        part_template.format(name, "", value) for name, value in UPLOAD_FIELDS.items()
    )
    body_template += (
        part_template.format("addressFile", '; filename="addresses.csv"', "%2$s")
        + "--%1$s--\r\n"
    )
    return batch_files.select(
        "key",
        F.lit(url).alias("url"),
        F.format_string(body_template, "key", "text").cast("binary").alias("body"),
        F.format_string("multipart/form-data; boundary=%s", "key").alias(
            "content_type"
        ),
    )


def census_requests(
    tables: Tables, url: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Build one request per county and variable chunk. ``codes`` defaults to the mapped variables."""
    if codes is None:
        mappings = parse_field_mappings(tables["feed_records"], tables["census_areas"])
        mapped_codes = mappings.selectExpr(
            "explode(split(upper(codes), ',')) AS code"
        ).distinct()
        codes = [
            row.code
            for row in collect_column_labels(
                mapped_codes.where(F.col("code").rlike(VARIABLE_CODE_PATTERN))
            )
        ]
    chunks = [
        ",".join([NAME, *batch]) for batch in batched(codes, CENSUS_FIELD_LIMIT - 1)
    ]
    fields = F.explode(constant_array(chunks, "string")).alias("fields")
    county_filter = F.format_string("state:%s county:%s", "state_id", "county_code")
    return (
        get_counties(tables["boundaries"])
        .select("*", fields)
        .select(
            F.concat_ws("/", "state_id", "county_code", F.md5("fields")).alias("key"),
            _build_url(
                url, {"get": F.col("fields"), "for": f"{TOWN}:*", "in": county_filter}
            ),
        )
    )


def _extract_first_address_match(reply: Column) -> Column:
    """Extract the first match, or JSON ``null`` if none. A malformed reply gives a NULL payload."""
    parsed = parse_json(reply, "result struct<addressMatches: array<string>>")
    matches = parsed.result.addressMatches
    return F.array(F.get(F.array_append(matches, "null"), 0))


def _build_legislator_entry(reply: Column) -> Column:
    entry = F.concat(
        F.lit('{"raw_result":'), reply, F.lit(","), F.substr("site", F.lit(2))
    )
    return F.array(F.when(is_json_object(reply), entry))


def _split_csv_reply(reply: Column) -> Column:
    """Split a CSV reply into records at unquoted line breaks."""
    return F.regexp_extract_all(reply, F.lit(r'(?:"[^"]*+"?|[^"\r\n]++)++'), 0)


@dataclass(frozen=True)
class RequestSpec:
    """A feed's request builder and the parser that converts a reply to an array of payloads."""

    requests: Callable[[Tables, str], DataFrame]
    payloads: Callable[[Column], Column]


REQUEST_SPECS = {
    lookups.ADDRESS_CACHE: RequestSpec(address_requests, _extract_first_address_match),
    lookups.LEGISLATOR_CACHE: RequestSpec(legislator_requests, _build_legislator_entry),
    geocoding.GEOCODE_FEED: RequestSpec(upload_requests, _split_csv_reply),
    CHUNK_FEED: RequestSpec(census_requests, F.array),
}
NEW_RECORDS_TABLE = "new_feed_records"


def call_services(
    spark: SparkSession,
    data_dir: str,
    services: Mapping[str, Service],
    out_dir: str | None = None,
) -> DataFrame:
    """Send each feed's pending requests to its service and return summary counts per feed.

    ``services`` is keyed by the feed names in ``REQUEST_SPECS``. Replies are written as new feed
    records, ready to be appended to ``feed_records``. A rerun with the same ``out_dir`` sends
    only the requests that are still unanswered.
    """
    tables = Tables(spark, data_dir)
    personal_outputs = Outputs(spark, out_dir).personal

    def call_service(feed: str, service: Service) -> DataFrame:
        spec = REQUEST_SPECS[feed]
        results = send_pending_requests(
            service,
            spec.requests(tables, service.url),
            personal_outputs.path(f"asked/{feed}"),
        )
        payloads = F.when(
            F.col("is_answered"), spec.payloads(F.col("reply").cast("string"))
        )
        return results.select(
            F.lit(feed).alias("feed"),
            "key",
            "is_answered",
            "attempts",
            "received_at",
            payloads.alias("payloads"),
        )

    service_calls = [
        partial(call_service, feed, service) for feed, service in services.items()
    ]
    results = reduce(DataFrame.unionByName, run_concurrently(spark, *service_calls))
    replies = results.selectExpr(
        "*",
        "key AS record_key",
        "key AS source",
        "posexplode(payloads) AS (place, payload)",
    )
    personal_outputs.table(
        NEW_RECORDS_TABLE,
        as_feed_records(replies, next_record_id(tables["feed_records"])),
    )
    return results.groupBy("feed").agg(
        F.count("*").alias("requests"),
        F.count_if("is_answered").alias("answered"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.coalesce(F.sum(F.array_size("payloads")), F.lit(0)).alias("new_records"),
    )


def _resolve_urls(pages: pd.Series, links: pd.Series) -> pd.Series:
    def resolve(page: str | None, link: str) -> str:
        try:
            return quote(urljoin(page or "", link.strip()), safe="%/:?&=#+")
        except ValueError:
            return link

    return pd.Series(map(resolve, pages, links), dtype=object)


def download(urls: DataFrame, service: Service, ledger_path: str) -> DataFrame:
    """Fetch each ``url`` as ``path`` and ``content`` (null on failure) for the file readers."""
    results = send_pending_requests(
        service, urls.selectExpr("url AS key", "url").distinct(), ledger_path
    )
    return results.selectExpr(
        "coalesce(try_url_decode(replace(key, '+', '%2B')), key) AS path",
        "if(is_answered, reply, NULL) AS content",
    )


def download_workbooks(tables: Tables, service: Service, ledger_path: str) -> DataFrame:
    """Download the linked workbooks whose cells have not been loaded yet."""
    links = extract_workbook_links(tables["feed_records"], tables["report_cells"])
    pending_links = links.where("NOT is_downloaded")
    url = F.pandas_udf(_resolve_urls, "string")("page", "href")
    return download(pending_links.select(url.alias("url")), service, ledger_path)
