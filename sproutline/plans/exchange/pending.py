"""Process pending geocoder and legislator requests, logging every call.

Dependent feeds run sequentially because responses generate further requests: an unmatched address
falls back to its town's main street, and a matched one yields a location for the legislator lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.payloads import is_json, is_json_object, parse_json
from sproutline.operators.latest import latest_per_key
from sproutline.plans.geography import geocoding
from sproutline.plans.geography.geocoding import GEOCODE_FEED
from sproutline.plans.geography.jobs import MAX_UPLOAD_ROWS
from sproutline.plans.survey import lookups
from sproutline.plans.survey.lookups import ADDRESS_CACHE, LEGISLATOR_CACHE
from sproutline.session import run_concurrently
from sproutline.sources.calls import (
    RESPONSE_SCHEMA,
    RateLimit,
    Responder,
    request_by_key,
    request_by_location,
    make_replay_service,
)
from sproutline.sources.feeds import get_accepted_records, feed
from sproutline.sources.landing import as_feed_records, next_record_id
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import materialize, read_parquet_or_empty
from sproutline.sources.tables import Tables

RATE_LIMITS = {
    GEOCODE_FEED: RateLimit(per_minute=1, batch_size=MAX_UPLOAD_ROWS),
    ADDRESS_CACHE: RateLimit(per_minute=60),
    LEGISLATOR_CACHE: RateLimit(per_minute=10, retry_seconds=61),
}
MAX_ATTEMPTS = 2

CALL_LOG_TABLE = "service_calls"
FEED_TABLE = "feed_records.parquet"
# ``answer`` is the feed record to write for a call, or null if it got no valid response.
CALL_SCHEMA = """
    request struct<request_key: string, latitude: double, longitude: double>, call_no int,
    batch_no bigint, due_s double, status int, reply_id bigint, payload string,
    answer struct<record_key: string, payload: string>, received_at timestamp"""


def _pending_geocode_requests(tables: Tables) -> DataFrame:
    return geocoding.find_addresses_to_geocode(tables).select(
        request_by_key("child_id"), "address"
    )


def _pending_address_requests(tables: Tables) -> DataFrame:
    pending = lookups.get_pending_addresses(
        tables["survey_rows"], tables["feed_records"]
    )
    return pending.select(request_by_key("address"))


def _pending_legislator_requests(tables: Tables) -> DataFrame:
    records = tables["feed_records"]
    sites = lookups.get_named_sites(tables["survey_rows"], records)
    locations = lookups.compare_locations(
        sites, lookups.get_legislator_entries(records)
    )
    return locations.filter("status = 'pending'").select(
        request_by_location(), "facility_code"
    )


def _parse_geocode_replies(replied: DataFrame) -> DataFrame:
    """Return the valid response lines whose ``child_id`` matches the request."""
    lines = replied.selectExpr(
        "place AS record_id",
        f"'{GEOCODE_FEED}' AS feed",
        "struct(request.request_key AS child_id, batch_no) AS record_key",
        "NULL AS received_at",
        "payload",
    )
    valid = get_accepted_records(geocoding.parse_replies(lines)).filter(
        "child_id = record_key.child_id"
    )
    return valid.selectExpr(
        "record_id", "'upload-' || record_key.batch_no || '.csv'", "payload"
    )


def _parse_address_replies(replied: DataFrame) -> DataFrame:
    well_formed = replied.filter(is_json(F.col("payload")))
    return well_formed.select("place", "request.request_key", "payload")


def _parse_legislator_replies(replied: DataFrame) -> DataFrame:
    """Wrap responses that have a ``results`` array in cache entries with facility and location."""
    payload = F.col("payload")
    has_results = parse_json(payload, "results array<string>").results.isNotNull()
    site_json = F.expr(
        "to_json(struct(facility_code, request.latitude lat, request.longitude lon))"
    )
    entry = F.concat(
        F.lit('{"raw_result":'), payload, F.lit(","), F.substr(site_json, F.lit(2))
    )
    record_key = F.concat_ws("----", "request.latitude", "request.longitude")
    return replied.filter(is_json_object(payload) & has_results).select(
        "place", record_key, entry
    )


@dataclass(frozen=True)
class _FeedHandler:
    """Callbacks to list a feed's requests and parse valid responses into (place, key, payload)."""

    requests: Callable[[Tables], DataFrame]
    answers: Callable[[DataFrame], DataFrame]
    grows: bool = False


_FEED_HANDLERS = {
    GEOCODE_FEED: _FeedHandler(_pending_geocode_requests, _parse_geocode_replies),
    ADDRESS_CACHE: _FeedHandler(
        _pending_address_requests, _parse_address_replies, grows=True
    ),
    LEGISLATOR_CACHE: _FeedHandler(
        _pending_legislator_requests, _parse_legislator_replies
    ),
}


class CallLog:
    """Append-only log of a feed's calls. This is the only state needed to resume a run."""

    def __init__(self, personal_outputs: Outputs, name: str):
        self.spark = personal_outputs.spark
        self.name = name
        self.path = personal_outputs.path(f"{CALL_LOG_TABLE}/{name}")

    def calls(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, CALL_SCHEMA)

    def last_calls(self) -> DataFrame:
        return latest_per_key(self.calls(), ["request"], ["call_no"])

    def answers(self) -> DataFrame:
        """Return the valid responses as feed records without record IDs."""
        successful = self.calls().filter("answer IS NOT NULL")
        return successful.select(
            F.lit(self.name).alias("feed"), "answer.*", "received_at"
        )

    def next_calls(self, requests: DataFrame, tries: int) -> DataFrame:
        """Return the next call for each request with no valid response and attempts remaining."""
        latest = self.last_calls().selectExpr(
            "request", "call_no", "status AS last_status", "answer"
        )
        calls = (
            requests.join(latest, "request", "left")
            .filter("answer IS NULL")
            .drop("answer")
        )
        calls = calls.withColumn("call_no", F.coalesce("call_no", F.lit(0)) + 1)
        return materialize(calls.filter(F.col("call_no") <= tries))

    def make(
        self, calls: DataFrame, service: Responder, limit: RateLimit, now: Column
    ) -> None:
        """Schedule a round of calls after all logged ones, send them, and log the results."""
        last_batch, last_due_s = (
            self.calls().agg(F.max("batch_no"), F.max("due_s")).first()
        )
        start = (
            (0, 0.0)
            if last_batch is None
            else (last_batch + 1, last_due_s + 60 / limit.per_minute)
        )
        replied = materialize(service(limit.schedule(calls, *start)))
        parsed = _FEED_HANDLERS[self.name].answers(replied.filter("status = 200"))
        parsed = parsed.toDF("place", "record_key", "payload")
        parsed = parsed.selectExpr("place", "struct(record_key, payload) AS answer")
        log_entries = replied.join(parsed, "place", "left").withColumn(
            "received_at", now
        )
        log_entries.select(self.calls().columns).write.parquet(self.path, mode="append")


def send_pending_requests(
    tables: Tables,
    personal_outputs: Outputs,
    services: Mapping[str, Responder],
    tries: int = MAX_ATTEMPTS,
    limits: Mapping[str, RateLimit] = RATE_LIMITS,
) -> DataFrame:
    """Send all pending requests to ``services``, keyed by feed, and return each request's outcome.

    A request is attempted up to ``tries`` times until it gets a valid response. Each round of calls
    is logged before the next is planned, so a restarted run repeats no logged call and gives the
    same result as an uninterrupted one. Valid responses are appended as the latest records to a
    copy of ``feed_records`` under ``personal_outputs``. Requests without one remain pending there.
    """
    records = tables["feed_records"]
    logs = {name: CallLog(personal_outputs, name) for name in _FEED_HANDLERS}
    first_id = next_record_id(records)
    latest_micros = records.agg(F.unix_micros(F.max("received_at"))).first()[0]
    now = F.greatest(
        F.current_timestamp(), F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
    )

    def with_responses(feeds: tuple[str, ...]) -> Tables:
        responses = [
            logs[name].answers().withColumn("record_id", F.lit(first_id))
            for name in feeds
        ]
        return tables.replace(
            feed_records=reduce(DataFrame.unionByName, responses, records)
        )

    def process_feeds(*feeds: str) -> None:
        for name in filter(services.__contains__, feeds):
            log = logs[name]
            handler = _FEED_HANDLERS[name]
            requests = None
            while True:
                if requests is None or handler.grows:
                    requests = materialize(handler.requests(with_responses(feeds)))
                if (calls := log.next_calls(requests, tries)).isEmpty():
                    break
                log.make(calls, services[name], limits[name], now)

    run_concurrently(
        tables.spark,
        lambda: process_feeds(GEOCODE_FEED),
        lambda: process_feeds(ADDRESS_CACHE, LEGISLATOR_CACHE),
    )

    responses = reduce(DataFrame.union, [log.answers() for log in logs.values()])
    # Deduplicate against the input, which may be a previous run's output with some of the responses.
    recent = records.filter(
        F.col("received_at") >= responses.agg(F.min("received_at")).scalar()
    )
    new_records = responses.join(recent, responses.columns, "left_anti")
    new_records = as_feed_records(
        new_records.selectExpr("*", "record_key AS source", "payload AS place"),
        first_id,
    )
    personal_outputs.table(FEED_TABLE, records.unionByName(new_records))

    outcomes = [
        log.last_calls().withColumn("feed", F.lit(name)) for name, log in logs.items()
    ]
    return reduce(DataFrame.union, outcomes).selectExpr(
        *("feed", "request.*", "call_no AS calls", "status AS last_status"),
        *[
            f"if(answer IS NULL, NULL, {name}) AS {name}"
            for name in ("reply_id", "payload")
        ],
    )


def build_replay_services(
    tables: Tables, tries: int = MAX_ATTEMPTS
) -> dict[str, Responder]:
    """Build a service for each feed that replays the responses recorded in ``service_replies``."""
    replies = tables.spark.read.schema(RESPONSE_SCHEMA).parquet(
        tables.path("service_replies")
    )
    request_cols = dict.fromkeys(_FEED_HANDLERS, request_by_key("request_key"))
    request_cols[LEGISLATOR_CACHE] = request_by_location()
    return {
        name: make_replay_service(feed(replies, name), request_cols[name], tries)
        for name in request_cols
    }


def replay_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tries: int = MAX_ATTEMPTS,
    legislator_calls_per_minute: float = RATE_LIMITS[LEGISLATOR_CACHE].per_minute,
) -> DataFrame:
    """Process pending address and location requests by replaying recorded service responses.

    There are no network calls or rate-limit delays. The call log records each call's scheduled time.
    """
    tables = Tables(spark, data_dir)
    limit = replace(
        RATE_LIMITS[LEGISLATOR_CACHE], per_minute=legislator_calls_per_minute
    )
    services = build_replay_services(tables, tries)
    limits = RATE_LIMITS | {LEGISLATOR_CACHE: limit}
    return send_pending_requests(
        tables, Outputs(spark, out_dir).personal, services, tries, limits
    )
