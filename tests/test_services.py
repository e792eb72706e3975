"""Tests for service calls using stubbed HTTP senders. Keys and responses are fictional."""

import email
import json
import time
from dataclasses import replace
from itertools import pairwise
from urllib.parse import parse_qs, urlsplit
from urllib.request import Request

import pytest

from sproutline.plans.exchange import services
from sproutline.plans.geography.jobs import geocode_worklist
from sproutline.plans.survey import jobs as survey
from sproutline.plans.survey.cleaning import SITE_MARKER
from sproutline.sources.services import (
    CONNECTION_ERROR_STATUS,
    Service,
    send_pending_requests,
    send_over_http,
)
from sproutline.sources.tables import Tables, create_small_df
from tests.support import make_feed_records, collect_sorted_rows, write_tables

FAST_SERVICE = Service(
    "https://service.invalid/find", requests_per_minute=6e6, back_off_seconds=0
)


def make_logging_sender(log_path, respond):
    """Return a sender that logs each call to a file and delegates to ``respond(key, attempt)``."""

    def send(request):
        key = request.full_url.rsplit("/", 1)[1]
        with log_path.open("a") as file:
            file.write(f"{key} {time.time()}\n")
        return respond(key, log_path.read_text().split().count(key))

    return send


def calls(log_path):
    return [
        (key, float(timestamp))
        for key, timestamp in map(str.split, log_path.read_text().splitlines())
    ]


def requests(spark, keys):
    return create_small_df(
        spark,
        [(key, f"https://service.invalid/{key}") for key in keys],
        "key string, url string",
    )


def test_transient_failures_are_retried_and_successful_requests_are_not_resent(
    spark, tmp_path
):
    def respond(key, attempt):
        if key == "offline":
            raise ConnectionError("no route")
        return {
            "fine": 200,
            "busy": 429 if attempt == 1 else 200,
            "broken": 500,
            "unknown": 404,
        }[key], b"body"

    log_path = tmp_path / "log"
    ledger_path = str(tmp_path / "ledger")
    service = replace(
        FAST_SERVICE, back_off_seconds=0.3, send=make_logging_sender(log_path, respond)
    )
    requests_df = requests(spark, ["broken", "busy", "fine", "offline", "unknown"])
    assert collect_sorted_rows(
        send_pending_requests(service, requests_df, ledger_path),
        "key",
        "status",
        "attempts",
    ) == [
        ("broken", 500, 3),
        ("busy", 200, 2),
        ("fine", 200, 1),
        ("offline", CONNECTION_ERROR_STATUS, 3),
        ("unknown", 404, 1),
    ]
    throttled_at, succeeded_at = (
        timestamp for key, timestamp in calls(log_path) if key == "busy"
    )
    assert succeeded_at - throttled_at >= 0.3
    send_pending_requests(service, requests_df, ledger_path)
    assert {key for key, _ in calls(log_path)[10:]} == {"broken", "offline", "unknown"}


def test_rate_limit_is_respected_and_interruption_loses_at_most_one_batch(
    spark, tmp_path
):
    log_path = tmp_path / "log"
    ledger_path = str(tmp_path / "ledger")

    def respond(key, attempt):
        assert len(log_path.read_text().splitlines()) != 18, "stopped"
        return 200, b""

    service = Service(
        requests_per_minute=1_200,
        minutes_between_saves=0.004,
        send=make_logging_sender(log_path, respond),
    )
    requests_df = requests(spark, [f"k{n}" for n in range(20)])
    with pytest.raises(Exception, match="stopped"):
        send_pending_requests(service, requests_df, ledger_path)
    saved_count = spark.read.parquet(ledger_path).count()
    assert saved_count >= 8
    assert (
        send_pending_requests(service, requests_df, ledger_path)
        .filter("is_answered")
        .count()
        == 20
    )
    assert len(calls(log_path)) == 18 + 20 - saved_count
    assert (
        min(later[1] - earlier[1] for earlier, later in pairwise(calls(log_path)))
        > 0.03
    )


def test_non_http_urls_are_rejected_and_api_keys_are_hidden_from_repr():
    assert send_over_http(Request("file:///etc/hostname"))[0] == 400
    service = Service.from_settings(
        {"url": "https://x.invalid", "connections": "2", "api_key": "made-up-key"}
    )
    assert (service.connections, service.headers) == (2, {"X-API-Key": "made-up-key"})
    assert "made-up-key" not in repr(service)


def test_ingesting_responses_empties_worklists(spark, tmp_path):
    def address_stub(request):
        assert parse_qs(urlsplit(request.full_url).query)["address"] == [
            "2 Oak & Elm Ash CT "
        ]
        match = {"coordinates": {"x": -72.5, "y": 41.5}}
        return 200, json.dumps({"result": {"addressMatches": [match]}}).encode()

    def legislator_stub(request):
        assert request.full_url.endswith("?lat=41.5&lng=-72.5")
        senator = {"name": "Pat Doe", "current_role": {"title": "Senator"}}
        return 200, json.dumps({"results": [senator]}).encode()

    def geocode_batch_stub(request):
        form = email.message_from_bytes(
            f"Content-Type: {request.get_header('Content-type')}\n\n".encode()
            + request.data
        )
        assert form.get_payload()[-1].get_payload() == 'c,"5% ""Oak"",\nrear",Ash,,'
        return 200, b'c,"5% ""Oak"",\nrear, Ash, , ",Match,Exact,x,"-72,41",1,L\r\n'

    stubs = {
        "address_cache": address_stub,
        "legislator_cache": legislator_stub,
        "geocode_batch": geocode_batch_stub,
    }
    tables = {
        "survey_rows": [
            {
                "row_id": 1,
                "subsidy_region": SITE_MARKER,
                "site_name": "Nest",
                "facility_code": "7",
            }
            | {"site_address": "2 Oak & Elm", "site_town": "Ash"}
        ],
        "children": [{"child_id": "c", "family_id": 1}],
        "families": [
            {"family_id": 1, "street_address": '5% "Oak",\nrear', "town": "Ash"}
        ],
        "feed_records": [],
    }
    for run, expected_feeds in (
        ("first", ["address_cache", "geocode_batch"]),
        ("second", ["legislator_cache"]),
    ):
        folder = write_tables(tmp_path / run, **tables)
        services_by_feed = {
            feed: replace(FAST_SERVICE, send=send) for feed, send in stubs.items()
        }
        assert collect_sorted_rows(
            services.call_services(spark, folder, services_by_feed, str(tmp_path))
        ) == [(feed, 1, 1, 0, 1) for feed in expected_feeds]
        new_records_df = spark.read.parquet(
            f"{tmp_path}/pii/{services.NEW_RECORDS_TABLE}"
        )
        tables["feed_records"] += new_records_df.toArrow().to_pylist()

    folder = write_tables(tmp_path / "last", **tables)
    assert sorted(record["record_id"] for record in tables["feed_records"]) == [1, 2, 3]
    assert geocode_worklist(spark, folder).isEmpty()
    assert survey.address_worklist(spark, folder).isEmpty()
    assert collect_sorted_rows(
        survey.survey_sites(spark, folder), "lookup_key", "senator_full_name"
    ) == [("41.5-----72.5", "Pat Doe")]


def test_census_variables_are_requested_in_chunks_within_api_limit(spark, tmp_path):
    towns = [
        {
            "geo_id": str(n),
            "geo_level": "county subdivision",
            "state_id": "09",
            "county_id": "3",
        }
        for n in (1, 2)
    ]
    codes = [f"B00001_{n:03d}E" for n in range(100)]
    requests_df = services.census_requests(
        Tables(spark, write_tables(tmp_path, boundaries=towns)), FAST_SERVICE.url, codes
    )
    queries = [parse_qs(urlsplit(row.url).query) for row in requests_df.collect()]
    assert sorted(len(query["get"][0].split(",")) for query in queries) == [3, 50, 50]
    assert {query["in"][0] for query in queries} == {"state:09 county:003"}


def test_missing_workbooks_are_downloaded_under_their_original_names(spark, tmp_path):
    page = (
        "report_index",
        "https://site.invalid/reports/",
        '<a href="../files/May 2016.xlsx">',
    )
    tables = Tables(spark, write_tables(tmp_path, feed_records=make_feed_records(page)))
    echo_service = replace(
        FAST_SERVICE, send=lambda request: (200, request.full_url.encode())
    )
    assert collect_sorted_rows(
        services.download_workbooks(tables, echo_service, str(tmp_path / "ledger"))
    ) == [
        (
            "https://site.invalid/files/May 2016.xlsx",
            b"https://site.invalid/files/May%202016.xlsx",
        )
    ]
