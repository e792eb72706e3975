"""Tests for pending requests using recorded responses. Hand-written test data is fictional."""

import json
from collections import defaultdict
from itertools import pairwise

import pytest

from sproutline.plans.exchange import pending
from sproutline.plans.geography.sql import GEOCODE_WORKLIST
from sproutline.plans.survey import lookups
from sproutline.plans.survey.cleaning import SITE_MARKER
from sproutline.plans.survey.sql import PENDING_ADDRESSES
from sproutline.sources.calls import RESPONSE_SCHEMA, RateLimit
from sproutline.sources.outputs import Outputs
from sproutline.sources.tables import Tables, create_small_df
from tests.support import (
    Stopped,
    make_feed_records,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

PEOPLE_PAYLOAD = '{"results": [{"name": "Pat Doe"}]}'


def make_geocode_payload(longitude):
    return json.dumps({"coordinates": {"x": longitude, "y": 41}})


RESPONSES = [
    ("geocode_batch", "a", 429, "slow down"),
    ("geocode_batch", "a", 200, "a,x,No_Match"),
    ("geocode_batch", "b", 200, "a,x,No_Match"),
    ("geocode_batch", "b", 200, "b,x,Match"),
    ("geocode_batch", "b", 200, "b,x,Tie"),
    ("address_cache", "1 Oak Ash CT ", 200, "null"),
    ("address_cache", "1 Main Ash CT", None, None),
    ("address_cache", "1 Main Ash CT", 200, make_geocode_payload(1)),
    ("address_cache", "2 Oak Ash CT ", 500, '{"error": "broken"}'),
    ("address_cache", "2 Oak Ash CT ", 200, make_geocode_payload(2)),
    ("legislator_cache", 1.0, 429, PEOPLE_PAYLOAD),
    ("legislator_cache", 1.0, 200, PEOPLE_PAYLOAD),
    ("legislator_cache", 2.0, 500, None),
    ("legislator_cache", 2.0, 200, '{"results": "none"}'),
    ("legislator_cache", 3.0, 200, '{"results": []}'),
    ("legislator_cache", 3.0, 200, PEOPLE_PAYLOAD),
]
EXPECTED_OUTCOMES = [
    ("address_cache", "1 Main Ash CT", None, None, 2, 200, 7, make_geocode_payload(1)),
    ("address_cache", "1 Oak Ash CT ", None, None, 1, 200, 5, "null"),
    ("address_cache", "2 Oak Ash CT ", None, None, 2, 200, 9, make_geocode_payload(2)),
    ("geocode_batch", "a", None, None, 2, 200, 1, "a,x,No_Match"),
    ("geocode_batch", "b", None, None, 2, 200, None, None),
    ("geocode_batch", "c", None, None, 2, None, None, None),
    ("legislator_cache", None, 41.0, 1.0, 2, 200, 11, PEOPLE_PAYLOAD),
    ("legislator_cache", None, 41.0, 2.0, 2, 200, None, None),
    ("legislator_cache", None, 41.0, 3.0, 1, 200, 14, '{"results": []}'),
]


def test_retries_throttling_errors_and_timeouts_and_resumes_after_interruption(
    spark, tmp_path
):
    site = {"subsidy_region": SITE_MARKER, "site_name": "Nest", "site_town": "Ash"}
    site_details = [
        {"row_id": n, "site_address": f"{n} Oak", "facility_code": str(n)}
        for n in (1, 2, 3)
    ]
    folder = write_tables(
        tmp_path / "in",
        children=[{"child_id": child_id} for child_id in "abc"],
        survey_rows=[site | details for details in site_details],
        feed_records=make_feed_records(
            ("address_cache", "3 Oak Ash CT ", make_geocode_payload(3))
        ),
    )
    responses = [
        (
            response_id,
            feed,
            *((key, None, None) if isinstance(key, str) else (None, 41.0, key)),
            *response,
        )
        for response_id, (feed, key, *response) in enumerate(RESPONSES)
    ]
    tables = Tables(spark, folder)
    pii_outputs = Outputs(spark, str(tmp_path)).personal
    create_small_df(spark, responses[::-1], RESPONSE_SCHEMA).write.parquet(
        tables.path("service_replies")
    )
    limits = pending.RATE_LIMITS | {
        "geocode_batch": RateLimit(per_minute=1, batch_size=2)
    }
    services = pending.build_replay_services(tables)
    sent_batches = []

    def interrupt_first_retry(calls_df, service=services["legislator_cache"]):
        sent_batches.append(
            collect_sorted_rows(calls_df, "request.longitude", "call_no")
        )
        if len(sent_batches) == 2:
            raise Stopped
        return service(calls_df)

    services["legislator_cache"] = interrupt_first_retry
    with pytest.raises(Stopped):
        pending.send_pending_requests(tables, pii_outputs, services, limits=limits)
    assert (
        collect_sorted_rows(
            pending.send_pending_requests(tables, pii_outputs, services, limits=limits)
        )
        == EXPECTED_OUTCOMES
    )
    assert sent_batches == [
        [(1, 1), (2, 1), (3, 1)],
        [(1, 2), (2, 2)],
        [(1, 2), (2, 2)],
    ]

    batch_sizes_df = (
        pending.CallLog(pii_outputs, "geocode_batch")
        .calls()
        .groupBy("batch_no")
        .count()
    )
    assert collect_sorted_rows(batch_sizes_df) == [(0, 2), (1, 1), (2, 2), (3, 1)]
    calls_df = pending.CallLog(pii_outputs, "legislator_cache").calls()
    due_times = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            calls_df, "request.longitude", "call_no", "due_s"
        )
    }
    assert (
        min(later - earlier for earlier, later in pairwise(sorted(due_times.values())))
        == 6
    )
    assert due_times[1, 2] - due_times[1, 1] >= 61 > due_times[2, 2] - due_times[2, 1]

    stored_df = Tables(spark, pii_outputs.folder)["feed_records"]
    assert collect_sorted_rows(stored_df, "record_id") == [
        (record_id,) for record_id in range(1, 8)
    ]
    sites_df = lookups.get_named_sites(tables["survey_rows"], stored_df)
    locations_df = lookups.compare_locations(
        sites_df, lookups.get_legislator_entries(stored_df)
    )
    assert collect_sorted_rows(locations_df, "longitude", "status") == [
        (1, "kept"),
        (2, "pending"),
        (3, "kept"),
    ]


def test_each_request_replays_its_recorded_responses_in_order(
    spark, medium_dir, tmp_path
):
    recorded = defaultdict(list)
    for response in sorted(
        read_rows(medium_dir, "service_replies"), key=lambda row: row["reply_id"]
    ):
        request = response["request_key"] or (
            response["latitude"],
            response["longitude"],
        )
        recorded[response["feed"], request].append(response)

    outcomes = pending.replay_calls(spark, medium_dir, str(tmp_path)).collect()
    requests_by_feed = defaultdict(set)
    for row in outcomes:
        request = row.request_key or (row.latitude, row.longitude)
        requests_by_feed[row.feed].add(request)
        last_response = [*recorded[row.feed, request], {}, {}][row.calls - 1]
        assert row.last_status == last_response.get("status")
        if row.reply_id is None:
            assert (row.calls, row.payload) == (2, None)
        else:
            assert (200, row.reply_id, row.payload) == (
                row[5],
                last_response["reply_id"],
                last_response["payload"],
            )
    assert (
        len(outcomes) == sum(map(len, requests_by_feed.values()))
        and requests_by_feed["legislator_cache"]
    )
    assert requests_by_feed["geocode_batch"] == {
        row[0] for row in run_sql(medium_dir, GEOCODE_WORKLIST)[1]
    }
    assert requests_by_feed["address_cache"] >= {
        row[0] for row in run_sql(medium_dir, PENDING_ADDRESSES)[1]
    }

    assert set(pending.replay_calls(spark, medium_dir, str(tmp_path)).collect()) == set(
        outcomes
    )
    before, after = (
        read_rows(folder, "feed_records") for folder in (medium_dir, tmp_path / "pii")
    )
    assert len(after) - len(before) == sum(row.reply_id is not None for row in outcomes)
