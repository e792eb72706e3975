"""Call web services from executors with rate limiting, retries and checkpointed progress."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.operators.latest import latest_per_key
from sproutline.sources.storage import materialize, read_parquet_or_empty

CONNECTION_ERROR_STATUS = 0
TIMEOUT_SECONDS = 600
REQUEST_LOG_SCHEMA = (
    "key string, status int, attempts int, reply binary, received_at timestamp"
)

_RESPONSE_BYTES_PER_BATCH = 2**24


def send_over_http(request: Request) -> tuple[int, bytes]:
    """Return the response status and body. URLs may be crawled, so only HTTP(S) is allowed."""
    if request.type not in ("http", "https"):
        return HTTPStatus.BAD_REQUEST, b"not an HTTP address"
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class Service:
    """Connection, rate limit and retry settings for a web service.

    The rate limit is cluster-wide and is divided among ``connections`` tasks. Put API keys in
    ``headers``: unlike URLs, headers are never written to a table.
    """

    url: str = ""
    requests_per_minute: float = 10
    connections: int = 1
    attempts: int = 3
    back_off_seconds: float = 61
    minutes_between_saves: float = 5
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    send: Callable[[Request], tuple[int, bytes]] = send_over_http

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> Service:
        """Parse string settings keyed by field name; ``api_key`` becomes the X-API-Key header."""
        parsers = {
            "url": str,
            "requests_per_minute": float,
            "connections": int,
            "attempts": int,
            "back_off_seconds": float,
            "minutes_between_saves": float,
        }
        kwargs = {
            name: parse(settings[name])
            for name, parse in parsers.items()
            if name in settings
        }
        return cls(
            **kwargs,
            headers={"X-API-Key": settings["api_key"]} if "api_key" in settings else {},
        )


def _send_once(service: Service, row: dict) -> tuple[int, bytes]:
    """Send one request, then sleep as needed to respect the per-connection rate limit."""
    next_request_at = (
        time.monotonic() + 60 * service.connections / service.requests_per_minute
    )
    post_headers = {"Content-Type": row["content_type"]} if "body" in row else {}
    try:
        request = Request(
            row["url"], row.get("body"), {**service.headers, **post_headers}
        )
        return service.send(request)
    except (OSError, HTTPException) as error:
        return CONNECTION_ERROR_STATUS, str(error).encode()
    except ValueError as error:
        return HTTPStatus.BAD_REQUEST, str(error).encode()
    finally:
        time.sleep(max(next_request_at - time.monotonic(), 0))


def _send_with_retries(service: Service, row: dict) -> tuple[int, int, bytes]:
    """Send a request, retrying transient failures and backing off when throttled."""
    for attempt in range(1, service.attempts + 1):
        status, body = _send_once(service, row)
        is_throttled = status in (
            HTTPStatus.TOO_MANY_REQUESTS,
            HTTPStatus.SERVICE_UNAVAILABLE,
        )
        is_down = (
            status == CONNECTION_ERROR_STATUS
            or status >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
        if not (is_throttled or is_down) or attempt == service.attempts:
            break
        if is_throttled:
            time.sleep(service.back_off_seconds)
    return int(status), attempt, body


def _send_batches(
    service: Service, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        responses, buffered_bytes = [], 0
        for row in batch.to_dict("records"):
            status, attempts, body = _send_with_retries(service, row)
            responses.append((row["key"], status, attempts, body, datetime.now(UTC)))
            buffered_bytes += len(body)
            if buffered_bytes > _RESPONSE_BYTES_PER_BATCH:
                yield pd.DataFrame(responses)
                responses, buffered_bytes = [], 0
        if responses:
            yield pd.DataFrame(responses)


def send_pending_requests(
    service: Service, requests: DataFrame, log_path: str
) -> DataFrame:
    """Send requests that have not yet succeeded and return every request with its latest response.

    ``requests`` has a unique ``key`` and a ``url``; a POST also has ``body`` and ``content_type``.
    Responses are appended to the table at ``log_path`` in batches, so an interrupted run or a lost
    task repeats at most one batch, and a later run retries only the failed requests.
    """

    def read_request_log() -> DataFrame:
        log_df = read_parquet_or_empty(
            requests.sparkSession, log_path, REQUEST_LOG_SCHEMA
        )
        return log_df.withColumn("is_answered", F.col("status") == HTTPStatus.OK.value)

    requests = materialize(requests)
    pending_df = materialize(
        requests.join(read_request_log().where("is_answered"), "key", "left_anti")
    )
    batch_size = max(service.requests_per_minute * service.minutes_between_saves, 1)
    num_batches = math.ceil(pending_df.count() / batch_size)
    for batch_id in range(num_batches):
        batch_df = pending_df.where(
            F.pmod(F.xxhash64("key"), F.lit(num_batches)) == batch_id
        )
        partitioned_df = batch_df.repartition(service.connections)
        responses_df = partitioned_df.mapInPandas(
            partial(_send_batches, service), REQUEST_LOG_SCHEMA
        )
        responses_df.write.parquet(log_path, mode="append")
    latest_responses_df = latest_per_key(
        read_request_log(), ["key"], ["is_answered", "received_at"]
    )
    return requests.drop("url", "body", "content_type").join(latest_responses_df, "key")
