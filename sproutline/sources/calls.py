"""Schedule rate-limited service calls as a DataFrame and replay recorded responses.

A *request* is a struct holding either a ``request_key`` or a ``latitude`` and ``longitude``. A
*call* is one attempt at a request. Calls run in rounds, and each has a row with its scheduled time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutline.operators.numbering import add_row_numbers

RESPONSE_SCHEMA = """
    reply_id bigint, feed string, request_key string, latitude double, longitude double,
    status int, payload string"""

# Adds ``reply_id``, ``status`` and ``payload`` to each scheduled call; all are null on timeout.
# Calls with the same ``batch_no`` are sent together, ``due_s`` seconds into the run.
Responder = Callable[[DataFrame], DataFrame]


def request_by_key(key: str) -> Column:
    null_coordinates = "double(NULL) AS latitude, double(NULL) AS longitude"
    return F.expr(f"struct({key} AS request_key, {null_coordinates}) AS request")


def request_by_location() -> Column:
    return F.expr("struct(string(NULL) AS request_key, latitude, longitude) AS request")


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``per_minute`` batches per minute, each with up to ``batch_size`` calls.

    Retries back off for an extra ``retry_seconds``, except after an HTTP 500 response.
    """

    per_minute: float
    batch_size: int = 1
    retry_seconds: float = 0

    def schedule(
        self, calls_df: DataFrame, first_batch: int, start_s: float
    ) -> DataFrame:
        """Assign each call in a round a row number (``place``), ``batch_no`` and ``due_s``.

        Expects ``request``, a 1-based ``call_no`` and the previous attempt's ``last_status``.
        Calls that need a backoff are scheduled last, so they do not delay the others.
        """
        is_internal_error = F.col("last_status").eqNullSafe(
            HTTPStatus.INTERNAL_SERVER_ERROR.value
        )
        needs_backoff = (
            (F.col("call_no") > 1) & ~is_internal_error & F.lit(self.retry_seconds > 0)
        )
        calls_df = add_row_numbers(
            calls_df.withColumn("waits", needs_backoff), ["waits", "request"], "place"
        )
        needs_backoff = F.col("waits").cast("int")
        batch_offset = F.expr(f"place DIV {self.batch_size:d}") + needs_backoff
        due_s = (
            start_s
            + batch_offset * 60.0 / self.per_minute
            + needs_backoff * self.retry_seconds
        )
        return calls_df.withColumns(
            {"batch_no": first_batch + batch_offset, "due_s": due_s}
        ).drop("waits")


def make_replay_service(
    responses_df: DataFrame, request: Column, max_attempts: int
) -> Responder:
    """Build a responder that instantly replays a request's n-th response on its n-th attempt."""
    attempt_number = F.row_number().over(
        Window.partitionBy("request").orderBy("reply_id")
    )
    numbered_df = responses_df.select(
        request, "reply_id", "status", "payload"
    ).withColumn("call_no", attempt_number)
    replay_df = numbered_df.filter(F.col("call_no") <= max_attempts)
    return lambda calls_df: calls_df.join(replay_df, ["request", "call_no"], "left")
