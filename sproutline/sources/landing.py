"""Ingest source files as raw rows for the ``feed_records`` table.

Payloads are not validated here: malformed lines are ingested as is and checked downstream.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.operators.numbering import add_row_numbers
from sproutline.sources.feeds import RECORD_COLUMNS
from sproutline.sources.split_files import (
    DelimitedFormat,
    JsonObjectFormat,
    LineFormat,
    split_records,
)

# Records split from a file. ``place`` is the 1-based position, and only JSON entries have a key.
# Non-data rows, such as headers, have a null payload; unreadable records have an error.
RAW_RECORD_SCHEMA = (
    "path string, place bigint, entry_key string, payload string, error string"
)

UNTERMINATED_RECORD_ERROR = "a record does not end"
_JSON_WHITESPACE = r"[ \t\r\n]*"


def as_feed_records(df: DataFrame, first_id: int) -> DataFrame:
    """Assign sequential record IDs, ordered by arrival time, feed, source and position."""
    order_cols = ["received_at", "feed", "source", "place"]
    records_df = df.select(*order_cols, "record_key", "payload")
    return add_row_numbers(records_df, order_cols, "record_id", start=first_id).select(
        *RECORD_COLUMNS
    )


def next_record_id(records_df: DataFrame) -> int:
    """Return the highest ``record_id`` plus one, or 1 if there are no records."""
    return records_df.agg(F.coalesce(F.max("record_id") + 1, F.lit(1))).first()[0]


def _to_raw_records(records_df: DataFrame, first_place: int) -> DataFrame:
    renumbered_df = records_df.withColumn("place", F.col("place") + first_place)
    return renumbered_df.selectExpr(
        "path",
        "place",
        "string(NULL) AS entry_key",
        "if(place = 0 OR (is_last AND length(record) = 0), NULL, string(record)) AS payload",
        f"""CASE WHEN record IS NULL THEN '{UNTERMINATED_RECORD_ERROR}'
            WHEN NOT is_valid_utf8(string(record)) THEN 'not UTF-8' END AS error""",
    )


def text_lines(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Read text files as one record per line, including blank lines."""
    return _to_raw_records(split_records(spark, sizes, LineFormat()), first_place=1)


def csv_records(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Read raw CSV records, with a null payload for headers. Quoted fields may span lines."""
    return _to_raw_records(
        split_records(spark, sizes, DelimitedFormat()), first_place=0
    )


def _parse_json_entry(
    text: str, is_first: bool, is_last: bool
) -> tuple[bytes | None, str | None]:
    """Parse an entry's key and raw value. The first and last entries include the object's braces."""
    decoder = json.JSONDecoder(parse_int=str)

    def consume(pattern: str, pos: int) -> int:
        if not (
            match := re.compile(f"{_JSON_WHITESPACE}{pattern}{_JSON_WHITESPACE}").match(
                text, pos
            )
        ):
            raise ValueError("not one JSON object")
        return match.end()

    pos = consume(r"\{" * is_first, 0)
    key = value = None
    if not (is_first and text.startswith("}", pos)):
        key, pos = decoder.raw_decode(text, consume('(?=")', pos))
        start = consume(":", pos)
        _, pos = decoder.raw_decode(text, start)
        key, value = key.encode(), text[start:pos]
    consume(r"\}" * is_last + rf"{_JSON_WHITESPACE}\Z", pos)
    return key, value


def json_entries(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Read each file's top-level JSON object as one row per entry, keeping values as raw JSON."""

    def parse_record(record: bytes | None, position: int, is_last: bool) -> tuple:
        if record is None:
            return None, None, UNTERMINATED_RECORD_ERROR
        try:
            return *_parse_json_entry(record.decode(), position == 1, is_last), None
        except (RecursionError, ValueError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            input_cols = [
                batch[name].to_pylist() for name in ("record", "place", "is_last")
            ]
            parsed_cols = [
                pa.array(column, pa.string())
                for column in zip(*map(parse_record, *input_cols))
            ]
            names = ["path", "place", "entry_key", "payload", "error"]
            yield pa.record_batch([batch["path"], batch["place"], *parsed_cols], names)

    records_df = split_records(spark, sizes, JsonObjectFormat())
    return records_df.withColumn("place", F.col("place") + 1).mapInArrow(
        parse_partition, RAW_RECORD_SCHEMA
    )
