"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sproutline.sources.tables import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2019, 1, 1, tzinfo=UTC)


class Stopped(Exception):
    """Raised to simulate a job being killed at a chosen point."""


def get_test_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_schema(table_name: str) -> pa.Schema:
    return pq.read_schema(f"{get_test_data_dir('sf0.001')}/{table_name}.parquet")


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to Parquet.

    Omitted columns are null, except required timestamps, which use ``DEFAULT_TIMESTAMP``.
    """
    filled_rows = [
        {"entered_at": DEFAULT_TIMESTAMP, "received_at": DEFAULT_TIMESTAMP, **row}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled_rows, arrow_schema(table_name)), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables and return their directory. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_feed_records(
    *records: tuple[str, str | None, str | None], first_id: int = 1
) -> list[dict]:
    """Build feed records from (feed, key, payload) tuples, with increasing IDs and timestamps."""
    return [
        {
            "record_id": record_id,
            "feed": feed,
            "record_key": key,
            "payload": payload,
            "received_at": DEFAULT_TIMESTAMP + timedelta(hours=record_id),
        }
        for record_id, (feed, key, payload) in enumerate(records, first_id)
    ]


def read_csv_output(output_dir: Path) -> list[list[str]]:
    """Read CSV part files as an external consumer would; return the header, then sorted records."""
    parts = []
    for path in output_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    assert len({tuple(part[0]) for part in parts}) == 1
    return [parts[0][0], *sorted(record for part in parts for record in part[1:])]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle in the plan, with auto broadcast joins disabled."""
    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with redirect_stdout(io.StringIO()) as plan:
            df.select("*").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if value is None or value != value:
            return (0, value is not None)
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows are equal regardless of order, comparing floats within ``tolerance``."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return type(left) is type(right) and left == right

    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    assert_same_rows(df.collect(), expected)
