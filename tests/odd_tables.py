"""Fuzzed copies of the smallest tables, with edge cases, nulls, skewed keys and duplicate rows."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

from sproutline.sources.tables import SCHEMAS
from tests.support import get_test_data_dir, read_rows, write_tables

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
SMILE = chr(0x1F600)

# Synthetic, deliberately malformed strings.
EDGE_CASE_TEXTS = (
    "",
    " ",
    f"{NO_BREAK_SPACE}7{WIDE_SPACE}",
    "1,234",
    "+12",
    "1e3",
    "1e999",
    "NaN",
    "12d",
    ".5",
    'a "quoted", text',
    "two\nlines",
    "ends\r\n",
    "back\\slash\\",
    "tab\there",
    "#hash",
    "null",
    f"zo{SMILE}e",
    "o'neil-roe 3rd",
    "x" * 300,
    "0000000000",
    "13/13/2015",
    "2/29/2016",
)
EDGE_CASE_VALUES = {
    float: (float("nan"), -1.0, 0.0, 1e12),
    date: (date(1900, 1, 1), date(2021, 3, 1), date(9999, 12, 31)),
    int: (-1, 0),
}

# Columns covered by the source's not-null or uniqueness guarantees.
PRESERVED_COLUMNS = {
    "fundings": {"funding_id"},
    "enrollments": {"enrollment_id"},
    "children": {"child_id"},
    "families": {"family_id"},
    "income_determinations": {"determination_id"},
    "funding_spaces": {"funding_space_id"},
    "sites": {"site_id", "organization_id"},
    "survey_rows": {"row_id"},
    "boundaries": {"geo_id", "geo_level", "state_id"},
    "census_areas": {"geo_name"},
    "report_cells": {"file_name", "sheet_no", "row_no", "col_no"},
    "feed_records": {"record_id", "feed", "received_at"},
}
SKEWED_COLUMNS = {
    "fundings": ("enrollment_id",),
    "children": ("birthdate", "last_name"),
    "income_determinations": ("family_id",),
    "survey_rows": ("facility_code",),
}
TABLES_ALLOWING_DUPLICATES = {"report_cells", "feed_records"}


def _corrupt_value(value, rng: random.Random):
    if rng.random() < 0.4:
        return None
    if isinstance(value, str):
        mutations = (
            value.upper(),
            f" {value}{NO_BREAK_SPACE}",
            value[: len(value) // 2],
            value + "x",
        )
        return rng.choice(mutations if rng.random() < 0.5 else EDGE_CASE_TEXTS)
    if isinstance(value, list):
        return rng.choice(([], value + value[::-1]))
    return rng.choice(EDGE_CASE_VALUES.get(type(value), (None,)))


def write_fuzzed_tables(data_dir: Path, seed: int = 7, scale: str = "sf0.001") -> str:
    rng = random.Random(seed)
    tables = {}
    for name in SCHEMAS:
        # Deduplicate first and add duplicates after corruption, since they must be exact copies.
        rows = list(
            {
                repr(row): row for row in read_rows(get_test_data_dir(scale), name)
            }.values()
        )
        hot_key_row = dict(rows[len(rows) // 2])
        for row in rows:
            for column in SKEWED_COLUMNS.get(name, ()):
                if rng.random() < 1 / 3:
                    row[column] = hot_key_row[column]
            for column in row:
                if (
                    column not in PRESERVED_COLUMNS[name] | {"entered_at"}
                    and rng.random() < 0.04
                ):
                    row[column] = _corrupt_value(row[column], rng)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        tables[name] = rows
    return write_tables(data_dir, **tables)
