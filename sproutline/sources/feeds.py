"""Readers for raw feed records: text file lines and external service responses.

Records may be duplicated, late, revised or truncated. Readers validate before deduplicating, so
a malformed record never supersedes an older, valid one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.payloads import csv_fields
from sproutline.functions.text import to_number, to_whole_number
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.latest import latest_per_key

ARRIVAL_ORDER = ("received_at", "record_id")
RECORD_COLUMNS = ("record_id", "feed", "record_key", "received_at", "payload")

_CONVERTERS = {"int": to_whole_number, "double": to_number}


def feed(records_df: DataFrame, *feed_names: str) -> DataFrame:
    """Filter records to the given feeds."""
    return records_df.filter(F.col("feed").isin(*feed_names))


def get_latest_records(records_df: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently received record for each key."""
    return latest_per_key(records_df, keys, ARRIVAL_ORDER)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return distinct rejected records with their raw columns and ``reject_reason``."""
    rejected_df = records_df.filter(F.col("reject_reason").isNotNull())
    return rejected_df.select(*RECORD_COLUMNS, "reject_reason").distinct()


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the records without a ``reject_reason``."""
    return records_df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


@dataclass(frozen=True)
class CsvFeed:
    """A feed of CSV lines with the ``schema`` fields, plus ``unused`` trailing fields to drop."""

    name: str
    schema: Mapping[str, str]
    unused: int = 0

    def parse(self, records_df: DataFrame) -> DataFrame:
        """Parse payloads into typed columns, setting ``reject_reason`` for malformed lines."""
        lines_df = with_columns_evaluated_once(
            feed(records_df, self.name), fields=csv_fields(F.col("payload"))
        )
        field_count = F.array_size("fields")
        reject_reason = F.when(
            ~field_count.eqNullSafe(len(self.schema) + self.unused), "wrong_field_count"
        )
        columns = []
        for position, (name, data_type) in enumerate(self.schema.items()):
            value = F.get("fields", position)
            if data_type in _CONVERTERS:
                value = _CONVERTERS[data_type](value)
                reject_reason = reject_reason.when(value.isNull(), "not_a_number")
            columns.append(value.alias(name))
        return lines_df.select(
            *RECORD_COLUMNS, *columns, reject_reason.alias("reject_reason")
        )

    def current(self, records_df: DataFrame) -> DataFrame:
        """Return the latest valid parsed row for each non-empty key (the first field)."""
        key = next(iter(self.schema))
        valid_df = get_accepted_records(self.parse(records_df)).filter(
            F.col(key).isNotNull()
        )
        return get_latest_records(
            valid_df.select(*self.schema, *ARRIVAL_ORDER), key
        ).drop(*ARRIVAL_ORDER)


def _string_schema(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


LEGISLATOR_ROSTER = CsvFeed(
    "legislator_roster",
    _string_schema("legislator_name", "legislator_party", "chamber", "district"),
)
SUPPLY_REPORT = CsvFeed(
    "supply_report",
    _string_schema(
        "city",
        "infant_demand",
        "infant_supply",
        "infant_percent_met",
        "infant_shortage",
        "preschool_demand",
        "preschool_supply",
        "preschool_percent_met",
        "preschool_shortage",
    ),
)
PRESCHOOL_REPORT = CsvFeed(
    "preschool_report", _string_schema("city", "demand", "supply", "gap"), unused=17
)
VARIABLE_CATALOG = CsvFeed(
    "variable_catalog", _string_schema("code", "concept", "label")
)
INCOME_GUIDELINE = CsvFeed(
    "income_guideline",
    {
        "family_size": "int",
        "smi_75": "double",
        "fpl_200": "double",
        "median_income": "double",
        "poverty_line": "double",
    },
)
SMI_GUIDELINE = CsvFeed(
    "smi_guideline",
    {"household_size": "int", "poverty_line": "double", "smi_50": "double"},
)
