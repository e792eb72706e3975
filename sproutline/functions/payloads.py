"""Parsers for individual CSV lines and JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an optional quoted part, whose closing quote may be missing, then an unquoted part.
_CSV_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"?)?([^{separator}]*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_END_SENTINEL = "end of document"


def _unquote_field(field: Column, pattern: str) -> Column:
    quoted, unquoted = (F.regexp_extract(field, pattern, group) for group in (1, 2))
    length = F.length(field)
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(~field.startswith('"'), field)
        .when(F.locate('"', field, 2) == length, F.substring(field, 2, length - 2))
        .otherwise(F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted))
    )


def csv_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV line into unquoted, untrimmed fields, with empty fields as null.

    ``from_csv`` pads or truncates a line to fit its schema, which hides the field count needed
    to detect truncated records.
    """
    field_pattern = _CSV_FIELD_PATTERN.format(separator=separator)
    prefixed_line = F.concat(F.lit(separator), line)
    fields = F.regexp_extract_all(
        prefixed_line, F.lit(f"[{separator}]({field_pattern})")
    )
    return F.transform(
        fields, lambda raw_field: _unquote_field(raw_field, field_pattern)
    )


def parse_json(document: Column, schema: str) -> Column:
    """Parse a JSON document with the given schema. Fields that do not match it are null."""
    return F.from_json(document, schema, _STRICT_JSON_OPTIONS)


def is_json(document: Column) -> Column:
    """Check whether the text is exactly one valid JSON value, including JSON ``null``.

    Returns false for null or empty input. Spark's parsers stop after the first value, so the text
    is wrapped in an array and followed by a sentinel: trailing content then fails the check.
    """
    parsed = parse_json(
        F.concat(F.lit("["), document, F.lit(f',"{_END_SENTINEL}"]')), "array<string>"
    )
    return F.slice(parsed, 2, 2).eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def is_json_object(document: Column) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return is_json(document) & document.rlike(r"\A\s*\{")
