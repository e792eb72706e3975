"""Build named town variables from two manually maintained mapping files.

A line of the first file is ``name: CODE``. A line of the second defines several fields from one
census table: ``root; table; top number; solo numbers; solo names; groups; group names``, where
each group lists the numbers of the variables to sum and groups are separated by ``+``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.functions.text import trim, zero_pad
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.wide_tables import (
    VariableTable,
    collect_column_labels,
    iter_label_pages,
)
from sproutline.plans.census.areas import estimates_array, filter_towns
from sproutline.sources.feeds import feed

SINGLE_FIELDS = "single_fields"
COMBINATION_FIELDS = "combination_fields"
COMBINATION_LINE_PARTS = (
    "root",
    "table",
    "top",
    "solos",
    "solo_names",
    "groups",
    "group_names",
)


def _split_and_trim(text: Column | str, separator: str) -> Column:
    return F.transform(F.split(text, f"[{separator}]"), trim)


def _parse_single_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("pieces", _split_and_trim("payload", ":")).selectExpr(
        "record_id",
        "if(size(pieces) = 2, NULL, 'malformed') AS fault",
        "array((pieces[0] AS field, slice(pieces, 2, 1) AS codes)) AS fields",
    )


def _parse_combination_lines(lines: DataFrame) -> DataFrame:
    def empty_array_if_blank(column_name: str, items: Column) -> Column:
        return F.when(F.col(column_name) != "", items).otherwise(F.array())

    def format_code(number: Column) -> Column:
        return F.concat("table", F.lit("_"), zero_pad(number, 3), F.lit("E"))

    def build_field(name: Column, numbers: Column) -> Column:
        return F.struct(
            F.concat_ws(" - ", "root", name).alias("field"),
            F.transform(numbers, format_code).alias("codes"),
        )

    singletons = F.transform(
        _split_and_trim("solos", ","), lambda number: F.array(number)
    )
    groups = F.transform(
        _split_and_trim("groups", "+"), lambda group: _split_and_trim(group, ",")
    )
    line_parts = with_columns_evaluated_once(
        lines, pieces=_split_and_trim("payload", ";")
    ).selectExpr(
        "record_id",
        "size(pieces) AS width",
        *[
            f"get(pieces, {index}) AS `{name}`"
            for index, name in enumerate(COMBINATION_LINE_PARTS)
        ],
    )
    parsed = line_parts.withColumns(
        {
            "solos": empty_array_if_blank("solos", singletons),
            "solo_names": empty_array_if_blank(
                "solos", _split_and_trim("solo_names", ",")
            ),
            "groups": empty_array_if_blank("groups", groups),
            "group_names": empty_array_if_blank(
                "groups", _split_and_trim("group_names", ",")
            ),
        }
    )
    parse_error = F.expr(f"""CASE
            WHEN width != {len(COMBINATION_LINE_PARTS)}
                OR exists(flatten(solos || groups), number -> NOT number RLIKE '^[0-9]+$')
                THEN 'malformed'
            WHEN size(solos) != size(solo_names) OR size(groups) != size(group_names)
                THEN 'count_mismatch'
        END AS fault""")
    fields = F.zip_with(
        F.concat("solo_names", "group_names"), F.concat("solos", "groups"), build_field
    )
    return parsed.select("record_id", parse_error, fields.alias("fields"))


def parse_field_mappings(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per mapped field, with ``codes`` and ``status``, and one per invalid line."""
    payload = F.col("payload")

    def get_mapping_lines(feed_name: str) -> DataFrame:
        is_mapping_line = (trim(payload) != "") & ~payload.startswith("#")
        return (
            feed(records, feed_name)
            .filter(is_mapping_line)
            .select("record_id", payload)
            .distinct()
        )

    single_fields = _parse_single_lines(get_mapping_lines(SINGLE_FIELDS))
    parsed = single_fields.unionByName(
        _parse_combination_lines(get_mapping_lines(COMBINATION_FIELDS))
    )
    known_codes = constant_array(
        [name for name in areas.columns if name != "geo_name"], "string"
    )
    all_known = F.forall(
        "entry.codes", lambda code: F.array_contains(known_codes, F.lower(code))
    )
    entries = parsed.selectExpr(
        "record_id",
        "fault",
        "posexplode_outer(if(fault IS NULL, fields, NULL)) AS (place, entry)",
    )
    return entries.dropna("all", subset=["fault", "place"]).select(
        "record_id",
        F.expr("coalesce(place + 1, 0) AS field_no"),
        "entry.field",
        F.array_join("entry.codes", ",").alias("codes"),
        F.coalesce("fault", F.when(all_known, "ok").otherwise("unknown_code")).alias(
            "status"
        ),
    )


def _get_latest_field_mappings(mappings: DataFrame) -> DataFrame:
    """Return the ``codes`` from the latest valid mapping for each ``field``."""
    latest_codes = F.max_by(F.lower("codes"), F.struct("record_id", "field_no")).alias(
        "codes"
    )
    return mappings.filter("status = 'ok'").groupBy("field").agg(latest_codes)


def build_town_variables(areas: DataFrame, mappings: DataFrame) -> VariableTable:
    """Compute the mapped fields for each town, dropping fields that are null in every area.

    Each field is the sum of its codes' estimates, or null if any of them is missing.
    """
    return _sum_field_estimates(
        areas, collect_column_labels(_get_latest_field_mappings(mappings))
    )


def build_town_variable_pages(
    areas: DataFrame, mappings: DataFrame
) -> list[VariableTable]:
    """Compute the same fields as ``build_town_variables``, paginated to fit the column limit."""
    return [
        _sum_field_estimates(areas, page)
        for page in iter_label_pages(_get_latest_field_mappings(mappings))
    ]


def _sum_field_estimates(areas: DataFrame, fields: Sequence[Row]) -> VariableTable:
    codes_by_field = {row.field: row.codes.split(",") for row in fields}
    required_codes = sorted(
        {code for codes in codes_by_field.values() for code in codes}
    )
    with_estimates = with_columns_evaluated_once(
        areas, estimates=estimates_array(areas, required_codes)
    )

    def sum_fields(names: list[str]) -> DataFrame:
        sum_exprs = [
            " + ".join(
                f"estimates[{required_codes.index(code)}]"
                for code in codes_by_field[name]
            )
            for name in names
        ]
        return with_estimates.selectExpr(
            "geo_name",
            f"CAST(array({', '.join(sum_exprs)}) AS array<double>) AS values",
        )

    all_values = VariableTable(
        sum_fields(list(codes_by_field)), list(codes_by_field)
    ).long([], "field", "value")
    populated_fields = [
        row.field
        for row in collect_column_labels(all_values.dropna().select("field").distinct())
    ]
    return VariableTable(filter_towns(sum_fields(populated_fields)), populated_fields)
