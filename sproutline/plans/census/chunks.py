"""Parse and merge census responses: JSON tables with a header row and a chunk of the variables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.payloads import is_json, parse_json
from sproutline.functions.text import to_number
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.latest import latest_per_key
from sproutline.operators.numbering import add_row_numbers
from sproutline.operators.wide_tables import VariableTable, iter_label_pages
from sproutline.sources.feeds import (
    ARRIVAL_ORDER,
    get_accepted_records,
    feed,
    get_latest_records,
)
from sproutline.sources.storage import materialize

CHUNK_FEED = "census_chunk"

# Header columns that identify a row's geography; all others are variable codes.
NAME = "NAME"
GEOGRAPHY_COLUMNS = (NAME, "state", "county", "county subdivision")
# Split each area's estimates into batches ("sheets") to bound row size for any number of codes.
CODES_PER_SHEET = 128


def parse_chunks(records: DataFrame) -> DataFrame:
    """Parse census responses into a ``matrix`` column, setting ``reject_reason`` if malformed."""
    payload = F.col("payload")
    matrix = F.when(is_json(payload), parse_json(payload, "array<array<string>>"))
    return with_columns_evaluated_once(
        feed(records, CHUNK_FEED), matrix=matrix
    ).selectExpr(
        "*",
        f"""CASE
            WHEN matrix IS NULL THEN 'not_a_table'
            WHEN array_contains(get(matrix, 0), '{NAME}') IS NOT TRUE THEN 'no_name_column'
            WHEN exists(matrix, line -> line IS NULL OR size(line) != size(get(matrix, 0)))
                THEN 'ragged_rows'
        END AS reject_reason""",
    )


@dataclass(frozen=True)
class MergedChunks:
    """Merged estimates for every combination of area and variable code.

    ``codes`` is a lookup table mapping each ``code`` to its sorted index, ``code_no``, and batch,
    ``sheet``. ``sheets`` has one row per ``geo_name`` and batch, with ``values`` in code order.
    """

    codes: DataFrame
    sheets: DataFrame

    def long(self) -> DataFrame:
        """Return ``(geo_name, code, estimate)`` rows without collecting codes to the driver."""
        cells = self.sheets.selectExpr("*", "posexplode(values) AS (place, estimate)")
        cells = cells.withColumn(
            "code_no", F.col("sheet") * CODES_PER_SHEET + F.col("place")
        )
        return cells.join(self.codes, "code_no").select("geo_name", "code", "estimate")

    def wide(self) -> list[VariableTable]:
        """Return wide tables with one row per area, collecting column names one table at a time."""
        tables, start = [], 0
        for labels in iter_label_pages(self.codes.select("code")):
            codes = [label.code for label in labels]
            end = start + len(labels)
            is_in_page = F.col("sheet").between(
                start // CODES_PER_SHEET, end // CODES_PER_SHEET
            )
            flattened = F.expr(
                "flatten(sort_array(collect_list((sheet, values))).values)"
            )
            values = F.slice(flattened, start % CODES_PER_SHEET + 1, len(codes)).alias(
                "values"
            )
            rows = self.sheets.filter(is_in_page).groupBy("geo_name").agg(values)
            tables.append(VariableTable(materialize(rows), codes))
            start = end
        return tables


def merge_chunks(parsed: DataFrame) -> MergedChunks:
    """Merge the latest valid version of each chunk, equivalent to a full outer join on area.

    Cells are unpivoted and grouped once, so the plan does not grow with the number of chunks.
    Duplicates for an area and code resolve to the last cell in the latest response.
    """
    chunks = materialize(
        get_latest_records(
            get_accepted_records(parsed).select("record_key", "matrix", *ARRIVAL_ORDER),
            "record_key",
        )
    )
    is_code = ~F.col("code").isin(*GEOGRAPHY_COLUMNS)
    header_codes = (
        chunks.selectExpr("explode(matrix[0]) AS code").filter(is_code).distinct()
    )

    cells = (
        chunks.selectExpr(
            *ARRIVAL_ORDER,
            "matrix[0] AS header",
            "posexplode(matrix) AS (row_no, line)",
        )
        .filter("row_no > 0")
        .selectExpr("*", f"line[int(array_position(header, '{NAME}')) - 1] AS geo_name")
        .selectExpr("*", "posexplode(header) AS (col_no, code)")
        .selectExpr(
            "geo_name",
            "code",
            *ARRIVAL_ORDER,
            "row_no",
            "col_no",
            "line[col_no] AS cell",
        )
        # Keep the NAME cell so that an area is retained even if its chunk has no variable codes.
        .filter((is_code | (F.col("code") == NAME)) & F.col("geo_name").isNotNull())
    )
    cells = latest_per_key(
        cells, ["geo_name", "code"], [*ARRIVAL_ORDER, "row_no", "col_no"]
    )
    estimate = to_number(F.col("cell")).alias("estimate")
    cells = materialize(cells.select("geo_name", "code", estimate))

    codes = add_row_numbers(header_codes, ["code"], "code_no")
    codes = codes.withColumn("sheet", F.expr(f"code_no DIV {CODES_PER_SHEET}"))
    code_count = codes.count()
    batch_ids = F.expr(
        f"explode(sequence(0L, {max(code_count - 1, 0) // CODES_PER_SHEET})) AS sheet"
    )
    placeholders = cells.filter(F.col("code") == NAME).select("geo_name", batch_ids)
    entries = F.expr(
        "collect_list((code_no, estimate)) FILTER (WHERE code_no >= 0) AS entries"
    )
    padded_cells = cells.join(codes, "code").unionByName(
        placeholders, allowMissingColumns=True
    )
    batches = padded_cells.groupBy("geo_name", "sheet").agg(entries)
    batches = with_columns_evaluated_once(batches, known=F.map_from_entries("entries"))
    start = F.col("sheet") * CODES_PER_SHEET
    code_indices = F.filter(
        F.sequence(start, start + CODES_PER_SHEET - 1), lambda i: i < code_count
    )
    values = F.transform(code_indices, lambda i: F.col("known")[i]).alias("values")
    return MergedChunks(codes, materialize(batches.select("geo_name", "sheet", values)))
