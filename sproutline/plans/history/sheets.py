"""From the cells of monthly workbooks to one long table of enrollments.

Sheet 0 of a workbook is a summary and sheets 1 to 3 are age groups. Each of those has a preamble
of any length, a row of regulations, a row of care settings, and then one row per town. The layout
is recovered by grouping and joining cells, so no task ever holds a whole sheet.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.functions.text import (
    or_empty,
    remove,
    replace_containing,
    title_case,
    to_whole_number,
    trim,
)
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.joins import look_up

SHEET_KEY = ["file_name", "sheet_no"]
CELL_KEY = [*SHEET_KEY, "row_no", "col_no"]
HISTORY_COLUMNS = [
    "year",
    "month",
    "town",
    "age",
    "regulation",
    "setting",
    "enrollments",
]
HISTORY_SCHEMA = """
    file_name string, sheet_no int, row_no int, col_no int, year int, month string, town string,
    age string, regulation string, setting string, enrollments bigint"""

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# The age groups of sheets 1, 2 and 3.
AGE_GROUPS = ("Infant/Toddler", "Preschool", "School Aged")
# The years whose workbooks are named after the month they report on.
OLD_LAYOUT_YEAR_PATTERN = "2016|2017"
# What the first cell of the regulations row says.
HEADER_PATTERN = "Service Settings|Service Type"
# A village name that contains one of these is counted under the town on the right.
TOWN_ALIASES = {"Terryville": "Plymouth", "Pomfret": "Pomfret", "Windham": "Windham"}
TOTAL = "Total"


def _is_age_sheet() -> Column:
    return F.col("sheet_no").between(1, len(AGE_GROUPS))


def _filter_data_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(_is_age_sheet() & (F.col("col_no") > 0))


def periods(cells: DataFrame) -> DataFrame:
    """Each file's ``layout`` and the ``year`` and ``month`` it reports on, or nulls.

    Newer files are named after the month they were published in, so their summary is read instead.
    """

    def summary_line(row: int) -> Column:
        return F.expr(
            f"max(cell_text) FILTER (WHERE sheet_no = 0 AND col_no = 0 AND row_no = {row})"
        )

    files = cells.groupBy("file_name").agg(
        summary_line(0).alias("top"), summary_line(1).alias("next")
    )
    is_old = F.col("file_name").rlike(OLD_LAYOUT_YEAR_PATTERN)
    name_pieces = F.split("file_name", "-")
    line = F.when(F.col("next").rlike("(?i)period"), F.col("next")).otherwise(
        F.col("top")
    )
    first, last = (
        F.regexp_extract(line, r"(?<!\d)(\d++)/\d++/(\d++)", part) for part in (1, 2)
    )
    month_in_line = F.get(constant_array(MONTHS, "string"), first.try_cast("int") - 1)
    month = F.when(is_old, F.substring(trim(name_pieces[0]), 1, 3)).otherwise(
        month_in_line
    )
    year = F.when(is_old, trim(F.get(name_pieces, 1))).otherwise(last)

    is_dated = F.col("month").isin(*MONTHS) & F.col("year").rlike(r"\A\d{4}\z")
    return files.withColumns({"year": year, "month": month}).select(
        "file_name",
        F.when(is_old, "old").otherwise("new").alias("layout"),
        F.when(is_dated, F.col("year").try_cast("int")).alias("year"),
        F.when(is_dated, F.col("month")).alias("month"),
    )


def headers(cells: DataFrame) -> DataFrame:
    """The ``settings_row`` of each age sheet that has a header."""
    marked = (
        _is_age_sheet()
        & (F.col("col_no") == 0)
        & F.col("cell_text").rlike(HEADER_PATTERN)
    )
    return (
        cells.filter(marked)
        .groupBy(*SHEET_KEY)
        .agg(F.expr("try_add(min(row_no), 1) AS settings_row"))
    )


class ReportLayout(NamedTuple):
    """The ``periods`` of the files and the ``headers`` of the sheets, for steps that share them."""

    periods: DataFrame
    headers: DataFrame


def detect_layout(cells: DataFrame) -> ReportLayout:
    return ReportLayout(periods(cells), headers(cells))


def extract_data_columns(
    cells: DataFrame, layout: ReportLayout | None = None
) -> DataFrame:
    """The ``regulation`` and ``setting`` that head each data column.

    A regulation is written once, in a merged cell, and holds for the columns to its right.
    """
    text = F.col("cell_text")
    row = F.col("row_no")
    settings_row = F.col("settings_row")
    is_setting = row == settings_row
    both_rows = F.explode(F.array(settings_row - 1, settings_row))
    header_rows = (layout or detect_layout(cells)).headers.withColumn(
        "row_no", both_rows
    )
    written = _filter_data_cells(cells).filter(trim(text) != "")
    header_cells = written.join(header_rows, [*SHEET_KEY, "row_no"])
    leftwards = Window.partitionBy(*SHEET_KEY).orderBy("col_no")
    regulation = F.last(F.when(~is_setting, text), ignorenulls=True).over(leftwards)
    if_total = F.when(text.contains(TOTAL), TOTAL)
    return (
        header_cells.distinct()
        .withColumn("regulation", regulation)
        # Spreadsheet tools number the phantom copies of a column: "Center.1".
        .filter(is_setting & ~text.rlike(r"\.\d"))
        .select(
            *SHEET_KEY,
            "col_no",
            settings_row,
            if_total.otherwise(F.col("regulation")).alias("regulation"),
            if_total.otherwise(F.translate(text, "\n", " ")).alias("setting"),
        )
    )


def _extract_town_rows(cells: DataFrame) -> DataFrame:
    labels = cells.filter(_is_age_sheet() & (F.col("col_no") == 0)).distinct()
    town = F.col("town")
    return (
        with_columns_evaluated_once(labels, town=title_case(trim(F.col("cell_text"))))
        .filter((town != "") & ~town.contains(TOTAL) & ~town.contains("Note:"))
        .select(
            *SHEET_KEY, "row_no", replace_containing(town, TOWN_ALIASES).alias("town")
        )
    )


def parse_enrollment_cells(
    cells: DataFrame, layout: ReportLayout | None = None
) -> DataFrame:
    """One row for each town and data column of the dated files.

    A blank or a dash means none. ``enrollments`` is null where ``cell_text`` cannot be read.
    """
    layout = layout or detect_layout(cells.filter("col_no = 0"))
    dated = layout.periods.filter(F.col("year").isNotNull()).drop("layout")
    columns = extract_data_columns(cells, layout).join(dated, "file_name")
    grid = look_up(_extract_town_rows(cells), columns, SHEET_KEY, "inner").filter(
        "row_no > settings_row"
    )
    # Cells compress so well that their file size would pass millions of them for a broadcast.
    values = _filter_data_cells(cells).dropDuplicates(CELL_KEY).hint("merge")
    figure = trim(remove(or_empty("cell_text"), "*"))
    enrollments = F.when(figure.isin("", "-"), 0).otherwise(to_whole_number(figure))
    return (
        grid.join(values, CELL_KEY, "left")
        .withColumn(
            "age", F.get(constant_array(AGE_GROUPS, "string"), F.col("sheet_no") - 1)
        )
        .withColumn("enrollments", enrollments.cast("bigint"))
        .select(*CELL_KEY, *HISTORY_COLUMNS, "cell_text")
    )


def build_history(read: DataFrame) -> DataFrame:
    """The ``readings`` that hold a number."""
    return read.filter(F.col("enrollments").isNotNull()).drop("cell_text")


def find_rejects(
    cells: DataFrame, read: DataFrame, layout: ReportLayout | None = None
) -> DataFrame:
    """What the history leaves out: undated files, sheets without a header, and bad numbers."""
    files, headed = layout or detect_layout(cells)
    undated = files.filter("year IS NULL").selectExpr(
        "file_name", "'no_period' AS reason"
    )
    expected = files.filter("year IS NOT NULL").selectExpr(
        "file_name",
        f"explode(sequence(1, {len(AGE_GROUPS)})) AS sheet_no",
        "'no_header' AS reason",
    )
    bad = read.filter("enrollments IS NULL").selectExpr(
        *CELL_KEY, "'bad_number' AS reason", "cell_text"
    )
    for part in (expected.join(headed, SHEET_KEY, "left_anti"), undated):
        bad = bad.unionByName(part, allowMissingColumns=True)
    return bad


def find_duplicate_files(cells: DataFrame) -> DataFrame:
    """Each file with the shortest name that the same content was published under.

    Content is told by the sum of its cells' SHA-256 digests, taken in three pieces of 60 bits.
    A sum needs no order, so it is built in parallel, however large the file.
    """
    digest = F.sha2(F.concat_ws(":", *CELL_KEY[1:], "cell_text"), 256)
    digested = cells.distinct().withColumn(
        "digest", F.when(F.col("cell_text").isNotNull(), digest)
    )
    pieces = [F.conv(F.substring("digest", start, 15), 16, 10) for start in (1, 16, 31)]
    files = digested.groupBy("file_name").agg(
        F.count("digest").alias("cell_count"),
        F.struct(
            F.count("digest"), *[F.sum(piece.cast("decimal(28)")) for piece in pieces]
        ).alias("content"),
    )
    originals = files.groupBy("content").agg(
        F.expr("min_by(file_name, (length(file_name), file_name)) AS original_file")
    )
    return look_up(files, originals, "content").selectExpr(
        "file_name",
        "cell_count",
        "original_file",
        "file_name != original_file AS is_copy",
    )
