"""Reports on the monthly workbooks and their enrollment trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.plans.history import sheets
from sproutline.sources.tables import Tables


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period of each workbook."""
    return sheets.periods(Tables(spark, data_dir)["report_cells"])


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sheet's two-level header into data column labels."""
    return sheets.extract_data_columns(Tables(spark, data_dir)["report_cells"])


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files, sheets and cells rejected from the history, to avoid silent data loss."""
    cells_df = Tables(spark, data_dir)["report_cells"]
    return sheets.find_rejects(cells_df, sheets.parse_enrollment_cells(cells_df))


def report_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate workbooks published under different file names."""
    return sheets.find_duplicate_files(Tables(spark, data_dir)["report_cells"])


def town_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly subsidised enrollment by town and age, with the year-over-year change.

    A child in two settings counts as two placements; ``double_entries`` is placements minus children.
    """
    cells_df = Tables(spark, data_dir)["report_cells"]
    duplicate_files_df = sheets.find_duplicate_files(cells_df).filter("is_copy")
    month_no = F.array_position(
        constant_array(sheets.MONTHS, "string"), F.col("month")
    ).cast("int")
    is_total = F.col("setting") == sheets.TOTAL
    monthly_df = (
        sheets.build_history(sheets.parse_enrollment_cells(cells_df))
        .join(duplicate_files_df, "file_name", "left_anti")
        .groupBy("town", "age", "year", month_no.alias("month_no"))
        .agg(
            F.sum(F.when(is_total, F.col("enrollments"))).alias("children"),
            F.sum(F.when(~is_total, F.col("enrollments"))).alias("placements"),
        )
    )
    prior_year_window = (
        Window.partitionBy("town", "age", "month_no")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return monthly_df.select(
        "town",
        "age",
        F.expr("make_date(year, month_no, 1) AS report_month"),
        "children",
        "placements",
        F.expr("placements - children AS double_entries"),
        (F.col("children") - F.max("children").over(prior_year_window)).alias(
            "year_change"
        ),
    )
