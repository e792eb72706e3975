"""Streaming ingestion of workbook cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.plans.history import sheets
from sproutline.sources.batch_log import ShardedLog
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables
from sproutline.streaming.runner import catch_up


def report_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored enrollment history from incoming workbook cells and return a summary.

    A late cell, such as a header or date, can change how an entire workbook is parsed. All cells
    are therefore retained, and each batch rebuilds the history of only the affected workbooks.
    """
    tables = Tables(spark, data_dir)
    source = tables.stream("report_cells", files_per_batch)
    output_path = Outputs(spark, out_dir).path("live_enrollment_history")
    cell_log = ShardedLog(spark, f"{output_path}/cells", source.schema, "file_name")
    table = KeyedTable(spark, output_path, sheets.HISTORY_SCHEMA, ["file_name"])

    def process_batch(cells: DataFrame, batch_id: int) -> None:
        cell_log.put(cells, batch_id)
        affected_files = cell_log.read_batch(batch_id).select("file_name").distinct()
        workbook_cells = materialize(cell_log.sharing_keys_with(batch_id).drop("batch"))
        table.upsert(
            sheets.build_history(sheets.parse_enrollment_cells(workbook_cells)),
            cleared=affected_files,
        )

    catch_up(source, output_path, process_batch)
    child_count = F.when(
        F.col("setting") == sheets.TOTAL, F.col("enrollments")
    ).otherwise(0)
    return (
        table.read()
        .groupBy("file_name", "age", "year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("town").alias("towns"),
            F.sum(child_count).alias("children"),
        )
    )
