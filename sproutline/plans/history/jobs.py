"""Jobs that discover the monthly workbooks and build the enrollment history from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sproutline.plans.history import sheets
from sproutline.plans.history.links import extract_workbook_links
from sproutline.session import run_concurrently
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

HISTORY_EXPORT = "enrollment_history"
DOWNLOAD_WORKLIST = "download_worklist"


def report_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse workbooks with varying layouts into one enrollment table by town, age and setting."""
    cells = Tables(spark, data_dir)["report_cells"]
    outputs = Outputs(spark, out_dir)
    materialize_tasks = [partial(materialize, df) for df in sheets.detect_layout(cells)]
    layout = sheets.ReportLayout(*run_concurrently(spark, *materialize_tasks))
    parsed_cells = materialize(sheets.parse_enrollment_cells(cells, layout))
    history = sheets.build_history(parsed_cells)
    run_concurrently(
        spark,
        lambda: outputs.quarantine(
            HISTORY_EXPORT, sheets.find_rejects(cells, parsed_cells, layout)
        ),
        lambda: outputs.csv(HISTORY_EXPORT, history.select(*sheets.HISTORY_COLUMNS)),
    )
    return history


def report_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract workbook links from the report pages and export those not yet downloaded."""
    tables = Tables(spark, data_dir)
    links = materialize(
        extract_workbook_links(tables["feed_records"], tables["report_cells"])
    )
    pending_links = links.filter("NOT is_downloaded").drop("is_downloaded")
    Outputs(spark, out_dir).csv(DOWNLOAD_WORKLIST, pending_links)
    return links
