"""Jobs that ingest delivered files into the source tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.plans.exchange.services import download_workbooks
from sproutline.sources.binary_files import DecodeResult, list_files
from sproutline.sources.outputs import Outputs
from sproutline.sources.services import Service
from sproutline.sources.shapefiles import read_shapefiles
from sproutline.sources.survey_sheet import read_sheet
from sproutline.sources.tables import Tables
from sproutline.sources.workbooks import read_workbooks


def _write_decoded(
    outputs: Outputs, table_name: str, decoded: DecodeResult
) -> DataFrame:
    outputs.quarantine(table_name, decoded.unreadable)
    return outputs.table(f"{table_name}.parquet", decoded.rows)


def import_workbooks(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of .xlsx workbooks into ``report_cells``, quarantining unreadable files."""
    return _write_decoded(
        Outputs(spark, out_dir),
        "report_cells",
        read_workbooks(list_files(spark, files_dir)),
    )


def fetch_workbooks(
    spark: SparkSession, data_dir: str, site: Service, out_dir: str | None = None
) -> DataFrame:
    """Download linked workbooks that are not loaded yet and parse them into ``new_report_cells``."""
    outputs = Outputs(spark, out_dir)
    downloads = download_workbooks(
        Tables(spark, data_dir), site, outputs.path("downloads")
    )
    return _write_decoded(outputs, "new_report_cells", read_workbooks(downloads))


def import_shapefiles(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of zipped shapefiles into ``boundaries``, quarantining unreadable files."""
    return _write_decoded(
        Outputs(spark, out_dir),
        "boundaries",
        read_shapefiles(list_files(spark, files_dir)),
    )


def import_survey(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tab-separated survey export into ``survey_rows``."""
    return Outputs(spark, out_dir).table(
        "survey_rows.parquet", read_sheet(spark, files_dir)
    )
