"""Persist the census area table and upsert ingested API responses into it."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.operators.wide_tables import VariableTable
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import exists, move_files, read_marker, write_marker

AREA_TABLE = "census_areas.parquet"
AREA_ARCHIVE_DIR = "census_areas_earlier"
ESTIMATE_CODE_PATTERN = "[A-Z0-9]+_[0-9]{3}E"
_STAGED = "census_areas_staged"
_PENDING = "census_areas_pending"


def is_estimate_code(code: str) -> bool:
    return bool(re.fullmatch(ESTIMATE_CODE_PATTERN, code))


def fold_in(areas: DataFrame, replies: VariableTable) -> DataFrame:
    """Upsert estimates into ``areas``, adding new areas and codes. Nulls never overwrite values."""
    incoming = {
        code.lower(): replies[code] for code in replies.names if is_estimate_code(code)
    }
    if not incoming:
        return areas
    existing = {
        name: areas[f"`{name}`"] for name in areas.columns if name != "geo_name"
    }
    columns = [
        F.coalesce(
            *[source[name] for source in (incoming, existing) if name in source]
        ).alias(name)
        for name in existing | incoming
    ]
    return areas.join(replies.rows, "geo_name", "full").select("geo_name", *columns)


def load_area_table(outputs: Outputs) -> DataFrame | None:
    """Complete any pending replacement, then load the table. Return None if it does not exist."""
    spark = outputs.spark
    path = outputs.path(AREA_TABLE)
    if (pending := read_marker(spark, outputs.path(_PENDING))).endswith("\n"):
        archive_path = outputs.path(f"{AREA_ARCHIVE_DIR}/{pending.strip()}")
        if not exists(spark, f"{archive_path}/_retired"):
            move_files(spark, path, archive_path)
            write_marker(spark, f"{archive_path}/_retired", "")
        move_files(spark, outputs.path(_STAGED), path)
        write_marker(spark, outputs.path(_PENDING), "")
    return spark.read.parquet(path) if exists(spark, path) else None


def replace_area_table(outputs: Outputs, areas: DataFrame) -> DataFrame:
    """Replace the stored table, writing the data only once.

    The new table is fully staged, the old files move to a timestamped archive directory, and the
    staged files move into place. Nothing is deleted, so an interruption cannot lose data.
    """
    outputs.table(_STAGED, areas)
    write_marker(
        outputs.spark, outputs.path(_PENDING), f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}\n"
    )
    return load_area_table(outputs)
