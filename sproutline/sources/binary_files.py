"""Decode a directory of binary files into rows, one file at a time on the executors."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import NamedTuple
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sproutline.session import changed_settings
from sproutline.sources.storage import (
    copy_file,
    exists,
    get_file_sizes,
    materialize,
    qualify_path,
    new_scratch_path,
)
from sproutline.sources.tables import create_small_df

_ROWS_PER_BATCH = 2_000
# The default open cost caps a task at 32 files, so task overhead dominates for small files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "256k"}

# Errors raised when decompressing or parsing a corrupt, encrypted or unsupported file.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)


class DecodeResult(NamedTuple):
    """The decoded ``rows``, plus the ``path`` and ``error`` of each ``unreadable`` file."""

    rows: DataFrame
    unreadable: DataFrame


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load each file's ``path`` and ``content``, excluding empty marker files.

    Spark's reader skips empty files and names starting with ``_`` or ``.``. Empty files are added
    back with null content, and hidden files are read from a staged copy.
    """
    root = qualify_path(spark, folder)
    staging_dir = new_scratch_path(spark, "files")
    skipped_files = []
    for path, size in get_file_sizes(spark, folder).items():
        is_hidden = re.search("/[_.]", path.removeprefix(root))
        if is_hidden and size:
            copy_file(spark, path, f"{staging_dir}/{len(skipped_files)}")
        if bool(is_hidden) == bool(size):
            skipped_files.append((path, str(len(skipped_files))))

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(folder).select("path", "content")
    if not skipped_files:
        return files_df
    skipped_df = create_small_df(spark, skipped_files, "path string, copy string")
    files_df = files_df.join(skipped_df, "path", "left_anti")
    if exists(spark, staging_dir):
        staged_df = reader.load(staging_dir).selectExpr(
            "substring_index(path, '/', -1) AS copy", "content"
        )
        skipped_df = staged_df.join(skipped_df, "copy", "right")
    return files_df.unionByName(skipped_df.drop("copy"), allowMissingColumns=True)


def decode_files(
    files_df: DataFrame, decode: Callable[[bytes], Iterable[dict]], schema: str
) -> DecodeResult:
    """Decode each file into rows of ``schema``, adding ``path`` and ``file_name`` columns.

    Rows are streamed as they are decoded. If a file fails partway, all its rows are dropped.
    """
    output_schema = StructType.fromDDL(f"path string, error string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    if not content.is_valid:
                        raise EOFError("the file is empty or could not be fetched")
                    yield from (row | {"path": path} for row in decode(content.as_py()))
                except _CORRUPT_FILE_ERRORS as exc:
                    yield {"path": path, "error": f"{type(exc).__name__}: {exc}"}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(decode_rows(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    with changed_settings(files_df.sparkSession, _SMALL_FILES_CONF):
        decoded_df = materialize(
            files_df.select("path", "content").mapInArrow(
                decode_partition, output_schema
            )
        )
    errors_df = decoded_df.where("error IS NOT NULL").select("path", "error")
    valid_df = decoded_df.join(errors_df, "path", "left_anti").drop("error")
    return DecodeResult(
        valid_df.withColumn("file_name", F.substring_index("path", "/", -1)), errors_df
    )
