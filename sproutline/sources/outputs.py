"""Job outputs: CSV that round-trips losslessly, Parquet tables and a separate PII directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sproutline.session import changed_settings
from sproutline.sources.storage import exists, new_scratch_path

# RFC 4180 quoting, without trimming. Nulls are written as empty fields and empty strings as "".
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The CSV reader distinguishes "" from an empty field only if ``nullValue`` is non-empty.
_NULL_SENTINEL = f"{chr(0xFFFF)}no value"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# A task sorts its rows by partition only if it writes to more partitions than this limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None,
    **options,
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or malformed record."""
    strict_options = {
        "header": True,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    read_options = (
        CSV_DIALECT | strict_options | {"nullValue": _NULL_SENTINEL} | options
    )
    return spark.read.csv(path, schema=schema, **read_options)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_col: str, partition_values: Iterable = ()
) -> None:
    """Write ``rows`` to a Parquet table using dynamic partition overwrite.

    Partitions listed in ``partition_values`` but absent from ``rows`` are truncated. The write
    does not shuffle rows.
    """
    spark = rows.sparkSession
    writer = rows.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    )
    with changed_settings(spark, _CONCURRENT_WRITERS_CONF):
        writer.parquet(path, mode="overwrite")
    stale_values = set(partition_values)
    if stale_values:
        stale_values -= {
            row[0] for row in rows.select(partition_col).distinct().collect()
        }
    for value in stale_values:
        partition_path = f"{path}/{partition_col}={value}"
        if exists(spark, partition_path):
            rows.drop(partition_col).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )


class Outputs:
    """A job's output directory. Each output is a named subdirectory, overwritten on every write.

    If ``folder`` is omitted, outputs go to shared scratch space for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "outputs")

    @property
    def personal(self) -> Outputs:
        """The subdirectory for all child-level PII, so access can be restricted in one place."""
        return Outputs(self.spark, self.path("pii"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def is_finished(self, name: str) -> bool:
        """Return whether the output has a ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def csv(self, name: str, rows: DataFrame, compression: str = "none") -> DataFrame:
        """Write CSV with a header and read it back to avoid recomputation."""
        writer = rows.write.options(**CSV_DIALECT, **_SUCCESS_MARKER_OPTIONS)
        writer.csv(
            self.path(name), mode="overwrite", header=True, compression=compression
        )
        return read_csv(self.spark, self.path(name), rows.schema)

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        rows.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self.path(name), mode="overwrite"
        )
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Write rejected input to a quarantine table for manual review."""
        self.table(f"quarantine/{name}", rows)

    def count_records(self, name: str) -> int:
        """Count the data records in a CSV output, accounting for multiline values."""
        reader = self.spark.read.options(**CSV_DIALECT)
        return reader.csv(self.path(name), header=True, multiLine=True).count()
