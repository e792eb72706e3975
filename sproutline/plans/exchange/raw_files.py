"""Ingest delivered reports, rosters, guidelines, mappings and lookups into the feed table.

Each feed has a subfolder named after it. A CSV file named ``key=09.csv`` is loaded with record
key ``09``. Keys are percent-encoded, and a key too long for a file name can span subfolders. Files
can be any size: reads are split across tasks, so no task holds a whole file in memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.operators.numbering import add_row_numbers
from sproutline.plans.census.variables import COMBINATION_FIELDS, SINGLE_FIELDS
from sproutline.plans.survey.lookups import ADDRESS_CACHE, LEGISLATOR_CACHE
from sproutline.session import run_concurrently
from sproutline.sources import feeds, landing
from sproutline.sources.binary_files import DecodeResult
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs
from sproutline.sources.storage import (
    copy_file,
    get_file_sizes,
    materialize,
    qualify_path,
    read_parquet_or_empty,
    new_scratch_path,
)
from sproutline.sources.tables import SCHEMAS, create_small_df

CSV_FEEDS = (
    feeds.SUPPLY_REPORT,
    feeds.PRESCHOOL_REPORT,
    feeds.LEGISLATOR_ROSTER,
    feeds.INCOME_GUIDELINE,
    feeds.SMI_GUIDELINE,
    feeds.VARIABLE_CATALOG,
)
TEXT_FEEDS = (SINGLE_FIELDS, COMBINATION_FIELDS)
JSON_FEEDS = (ADDRESS_CACHE, LEGISLATOR_CACHE)
_READERS = {
    landing.csv_records: tuple(feed.name for feed in CSV_FEEDS),
    landing.text_lines: TEXT_FEEDS,
    landing.json_entries: JSON_FEEDS,
}

FEED_TABLE = "feed_records.parquet"
_LEDGER_SCHEMA = "file string, first_id bigint, last_id bigint, received_at timestamp"


def _read_file_fragments(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``name`` and read ``path``, and the fragments. Skip empty marker files."""
    root = qualify_path(spark, folder)
    staging_dir = qualify_path(spark, new_scratch_path(spark, "files"))
    reader_by_feed = {
        feed: reader for reader, feed_names in _READERS.items() for feed in feed_names
    }
    file_rows, sizes_by_reader = [], defaultdict(dict)
    for path, size in get_file_sizes(spark, folder).items():
        name = path.removeprefix(f"{root}/")
        reader = reader_by_feed.get(name.partition("/")[0])
        # Spark's readers ignore names starting with "_" or ".", so read a staged copy instead.
        if re.search("(^|/)[_.]", name):
            if not size:
                continue
            copy_file(spark, path, path := f"{staging_dir}/{len(file_rows)}")
        file_rows.append((path, name, reader is not None))
        if reader:
            sizes_by_reader[reader][path] = size
    fragment_dfs = run_concurrently(
        spark,
        *[partial(read_fn, spark, sizes) for read_fn, sizes in sizes_by_reader.items()],
    )
    fragments = reduce(
        DataFrame.union,
        fragment_dfs,
        create_small_df(spark, [], landing.RAW_RECORD_SCHEMA),
    )
    files = create_small_df(
        spark, file_rows, "path string, name string, is_known boolean"
    )
    return files, materialize(fragments)


def _read_raw_files(spark: SparkSession, folder: str) -> DecodeResult:
    """Read the records of all files. ``file`` identifies a file by its name and content hash."""
    files, fragments = _read_file_fragments(spark, folder)
    hash_exprs = [
        f"bit_xor(xxhash64({salt}, place, entry_key, payload))" for salt in range(2)
    ]
    file_summaries = fragments.groupBy("path").agg(
        F.concat_ws(
            " ",
            *[
                F.expr(f"{expr} FILTER (WHERE payload IS NOT NULL)")
                for expr in hash_exprs
            ],
        ),
        F.expr(
            "min_by('record ' || place || ': ' || error, place) FILTER (WHERE error != '')"
        ),
    )
    error_expr = """CASE WHEN NOT is_known THEN 'not in the folder of a known feed'
        WHEN digest IS NULL THEN 'the file is empty' ELSE error END"""
    files = files.join(file_summaries.toDF("path", "digest", "error"), "path", "left")
    files = materialize(files.withColumn("error", F.expr(error_expr)))

    encoded_key = F.get(F.regexp_extract_all("name", F.lit(r"(?s)/key=(.*)\.csv\z")), 0)
    valid_files = files.filter("error IS NULL").select(
        "path",
        F.substring_index("name", "/", 1).alias("feed"),
        F.concat_ws(" ", "name", "digest").alias("file"),
        F.coalesce(
            F.try_url_decode(F.translate(encoded_key, "/", "")), encoded_key
        ).alias("file_key"),
    )
    records = (
        fragments.filter("payload IS NOT NULL")
        .join(valid_files, "path")
        .selectExpr(
            "file",
            "place",
            "feed",
            "coalesce(entry_key, file_key) AS record_key",
            "payload",
        )
    )
    path = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "name").alias("path")
    return DecodeResult(
        records, files.filter("error IS NOT NULL").select(path, "error")
    )


def land_raw_files(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a folder of raw files to ``feed_records`` and return the records with their positions.

    Records keep their exact text, and ids increase in file order. A new file's id range is reserved
    in a ledger before any record is appended, so loads are idempotent: a rerun, even after an
    interruption, appends only the missing records. Unreadable files are listed in the quarantine.
    """
    outputs = Outputs(spark, out_dir)
    records, unreadable_files = _read_raw_files(spark, files_dir)
    outputs.quarantine("raw_files", unreadable_files)

    ledger = KeyedTable(spark, outputs.path("landed_files"), _LEDGER_SCHEMA, ["file"])
    existing_ids = read_parquet_or_empty(
        spark, outputs.path(FEED_TABLE), SCHEMAS["feed_records"]
    ).select("record_id")
    next_id = landing.next_record_id(
        existing_ids.union(ledger.read().select("last_id"))
    )
    new_records = records.select("file", "place").join(
        ledger.read(), "file", "left_anti"
    )
    id_ranges = add_row_numbers(
        new_records, ["file", "place"], "id", start=next_id
    ).groupBy("file")
    id_ranges = id_ranges.agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    ledger.upsert(id_ranges.withColumn("received_at", F.current_timestamp()))

    records_with_ids = records.join(ledger.read(), "file")
    records_with_ids = records_with_ids.withColumn(
        "record_id", F.expr("first_id + place - 1")
    )
    missing_records = records_with_ids.join(
        existing_ids, "record_id", "left_anti"
    ).select(*feeds.RECORD_COLUMNS)
    missing_records.write.parquet(outputs.path(FEED_TABLE), mode="append")
    position = F.when(~F.col("feed").isin(*JSON_FEEDS), F.col("place")).alias(
        "position"
    )
    return records.select("feed", "record_key", position, "payload")
