"""Read the survey spreadsheet from its TSV export."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.payloads import csv_fields
from sproutline.functions.text import WHITE_SPACE
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.wide_tables import make_unique_names
from sproutline.sources.split_files import DelimitedFormat, split_records
from sproutline.sources.storage import get_file_sizes, qualify_path, read_first_bytes
from sproutline.sources.tables import (
    SCHEMAS,
    SchemaError,
    to_struct_type,
    require_columns,
)

# Aliases for headers that still do not match a column name after normalization.
HEADER_NAMES = {"SITE\nname": "site_name"}


def tidy_header(header: str) -> str:
    """Remove parentheses and surrounding whitespace from a header."""
    return header.replace("(", "").replace(")", "").strip(WHITE_SPACE)


def _read_header(spark: SparkSession, file: str) -> tuple[tuple[str, ...], str]:
    """Return a file's normalized headers and the header row's line terminator."""
    line, line_end = re.match(
        rb'((?:"[^"]*+"|[^\r\n])*+)(\r?\n?)', read_first_bytes(spark, file)
    ).groups()
    headers = next(csv.reader([line.decode("utf-8-sig", "replace")], delimiter="\t"))
    return tuple(map(tidy_header, headers)), line_end.decode() or "\n"


def read_sheet(
    spark: SparkSession, path: str, header_names: Mapping[str, str] = HEADER_NAMES
) -> DataFrame:
    """Read TSV exports into the survey table, preserving values as entered.

    Columns are matched by header in any order, and extra columns are dropped. Empty cells become
    null. Each file's line terminator is inferred from its header, and large files are read in
    parallel. Fails if a required header is missing or a row's cell count differs from the header's.
    """
    files_by_layout = defaultdict(dict)
    root = qualify_path(spark, path)
    for file, size in get_file_sizes(spark, path).items():
        if size and not re.search("/[_.]", file.removeprefix(root)):
            files_by_layout[_read_header(spark, file)][file] = size
    if not files_by_layout:
        raise SchemaError(f"There is no sheet at {path}.")

    schema = to_struct_type(SCHEMAS["survey_rows"])
    dfs = []
    for (headers, line_end), sizes in files_by_layout.items():
        names = make_unique_names(header_names.get(name, name) for name in headers)
        require_columns(names, schema.names, f"The sheet {min(sizes)}")
        df = split_records(spark, sizes, DelimitedFormat("\t", line_end))
        df = df.filter("place > 0 AND NOT length(record) <=> 0")
        df = with_columns_evaluated_once(
            df, cells=csv_fields(F.col("record").cast("string"), "\t")
        )
        error_message = F.format_string(
            f"Row %d of %s does not have {len(names)} cells.", "place", "path"
        )
        df = df.filter(
            F.assert_true(F.size("cells") == len(names), error_message).isNull()
        )
        columns = [
            F.get("cells", names.index(field.name)).cast(field.dataType)
            for field in schema
        ]
        dfs.append(df.select(columns).toDF(*schema.names))
    return reduce(DataFrame.union, dfs)
