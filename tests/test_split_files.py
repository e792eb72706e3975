"""Tests that reading files in many small byte-range splits matches whole-file parsing."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from sproutline.sources import landing, split_files
from sproutline.sources.split_files import DelimitedFormat, split_records
from sproutline.sources.storage import get_file_sizes
from sproutline.sources.survey_sheet import read_sheet
from sproutline.sources.tables import SURVEY_TEXT_COLUMNS
from tests.support import collect_sorted_rows, settings

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "997",
    "spark.sql.files.openCostInBytes": "0",
}


def generate_random_text(rng, max_tokens=12):
    tokens = [*'",\t\n\r\\{}[]: é😀a', '","', '"\n"', "\r\n"]
    return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))


def format_csv_line(fields, **dialect):
    csv.writer(buffer := io.StringIO(), **dialect).writerow(fields)
    return buffer.getvalue()[:-2]


def write_and_list_files(spark, folder, contents):
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return get_file_sizes(spark, str(folder))


def collect_with_file_name(df, *columns):
    return collect_sorted_rows(df.select(F.substring_index("path", "/", -1), *columns))


def test_csv_records_preserve_text_and_position_across_block_boundaries(
    spark, tmp_path
):
    rng = random.Random(0)
    records = [
        format_csv_line([generate_random_text(rng) for _ in range(3)])
        for _ in range(200)
    ]
    records[50:50] = [
        '5" Oak,6" Elm',
        format_csv_line(["a,b\n" * 900, ""]),
        '"x"y",z',
    ] * 2 + ["last,"]
    contents = {
        "a b%.csv": "\N{BOM}" + "\r\n\n".join(records),
        "c.csv": "\n".join(records[:57]),
    }
    with settings(spark, SMALL_SPLIT_CONF):
        records_df = split_records(
            spark,
            write_and_list_files(spark, tmp_path, contents),
            DelimitedFormat(),
            40,
        )
    assert collect_with_file_name(
        records_df, "place", F.col("record").cast("string")
    ) == [
        (name, *indexed_record)
        for name, file_records in zip(contents, (records, records[:57]))
        for indexed_record in enumerate(file_records)
    ]


def test_single_json_object_is_read_in_many_bounded_splits(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)

    def generate_value(depth):
        kind = rng.randrange(4 if depth else 2)
        if kind < 2:
            return rng.choice(
                [None, 1.5, generate_random_text(rng), generate_random_text(rng)]
            )
        values = [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        return (
            values
            if kind == 2
            else {generate_random_text(rng): value for value in values}
        )

    entries = [
        (f"{n}{generate_random_text(rng)}", json.dumps(generate_value(3)))
        for n in range(120)
    ]
    entries[9:9] = [
        ("text", json.dumps('", "k": [1, ' * 200)),
        ("list", str([[1, 2]] * 400)),
    ]
    text = (
        "{"
        + " , ".join(f"{json.dumps(key)}:{payload}" for key, payload in entries)
        + "}"
    )
    split_sizes = []
    original_blocks = split_files._blocks

    def blocks_spy(*args):
        blocks_df = original_blocks(*args)
        split_sizes.extend(
            row[1] for row in blocks_df.groupBy("split").sum("size").collect()
        )
        return blocks_df

    monkeypatch.setattr(split_files, "_blocks", blocks_spy)
    with settings(spark, SMALL_SPLIT_CONF):
        entries_df = landing.json_entries(
            spark, write_and_list_files(spark, tmp_path, {"cache.json": text})
        )
    assert collect_sorted_rows(
        entries_df, "place", "entry_key", "payload", "error"
    ) == [(position, *entry, None) for position, entry in enumerate(entries, 1)]
    assert len(split_sizes) > 10 and max(split_sizes) < 1_200


def test_json_entries_requires_a_single_well_formed_object(spark, tmp_path):
    valid = [
        "{}",
        ' \n{ "a" : [ ] , "b":{"c":1,"d":2}}\n',
        '\N{BOM}{"a":"\\\\","b":"\\""}',
    ]
    # Deliberately invalid JSON objects.
    invalid = [
        '{"a":1,}',
        '{,"a":1}',
        "[1,2]",
        '{"a":1},{"b":2}',
        '{"a":1,',
        '{"a":"x,"b":2}',
        "{1:2}",
    ]
    contents = {f"{n:02}": text for n, text in enumerate(valid + invalid)}
    entries_df = landing.json_entries(
        spark, write_and_list_files(spark, tmp_path, contents)
    )
    error_flags = collect_with_file_name(
        entries_df.groupBy("path").agg((F.count("error") > 0).alias("bad")), "bad"
    )
    assert [has_error for _, has_error in error_flags] == [False] * len(valid) + [
        True
    ] * len(invalid)


def test_unterminated_record_is_reported_without_being_assembled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(split_files, "MOST_RECORD_BYTES", 500)
    file_sizes = write_and_list_files(
        spark, tmp_path, {"open.csv": 'a,b\n1,2\n"' + "3,4\n" * 500}
    )
    assert collect_sorted_rows(
        landing.csv_records(spark, file_sizes), "place", "payload", "error"
    ) == [
        (0, None, None),
        (1, "1,2", None),
        (2, None, landing.UNTERMINATED_RECORD_ERROR),
    ]


def test_sheet_with_quoted_newlines_is_read_across_splits(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, *[generate_random_text(rng, 3) or None for _ in SURVEY_TEXT_COLUMNS])
        for n in range(60)
    ]
    lines = [
        format_csv_line(row, delimiter="\t")
        for row in [("row_id", *SURVEY_TEXT_COLUMNS), *rows]
    ]
    write_and_list_files(spark, tmp_path, {"sheet.tsv": "\r\n".join(lines)})
    with settings(spark, SMALL_SPLIT_CONF):
        sheet_df = read_sheet(spark, str(tmp_path))
    assert collect_sorted_rows(sheet_df) == rows

    write_and_list_files(
        spark, tmp_path, {"sheet.tsv": "\n".join([*lines[:2], "7\tcut off"])}
    )
    with pytest.raises(Exception, match="Row 2 of .*sheet.tsv does not have 25 cells"):
        read_sheet(spark, str(tmp_path)).collect()
