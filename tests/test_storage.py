"""Tests for outputs, scratch space, schema validation and recovery from interrupted writes."""

import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sproutline.session import changed_settings, run_concurrently
from sproutline.sources import keyed_table, storage
from sproutline.sources.batch_log import ShardedLog
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs, overwrite_partitions
from sproutline.sources.tables import SchemaError, Tables, create_small_df
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import Stopped, assert_same_rows, collect_sorted_rows, write_tables

ENTRY_SCHEMA = "key string, version int"


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    rng = random.Random(2)
    alphabet = "a ,\"\\\n\r\t#é'" + chr(0) + chr(0xFEFF) + chr(0x2028)
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)],
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, math.nan, math.inf, -math.inf]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    rows = [
        (text, rng.choice(numbers), rng.choice(dates), rng.choice(texts))
        for text in texts
    ]
    rows.append((None,) * 4)
    outputs = Outputs(spark, str(tmp_path))
    written_df = outputs.csv(
        "odd", create_small_df(spark, rows, "a string, b double, c date, d string")
    )
    assert_same_rows(written_df.collect(), rows)
    assert outputs.count_records("odd") == len(rows)


def test_empty_output_overwrites_existing_output(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    assert not outputs.is_finished("ids")
    outputs.csv("ids", spark.range(5))
    outputs.csv("ids", spark.range(0))
    assert outputs.is_finished("ids") and outputs.count_records("ids") == 0


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path))
    tables.check_schemas()
    pq.write_table(
        pa.table({"file_name": ["a"], "sheet_no": ["0"]}), tables.path("report_cells")
    )
    with pytest.raises(
        SchemaError, match="report_cells.*cell_text string.*sheet_no int"
    ):
        tables.check_schemas()


def test_scratch_scope_removes_only_its_own_intermediates(spark):
    def get_input_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_input_dir(storage.materialize(outer_df))
        )
        assert scoped_dir.exists()
    assert get_input_dir(outer_df).exists() and not scoped_dir.exists()


SEED_ROWS = [(f"k{n:03d}", 2) for n in range(1_000)]


def create_seeded_table(spark, folder, **options):
    table = KeyedTable(spark, str(folder), ENTRY_SCHEMA, ["key"], **options)
    assert table.read().isEmpty() and not table.exists()
    table.upsert(create_small_df(spark, SEED_ROWS, ENTRY_SCHEMA))
    return table


def test_small_upsert_writes_only_its_rows_and_latest_version_wins(spark, tmp_path):
    table = create_seeded_table(spark, tmp_path, order=["version"])
    before = set(tmp_path.rglob("*.parquet"))
    updated_rows = [(key, 3) for key, _ in SEED_ROWS[:28]]
    table.upsert(
        create_small_df(spark, [*updated_rows, ("k999", 1), (None, 1)], ENTRY_SCHEMA)
    )
    after = set(tmp_path.rglob("*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(path).num_rows for path in after - before) == 30
    )
    table.upsert(create_small_df(spark, [("k000", 1), (None, 5)], ENTRY_SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 5),
        *updated_rows,
        *SEED_ROWS[28:],
    ]


def test_keys_are_replaced_and_deleted_across_compactions(spark, tmp_path):
    table = create_seeded_table(spark, tmp_path, most_changes=1)
    for version in range(4):
        rows = [(f"k00{version}", version), (f"k00{version}", 9)]
        table.upsert(
            create_small_df(spark, rows, ENTRY_SCHEMA),
            cleared=table.read().filter("key < 'k999'"),
        )
        assert collect_sorted_rows(table.read()) == [*rows, ("k999", 2)]
    assert len(list(tmp_path.glob("rows-*/batch=*"))) == 4


def test_key_lookup_reads_small_fraction_of_stored_bytes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, payload string", ["key"])
    columns = "nullif('k' || id, 'k0') AS key", "sha2(string(id), 512) AS payload"
    table.upsert(spark.range(600_000).selectExpr(*columns))
    table.upsert(
        create_small_df(spark, [("k20000", "new")], "key string, payload string")
    )
    lookup_keys = [(f"k{n}" if n else None,) for n in range(0, 600_000, 20_000)]

    def get_bytes_read():
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    # Vectored reads of local files bypass the Hadoop filesystem counters.
    with changed_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        baseline_bytes = get_bytes_read()
        rows = collect_sorted_rows(
            table.rows_for(create_small_df(spark, lookup_keys, "key string"))
        )
        lookup_bytes = get_bytes_read() - baseline_bytes
        table.read().write.format("noop").mode("append").save()
        full_scan_bytes = get_bytes_read() - baseline_bytes - lookup_bytes
    assert {row[:1] for row in rows} == set(lookup_keys) and ("k20000", "new") in rows
    assert len(rows) == 30 and lookup_bytes < full_scan_bytes / 8
    assert (
        table.rows_for(spark.range(0, 600_000, 60).selectExpr(*columns)).count()
        == 10_000
    )


def test_write_with_incomplete_commit_marker_is_ignored(spark, tmp_path, monkeypatch):
    def run_interrupted_upsert(rows):
        def write_partial_marker(spark, path, text):
            storage.write_marker(spark, path, text[:1])
            raise Stopped

        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(keyed_table, "write_marker", write_partial_marker)
            KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"]).upsert(
                create_small_df(spark, rows, ENTRY_SCHEMA)
            )

    run_interrupted_upsert([("first", 1)])
    table = create_seeded_table(spark, tmp_path)
    run_interrupted_upsert([("k000", 7)])
    assert collect_sorted_rows(table.read()) == SEED_ROWS
    table.upsert(create_small_df(spark, [("k999", 3)], ENTRY_SCHEMA))
    assert collect_sorted_rows(table.read()) == [*SEED_ROWS[:-1], ("k999", 3)]


def test_sharded_log_lookup_reads_only_matching_shards(spark, tmp_path):
    log = ShardedLog(spark, str(tmp_path), ENTRY_SCHEMA, "key")
    log.put(create_small_df(spark, SEED_ROWS, ENTRY_SCHEMA), 0)
    log.put(create_small_df(spark, [("k007", 3)], ENTRY_SCHEMA), 1)
    (target_shard,) = tmp_path.glob("batch=1/shard=*")
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.name != target_shard.name:
            path.write_text("deliberately damaged")
    assert collect_sorted_rows(log.sharing_keys_with(1)) == [
        ("k007", 2, 0),
        ("k007", 3, 1),
    ]


def test_overwrite_partitions_writes_without_repartitioning(spark, tmp_path):
    df = spark.range(60, numPartitions=3).selectExpr("id", "int(id % 2) AS month")
    overwrite_partitions(df, str(tmp_path), "month")
    assert len([*tmp_path.glob("month=0/*.parquet")]) == 3
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(df)
