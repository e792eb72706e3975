"""Streaming results match batch results regardless of input order, batching and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sproutline.plans.history.sheets import HISTORY_SCHEMA
from sproutline.plans.history.sql import ENROLLMENT_HISTORY
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.tables import SCHEMAS
from sproutline.streaming import enrollment, feeds, history, runner, sql
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_feed_records,
    read_rows,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

STREAMS = [
    (enrollment.funded_month_counts, "fundings", sql.FUNDED_MONTH_COUNTS),
    (enrollment.latest_income, "income_determinations", sql.LATEST_INCOME),
    (enrollment.duplicate_alerts, "children", sql.DUPLICATE_ALERTS),
    (feeds.child_towns, "feed_records", sql.CHILD_TOWNS),
    (feeds.geocode_match_rate, "feed_records", sql.GEOCODE_MATCH_RATE),
    (feeds.lookup_caches, "feed_records", sql.LOOKUP_CACHES),
    (history.report_history, "report_cells", sql.HISTORY_SUMMARY),
]
parametrize_streams = pytest.mark.parametrize(
    ("stream", "source", "expected"),
    STREAMS,
    ids=[stream.__name__ for stream, *_ in STREAMS],
)


def fail_before_batch_commit(monkeypatch, failing_batch_id):
    """Inject a failure after a micro-batch writes its output but before it is committed."""

    def failing_catch_up(stream_df, path, batch_handler, **options):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise Stopped

        runner.catch_up(stream_df, path, process_then_fail, **options)

    for module in (enrollment, feeds, history):
        monkeypatch.setattr(module, "catch_up", failing_catch_up)


@parametrize_streams
def test_stream_matches_batch_result_with_shuffled_input_and_restart(
    spark, odd_dir, tmp_path, monkeypatch, stream, source, expected
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    for table_name in set(SCHEMAS) - {source}:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            read_rows(odd_dir, table_name),
        )
    rows = read_rows(odd_dir, source)
    random.Random(4).shuffle(rows)

    def write_part_file(part):
        write_rows(
            data_dir / f"{source}.parquet" / f"part{part}.parquet",
            source,
            rows[part::3],
        )

    write_part_file(0)
    write_part_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_before_batch_commit(patch, 1)
        stream(spark, str(data_dir), output_dir, files_per_batch=1)
    write_part_file(2)
    assert_matches_sql(
        stream(spark, str(data_dir), output_dir, files_per_batch=1), odd_dir, expected
    )
    assert_matches_sql(stream(spark, str(data_dir), output_dir), odd_dir, expected)


@parametrize_streams
def test_empty_stream_returns_no_rows(spark, empty_dir, stream, source, expected):
    assert_matches_sql(stream(spark, empty_dir), empty_dir, expected)


def test_stored_history_matches_batch_history(spark, small_dir, tmp_path):
    history.report_history(spark, small_dir, str(tmp_path))
    table = KeyedTable(
        spark, f"{tmp_path}/live_enrollment_history", HISTORY_SCHEMA, ["file_name"]
    )
    assert_matches_sql(table.read(), small_dir, ENROLLMENT_HISTORY)


def test_micro_batch_leaves_no_intermediate_checkpoints(spark, small_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    history.report_history(spark, small_dir, str(tmp_path))
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before


def test_malformed_responses_are_quarantined_and_child_addresses_are_not_stored(
    spark, tmp_path
):
    # Synthetic responses; the second record of each feed is deliberately truncated.
    records = make_feed_records(
        ("geocode_batch", "f", '"c1","1 Test St","No_Match"'),
        ("geocode_batch", "f", '"c1","1 Test'),
        ("address_cache", "1 Test St", "null"),
        ("address_cache", "1 Test St", '{"coordinates":'),
    )
    data_dir = write_tables(tmp_path / "in", feed_records=records * 2)
    output_dir = Path(tmp_path, "out")
    assert collect_sorted_rows(feeds.child_towns(spark, data_dir, str(output_dir))) == [
        ("c1", 1, "No_Match", None)
    ]
    assert collect_sorted_rows(
        feeds.lookup_caches(spark, data_dir, str(output_dir))
    ) == [("address_cache", "1 Test St", 3, "null")]

    def read_output(path):
        return spark.read.parquet(str(output_dir / path))

    assert collect_sorted_rows(
        read_output("pii/child_towns/quarantine"), "record_id", "reject_reason"
    ) == [(2, "wrong_field_count")]
    quarantined_df = read_output("lookup_caches/quarantine")
    assert collect_sorted_rows(quarantined_df, "record_id", "reject_reason") == [
        (4, "not_json")
    ]
    assert not {"input_address", "payload", "longitude", "latitude"} & set(
        read_output("pii/child_towns/rows-0").columns
    )
