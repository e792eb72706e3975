"""Tests for streaming exact deduplication across batches, restarts and digest collisions."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sproutline.llm.exact_dedup import StreamingDeduplicator, exact_duplicates
from sproutline.sources.batch_log import BatchLog
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_dirty_rows
from tests.support import Stopped, collect_sorted_rows

GROUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_groups(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].add(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def write_input_file(directory, name, rows):
    directory.mkdir(exist_ok=True)
    ids, texts = zip(*rows)
    table = pa.table({"doc_id": ids, "text": texts, "digest": ids})
    pq.write_table(table, directory / f"{name}.parquet")


def test_edge_case_texts_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "École A", "école a", "École a", "X" * 30_000, "one "]
    actual = exact_duplicates(with_dirty_rows(make_documents(spark, texts)))
    assert collect_sorted_rows(actual) == reference_groups(enumerate(texts))


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents(spark, [])).isEmpty()


def test_resolves_digest_collisions_across_batches(spark, tmp_path):
    source_dir = tmp_path / "in coming"
    first_batch = [(5, "aa"), (6, "bb"), (7, "AA")]
    second_batch = [(1, "BB"), (9, "cc"), (2, "aA"), (8, "d")]
    stream = StreamingDeduplicator(
        spark,
        str(source_dir),
        f"{tmp_path}/state",
        digest=lambda text: F.length(text).cast("string"),
    )
    write_input_file(source_dir, "first", first_batch)
    assert collect_sorted_rows(stream.catch_up().groups(), *GROUP_COLUMNS) == [
        r[:4] for r in reference_groups(first_batch)
    ]
    write_input_file(source_dir, "later", [*second_batch, (6, "bb"), (None, "aa")])
    actual = collect_sorted_rows(stream.catch_up().groups(), *GROUP_COLUMNS)
    assert actual == [row[:4] for row in reference_groups(first_batch + second_batch)]

    state_df = spark.read.format("statestore").load(
        str(tmp_path / "state" / "progress")
    )
    representatives = {row.key.digest: row.value[0] for row in state_df.collect()}
    assert {digest: doc.doc_id for digest, doc in representatives.items()} == {
        "2": 5,
        "1": 8,
    }
    assert (
        representatives["1"].locator.file.endswith("later.parquet")
        and representatives["1"].locator.row == 3
    )


def test_deduplicates_by_id_and_does_not_reread_unrelated_files(spark, tmp_path):
    stream = StreamingDeduplicator(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    write_input_file(tmp_path / "in", "first", [(1, "a"), (1, "b")])
    write_input_file(tmp_path / "in", "unrelated", [(2, "c")])
    stream.catch_up()
    (tmp_path / "in" / "unrelated.parquet").write_text("deliberately damaged")
    write_input_file(tmp_path / "in", "later", [(3, "A")])
    assert collect_sorted_rows(stream.catch_up().groups()) == reference_groups(
        [(1, "a"), (2, "c"), (3, "A")]
    )


def test_interrupted_batch_is_recorded_exactly_once(spark, tmp_path, monkeypatch):
    rows = [(1, "a"), (2, "A"), (3, "b")]
    write_input_file(tmp_path / "in", "only", rows)
    stream = StreamingDeduplicator(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    original_put = BatchLog.put

    def put_then_fail(*args):
        original_put(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "put", put_then_fail)
        stream.catch_up()
    assert collect_sorted_rows(stream.catch_up().groups()) == reference_groups(rows)
