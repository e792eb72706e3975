"""Tests for sequence packing against tokenizer output, plan invariants and known optima."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sproutline.llm import queries
from sproutline.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from sproutline.llm.packing_plan import plan_sequences
from sproutline.llm.tokenizing import tokenizer_file
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_dirty_rows
from tests.support import read_rows, collect_sorted_rows

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def expected_pieces(texts: dict, capacity: int):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            length = end - start
            yield doc_id, piece_index, start, length, struct.pack(
                f"<{length}I", *ids[start:end]
            )


def validate_and_get_sequence_lengths(packed_df) -> list[int]:
    """Assert that pieces are contiguous and return the token count of each sequence."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(st.integers(1, 60), st.data())
def test_plan_assigns_every_piece_exactly_once(capacity, data):
    count_strategy = st.integers(1, 5) | st.integers(1, 10**12)
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), count_strategy))
    assigned_counts = Counter()
    for lengths, count in plan_sequences(histogram, capacity):
        assert count > 0 and 0 < sum(lengths) <= capacity
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


@pytest.mark.parametrize("lengths", [(60, 40), (44, 30, 26), (36, 24, 21, 19)])
def test_plan_finds_exact_fit_where_best_fit_leaves_gaps(lengths):
    ((planned_lengths, count),) = plan_sequences(dict.fromkeys(lengths, 10**9), 100)
    assert (sorted(planned_lengths), count) == (sorted(lengths), 10**9)


def test_plan_does_not_exceed_histogram_counts():
    assert sorted(plan_sequences({50: 3}, 100)) == [((50,), 1), ((50, 50), 1)]


def test_plan_reserves_short_pieces_for_small_gaps():
    histogram = {700: 9, 290: 9, 840: 9, 850: 9, 155: 9, 145: 9}
    assert sum(count for _, count in plan_sequences(histogram, 1_000)) == 27


def test_plan_is_near_optimal_for_large_input():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(50_000)]
    num_sequences = sum(count for _, count in plan_sequences(Counter(lengths), 1024))
    assert num_sequences <= 1.001 * sum(lengths) / 1024


def test_edge_case_texts_round_trip_through_packing(spark):
    pieces_df = tokenize_into_pieces(
        with_dirty_rows(make_documents(spark, EDGE_CASE_TEXTS)), TOKENIZER, 2, 16
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS offset", "7 AS rank"), 16
    )
    expected = sorted(expected_pieces(dict(enumerate(EDGE_CASE_TEXTS)), 16))
    assert (
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert max(validate_and_get_sequence_lengths(packed_df)) == 16

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert len(sequence.ids) == 4 * sequence.n_tokens
        assert sequence.ids[4 * row.offset :].startswith(row.ids) and row.rank == 7
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(make_documents(spark, []), TOKENIZER, 2, 8), 8)
    ).isEmpty()


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8)


def test_query_packs_full_table_near_optimally(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    packed_df = queries.packed_pieces(spark, medium_dir)
    expected = sorted(
        (*rest, zlib.crc32(ids)) for *rest, ids in expected_pieces(texts, 1024)
    )
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sequence_lengths = validate_and_get_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) == 1024
        and len(sequence_lengths) <= 1.003 * sum(sequence_lengths) / 1024
    )
