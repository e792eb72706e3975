"""Best-fit packing of documents into training sequences, splitting only those that do not fit.

Token ids are stored in a binary column as little-endian uint32, the format that data loaders read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    split_text_batches,
    utf8_bytes,
)
from sproutline.llm.corpus import get_document_texts
from sproutline.llm.packing_plan import plan_sequences, assign_slot_runs
from sproutline.llm.tokenizing import PreTokenEncoder, pre_tokenize, broadcast_tokenizer
from sproutline.operators.numbering import add_row_numbers
from sproutline.sources.storage import materialize
from sproutline.sources.tables import create_small_df

_BATCH_BYTES = 2 << 20
# Each task caches token ids for the first short pre-tokens it sees, which include the common ones.
_MAX_CACHE_ENTRIES = 250_000
_MAX_CACHED_BYTES = 64

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_RUN_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint,
    per_sequence bigint, first_sequence bigint, first_offset bigint"""


class _CachingEncoder:
    """Encodes texts, caching the token ids of short pre-tokens."""

    def __init__(self, tokenizer_definition: str):
        self.parts = PreTokenEncoder(tokenizer_definition)
        self.known = self.ids = pa.array([], pa.large_binary())

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, offsets = pre_tokenize(texts)
        cache_idx = (
            pc.index_in(pre_tokens.dictionary, self.known)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached = pre_tokens.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.known) + np.arange(len(uncached))
        uncached_ids = self.parts.ids_of(uncached)
        ids = pa.concat_arrays([self.ids, uncached_ids])
        self._remember(uncached, uncached_ids)
        data, byte_offsets = utf8_bytes(
            ids.take(cache_idx[pre_tokens.indices.to_numpy()])
        )
        return data.view("<u4"), byte_offsets[offsets] // 4

    def _remember(self, pre_tokens: pa.Array, token_ids: pa.Array) -> None:
        is_short = pc.binary_length(pre_tokens).to_numpy() <= _MAX_CACHED_BYTES
        cacheable_idx = np.flatnonzero(is_short)[: _MAX_CACHE_ENTRIES - len(self.known)]
        if len(cacheable_idx):
            self.known = pa.concat_arrays([self.known, pre_tokens.take(cacheable_idx)])
            self.ids = pa.concat_arrays([self.ids, token_ids.take(cacheable_idx)])


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_idx = owners(piece_offsets)
    remaining_pieces = piece_offsets[doc_idx + 1] - 1 - np.arange(len(doc_idx))
    split_points = np.concatenate(
        [[0], offsets[doc_idx + 1] - remaining_pieces * capacity]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": (np.arange(len(doc_idx)) - piece_offsets[doc_idx]).astype(
                np.int32
            ),
            "start": split_points[:-1] - offsets[doc_idx],
            "length": np.diff(split_points),
            "ids": to_binary_array(ids, 4 * split_points).cast(pa.binary()),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Every piece after a document's first has exactly
    ``capacity`` tokens. A null or empty text produces one piece containing only ``end_id``. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(tokenizer_broadcast.value)
        for batch in split_text_batches(batches, _BATCH_BYTES):
            ids, offsets = encoder.token_ids(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"],
                ids_with_eos,
                offsets + np.arange(len(offsets)),
                capacity,
            )

    return get_document_texts(docs).mapInArrow(encode, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and contiguous ``offset``.

    Gaps are first filled exactly with one, two or three complementary pieces, and the rest are
    packed by best fit. Only the length histogram is collected to the driver. Pieces are then
    placed by global row number, so the most common length does not become a hot key. Pieces of
    equal length are ordered by ``doc_id`` and ``piece``. Any existing placement is overwritten and
    other columns are preserved. Empty input returns no rows. Raises ValueError if a length is not
    between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {capacity} tokens."
        )
    slot_runs = create_small_df(
        pieces.sparkSession,
        assign_slot_runs(plan_sequences(histogram, capacity)),
        _RUN_SCHEMA,
    )
    sort_cols = ["length", "doc_id", "piece"]
    placements = (
        add_row_numbers(pieces.select(sort_cols), sort_cols, "rank")
        .join(F.broadcast(slot_runs), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "piece",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, n_tokens, ids, doc_ids, offsets)`` rows.

    ``doc_ids`` and ``offsets`` give each piece's document and start position, for attention masking.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
