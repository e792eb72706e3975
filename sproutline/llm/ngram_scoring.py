"""Stupid-backoff scoring (Brants et al. 2007) using corpus-wide n-gram counts.

N-grams are exploded, counted, hash-partitioned and joined to their partition's count table, and
their scores are summed per document. One Spark row per n-gram would shuffle many times the corpus
size, so each row packs an array of n-grams and the join runs on those arrays within a task. A row
holds the n-grams of one *slab* (a batch of documents) in one *shard* (a hash range). N-grams are
pre-aggregated per slab, so frequent ones do not become hot keys. They are keyed by 64-bit hashes.

Each slab is split into a bounded number of shards. Larger corpora use multi-level aggregation:
groups of slabs (the ``team`` column) merge their rows for a shard and split it further, recursively,
and the totals propagate back through the same levels. This keeps rows large and the work per slab
independent of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    ngram_hashes,
    owners,
    sorted_distinct,
    split_words,
    split_text_batches,
)
from sproutline.llm.corpus import get_document_texts
from sproutline.sources.storage import (
    keeps_only_its_result,
    materialize,
    materialize_bucketed,
)

_WORDS_PER_BATCH = 30_000

_SLAB_SCHEMA = """
    slab bigint, n_words bigint, n_texts bigint,
    doc_ids binary, lengths binary, vocabulary binary, words binary"""
_NGRAM_SCHEMA = "slab bigint, size bigint, shard bigint, hashes binary, counts binary"
_TOTALS_SCHEMA = "slab bigint, size bigint, shard int, totals binary"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, log10_score double"


class _CountTable(NamedTuple):
    hashes: np.ndarray
    totals: np.ndarray


class _ShardLayout(NamedTuple):
    """Hash-range partitioning in which each level splits every range into ``fan_out`` equal parts."""

    fan_out: int
    levels: int

    @classmethod
    def for_at_least(cls, min_shards: int, most_fan_out: int) -> _ShardLayout:
        levels = max(math.ceil(math.log(min_shards, most_fan_out)), 1)
        return cls(math.ceil(min_shards ** (1 / levels)), levels)

    def of(self, hashes: np.ndarray, level: int) -> np.ndarray:
        width = (
            (2**64 - 1)
            // self.fan_out**self.levels
            * self.fan_out ** (self.levels - level)
        )
        return np.minimum(hashes // np.uint64(width), self.fan_out**level - 1).astype(
            np.int64
        )


@dataclass(frozen=True)
class _NgramModel:
    order: int
    backoff: float
    n_words: int
    n_texts: int
    leaves_one_out: bool


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, byte-shuffling them first so that small values compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(cell: pa.BinaryScalar, kind: str = "<i8") -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(cell.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.stack(list(byte_planes), axis=1).view(kind).ravel()


def _encode_slabs(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slab, keyed by its first ``doc_id``, with dictionary-encoded words."""
    for batch in split_text_batches(batches, size):
        vocabulary, words, offsets = split_words(batch["text"])
        slab = {
            "slab": batch["doc_id"][0].as_py(),
            "n_words": len(words),
            "n_texts": np.count_nonzero(np.diff(offsets)),
            "doc_ids": _compress_ints(batch["doc_id"].to_numpy()),
            "lengths": _compress_ints(np.diff(offsets)),
            "vocabulary": _compress_ints(vocabulary),
            "words": _compress_ints(words),
        }
        yield pa.RecordBatch.from_pylist([slab])


def _decode_words(slab: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes = _decompress_ints(slab["vocabulary"][0], "<u8")[
        _decompress_ints(slab["words"][0])
    ]
    return hashes, lengths_to_offsets(_decompress_ints(slab["lengths"][0]))


def _partition_by_shard(
    slab_id: int,
    size: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    shard_ids: np.ndarray,
) -> pa.Table:
    """Pack sorted n-gram hashes and their counts into one row per shard."""
    rows = [
        {
            "slab": slab_id,
            "size": size,
            "shard": shard_ids[start],
            "hashes": _compress_ints(np.diff(hashes[start:end], prepend=np.uint64(0))),
            "counts": _compress_ints(counts[start:end]),
        }
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(hashes)]
        )
    ]
    return pa.Table.from_pylist(rows)


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield each slab's distinct n-grams and their counts, one row per n-gram size and shard."""
    for slab in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        for size, ngrams in enumerate(ngram_hashes(*_decode_words(slab), order), 1):
            hashes, counts = np.unique(ngrams, return_counts=True)
            rows = _partition_by_shard(
                slab["slab"][0].as_py(), size, hashes, counts, shards.of(hashes, 1)
            )
            yield from rows.to_batches()


class _ShardCounter:
    """Aggregates n-gram counts across rows from a single shard.

    Rows with null ``counts`` are lookup-only. Rows with a null ``slab`` contribute counts but
    receive no totals.
    """

    def __init__(self, rows: pa.Table):
        hashes = [np.cumsum(_decompress_ints(cell, "<u8")) for cell in rows["hashes"]]
        counts = [
            _decompress_ints(cell) if cell.is_valid else np.zeros(len(row_hashes))
            for cell, row_hashes in zip(rows["counts"], hashes)
        ]
        self.hashes, self.entry = np.unique(np.concatenate(hashes), return_inverse=True)
        self.counts = np.bincount(self.entry, np.concatenate(counts))
        self.askers = rows.select(["slab", "size", "shard"])
        self.ends = np.cumsum([len(row_hashes) for row_hashes in hashes])

    def joined(self, totals: np.ndarray) -> pa.Table:
        """Join ``totals``, aligned with ``self.hashes``, back to each row that has a ``slab``."""
        row_totals = np.split(totals[self.entry], self.ends[:-1])
        return self.askers.append_column(
            "totals", pa.array(map(_compress_ints, row_totals))
        ).drop_null()


def _aggregate_counts(
    ngrams: DataFrame, shards: _ShardLayout, num_sources: int, level: int = 1
) -> DataFrame:
    """Return corpus-wide counts for rows at ``level`` from ``num_sources`` slabs or slab groups."""

    def join_counts(rows: pa.Table) -> pa.Table:
        return (counter := _ShardCounter(rows)).joined(counter.counts)

    def merge_and_reshard(rows: pa.Table) -> pa.Table:
        counter = _ShardCounter(rows)
        group_id = rows["team"][0].as_py()
        size = rows["size"][0].as_py()
        return _partition_by_shard(
            group_id,
            size,
            counter.hashes,
            counter.counts,
            shards.of(counter.hashes, level + 1),
        )

    def propagate_totals(rows: pa.Table, child_totals: pa.Table) -> pa.Table:
        totals = map(_decompress_ints, child_totals.sort_by("part")["totals"])
        return _ShardCounter(rows).joined(np.concatenate(list(totals)))

    ngrams = ngrams.withColumn("shard", F.col("shard").cast("int"))
    if level == shards.levels:
        # Use one task per shard so that task input size is independent of corpus size.
        ngrams = ngrams.repartitionById(shards.fan_out**level, "shard")
        return ngrams.groupBy("size", "shard").applyInArrow(join_counts, _TOTALS_SCHEMA)

    num_groups = math.ceil(num_sources / shards.fan_out)
    group_keys = ["team", "size", "shard"]
    keyed_ngrams = ngrams.withColumn(
        "team", F.pmod(F.xxhash64("slab", "hashes"), F.lit(num_groups))
    )
    grouped = materialize(keyed_ngrams).groupBy(group_keys)
    child_totals = _aggregate_counts(
        grouped.applyInArrow(merge_and_reshard, _NGRAM_SCHEMA),
        shards,
        num_groups,
        level + 1,
    ).selectExpr(
        "slab team",
        "size",
        f"int(shard DIV {shards.fan_out}) shard",
        "shard part",
        "totals",
    )
    return grouped.cogroup(materialize(child_totals).groupBy(group_keys)).applyInArrow(
        propagate_totals, _TOTALS_SCHEMA
    )


def _lookup_corpus_counts(
    ngrams: np.ndarray, table: _CountTable, doc_idx: np.ndarray, model: _NgramModel
) -> np.ndarray:
    """Look up each n-gram's corpus count, excluding its own document in leave-one-out mode."""
    distinct_ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
    counts = table.totals[np.searchsorted(table.hashes, distinct_ngrams)][ngram_idx]
    if model.leaves_one_out:
        _, doc_ngram_idx = np.unique(
            doc_idx.astype(np.int64) << 32 | ngram_idx, return_inverse=True
        )
        counts -= np.bincount(doc_ngram_idx)[doc_ngram_idx]
    return counts


def _score_texts(
    words: np.ndarray,
    offsets: np.ndarray,
    tables: list[_CountTable],
    model: _NgramModel,
) -> pa.Table:
    doc_idx = owners(offsets)
    lengths = np.diff(offsets)
    for size, ngrams in enumerate(ngram_hashes(words, offsets, model.order), 1):
        counts = _lookup_corpus_counts(ngrams, tables[size - 1], doc_idx, model)
        if size == 1:
            total_words = np.maximum(model.n_words - model.leaves_one_out * lengths, 1)
            scores = np.maximum(counts, 1) / total_words[doc_idx]
        else:
            scores = np.divide(
                counts, context_counts, out=scores * model.backoff, where=counts > 0
            )
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1][lengths > 0]] = model.n_texts - model.leaves_one_out
    return pa.table(
        {
            "n_words": lengths,
            "n_backoffs": list_sums((counts == 0).astype(np.int64), offsets),
            "log10_score": list_sums(np.log10(scores), offsets),
        }
    )


def _score_slab(slab: pa.Table, totals: pa.Table, model: _NgramModel) -> pa.Table:
    """Score a slab's documents in batches. ``totals`` align with its sorted n-gram hashes."""
    words, offsets = _decode_words(slab)
    totals, tables = totals.sort_by("shard"), []
    for size, ngrams in enumerate(ngram_hashes(words, offsets, model.order), 1):
        compressed_totals = totals["totals"].filter(totals["size"].to_numpy() == size)
        counts = np.concatenate(
            [np.zeros(0, np.int64), *map(_decompress_ints, compressed_totals)]
        )
        tables.append(_CountTable(sorted_distinct(ngrams), counts))

    batch_starts = np.searchsorted(
        offsets, np.arange(0, len(words) + 1, _WORDS_PER_BATCH)
    )
    batch_scores = []
    for start, end in pairwise(np.union1d(batch_starts, [len(offsets) - 1])):
        batch_offsets = offsets[start : end + 1]
        batch_scores.append(
            _score_texts(
                words[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
                tables,
                model,
            )
        )
    return pa.concat_tables(batch_scores).add_column(
        0, "doc_id", pa.array(_decompress_ints(slab["doc_ids"][0]))
    )


def _count_words_and_texts(slabs: DataFrame) -> tuple[int, int]:
    return tuple(slabs.agg(F.sum("n_words"), F.sum("n_texts")).fillna(0).first())


@keeps_only_its_result
def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    slab_bytes: int = 16 << 20,
    words_per_shard: int = 2_000_000,
    most_fan_out: int = 512,
) -> DataFrame:
    """Score ``docs`` with a stupid-backoff model built from the n-gram counts of ``corpus``.

    Returns ``(doc_id, n_words, n_backoffs, log10_score, perplexity)``. Without a ``corpus``, each
    document is scored leave-one-out against the others, so its own n-grams cannot inflate its
    score. Text is split on ASCII whitespace, ASCII-lowercased and padded with start tokens.
    A word's score is its n-gram count divided by its context count. An unseen n-gram scores
    ``backoff`` times the next lower-order score, and an unseen word is given a count of one.
    ``n_backoffs`` is the number of words whose highest-order n-gram is unseen. The last three
    parameters bound the work per task and do not affect results.

    Null or empty texts score 0 and have null perplexity. Rows with a null id are dropped, rows
    are deduplicated by id, and other columns are ignored.
    """

    def build_slabs(rows: DataFrame) -> DataFrame:
        slabs = get_document_texts(rows).mapInArrow(
            partial(_encode_slabs, size=slab_bytes), _SLAB_SCHEMA
        )
        return materialize_bucketed(slabs, "slab")

    doc_slabs = build_slabs(docs)
    corpus_slabs = doc_slabs if corpus is None else build_slabs(corpus)
    model = _NgramModel(
        order,
        backoff,
        *_count_words_and_texts(corpus_slabs),
        leaves_one_out=corpus is None,
    )

    total_words = model.n_words + (
        0 if corpus is None else _count_words_and_texts(doc_slabs)[0]
    )
    shards = _ShardLayout.for_at_least(total_words // words_per_shard + 1, most_fan_out)
    num_slabs = doc_slabs.count() + (0 if corpus is None else corpus_slabs.count())
    explode = partial(_explode_ngrams, order=order, shards=shards)
    ngrams = doc_slabs.mapInArrow(explode, _NGRAM_SCHEMA)
    if corpus is not None:
        corpus_ngrams = corpus_slabs.mapInArrow(explode, _NGRAM_SCHEMA).drop("slab")
        ngrams = ngrams.drop("counts").unionByName(
            corpus_ngrams, allowMissingColumns=True
        )
    totals = _aggregate_counts(ngrams, shards, num_slabs)
    scores = doc_slabs.groupBy("slab").cogroup(totals.groupBy("slab"))
    scores = scores.applyInArrow(
        lambda slab, slab_totals: _score_slab(slab, slab_totals, model), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
    )
