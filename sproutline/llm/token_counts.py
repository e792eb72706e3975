"""Token counting that encodes each distinct pre-token once, without materialising token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.arrays import list_sums, owners, split_text_batches
from sproutline.llm.corpus import get_document_texts
from sproutline.llm.tokenizing import (
    encode_texts,
    load_tokenizer,
    pre_tokenize,
    broadcast_tokenizer,
)
from sproutline.sources.storage import keeps_only_its_result, materialize

_BATCH_BYTES = 16 << 20

_FREQUENCY_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_tokens bigint, rare map<binary, bigint>"
)


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        pre_tokens, _ = pre_tokenize(batch["text"])
        counts = np.bincount(pre_tokens.indices.to_numpy())
        yield pa.record_batch(
            {"pre_token": pre_tokens.dictionary.cast(pa.binary()), "uses": counts}
        )


def build_pre_token_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(pre_token, uses, pieces)``: each pre-token's corpus frequency and token count."""
    tokenizer_json = broadcast_tokenizer(texts.sparkSession, tokenizer_path)

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json.value)
        for batch in batches:
            token_counts = np.fromiter(
                map(len, encode_texts(tokenizer, batch["pre_token"])), np.int32
            )
            yield batch.append_column("pieces", pa.array(token_counts))

    batch_counts = texts.select("text").mapInArrow(
        _count_pre_tokens, "pre_token binary, uses bigint"
    )
    total_counts = batch_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return total_counts.mapInArrow(
        add_token_counts, "pre_token binary, uses bigint, pieces int"
    )


def find_min_frequency(vocabulary: DataFrame, max_rows: int, max_bytes: int) -> int:
    """Return the lowest power-of-two ``uses`` threshold whose pre-tokens fit within both limits."""
    total_rows = total_bytes = 0
    buckets = vocabulary.groupBy(F.length(F.bin("uses"))).agg(
        F.count("*"), F.sum(F.octet_length("pre_token"))
    )
    for bit_length, bucket_rows, bucket_bytes in sorted(
        buckets.collect(), reverse=True
    ):
        total_rows = total_rows + bucket_rows
        total_bytes = total_bytes + bucket_bytes
        if total_rows > max_rows or total_bytes > max_bytes:
            return 2**bit_length
    return 1


def _count_document_frequencies(
    batch: pa.RecordBatch, common: pa.Table
) -> pa.RecordBatch:
    """Return each document's token count for ``common`` pre-tokens and frequencies of the rest."""
    pre_tokens, doc_offsets = pre_tokenize(batch["text"])
    distinct = pre_tokens.dictionary.cast(pa.binary())
    codes = pre_tokens.indices.to_numpy()
    token_counts = common["pieces"].take(pc.index_in(distinct, common["pre_token"]))
    is_rare = token_counts.is_null().to_numpy()[codes]
    pairs = owners(doc_offsets)[is_rare].astype(np.int64) << 32 | codes[is_rare]
    pairs, frequencies = np.unique(pairs, return_counts=True)
    map_offsets = np.searchsorted(pairs >> 32, np.arange(len(doc_offsets))).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": list_sums(
                token_counts.fill_null(0).to_numpy().astype(np.int64)[codes],
                doc_offsets,
            ),
            "rare": pa.MapArray.from_arrays(
                map_offsets, distinct.take(pairs & 0xFFFFFFFF), frequencies
            ),
        }
    )


@keeps_only_its_result
def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_rows: int = 1_000_000,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` using a ``tokenizer.json``, adding no special tokens.

    Token counts per pre-token are joined to each document's pre-token frequencies in two ways. The
    most common pre-tokens would be hot keys, so they are broadcast, up to ``broadcast_rows`` rows
    and ``broadcast_bytes`` bytes. The byte limit is needed because a text without spaces can be a
    single pre-token. The rest use a shuffle join. Neither limit affects the result.

    Null or empty texts have zero bytes and tokens. A special token in the text counts as one token.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = get_document_texts(docs)
    vocabulary = materialize(build_pre_token_counts(texts, tokenizer_path))
    is_common = F.col("uses") >= find_min_frequency(
        vocabulary, broadcast_rows, broadcast_bytes
    )
    common = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_common)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _count_document_frequencies(batch, common.value)
            for batch in split_text_batches(batches, _BATCH_BYTES)
        )

    doc_counts = materialize(texts.mapInArrow(count_frequencies, _FREQUENCY_SCHEMA))
    rare_counts = (
        doc_counts.select("doc_id", F.explode("rare").alias("pre_token", "frequency"))
        .join(vocabulary.filter(~is_common), "pre_token")
        .selectExpr("doc_id", "0 AS n_bytes", "frequency * pieces AS n_tokens")
    )
    totals = [F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")]
    return (
        doc_counts.drop("rare").unionByName(rare_counts).groupBy("doc_id").agg(*totals)
    )
