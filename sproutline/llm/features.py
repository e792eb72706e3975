"""Hashed n-gram text features and bounded training samples for classifiers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sproutline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ngram_hashes,
    owners,
    split_text_batches,
)
from sproutline.llm.corpus import sample_documents

# Small enough for a batch's arrays to fit in a CPU core's cache.
BATCH_BYTES = 64 << 10
# Longer texts are processed in windows, each prefixed with context from the previous window.
WINDOW_BYTES = 256 << 10
_CONTEXT_BYTES = 256
_LAST_WORD_BOUNDARY = re.compile(rb"(?s).*\s(?=[!-\xff])")
_UTF8_CONTINUATION = re.compile(rb"[\x80-\xbf]{0,3}")


class SparseFeatures(NamedTuple):
    """A CSR matrix with one row per text: row offsets, column indices and counts."""

    bounds: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


class LabelledExample(NamedTuple):
    """One row of ``SparseFeatures`` with its label."""

    columns: np.ndarray
    counts: np.ndarray
    label: str | int


class TokenSequences(NamedTuple):
    """Texts as sequences of 64-bit tokens, with the maximum n-gram length to extract."""

    values: np.ndarray
    bounds: np.ndarray
    longest: int


def ngram_features(
    tokenisations: Iterable[TokenSequences], hash_bits: int
) -> SparseFeatures:
    """Count n-grams over tokenisations of the same texts, hashed to ``2 ** hash_bits`` columns."""
    flat_indices = []
    for tokens in tokenisations:
        dtype = np.min_scalar_type(len(tokens.bounds) << hash_bits)
        row_bits = owners(tokens.bounds).astype(dtype) << hash_bits
        flat_indices += [
            row_bits | (hashes >> (64 - hash_bits)).astype(dtype)
            for hashes in ngram_hashes(*tokens)
        ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(
        flat_indices, np.arange(len(tokens.bounds), dtype=dtype) << hash_bits
    )
    return SparseFeatures(
        offsets,
        (flat_indices & (2**hash_bits - 1)).astype(np.int32),
        counts.astype(np.int32),
    )


def _iter_windows(text: bytes, size: int) -> Iterator[pa.Array]:
    """Yield ``[context + window, context]`` pairs, splitting at word boundaries where possible."""
    start = 0
    while start < len(text):
        end = _UTF8_CONTINUATION.match(text, start + size).end()
        if end < len(text) and (
            boundary := _LAST_WORD_BOUNDARY.match(text, start, end)
        ):
            end = boundary.end()
        context_start = _UTF8_CONTINUATION.match(
            text, max(start - _CONTEXT_BYTES, 0), start
        ).end()
        yield pa.array(
            [text[context_start:end], text[context_start:start]], pa.binary()
        ).view(pa.string())
        start = end


def featurise_in_windows(
    featurise: Callable[[pa.Array], SparseFeatures],
    hash_bits: int,
    texts: pa.Array,
    size: int = WINDOW_BYTES,
) -> SparseFeatures:
    """Featurise full texts in windows, so memory use does not grow with the longest text.

    Each window contributes the counts of context plus window, minus those of the context alone.
    N-grams that span a window boundary are counted once, and splitting adds no spurious features.
    """
    lengths = pc.binary_length(texts).to_numpy()
    if lengths.max(initial=0) <= size:
        return featurise(texts)

    def featurise_row(row_idx: int) -> tuple[np.ndarray, np.ndarray]:
        if lengths[row_idx] <= size:
            return featurise(texts[row_idx : row_idx + 1])[1:]
        totals = np.zeros(2**hash_bits, np.int32)
        for window_and_context in _iter_windows(
            texts.cast(pa.large_binary())[row_idx].as_py(), size
        ):
            (_, context_offset, _), columns, counts = featurise(window_and_context)
            totals[columns[:context_offset]] += counts[:context_offset]
            totals[columns[context_offset:]] -= counts[context_offset:]
        return np.flatnonzero(totals > 0).astype(np.int32), totals[totals > 0]

    columns, counts = zip(*map(featurise_row, range(len(texts))))
    return SparseFeatures(
        lengths_to_offsets(list(map(len, columns))),
        *map(np.concatenate, (columns, counts)),
    )


def fit_on_sample(
    texts: DataFrame,
    labels: DataFrame,
    featurise: Callable[[pa.Array], SparseFeatures],
    fit: Callable[[list[LabelledExample]], Any],
    max_rows: int,
    seed: int,
    balanced: bool = False,
) -> Any:
    """Train a model with ``fit`` on at most ``max_rows`` labelled texts, in seeded random order.

    ``labels`` is ``(doc_id, label)``. A ``balanced`` sample has roughly the same number of rows per
    label, and includes all rows of rare labels. Features are computed on the executors and a single
    task fits the model, so only the model is collected to the driver.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            offsets, columns, counts = featurise(batch["text"])
            feature_arrays = [
                to_list_array(columns, offsets),
                to_list_array(counts, offsets),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *feature_arrays],
                ["doc_id", "label", "columns", "counts"],
            )

    def train_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples_by_id = {
            doc_id.as_py(): LabelledExample(
                *[array.values.to_numpy().copy() for array in feature_arrays],
                label.as_py(),
            )
            for batch in batches
            for doc_id, label, *feature_arrays in zip(*batch.columns)
        }
        shuffled_ids = np.random.default_rng(seed).permutation(sorted(examples_by_id))
        yield pa.record_batch(
            {
                "model": [
                    cloudpickle.dumps(
                        fit([examples_by_id[doc_id] for doc_id in shuffled_ids])
                    )
                ]
            }
        )

    label_type = dict(labels.dtypes)["label"]
    schema = f"doc_id bigint, label {label_type}, columns array<int>, counts array<int>"
    sampled = sample_documents(
        texts, labels, max_rows, seed, "label" if balanced else None
    )
    models = (
        sampled.mapInArrow(extract_features, schema)
        .repartition(1)
        .mapInArrow(train_model, "model binary")
    )
    return (
        cloudpickle.loads(model_rows[0].model)
        if (model_rows := models.collect())
        else fit([])
    )


def assign_stratified_folds(labels: np.ndarray, num_folds: int) -> np.ndarray:
    """Assign each label's rows to ``num_folds`` folds round-robin, for out-of-fold calibration."""
    folds = np.zeros(len(labels), int)
    for label in np.unique(labels):
        folds[labels == label] = np.arange((labels == label).sum()) % num_folds
    return folds
