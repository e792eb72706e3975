"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning 2012).

Features are binary n-gram indicators over three token sequences: words, word shapes, and repetition
counts per span of words. The last two let the model detect all-caps text, symbol noise and repeated
phrases in out-of-vocabulary words. For texts that are featurised in multiple windows, repetition
is measured separately within each window.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    ngram_hashes,
    owners,
    mix_hash64,
    split_words,
    split_text_batches,
    utf8_bytes,
)
from sproutline.llm.corpus import deduplicate_by_id, get_document_texts
from sproutline.llm.features import (
    BATCH_BYTES,
    LabelledExample,
    SparseFeatures,
    TokenSequences,
    fit_on_sample,
    assign_stratified_folds,
    featurise_in_windows,
    ngram_features,
)
from sproutline.sources.storage import scratch_scope

# Limits the broadcast weight vector to 4 MB.
_FEATURE_BITS = 20
_REPETITION_WINDOW_WORDS = 8
_NUM_FOLDS = 4

# Character classes for word shapes: one per punctuation mark, plus one for all unlisted bytes.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, "\n", *string.punctuation)
_CHAR_CLASS_BITS = np.ones(256, np.uint64)
_CHAR_CLASS_BITS[list(string.whitespace.encode())] = 0
for _bit, _kind in enumerate(_CHAR_CLASSES, 1):
    _CHAR_CLASS_BITS[list(_kind.encode())] = 1 << _bit


@dataclass(frozen=True)
class QualityModel:
    """A linear model that scores a text as sigmoid(``intercept`` + sum of its feature weights)."""

    weights: np.ndarray
    intercept: float


def _word_shape_tokens(texts: pa.Array) -> TokenSequences:
    """Encode each word and its trailing whitespace as a hashed bitmask of character classes."""
    data, offsets = utf8_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[:-1] <= 0x20) & (data[1:] > 0x20)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    shapes = np.bitwise_or.reduceat(_CHAR_CLASS_BITS.take(data), starts[:-1])
    return TokenSequences(mix_hash64(shapes), np.searchsorted(starts, offsets), 3)


def _repetition_tokens(words: TokenSequences) -> TokenSequences:
    """Encode each span of words by how many of its bigrams occurred earlier in the text."""
    *_, bigrams = ngram_hashes(words.values, words.bounds, 2)
    doc_idx = owners(words.bounds)
    is_repeat = pd.Index(bigrams + doc_idx.astype(np.uint64)).duplicated()
    offsets = lengths_to_offsets(-(-np.diff(words.bounds) // _REPETITION_WINDOW_WORDS))
    span_idx = (
        offsets[doc_idx]
        + (np.arange(len(doc_idx)) - words.bounds[doc_idx]) // _REPETITION_WINDOW_WORDS
    )
    return TokenSequences(
        1 + np.bincount(span_idx, is_repeat).astype(np.uint64), offsets, 3
    )


def _extract_features(texts: pa.Array) -> SparseFeatures:
    vocabulary, codes, offsets = split_words(texts)
    words = TokenSequences(vocabulary[codes], offsets, 2)
    return ngram_features(
        [words, _word_shape_tokens(texts), _repetition_tokens(words)], _FEATURE_BITS
    )


def _features(texts: pa.Array) -> SparseFeatures:
    return featurise_in_windows(_extract_features, _FEATURE_BITS, texts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, width: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positive versus negative rows.

    Features that appear in no row are uninformative and get 0.
    """
    counts = np.zeros((2, width))
    for columns, label in zip(rows, labels):
        counts[label, columns] += 1
    seen = counts.any(axis=0)
    neg_counts, pos_counts = counts[:, seen] + 1
    ratios = np.zeros(width)
    ratios[seen] = np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    return ratios


def fit_linear_svm(
    rows: list[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    cost: float,
    seed: int,
    tolerance: float = 0.01,
    most_passes: int = 2_000,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of a hinge-loss SVM by dual coordinate descent (Hsieh et al. 2008).

    Each row lists its active feature indices, whose values come from ``scales``. Training stops
    when the relative duality gap is within ``tolerance``. Raises RuntimeError if it does not
    converge within ``most_passes``.
    """
    rng = np.random.default_rng(seed)
    signs = 2.0 * labels - 1
    squared_scales = scales**2
    hessian_diag = [1 + squared_scales[columns].sum() for columns in rows]
    # Store the weights premultiplied by the scales, so that a margin is a plain sum.
    scaled_weights, bias, duals = np.zeros(len(scales)), 0.0, np.zeros(len(rows))
    for _ in range(most_passes):
        margins = signs * [bias + scaled_weights[columns].sum() for columns in rows]
        squared_norm = duals @ margins
        loss = squared_norm / 2 + cost * np.maximum(1 - margins, 0).sum()
        if loss - (duals.sum() - squared_norm / 2) <= tolerance * loss:
            return (
                np.divide(
                    scaled_weights, scales, out=scaled_weights, where=scales != 0
                ),
                bias,
            )
        for i in rng.permutation(np.flatnonzero((margins < 1) | (duals > 0))):
            columns = rows[i]
            gradient = signs[i] * (bias + scaled_weights[columns].sum()) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                scaled_weights[columns] += step * signs[i] * squared_scales[columns]
                bias += step * signs[i]
    raise RuntimeError(f"The classifier did not converge in {most_passes} passes.")


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to probabilities (Platt 1999).

    Uses Newton's method. Targets are smoothed with a pseudocount of 0.1 per class, so that the
    model never predicts with certainty.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 0.1) / (n_pos + 0.2), 0.1 / (n_neg + 0.2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def _fit_sample(sample: list[LabelledExample], cost: float, seed: int) -> QualityModel:
    labels = np.array([example.label for example in sample], int)
    rows = [example.columns for example in sample]

    def fit(train_idx: np.ndarray) -> tuple[np.ndarray, float]:
        train_rows = [rows[i] for i in train_idx]
        ratios = log_count_ratios(train_rows, labels[train_idx], 2**_FEATURE_BITS)
        weights, bias = fit_linear_svm(
            train_rows, labels[train_idx], ratios, cost, seed
        )
        return (weights * ratios).astype(np.float32), bias

    if np.bincount(labels, minlength=2).min() < _NUM_FOLDS:
        return QualityModel(*fit(np.arange(len(rows))))
    folds = assign_stratified_folds(labels, _NUM_FOLDS)
    fold_weights, biases = zip(
        *[fit(np.flatnonzero(folds != fold)) for fold in range(_NUM_FOLDS)]
    )
    margins = [
        biases[fold] + fold_weights[fold][columns].sum()
        for columns, fold in zip(rows, folds)
    ]
    slope, intercept = fit_platt_scaling(np.array(margins, float), labels)
    return QualityModel(
        slope * np.mean(fold_weights, axis=0), slope * np.mean(biases) + intercept
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8_000,
    cost: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on at most ``sample_rows`` labelled documents.

    Averages one SVM per cross-validation fold and calibrates on the out-of-fold margins. Labels
    other than 0 and 1, and labels without a matching document, are ignored. If a document has
    multiple labels, the highest is used. Calibration is skipped if a class has fewer rows than
    there are folds: with no labels every score is 0.5, and with one class scores skew towards it.
    """
    texts = get_document_texts(docs)
    labels = deduplicate_by_id(
        labels.where(F.col("quality").isin(0, 1)), "doc_id", "quality"
    )
    labels = labels.join(texts, "doc_id", "left_semi").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    with scratch_scope(docs.sparkSession):
        fit = partial(_fit_sample, cost=cost, seed=seed)
        return fit_on_sample(texts, labels, _features, fit, sample_rows, seed)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)``: the probability that each document's full text is high quality.

    Null or empty texts have no features, so their score depends only on the intercept. Rows with a
    null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * BATCH_BYTES):
            features = _features(batch["text"])
            margins = list_sums(
                weights.value[features.columns].astype(float), features.bounds
            )
            scores = _sigmoid(intercept + margins)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return get_document_texts(docs).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
