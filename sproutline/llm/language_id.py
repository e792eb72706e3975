"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.llm.arrays import (
    lengths_to_offsets,
    decoded,
    list_sums,
    sorted_distinct,
    split_text_batches,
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
from sproutline.sources.storage import materialize, scratch_scope

UNDETERMINED = "und"
_FEATURE_BITS = 18
_MAX_NGRAM_SIZE = 3
_LETTER_PATTERN = r"\p{L}"


class SparseWeights(NamedTuple):
    """A weight matrix in CSR format, with one row per feature and ``width`` class columns."""

    bounds: np.ndarray
    classes: np.ndarray
    values: np.ndarray
    width: int

    def entries(
        self, columns: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight indices for a text's features, and the feature value for each index."""
        starts = self.bounds[columns]
        sizes = self.bounds[columns + 1] - starts
        indices = np.repeat(starts - lengths_to_offsets(sizes)[:-1], sizes) + np.arange(
            sizes.sum()
        )
        return indices, np.repeat(values, sizes)

    def logits(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        indices, values = self.entries(columns, values)
        return np.bincount(
            self.classes[indices], self.values[indices] * values, self.width
        )


def _init_sparse_weights(
    examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int
) -> SparseWeights:
    """Initialise a zero weight for each (feature, class) pair that occurs in the examples."""
    columns_by_class: list[list[np.ndarray]] = [
        [np.zeros(0, np.int32)] for _ in range(n_classes)
    ]
    for columns, _, label in examples:
        columns_by_class[label].append(columns)
    keys = [
        sorted_distinct(np.concatenate(cols)).astype(np.int64)
        for cols in columns_by_class
    ]
    keys = [cols * n_classes + label for label, cols in enumerate(keys)]
    features, labels = np.divmod(
        np.sort(np.concatenate([np.zeros(0, int), *keys])), n_classes
    )
    offsets = np.searchsorted(features, np.arange(2**_FEATURE_BITS + 1))
    zeros = np.zeros(len(labels), np.float32)
    return SparseWeights(offsets, labels.astype(np.int32), zeros, n_classes)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties (McMahan et al. 2013)."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 3

    def _weights(self, z: np.ndarray, sum_sq_grad: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights, which are exactly zero where ``|z| <= l1``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / (
            (self.smoothing + np.sqrt(sum_sq_grad)) / self.rate + self.l2
        )

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int
    ) -> SparseWeights:
        """Train on ``(columns, values, class)`` examples and return the non-zero softmax weights.

        Only observed (feature, class) pairs get a weight, so the model size scales with the
        sample rather than with features times classes.
        """
        support = _init_sparse_weights(examples, n_classes)
        z, sum_sq_grad = np.zeros((2, len(support.values)), np.float32)
        for columns, values, label in examples * self.epochs:
            indices, values = support.entries(columns, values)
            class_ids = support.classes[indices]
            old_sum_sq = sum_sq_grad[indices]
            weights = self._weights(z[indices], old_sum_sq)
            error = _softmax(np.bincount(class_ids, weights * values, n_classes))
            error[label] -= 1
            gradient = values * error.astype(np.float32)[class_ids]
            new_sum_sq = old_sum_sq + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self.rate * weights
            )
            sum_sq_grad[indices] = new_sum_sq
        weights = self._weights(z, sum_sq_grad)
        is_nonzero = weights != 0
        offsets = lengths_to_offsets(is_nonzero)[support.bounds]
        return SparseWeights(
            offsets, support.classes[is_nonzero], weights[is_nonzero], n_classes
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float


def has_letter(text: Column) -> Column:
    return text.rlike(_LETTER_PATTERN)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _character_ngrams(texts: pa.Array) -> SparseFeatures:
    # Normalise the Greek final sigma: sigma is the only letter whose lowercase depends on context.
    lowered = [text.lower().replace("ς", "σ") for text in decoded(texts)]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    offsets = lengths_to_offsets([len(text) for text in lowered])
    return ngram_features(
        [TokenSequences(code_points, offsets, _MAX_NGRAM_SIZE)], _FEATURE_BITS
    )


def _features(texts: pa.Array) -> SparseFeatures:
    return featurise_in_windows(_character_ngrams, _FEATURE_BITS, texts)


def _tf_idf(features: SparseFeatures, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF values with sublinear term frequencies and L2-normalised rows."""
    values = (1 + np.log(features.counts, dtype=np.float32)) * idf[features.columns]
    norms = np.sqrt(list_sums(values**2, features.bounds))
    return values / np.repeat(norms, np.diff(features.bounds))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, using bisection as the loss is unimodal.

    Labels are smoothed with a pseudocount of 0.1 per class, so the model is never fully confident.
    """
    if not len(labels):
        return 1.0
    n_rows, n_classes = logits.shape
    targets = (n_rows * np.eye(n_classes)[labels] + 0.1) / (n_rows + 0.1 * n_classes)
    low, high = 1e-3, 1e3
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid


def _fit_sample(sample: list[LabelledExample], learner: Ftrl) -> LanguageModel:
    label_names = np.array([example.label for example in sample], object)
    languages, labels = np.unique(label_names, return_inverse=True)
    doc_freq = np.zeros(2**_FEATURE_BITS)
    for example in sample:
        doc_freq[example.columns] += 1
    idf = (1 + np.log((1 + len(labels)) / (1 + doc_freq))).astype(np.float32)
    examples = [
        (
            columns,
            _tf_idf(SparseFeatures(np.array([0, len(columns)]), columns, counts), idf),
            label,
        )
        for (columns, counts, _), label in zip(sample, labels)
    ]
    is_holdout = assign_stratified_folds(labels, 5) == 4
    weights = learner.fit(
        [examples[row] for row in np.flatnonzero(~is_holdout)], len(languages)
    )
    logits = [weights.logits(*examples[row][:2]) for row in np.flatnonzero(is_holdout)]
    temperature = fit_temperature(np.array(logits, float), labels[is_holdout])
    return LanguageModel(tuple(languages), idf, weights, temperature)


def fit_language_model(
    docs: DataFrame, sample_rows: int = 6_000, learner: Ftrl = Ftrl(), seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``sample_rows`` documents.

    The sample is balanced by language, and a fifth is held out to calibrate the temperature. Any
    number of languages is supported, since the sample alone bounds the size of the broadcast
    model. Documents with a null id, a null language or no letters are excluded; if none remain,
    the model has no languages.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text", "lang")
    valid_docs = docs.filter(has_letter(F.col("text"))).dropna(subset="lang")
    fit = partial(_fit_sample, learner=learner)
    with scratch_scope(docs.sparkSession):
        labels = materialize(valid_docs.selectExpr("doc_id", "string(lang) AS label"))
        return fit_on_sample(
            docs.drop("lang"), labels, _features, fit, sample_rows, seed, balanced=True
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, as ``(doc_id, lang_pred, score)``.

    ``score`` is the predicted language's probability, and ties go to the first language in code
    point order. Null texts and texts with no letters get ``und`` with score 0, as do all texts if
    the model has no languages. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """
    texts = get_document_texts(docs)
    if not model.languages:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, *model.weights)
    )
    languages = np.array(model.languages, object)
    temperature = model.temperature

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = broadcast_model.value[0]
        weights = SparseWeights(*broadcast_model.value[1:])
        for batch in split_text_batches(batches, BATCH_BYTES):
            features = _features(batch["text"])
            splits = features.bounds[1:-1]
            values = _tf_idf(features, idf)
            logits = map(
                weights.logits,
                np.split(features.columns, splits),
                np.split(values, splits),
            )
            probs = _softmax(np.array(list(logits)) / temperature)
            letter_mask = pc.match_substring_regex(
                batch["text"], _LETTER_PATTERN
            ).to_numpy(False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(
                        letter_mask, languages[probs.argmax(axis=1)], UNDETERMINED
                    ),
                    "score": probs.max(axis=1) * letter_mask,
                }
            )

    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
