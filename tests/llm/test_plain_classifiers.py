"""Tests for language and quality classifier features and scores against Python references."""

import math
import random
import re
import string
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import xxhash

from sproutline.llm import language_id, quality
from sproutline.llm.features import featurise_in_windows
from sproutline.sources.tables import create_small_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_arrow_strings,
    make_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

# One set of syllables per synthetic language.
SYLLABLES = ["ba ko mi tu", "ba qu ph mi", "да не то ΟΣ"]
SHORT_TEXTS = [text or "" for text in EDGE_CASE_TEXTS[:-2]]


def mix_hash(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


@cache
def column_of(ngram, size, bits):
    value = size - len(ngram)
    for token in ngram:
        value = mix_hash((value * 0x9E3779B97F4A7C15 + token) % 2**64)
    return value >> (64 - bits)


def count_hashed_ngrams(tokens, max_order, bits):
    return Counter(
        column_of(tuple(tokens[max(end - size, 0) : end]), size, bits)
        for size in range(1, max_order + 1)
        for end in range(1, len(tokens) + 1)
    )


def character_ngrams(text):
    return count_hashed_ngrams(
        [ord(char) for char in text.lower().replace("ς", "σ")], 3, 18
    )


def quality_ngrams(text):
    def hash_word_shape(word):
        char_classes = [
            "",
            string.ascii_uppercase,
            string.digits,
            "\n",
            *string.punctuation,
        ]
        chars = set(word.decode("latin-1")) - set(" \t\r\x0b\x0c")
        bits = {
            next(
                (i for i, char_class in enumerate(char_classes) if char in char_class),
                0,
            )
            for char in chars
        }
        return mix_hash(sum(1 << bit for bit in bits))

    word_hashes = [
        xxhash.xxh3_64_intdigest(word) for word in text.encode().lower().split()
    ]
    shape_hashes = [
        hash_word_shape(word)
        for word in re.findall(rb"[^\0- ]*[\0- ]*", text.encode())
        if word
    ]
    bigrams = list(zip([None, *word_hashes], word_hashes))
    is_repeated = [bigram in bigrams[:i] for i, bigram in enumerate(bigrams)]
    repetition_tokens = [
        1 + sum(is_repeated[i : i + 8]) for i in range(0, len(word_hashes), 8)
    ]
    return (
        count_hashed_ngrams(word_hashes, 2, 20)
        + count_hashed_ngrams(shape_hashes, 3, 20)
        + count_hashed_ngrams(repetition_tokens, 3, 20)
    )


def as_counters(features):
    rows = (np.split(array, features.bounds[1:-1]) for array in features[1:])
    return [
        Counter(dict(zip(columns.tolist(), counts.tolist())))
        for columns, counts in zip(*rows)
    ]


def softmax(logits):
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def assign_folds(rows, num_folds):
    """Yield (text, label, fold) in training order, with folds stratified by label."""
    label_counts = Counter()
    for i in np.random.default_rng(0).permutation(len(rows)):
        text, label = rows[i]
        yield text, label, label_counts[label] % num_folds
        label_counts[label] += 1


def test_language_scores_match_reference_ftrl(spark):
    rng, ftrl = random.Random(0), language_id.Ftrl()
    rows = [(generate_text(rng, 12, SYLLABLES[i % 3]), i % 3) for i in range(30)]
    doc_frequencies = Counter(
        column for text, _ in rows for column in character_ngrams(text)
    )

    def compute_tf_idf(text):
        features = {
            column: (1 + math.log(count))
            * (1 + math.log(31 / (1 + doc_frequencies[column])))
            for column, count in character_ngrams(text).items()
        }
        return {
            column: value / math.hypot(*features.values())
            for column, value in features.items()
        }

    train_examples = [
        (compute_tf_idf(text), label)
        for text, label, fold in assign_folds(rows, 5)
        if fold < 4
    ]
    support = {
        (column, label) for features, label in train_examples for column in features
    }
    linear_accum = defaultdict(float)
    squared_grad_sum = defaultdict(float)

    def compute_weight(*key):
        thresholded = math.copysign(
            max(abs(linear_accum[key]) - ftrl.l1, 0), -linear_accum[key]
        )
        return thresholded / (
            (ftrl.smoothing + squared_grad_sum[key] ** 0.5) / ftrl.rate + ftrl.l2
        )

    def compute_logits(features):
        return [
            sum(compute_weight(i, label) * features[i] for i in features)
            for label in range(3)
        ]

    for features, true_label in train_examples * ftrl.epochs:
        probabilities = softmax(compute_logits(features))
        for key in support & {
            (column, label) for column in features for label in range(3)
        }:
            gradient = features[key[0]] * (
                probabilities[key[1]] - (key[1] == true_label)
            )
            sigma = (
                (squared_grad_sum[key] + gradient**2) ** 0.5
                - squared_grad_sum[key] ** 0.5
            ) / ftrl.rate
            linear_accum[key] += gradient - sigma * compute_weight(*key)
            squared_grad_sum[key] += gradient**2

    labelled_rows = [
        (doc_id, text, str(label)) for doc_id, (text, label) in enumerate(rows)
    ]
    model = language_id.fit_language_model(
        create_small_df(spark, labelled_rows, "doc_id bigint, text string, lang string")
    )
    expected = [compute_weight(*key) for key in sorted(support) if compute_weight(*key)]
    assert model.weights.values == pytest.approx(expected, abs=1e-4)

    texts = ["ba mi", "ΟΣ ko qu", generate_text(rng, 9, SYLLABLES[1]), "xxx"]
    actual = collect_sorted_rows(
        language_id.identify_languages(make_documents(spark, texts), model)
    )
    for text, (_, lang, score) in zip(texts, actual, strict=True):
        probabilities = softmax(
            [
                logit / model.temperature
                for logit in compute_logits(compute_tf_idf(text))
            ]
        )
        assert (int(lang), score) == (
            np.argmax(probabilities),
            pytest.approx(max(probabilities), abs=1e-4),
        )
    assert actual[-1][1:] == ("0", pytest.approx(1 / 3))


def test_quality_scores_match_reference_nbsvm(spark):
    rng, cost = random.Random(0), 0.01
    positives = [generate_text(rng, 25) for _ in range(16)]
    negatives = [
        rng.choice([text.upper().replace(" ", "! "), f"{text[:9]} " * 9])
        for text in positives
    ]
    rows = [(text, 1) for text in positives] + [(text, 0) for text in negatives]
    texts, labels, folds = map(np.array, zip(*assign_folds(rows, 4)))
    test_texts = [generate_text(rng, 25), "BA! KO! MI!", *SHORT_TEXTS]
    ngram_counts = [quality_ngrams(text) for text in [*texts.tolist(), *test_texts]]
    binary_features = np.array(
        [
            [column in counts for column in sorted(set().union(*ngram_counts))]
            for counts in ngram_counts
        ]
    )

    def compute_margins(fold):
        train_features = binary_features[:32][folds != fold]
        signs = 2 * labels[folds != fold] - 1
        feature_mask = train_features.any(axis=0)
        pos_counts, neg_counts = (
            1 + train_features[signs == sign][:, feature_mask].sum(axis=0)
            for sign in (1, -1)
        )
        scaled_features = binary_features[:, feature_mask] * np.log(
            pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
        )
        inputs = np.insert(scaled_features, 0, 1, axis=1)
        signed_inputs = inputs[:32][folds != fold] * signs[:, None]
        gram = signed_inputs @ signed_inputs.T
        duals = np.zeros(len(signed_inputs))
        for _ in range(20_000):
            duals = np.clip(duals + (1 - gram @ duals) / gram.trace(), 0, cost)
        return inputs @ signed_inputs.T @ duals

    margins_by_fold = np.array([compute_margins(fold) for fold in range(4)])
    slope, intercept = quality.fit_platt_scaling(
        margins_by_fold[folds, np.arange(32)], labels
    )
    expected = 1 / (1 + np.exp(-slope * margins_by_fold.mean(axis=0)[32:] - intercept))

    labels_df = create_small_df(
        spark, enumerate(row[1] for row in rows), "doc_id bigint, quality int"
    )
    model = quality.fit_quality_model(
        make_documents(spark, positives + negatives), labels_df, cost=cost
    )
    actual = [
        row[1]
        for row in collect_sorted_rows(
            quality.score_quality(make_documents(spark, test_texts), model)
        )
    ]
    assert actual == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    ("module", "plain"), [(language_id, character_ngrams), (quality, quality_ngrams)]
)
def test_edge_case_features_match_reference(module, plain):
    texts = [*SHORT_TEXTS, "a b a b a b a b a b c a b"]
    assert as_counters(module._features(to_arrow_strings(texts))) == list(
        map(plain, texts)
    )


@pytest.mark.parametrize("size", [7, 300])
def test_features_are_independent_of_window_size(size):
    texts = [
        *SHORT_TEXTS,
        generate_text(random.Random(0), 300, SYLLABLES[2]),
        "語İ😀" * 200,
    ]
    actual = featurise_in_windows(
        language_id._character_ngrams, 18, to_arrow_strings(texts), size
    )
    assert as_counters(actual) == list(map(character_ngrams, texts))


@pytest.mark.parametrize("module", [language_id, quality])
def test_featurises_entire_20mb_text_with_bounded_memory(module):
    body = generate_text(random.Random(0), 2_000) + " "
    suffix = "THE FINAL WORDS!"
    texts = to_arrow_strings([body * (20_000_000 // len(body)) + suffix])
    tracemalloc.start()
    (long_text_features,) = as_counters(module._features(texts))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 60e6
    (short_text_features,) = as_counters(
        module._features(to_arrow_strings([body + suffix]))
    )
    assert len(set(short_text_features) - set(long_text_features)) <= 3
