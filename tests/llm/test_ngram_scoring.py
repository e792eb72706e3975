"""Tests for Stupid Backoff scoring against hand-computed values and a pure Python reference."""

import math
import random
from collections import Counter

import pytest

from sproutline.llm.ngram_scoring import backoff_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_dirty_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def words_of(text):
    return (text or "").encode().lower().split()


def reference_score(text, corpus, order):
    start_padding = (None,) * (order - 1)
    counts, total_words = Counter(), 0
    for words in filter(None, map(words_of, corpus)):
        total_words += len(words)
        padded = (*start_padding, *words)
        for size in range(1, order + 1):
            counts[start_padding[:size]] += size < order
            counts.update(
                padded[end - size : end] for end in range(order, len(padded) + 1)
            )

    def score_ngram(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 1) / max(total_words, 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    padded = (*start_padding, *words_of(text))
    ngrams = [padded[end - order : end] for end in range(order, len(padded) + 1)]
    log_score = math.fsum(math.log10(score_ngram(ngram)) for ngram in ngrams)
    num_backoffs = sum(not counts[ngram] for ngram in ngrams)
    return (
        len(ngrams),
        num_backoffs,
        log_score,
        10 ** (-log_score / len(ngrams)) if ngrams else None,
    )


def test_backoff_levels_match_hand_computed_score(spark):
    corpus = make_documents(spark, ["a b c", "A b d", "c b c"])
    scores = backoff_scores(make_documents(spark, ["a b c b z"]), corpus)
    ((_, num_words, num_backoffs, log_score, _),) = collect_sorted_rows(scores)
    expected_score = 2 / 3 * 2 / 2 * 1 / 2 * (0.4 * 1 / 3) * (0.4 * 0.4 * 1 / 9)
    assert (num_words, num_backoffs, log_score) == (
        5,
        2,
        pytest.approx(math.log10(expected_score)),
    )


@pytest.mark.parametrize(("order", "slab_bytes"), [(1, 10**6), (3, 300), (5, 5_000)])
def test_leave_one_out_scores_match_reference(spark, order, slab_bytes):
    rng = random.Random(order)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 60), "a b") for _ in range(12)
    ]
    docs = with_dirty_rows(make_documents(spark, texts, range(-3, len(texts))))
    scores = backoff_scores(
        docs, order=order, slab_bytes=slab_bytes, words_per_shard=6_000
    )
    expected = [
        (i - 3, *reference_score(text, texts[:i] + texts[i + 1 :], order))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(scores.collect(), expected)


def test_scores_match_reference_with_limited_fan_out(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 60), "a b") for _ in range(60)]
    limits = {"slab_bytes": 300, "words_per_shard": 100, "most_fan_out": 3}
    scores = backoff_scores(
        make_documents(spark, texts[:20]), make_documents(spark, texts[20:]), **limits
    )
    expected = [
        (doc_id, *reference_score(text, texts[20:], 3))
        for doc_id, text in enumerate(texts[:20])
    ]
    assert_same_rows(scores.collect(), expected)


def test_handles_empty_input_and_empty_corpus(spark):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, ["a"])
    assert (
        backoff_scores(empty_df).isEmpty()
        and backoff_scores(empty_df, single_doc_df).isEmpty()
    )
    assert_same_rows(
        backoff_scores(single_doc_df, empty_df).collect(),
        [(0, *reference_score("a", [], 3))],
    )
