"""Tests for raking against reference iterative proportional fitting, and for sampling rates."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sproutline.llm import mixing, queries
from sproutline.llm.mixing import (
    mix,
    build_mix_report,
    profile_documents,
    tempered_mix,
    tempered_weights,
)
from sproutline.llm.tokenizing import tokenizer_file
from sproutline.sources.tables import create_small_df
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_dirty_rows
from tests.support import read_rows, collect_sorted_rows

PROFILE_SCHEMA = "doc_id bigint, source string, n_tokens bigint"


def test_raking_fits_three_marginals_simultaneously(spark):
    rng = np.random.default_rng(0)
    source = rng.choice(3, 30_000, p=[0.6, 0.3, 0.1])
    columns = [
        source,
        (rng.random(30_000) < 0.2 + 0.2 * source) * 1,
        rng.integers(2, size=30_000),
    ]
    token_counts = rng.integers(1, 100, 30_000)
    shares = {"source": [0.4, 0.4, 0.2], "lang": [0.5, 0.5], "topic": [0.6, 0.4]}
    rows = zip(
        range(30_000), *[map(str, column) for column in columns], token_counts.tolist()
    )
    schema = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
    targets = {
        margin: dict(zip("012", target_shares))
        for margin, target_shares in shares.items()
    }
    mixed_df = mix(create_small_df(spark, rows, schema), targets, 0.25, tolerance=1e-9)

    weights = np.ones(30_000)
    for column, target_shares in list(zip(columns, shares.values())) * 50:
        target_tokens = 0.25 * token_counts.sum() * np.array(target_shares)
        weights *= (target_tokens / np.bincount(column, weights * token_counts))[column]
    assert [
        row[1] for row in collect_sorted_rows(mixed_df, "doc_id", "probability")
    ] == pytest.approx(weights)
    for margin, target_shares in shares.items():
        sampled_tokens = np.array(
            [row[3] for row in collect_sorted_rows(build_mix_report(mixed_df, margin))]
        )
        assert sampled_tokens / token_counts.sum() == pytest.approx(
            0.25 * np.array(target_shares), rel=0.08
        )


def test_handles_scarce_zero_weight_unlisted_and_absent_sources(spark):
    source_sizes = [
        ("big", 600),
        ("scarce", 100),
        ("banned", 100),
        ("other", 150),
        (None, 50),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*source_sizes, ("big", 0), ("big", None)])
    ]
    targets = {"source": {"big": 1, "scarce": 1, "banned": 0, "absent": 5}}
    mixed_df = mix(
        with_dirty_rows(create_small_df(spark, rows, PROFILE_SCHEMA)), targets, 0.5
    )
    probabilities = [
        row[1] for row in collect_sorted_rows(mixed_df, "doc_id", "probability")
    ]
    assert probabilities == pytest.approx([200 / 600, 1, 0, 0.5, 0.5, 0, 0])
    assert mixed_df.filter(
        "probability IN (0, 1) AND sampled != (probability = 1)"
    ).isEmpty()


def test_tempered_weights_cover_non_null_values_and_mix_rejects_invalid_arguments(
    spark,
):
    profile_df = create_small_df(
        spark, [(1, "a", 16), (2, "b", 4), (3, "c", 1), (4, None, 99)], PROFILE_SCHEMA
    )
    assert collect_sorted_rows(tempered_weights(profile_df, "source", 0.5)) == [
        ("a", 4),
        ("b", 2),
        ("c", 1),
    ]
    with pytest.raises(ValueError, match="fraction"):
        mix(profile_df, {"source": {"a": 1}}, 1.5)
    with pytest.raises(ValueError, match="negative"):
        mix(profile_df, {"source": {"a": -1}}, 0.5)


@pytest.mark.parametrize("cells_per_task", [50_000, 300])
def test_tempered_mix_handles_high_cardinality_sources(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    # Synthetic corpus: one source has a third of the tokens, and 999 others have two tokens each.
    rows = [(i, f"source {i}", 2 if i else 999) for i in range(1000)]
    docs = create_small_df(spark, rows, PROFILE_SCHEMA).selectExpr(
        "*", "'' text", "'en' lang", "'a' topic"
    )
    token_counts = np.array([999, *[2] * 999])
    expected = (
        0.6
        * token_counts.sum()
        * token_counts**0.5
        / (token_counts**0.5).sum()
        / token_counts
    )
    probabilities = [
        row[1]
        for row in collect_sorted_rows(tempered_mix(docs), "doc_id", "probability")
    ]
    assert probabilities == pytest.approx(expected)
    assert token_counts @ probabilities == pytest.approx(0.6 * token_counts.sum())


def test_profiles_edge_case_texts(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "string(NULL) source", "string(NULL) lang"
    )
    profile = collect_sorted_rows(
        profile_documents(with_dirty_rows(docs)), "doc_id", "n_tokens", "topic"
    )
    assert [row[1] for row in profile] == [
        -(-len((text or "").encode()) // 4) for text in EDGE_CASE_TEXTS
    ]
    assert [row[0] for row in profile if row[2]] == [6, 8, 9, 10, 11, 12, 13, 14]
    assert tempered_mix(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).isEmpty()
    precomputed_df = docs.selectExpr(
        "*", "if(doc_id = 0, 'math', 'code') AS topic", "7 AS n_tokens"
    )
    assert set(
        collect_sorted_rows(profile_documents(precomputed_df), "topic", "n_tokens")
    ) == {("math", 7), ("code", 7)}


def test_query_rebalances_languages_and_samples_deterministically(spark, medium_dir):
    mixed_df = queries.mixed_documents(spark, medium_dir)
    _, available_tokens, expected_tokens, _ = map(
        np.array, zip(*collect_sorted_rows(build_mix_report(mixed_df, "lang")))
    )
    tempered_shares = available_tokens**0.7 / (available_tokens**0.7).sum()
    assert expected_tokens == pytest.approx(
        0.6 * available_tokens.sum() * tempered_shares, rel=0.01
    )
    path = tokenizer_file(queries.PACKING_TOKENIZER)
    rerun_df = tempered_mix(
        spark.read.parquet(f"{medium_dir}/documents.parquet").repartition(5), path
    )
    assert collect_sorted_rows(rerun_df, "doc_id", "sampled") == collect_sorted_rows(
        mixed_df, "doc_id", "sampled"
    )

    docs = read_rows(medium_dir, "documents")
    token_counts = map(
        len, Tokenizer.from_file(path).encode_batch_fast([row["text"] for row in docs])
    )
    _, lang_indices = np.unique([row["lang"] for row in docs], return_inverse=True)
    assert available_tokens == pytest.approx(
        np.bincount(lang_indices, list(token_counts)), rel=0.03
    )


def test_profile_token_counts_match_tokenizer(spark):
    # Synthetic texts in one language and script, with very different token-to-byte ratios.
    texts = ["the people " * 300, "q7#z" * 800, "the " * 600 + "x9$k" * 600, "", None]
    docs = make_documents(spark, texts).selectExpr(
        "*", "'a' source", "'en' lang", "'a' topic"
    )
    path = tokenizer_file(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert collect_sorted_rows(
        profile_documents(docs, path), "doc_id", "n_tokens"
    ) == list(enumerate(token_counts))
