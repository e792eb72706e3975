"""Tests for language ID and quality models: held-out accuracy, solver behaviour and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sproutline.llm import queries
from sproutline.llm.language_id import (
    Ftrl,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from sproutline.llm.quality import (
    fit_linear_svm,
    fit_quality_model,
    fit_platt_scaling,
    log_count_ratios,
    score_quality,
)
from sproutline.sources.tables import create_small_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_dirty_rows,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_rows

# Synthetic languages.
SYLLABLES = {"aa": "ba ko mi tu", "bb": "zé qu ph ør", "cc": "да не то ли"}
LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def copy_with_modified_holdout(source_dir, target_dir, table, **overrides):
    for name in ("documents", "labels"):
        rows = read_rows(source_dir, name)
        if name == table:
            rows = [
                row | overrides if is_held_out(row["doc_id"]) else row for row in rows
            ]
        pq.write_table(pa.Table.from_pylist(rows), target_dir / f"{name}.parquet")
    return str(target_dir)


def test_language_id_is_accurate_on_holdout_without_leakage(
    spark, medium_dir, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: is_held_out(doc_id) for doc_id in labels
    }
    accuracy = np.mean(
        [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
    )
    assert accuracy > 0.98
    confidence = np.mean([row.score for row in predictions if row.held_out])
    assert confidence == pytest.approx(accuracy, abs=0.03)

    mislabelled_dir = copy_with_modified_holdout(
        medium_dir, tmp_path, "documents", lang="xx", source="xx"
    )
    assert_same_rows(
        queries.document_languages(spark, mislabelled_dir).collect(), predictions
    )


def test_language_id_learns_rare_language_and_scores_full_text(spark):
    rng = random.Random(0)
    langs = ["aa"] * 600 + ["bb"] * 300 + ["cc"] * 8 + [None] * 5
    rows = [
        (i, generate_text(rng, 30, SYLLABLES[lang or "aa"]), lang)
        for i, lang in enumerate(langs)
    ]
    rows.append((-1, "123", "dd"))
    labelled = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(with_dirty_rows(labelled), sample_rows=60)
    assert model.languages == ("aa", "bb", "cc")

    mixed_text = (
        generate_text(rng, 300, SYLLABLES["aa"][:5])
        + " "
        + generate_text(rng, 20_000, SYLLABLES["bb"])
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 30, SYLLABLES["cc"]), mixed_text]
    predictions = collect_sorted_rows(
        identify_languages(with_dirty_rows(make_documents(spark, texts)), model)
    )
    assert [row[1] for row in predictions[-2:]] == ["cc", "bb"]
    for text, (_, lang, score) in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (lang != "und") == has_letter
        assert 1 / 3 <= score <= 1 if has_letter else score == 0


def test_language_id_scales_to_300_languages(spark):
    rng = random.Random(1)
    letters = list(map(chr, range(0x4E00, 0x5000)))
    alphabets = [" ".join(rng.sample(letters, 6)) for _ in range(300)]
    rows = [
        (i, generate_text(rng, 20, alphabets[i % 300]), f"{i % 300:03}")
        for i in range(1_800)
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(docs.filter("doc_id < 1500"))
    assert len(model.languages) == 300 and model.weights.values.nbytes < 2**20
    predictions = collect_sorted_rows(
        identify_languages(docs.filter("doc_id >= 1500"), model)
    )
    assert [row[1] for row in predictions] == [row[2] for row in rows[1_500:]]


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(
        make_documents(spark, []).selectExpr("*", "'aa' AS lang")
    )
    assert collect_sorted_rows(
        identify_languages(make_documents(spark, ["word"]), model)
    ) == [(0, "und", 0.0)]


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    examples = [
        (np.array([i % 2, 10 + rng.integers(50)]), np.full(2, 0.7, np.float32), i % 2)
        for i in range(300)
    ]
    assert np.flatnonzero(np.diff(Ftrl(l1=2).fit(examples, 2).bounds)).tolist() == [
        0,
        1,
    ]
    assert np.count_nonzero(np.diff(Ftrl(l1=0).fit(examples, 2).bounds)) > 40


def test_calibration_recovers_true_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=20_000) * 2
    labels = (rng.logistic(size=20_000) < logits).astype(int)
    binary_logits = np.column_stack([0 * logits, 3 * logits])
    assert fit_temperature(binary_logits, labels) == pytest.approx(3, rel=0.05)
    assert fit_platt_scaling(logits / 4 + 1, labels) == pytest.approx((4, -4), rel=0.05)


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array([0, 1]), np.array([0]), np.array([1])]
    ratios = log_count_ratios(rows, np.array([1, 1, 0]), 3)
    assert ratios == pytest.approx(
        [np.log((3 / 5) / (1 / 3)), np.log((2 / 5) / (2 / 3)), 0]
    )


def test_linear_svm_converges_to_minimum_or_raises():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 6)) < 0.5
    scales = rng.normal(size=6)
    labels = (feature_mask[:, 0] ^ (rng.random(80) < 0.15)).astype(int)
    rows = list(map(np.flatnonzero, feature_mask))
    signed_features = (
        np.column_stack([feature_mask * scales, np.ones(80)])
        * (2 * labels - 1)[:, None]
    )

    def loss(weights):
        return (
            weights @ weights / 2 + np.maximum(1 - signed_features @ weights, 0).sum()
        )

    solution = np.append(*fit_linear_svm(rows, labels, scales, 1.0, 0, tolerance=1e-6))
    assert all(
        loss(solution) <= loss(solution + step) + 1e-3
        for step in rng.normal(size=(500, 7)) / 30
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_linear_svm(rows, labels, scales, 1.0, 0, most_passes=1)


def test_quality_model_is_accurate_on_holdout_without_leakage(
    spark, medium_dir, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    predictions = queries.document_quality(spark, medium_dir).collect()
    assert len(predictions) == len(read_rows(medium_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    holdout = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout]) > 0.95

    mislabelled_dir = copy_with_modified_holdout(
        medium_dir, tmp_path, "labels", quality=0
    )
    assert_same_rows(
        queries.document_quality(spark, mislabelled_dir).collect(), predictions
    )


def test_quality_model_generalises_to_unseen_words_and_scores_edge_cases(spark):
    rng = random.Random(0)

    def make_examples(syllables):
        text = generate_text(rng, 80, syllables)
        low_quality = [text.upper().replace(" ", "!! "), f"{text[:9]} " * 40]
        return [text, generate_text(rng, 80, syllables), *low_quality]

    texts = [text for _ in range(50) for text in make_examples(SYLLABLES["aa"])]
    labels = [(i, int(i % 4 < 2)) for i in range(200)] + [(0, None), (1, 7), (999, 0)]
    model = fit_quality_model(
        make_documents(spark, texts),
        with_dirty_rows(create_small_df(spark, labels, LABEL_SCHEMA)),
    )
    unseen_docs = make_documents(spark, make_examples("fi ga ne wo") + EDGE_CASE_TEXTS)
    scores = [
        row[1]
        for row in collect_sorted_rows(
            score_quality(with_dirty_rows(unseen_docs), model)
        )
    ]
    assert min(scores[:2]) > max(scores[2:4])
    assert len(scores) == 4 + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[4] == scores[5] == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    assert score_quality(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("marks", "lean"), [([], 0), ([(0, 1)], 1), ([(0, 0)], -1)])
def test_quality_with_fewer_than_two_classes(spark, marks, lean):
    docs = make_documents(spark, ["some words", None])
    scores = collect_sorted_rows(
        score_quality(
            docs, fit_quality_model(docs, create_small_df(spark, marks, LABEL_SCHEMA))
        )
    )
    assert [np.sign(score - 0.5) for _, score in scores] == [lean, lean]
