"""Test the FEAST solver against a dense eigensolver and whitening against exact arithmetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sproutline.llm import queries
from sproutline.llm.vectors import filter_valid_vectors
from sproutline.llm.whitening import (
    SpectralBand,
    FeastSolver,
    EigenvalueCounter,
    fit_whitening,
    whiten,
)
from tests.llm.samples import make_invalid_vectors, make_embeddings, with_dirty_rows
from tests.support import read_rows, collect_sorted_rows

SPECTRA = st.lists(
    st.sampled_from([0, 1, 1 + 1e-13, 1 + 1e-7, 0.5, 1e-8]) | st.floats(1e-3, 1),
    max_size=40,
)


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = (basis * eigenvalues) @ basis.T if seed % 4 else np.diag(eigenvalues)
    return (matrix + matrix.T) / 2


def assert_whitened(result_df, vectors, components=8):
    quantized = np.floor(1024 * np.array(vectors, float)).astype(np.int64) + 100_000
    n_rows = len(quantized)
    scaled_offsets = n_rows * quantized - quantized.sum(axis=0)
    eigvals, eigvecs = np.linalg.eigh(scaled_offsets.T @ scaled_offsets / n_rows**3)
    eigvals, eigvecs, trace = (
        eigvals[::-1][:components],
        eigvecs[:, ::-1][:, :components],
        eigvals.sum(),
    )

    _, component_ids, row_counts, deviations, whitened, explained, errors = (
        np.array(column).reshape(n_rows, components)
        for column in zip(*collect_sorted_rows(result_df))
    )
    expected = scaled_offsets / n_rows @ eigvecs / np.sqrt(eigvals)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert whitened * signs == pytest.approx(expected, abs=1e-9)
    assert (component_ids == np.arange(components) + 1).all() and (
        row_counts == n_rows
    ).all()
    assert (deviations.T == (scaled_offsets**2).sum(axis=1)).all()
    assert np.abs(explained / (eigvals / trace) - 1).max() < 1e-10
    assert len(np.unique(errors)) == 1 and errors.max() < 1e-10


@settings(deadline=None, max_examples=150)
@given(SPECTRA, st.integers(0, 99), st.integers(1, 12))
def test_solver_finds_top_eigenvalues_in_clustered_spectra(spectrum, seed, top_k):
    spectrum = np.sort([1.0, *spectrum])[::-1]
    spectrum /= spectrum.sum()
    matrix = make_matrix_with_spectrum(spectrum, seed)
    solver = FeastSolver()
    solutions = [
        solver.solve(matrix, band)
        for band in solver.bands(EigenvalueCounter(matrix), top_k)
    ]
    eigvals, eigvecs = map(np.concatenate, zip(*solutions))
    assert len(eigvals) >= min(top_k, np.count_nonzero(spectrum)) and eigvals.min() > 0
    assert np.sort(eigvals)[::-1] == pytest.approx(spectrum[: len(eigvals)], abs=1e-14)
    assert np.abs(eigvecs @ matrix - eigvals[:, None] * eigvecs).max() < 1e-13
    assert np.abs(eigvecs @ eigvecs.T - np.eye(len(eigvals))).max() < 1e-6


def test_counts_eigenvalues_above_each_shift():
    counter = EigenvalueCounter(
        make_matrix_with_spectrum([-2.0, 0.0, 1.0, 1.0, 5.0], 1)
    )
    assert counter.above(-3, -1, 0.5, 2, 6).tolist() == [5, 4, 3, 1, 0]


def test_contour_projection_suppresses_out_of_band_eigenvalues():
    matrix = np.diag([0.05, 0.3, 0.65])
    filtered = FeastSolver().project(matrix, SpectralBand(0.2, 0.4, 1, 1), np.eye(3))
    assert filtered == pytest.approx(np.diag([0, 1, 0]), abs=1e-6)
    with pytest.raises(RuntimeError, match="1 of the 2"):
        FeastSolver().solve(matrix, SpectralBand(0.2, 0.4, 2, 2))


def test_whitening_is_numerically_stable_with_large_mean_and_unequal_scales(spark):
    centred = np.random.default_rng(0).normal(size=(400, 5)) * [1e3, 30, 1, 0.1, 0.01]
    vectors_df = filter_valid_vectors(
        make_embeddings(spark, centred + 1e9, kind="double").repartition(40)
    )
    model = fit_whitening(vectors_df, 5)
    whitened = np.array([row.whitened for row in whiten(vectors_df, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(5), abs=1e-5)
    assert model.explained.sum() == pytest.approx(1)


@pytest.mark.parametrize(("distinct", "components"), [(60, 8), (4, 3)])
def test_drops_invalid_rows_and_keeps_duplicate_vectors(
    spark, tmp_path, distinct, components
):
    valid = (
        np.random.default_rng(1).normal(size=(distinct, 10)).astype(np.float32).tolist()
    )
    valid = [[0.0] * 10, *valid[1:], *[valid[1]] * 20]
    df = with_dirty_rows(
        make_embeddings(spark, valid + make_invalid_vectors(10)), "vec_id"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_whitened(
        queries.whitened_embeddings(spark, str(tmp_path)), valid, components
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    make_embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    make_embeddings(spark, [[1e30], [-1e30]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "deviation", "whitened") == [
        (None, -1),
        (None, 1),
    ]


def test_query_whitens_full_table(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.whitened_embeddings(spark, medium_dir)
    assert_whitened(result_df, [row["embedding"] for row in rows])
