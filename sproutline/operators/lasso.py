"""Lasso regression in a single pass over the data.

The objective depends on the rows only through their Gram matrix, which the executors aggregate.
The remaining problem scales only with the feature count and is solved by ADMM (Boyd et al. 2011).
``LinearRegression`` stops when the objective plateaus; with highly correlated features such as
census counts, that makes a coefficient's third digit, and hence its rank, depend on row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sproutline.operators.array_sums import tree_sum, column_to_matrix

# ADMM step parameters (rho). The first suits standardised features; the rest are for very few rows.
_DAMPING_FACTORS = (0.02, 0.002, 0.0002)
# Convergence threshold and iteration limit; near-duplicate features can cause endless drift.
# However a run stops, it is accepted only if its duality gap is within the tolerance.
_STILL, _MOST_STEPS = 1e-11, 100_000
_TOLERANCE = 1e-6


class LassoResult(NamedTuple):
    """The coefficients (exactly zero for dropped features) and the uncentred R-squared."""

    coefficients: list[float]
    r_squared: float


def _gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    augmented = np.column_stack(
        [column_to_matrix(batch, "values"), batch["label"].to_numpy()]
    )
    return np.append(augmented.T @ augmented, len(augmented))


def _run_iterations(
    gram: np.ndarray, cross_moments: np.ndarray, penalty: float, rho: float
) -> np.ndarray:
    inverse = np.linalg.inv(gram + rho * np.eye(len(cross_moments)))
    weights = dual = np.zeros(len(cross_moments))
    for _ in range(_MOST_STEPS):
        unthresholded = inverse @ (cross_moments + rho * (weights - dual)) + dual
        max_change = np.abs(unthresholded - weights - dual).max()
        dual = np.clip(unthresholded, -penalty / rho, penalty / rho)
        weights = unthresholded - dual
        if max_change < _STILL:
            break
    return weights


def _solve(
    gram: np.ndarray,
    cross_moments: np.ndarray,
    label_mean_square: float,
    penalty: float,
) -> LassoResult:
    for rho in _DAMPING_FACTORS:
        weights = _run_iterations(gram, cross_moments, penalty, rho)
        mse = label_mean_square - weights @ (2 * cross_moments - gram @ weights)
        scale = penalty / max(np.abs(cross_moments - gram @ weights).max(), penalty)
        lower_bound = (
            scale * (label_mean_square - weights @ cross_moments) - scale**2 * mse / 2
        )
        if (
            mse / 2 + penalty * np.abs(weights).sum() - lower_bound
            <= _TOLERANCE * label_mean_square
        ):
            return LassoResult(weights.tolist(), float(1 - mse / label_mean_square))
    raise ArithmeticError("The Lasso did not come within its tolerance of the minimum.")


def fit_lasso_subsets(
    training_df: DataFrame, subsets: Sequence[Sequence[int]], penalty: float
) -> list[LassoResult]:
    """Minimise half the mean squared error plus ``penalty`` times the coefficients' L1 norm.

    ``training_df`` has an array column ``values`` and a ``label``. Fits one model, without an
    intercept, per subset of indices into ``values``. Raises ArithmeticError on non-convergence.
    """
    sums = tree_sum(training_df.select("values", "label"), _gram_matrix)
    moments = sums[:-1].reshape(math.isqrt(len(sums)), -1) / sums[-1]
    return [
        _solve(
            moments[np.ix_(indices, indices)],
            moments[-1, indices],
            moments[-1, -1],
            penalty,
        )
        for indices in map(list, subsets)
    ]


def fit_lasso(
    training_df: DataFrame, feature_count: int, penalty: float
) -> LassoResult:
    """Fit a single Lasso model on all features."""
    return fit_lasso_subsets(training_df, [range(feature_count)], penalty)[0]
