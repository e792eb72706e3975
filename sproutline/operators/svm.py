"""Batched training of linear support vector classifiers in a few shared passes over the data.

A grid search over ``c`` and recursive feature elimination need dozens of fits, and ``LinearSVC``
would take about a hundred passes for each. Here the hinge loss is smoothed, by a decreasing amount,
and minimised with Newton's method (Chapelle 2007). Each pass sums the gradients and Hessians of all
unconverged models on the executors; only those sums, whose size is fixed by the number of
features, are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sproutline.operators.array_sums import tree_sum, column_to_matrix

# A fit converges when its objective is estimated to be within this fraction of the minimum.
TOLERANCE = 1e-3
MAX_ITERATIONS = 200

# Newton step sizes that are evaluated in the same pass, instead of a sequential line search.
_LINE_SEARCH_STEPS = np.array([1.0, 0.5, 0.2, 0.04, 0.002])
_FIRST_ROUNDING = 1.0
_RESTART_ROUNDING = 0.05
_SHARPENING = 4.0
_MOST_FITS_PER_PASS = 16
_MOST_SUMS_PER_PASS = 2**21


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its test ``accuracy``. ``features`` holds the feature indices it uses."""

    c: float
    features: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float
    accuracy: float

    @property
    def weakest(self) -> int:
        """The feature with the smallest absolute weight, taking the first in case of a tie."""
        return self.features[int(np.abs(self.weights).argmin())]


def _compute_batch_statistics(
    points: np.ndarray, roundings: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute one row of statistics over the batch for each trial point.

    A row holds the smoothed loss, hinge loss, duality gap, number of correct test predictions,
    gradient and flattened Hessian.
    """
    label, in_test = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("label", "in_test")
    )
    design_matrix = np.column_stack(
        [column_to_matrix(batch, "values"), np.ones(len(batch))]
    )
    signed_rows = np.where(label[:, None], design_matrix, -design_matrix)[~in_test]
    correct_counts = ((points @ design_matrix[in_test].T > 0) == label[in_test]).sum(
        axis=1
    )

    def evaluate_point(
        slack: np.ndarray, smoothing: float, num_correct: int
    ) -> np.ndarray:
        # Smooth max(slack, 0) with the hyperbola (slack + radius) / 2.
        radius = np.sqrt(slack**2 + smoothing**2)
        slope = (1 + slack / radius) / 2
        curvature = (smoothing / radius) ** 2 / (2 * radius)
        hinge_loss = np.maximum(slack, 0).sum()
        scalars = [
            (slack + radius).sum() / 2,
            hinge_loss,
            hinge_loss - slope @ slack,
            num_correct,
        ]
        return np.concatenate(
            [
                scalars,
                -slope @ signed_rows,
                (signed_rows.T * curvature @ signed_rows).ravel(),
            ]
        )

    return np.stack(
        list(map(evaluate_point, 1 - points @ signed_rows.T, roundings, correct_counts))
    )


class _FitState:
    """Optimiser state for one model. ``point`` holds all weights followed by the intercept."""

    def __init__(
        self, c: float, features: tuple[int, ...], start: np.ndarray, smoothing: float
    ):
        self.c = c
        self.features = features
        self.rounding = smoothing
        self.free = [*features, len(start) - 1]
        self.point = np.zeros_like(start)
        self.point[self.free] = start[self.free]
        self.trials = self.point[None]
        self.accuracy = math.nan
        self.steps = 0
        self.is_done = False

    @property
    def model(self) -> Classifier:
        *weights, intercept = self.point[self.free].tolist()
        return Classifier(
            self.c, self.features, tuple(weights), intercept, self.accuracy
        )

    def advance(self, stats: np.ndarray, num_test_rows: int) -> None:
        """Move to the best trial point, compute the next trial points and check for convergence."""
        penalties = (self.trials[:, :-1] ** 2).sum(axis=1) / 2
        best_index = (penalties + self.c * stats[:, 0]).argmin()
        self.point, num_params = self.trials[best_index], self.trials.shape[1]
        (_, hinge_loss, duality_gap, num_correct), loss_gradient, loss_hessian = (
            np.split(stats[best_index], [4, 4 + num_params])
        )
        self.accuracy, self.steps = float(num_correct / num_test_rows), self.steps + 1

        is_weight = np.append(np.ones(num_params - 1), 0)
        gradient = (is_weight * self.point + self.c * loss_gradient)[self.free]
        hessian = np.diag(is_weight) + self.c * loss_hessian.reshape(
            num_params, num_params
        )
        step = np.zeros(num_params)
        step[self.free] = -np.linalg.solve(
            hessian[np.ix_(self.free, self.free)], gradient
        )
        self.trials = self.point + np.outer(_LINE_SEARCH_STEPS, step)

        predicted_decrease = -gradient @ step[self.free] / 2
        smoothing_error = self.c * duality_gap
        self.is_done = predicted_decrease + smoothing_error <= TOLERANCE * (
            penalties[best_index] + self.c * hinge_loss
        )
        if predicted_decrease <= smoothing_error / 2:
            self.rounding /= _SHARPENING
        if self.steps == MAX_ITERATIONS and not self.is_done:
            raise ArithmeticError(
                f"The fit with c={self.c} did not reach its tolerance."
            )


class SvmTrainer:
    """Fits classifiers that minimise half the squared weights plus ``c`` times the hinge loss.

    ``examples`` has ``values``, an array of ``feature_count`` doubles, and the booleans ``label``
    and ``in_test``. Test rows are used only for scoring, and at least one is required. Use the
    trainer as a context manager, which keeps the examples cached.
    """

    def __init__(self, examples: DataFrame, feature_count: int):
        self._examples = examples.select("values", "label", "in_test")
        self._width = feature_count + 1
        max_fits_by_size = _MOST_SUMS_PER_PASS // (
            len(_LINE_SEARCH_STEPS) * self._width**2
        )
        self._fits_per_pass = max(1, min(_MOST_FITS_PER_PASS, max_fits_by_size))
        self._fits: dict[tuple[float, tuple[int, ...]], _FitState] = {}

    def __enter__(self) -> SvmTrainer:
        self._examples.persist()
        self._test_rows = self._examples.filter("in_test").count()
        return self

    def __exit__(self, *_) -> None:
        self._examples.unpersist()

    def search(self, c_values: Sequence[float]) -> list[Classifier]:
        """Fit one model on all features for each value of ``c``."""
        return self.search_subsets(c_values, [range(self._width - 1)])[0]

    def search_subsets(
        self, c_values: Sequence[float], subsets: Sequence[Sequence[int]]
    ) -> list[list[Classifier]]:
        """Fit one model for each feature subset and value of ``c``, grouped by subset."""
        fits = [
            [self._fresh_fit(c, features) for c in c_values] for features in subsets
        ]
        while unconverged := [
            fit for fit in dict.fromkeys(chain(*fits)) if not fit.is_done
        ]:
            self._pass(unconverged[: self._fits_per_pass])
        return [[fit.model for fit in subset_fits] for subset_fits in fits]

    def eliminate(self, c: float) -> list[Classifier]:
        """Run recursive feature elimination, returning the models from all features down to one.

        Smaller models start speculatively before the larger ones converge, based on the feature
        each is currently expected to drop. Mispredicted fits are left out of the result.
        """
        while True:
            path = self._likely_path(c)
            unconverged = [fit for fit in path if not fit.is_done]
            if not unconverged:
                return [fit.model for fit in path if fit.features]
            self._pass(unconverged)

    def _fresh_fit(self, c: float, features: Sequence[int]) -> _FitState:
        features = tuple(features)
        new_fit = _FitState(c, features, np.zeros(self._width), _FIRST_ROUNDING)
        return self._fits.setdefault((c, features), new_fit)

    def _likely_path(self, c: float) -> list[_FitState]:
        path = [last_fit := self._fresh_fit(c, range(self._width - 1))]
        while (
            len(last_fit.features) > 1
            and sum(not fit.is_done for fit in path) < self._fits_per_pass
        ):
            weakest_feature = last_fit.model.weakest
            remaining_features = tuple(
                feature for feature in last_fit.features if feature != weakest_feature
            )
            new_fit = _FitState(
                c,
                remaining_features,
                last_fit.point,
                max(last_fit.rounding, _RESTART_ROUNDING),
            )
            path.append(
                last_fit := self._fits.setdefault((c, remaining_features), new_fit)
            )
        return path

    def _pass(self, fits: list[_FitState]) -> None:
        trial_counts = [len(fit.trials) for fit in fits]
        points = np.concatenate([fit.trials for fit in fits])
        smoothing_values = np.repeat([fit.rounding for fit in fits], trial_counts)
        stats = tree_sum(
            self._examples, partial(_compute_batch_statistics, points, smoothing_values)
        )
        for fit, fit_stats in zip(
            fits, np.split(stats.reshape(len(points), -1), np.cumsum(trial_counts))
        ):
            fit.advance(fit_stats, self._test_rows)
