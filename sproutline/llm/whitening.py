"""PCA whitening of embeddings using the FEAST eigensolver (Polizzi 2009).

Two passes over the vectors compute the mean and the centred covariance. Inertia counts then split
the top of the spectrum into *bands* of a few eigenvalues each. Each task projects onto one band by
contour integration, and converges only when it has found the expected number of eigenpairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sproutline.llm.vectors import VectorDataset, matrix_to_column, column_to_matrix
from sproutline.operators.array_sums import tree_sum

# Variances and residuals below these fractions of the total variance are rounding noise.
_MIN_VARIANCE_RATIO = 1e-12
_RESIDUAL_TOLERANCE = 5e-15
# Eigenvalues within this relative distance of each other stay in the same band.
_MIN_BAND_WIDTH = 1e-4


class SpectralBand(NamedTuple):
    """An interval containing ``size`` eigenvalues, none of them near its endpoints.

    ``nearby`` counts the eigenvalues within twice its radius, which the contour filter does not
    damp enough to ignore.
    """

    low: float
    high: float
    size: int
    nearby: int


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix above a shift without computing them.

    By Sylvester's law of inertia, this is the number of positive pivots of the shifted matrix.
    Householder reflections tridiagonalise the matrix first, so each count takes one stable sweep.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        self.diagonal = []
        self.couplings = [0.0]
        while len(submatrix):
            self.diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self.couplings.append(reflector @ reflector)
            if self.couplings[-1] > np.finfo(float).tiny:
                reflector[0] += np.copysign(np.sqrt(self.couplings[-1]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )

    def above(self, *shifts: float) -> np.ndarray:
        shifts = np.array(shifts)
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for entry, coupling in zip(self.diagonal, self.couplings):
            pivots = entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < 1e-150] = -1e-150
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        return int(-np.diff(self.above(low, high))[0])

    def gap(self, low: float, high: float) -> float:
        """Return a point in a spectral gap. With more bins than eigenvalues, one bin is empty."""
        edges = np.linspace(low, high, self.between(low, high) + 2)
        empty_bin = np.abs(np.diff(self.above(*edges))).argmin()
        return float(edges[empty_bin : empty_bin + 2].mean())


@dataclass(frozen=True)
class FeastSolver:
    """FEAST eigensolver.

    ``band_size`` is the target maximum number of eigenvalues per band, and ``nodes`` is the number
    of quadrature nodes per half contour.
    """

    band_size: int = 4
    nodes: int = 8
    most_passes: int = 40
    seed: int = 0

    def bands(self, counter: EigenvalueCounter, k: int) -> list[SpectralBand]:
        """Return bands covering the ``k`` largest eigenvalues of a matrix with unit trace."""
        bands = []
        pending = [(counter.gap(_MIN_VARIANCE_RATIO / 2, _MIN_VARIANCE_RATIO), 1.25)]
        while pending:
            low, high = pending.pop()
            size = counter.between(low, high)
            radius = (high - low) / 2
            if not size or counter.above(high)[0] >= k:
                continue
            if size <= self.band_size or radius < max(
                _MIN_BAND_WIDTH * high, _MIN_VARIANCE_RATIO
            ):
                bands.append(
                    SpectralBand(
                        low, high, size, counter.between(low - radius, high + radius)
                    )
                )
            else:
                split_point = counter.gap(low + 0.75 * radius, high - 0.75 * radius)
                pending += [(low, split_point), (split_point, high)]
        return bands

    def project(
        self, matrix: np.ndarray, band: SpectralBand, block: np.ndarray
    ) -> np.ndarray:
        """Approximately project a block of vectors onto the band's eigenspace.

        Integrates the resolvent around the band using the trapezoidal rule on a circle. Only the
        upper half of the circle is evaluated, since the lower half is its conjugate.
        """
        centre = (band.high + band.low) / 2
        radius = (band.high - band.low) / 2
        offsets = radius * np.exp(
            1j * np.pi * (np.arange(self.nodes) + 0.5) / self.nodes
        )
        identity = np.eye(len(matrix))
        terms = (
            z * np.linalg.solve((centre + z) * identity - matrix, block)
            for z in offsets
        )
        return sum(terms).real / self.nodes

    def solve(
        self, matrix: np.ndarray, band: SpectralBand
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a band's eigenvalues and eigenvectors (as rows) by projection and Rayleigh-Ritz.

        Expands the subspace if convergence is slow. Raises RuntimeError if it does not converge.
        """
        rng = np.random.default_rng(self.seed)
        block = rng.standard_normal((len(matrix), band.nearby))
        for iteration in range(1, self.most_passes + 1):
            basis = np.linalg.qr(self.project(matrix, band, block)).Q
            values, reduced_vectors = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ reduced_vectors
            residuals = np.linalg.norm(matrix @ block - block * values, axis=0)
            found = (
                (band.low < values)
                & (values < band.high)
                & (residuals < iteration * _RESIDUAL_TOLERANCE)
            )
            if found.sum() == band.size:
                return values[found], block.T[found]
            if iteration % 5 == 0:
                block = np.hstack([block, rng.standard_normal(block.shape)])[
                    :, : len(matrix)
                ]
        raise RuntimeError(
            f"Found {found.sum()} of the {band.size} eigenvalues of a band."
        )

    def largest(
        self, spark: SparkSession, matrix: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` largest positive eigenvalues of a covariance and their eigenvectors.

        Eigenvalues are in descending order, and each band is solved in its own task. Signs are
        normalised so that each eigenvector's largest-magnitude entry is positive.
        """
        trace = matrix.trace()
        if trace <= 0 or not (
            bands := self.bands(EigenvalueCounter(matrix / trace), k)
        ):
            return np.zeros(0), np.zeros((0, len(matrix)))

        def solve_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for band_index in (i for batch in batches for i in batch["id"].to_pylist()):
                values, vectors = self.solve(matrix / trace, bands[band_index])
                yield pa.record_batch(
                    {"value": values * trace, "vector": matrix_to_column(vectors)}
                )

        tasks_df = spark.range(0, len(bands), 1, len(bands))
        eigenpairs = tasks_df.mapInArrow(
            solve_bands, "value double, vector array<double>"
        ).toArrow()
        eigenpairs = eigenpairs.sort_by([("value", "descending")])[:k]
        vectors = column_to_matrix(eigenpairs["vector"])
        max_entries = np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
        )
        return eigenpairs["value"].to_numpy(), vectors * np.sign(max_entries)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model. ``components`` are rows, sorted by descending ``variances``."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1)


def compute_mean_and_covariance(
    vectors: VectorDataset,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and the population covariance (divisor n), centring before multiplying."""
    df = vectors.rows.select("embedding")
    size = vectors.size
    dimensions = vectors.dimensions
    if not size or not dimensions:
        return np.zeros(dimensions), np.zeros((dimensions, dimensions))
    mean = (
        tree_sum(df, lambda batch: column_to_matrix(batch["embedding"]).sum(axis=0))
        / size
    )

    def compute_centred_sums(batch: pa.RecordBatch) -> np.ndarray:
        centred = column_to_matrix(batch["embedding"]) - mean
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    moments = tree_sum(df, compute_centred_sums).reshape(-1, dimensions) / size
    # Any mean remaining after centring is rounding error, so correct both results for it.
    return mean + moments[0], moments[1:] - np.outer(moments[0], moments[0])


def fit_whitening(
    vectors: VectorDataset, num_components: int, solver: FeastSolver = FeastSolver()
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components to the output of ``filter_valid_vectors``.

    Duplicate vectors are counted each time. Zero-variance directions cannot be whitened and are
    excluded, so there are fewer components if the vectors span fewer dimensions, and none if the
    input is empty or constant. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace. Only the covariance is collected; its size is quadratic in the vector dimension.
    """
    mean, covariance = compute_mean_and_covariance(vectors)
    variances, components = solver.largest(
        vectors.rows.sparkSession, covariance, num_components
    )
    return WhiteningModel(mean, components, variances, float(covariance.trace()))


def whiten(vectors: VectorDataset, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` column: the projection onto the components, scaled to unit variance."""
    df = vectors.rows.drop("whitened")
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            whitened = (column_to_matrix(batch["embedding"]) - mean) @ projection
            yield batch.append_column("whitened", matrix_to_column(whitened))

    whitened_field = StructField("whitened", ArrayType(DoubleType()))
    return df.mapInArrow(project, StructType([*df.schema, whitened_field]))


def covariance_identity_error(whitened: VectorDataset) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    _, covariance = compute_mean_and_covariance(whitened)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
