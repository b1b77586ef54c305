"""Gaussian mixture model (elliptical clusters, soft assignments) fitted by expectation maximisation (EM).

Each pass is one aggregation of responsibility-weighted moments. The `pyspark.ml` implementation accepts no
initial model and has no variance floor, so it collapses onto the duplicate positions found in location data.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pointlab.clustering.model import ConvergenceError
from pointlab.clustering.starts import (
    GridSummary,
    propose_centres,
    squared_distances,
    summarise_grid,
)
from pointlab.operators.sampling import DEFAULT_SEED
from pointlab.workspace import cached, create_small_df

MIXTURE_SCHEMA = (
    "label INT, weight DOUBLE, longitude DOUBLE, latitude DOUBLE,"
    " var_lon DOUBLE, var_lat DOUBLE, covariance DOUBLE, log_likelihood DOUBLE"
)
MIN_VARIANCE = 1e-4
WEIGHT_TOLERANCE = 0.001
MEAN_TOLERANCE = 0.02
MAX_SUMMARY_PASSES = 100

# Sufficient statistics: each term is weighted by responsibility and summed per component.
_TERMS = (
    "1",
    "longitude",
    "latitude",
    "longitude * longitude",
    "longitude * latitude",
    "latitude * latitude",
)
# Added to every responsibility so that no component ends up with zero weight.
_MIN_MEMBERSHIP = 1e-100


class Mixture(NamedTuple):
    """The weight, (longitude, latitude) mean and covariance matrix of each component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, min_variance: float) -> "Mixture":
        """Estimate the maximum-likelihood mixture from summed `_TERMS`, flooring eigenvalues at `min_variance`."""
        sizes = moments[:, :1]
        means = moments[:, 1:3] / sizes
        covariances = (moments[:, [3, 4, 4, 5]] / sizes).reshape(-1, 2, 2) - means[
            :, :, None
        ] * means[:, None, :]
        eigvals, eigvecs = np.linalg.eigh(covariances)
        # The small margin keeps the floor intact despite rounding when the matrix is reconstructed.
        clipped = np.maximum(eigvals, min_variance * 1.0001)
        return cls(
            sizes[:, 0] / sizes.sum(),
            means,
            (eigvecs * clipped[:, None, :]) @ eigvecs.transpose(0, 2, 1),
        )

    @property
    def log_peaks(self) -> np.ndarray:
        """The log of each weighted component's density at its own mean."""
        return (
            np.log(self.weights / (2 * math.pi))
            - np.linalg.slogdet(self.covariances)[1] / 2
        )

    def is_close_to(self, other: "Mixture") -> bool:
        """Return whether the weights and means match those of `other` within the convergence tolerances."""
        weights_close = np.abs(self.weights - other.weights).max() < WEIGHT_TOLERANCE
        return weights_close and np.abs(self.means - other.means).max() < MEAN_TOLERANCE


class MixtureFit(NamedTuple):
    """A fitted mixture and its mean log-likelihood per point."""

    mixture: Mixture
    log_likelihood: float

    def result(self, spark: SparkSession) -> DataFrame:
        """Return one row per component, labelled from west to east."""
        weights, means, covariances = (values.tolist() for values in self.mixture)
        rows = [
            (label, weight, *mean, cov[0][0], cov[1][1], cov[0][1], self.log_likelihood)
            for label, (mean, weight, cov) in enumerate(
                sorted(zip(means, weights, covariances))
            )
        ]
        return create_small_df(spark, rows, MIXTURE_SCHEMA)


def train_mixture(
    points: DataFrame,
    k: int = 4,
    *,
    seed: int = DEFAULT_SEED,
    min_variance: float = MIN_VARIANCE,
    max_passes: int = 200,
) -> MixtureFit:
    """Fit `k` components to all points, initialised from the highest-likelihood fit to a grid summary.

    Raises `ConvergenceError` if the mixture has not converged after `max_passes`.
    """
    with cached(points.select("longitude", "latitude")) as positions_df:
        next_mixture = _best_start(summarise_grid(positions_df), k, seed, min_variance)
        for _ in range(max_passes):
            mixture = next_mixture
            log_likelihood, moments = _run_expectation_step(positions_df, mixture)
            next_mixture = Mixture.from_moments(moments, min_variance)
            if next_mixture.is_close_to(mixture):
                return MixtureFit(mixture, log_likelihood)
    raise ConvergenceError(
        f"The mixture still changed after {max_passes} passes; allow more with max_passes."
    )


def _run_expectation_step(
    points: DataFrame, mixture: Mixture
) -> tuple[float, np.ndarray]:
    """Compute the mean log-likelihood and each component's responsibility-weighted sums of `_TERMS` in one pass."""
    density_cols = [f"part_{index}" for index in range(len(mixture.weights))]
    components = zip(
        mixture.log_peaks.tolist(),
        mixture.means.tolist(),
        np.linalg.inv(mixture.covariances).tolist(),
    )
    log_densities = [
        f"{_log_density_sql(*params)} AS log_{col}"
        for col, params in zip(density_cols, components)
    ]
    # Scale densities by each point's maximum (log-sum-exp) to avoid underflow for distant outliers.
    densities_df = (
        points.selectExpr("*", *log_densities)
        .selectExpr(
            "*",
            f"array_max(array({', '.join(f'log_{col}' for col in density_cols)})) AS highest",
        )
        .selectExpr(
            "*",
            *(
                f"exp(log_{col} - highest) + {_MIN_MEMBERSHIP}D AS {col}"
                for col in density_cols
            ),
        )
        .selectExpr("*", f"{' + '.join(density_cols)} AS total")
    )
    sum_exprs = [
        f"sum({col} / total * {term})" for col in density_cols for term in _TERMS
    ]
    log_likelihood, *moments = densities_df.selectExpr(
        "avg(highest + ln(total))", *sum_exprs
    ).first()
    return log_likelihood, np.reshape(moments, (len(density_cols), len(_TERMS)))


def _log_density_sql(
    log_peak: float, mean: list[float], precision: list[list[float]]
) -> str:
    dx = f"(longitude - ({mean[0]!r}D))"
    dy = f"(latitude - ({mean[1]!r}D))"
    (precision_xx, precision_xy), (_, precision_yy) = precision
    diagonal_terms = (
        f"({precision_xx!r}D) * {dx} * {dx} + ({precision_yy!r}D) * {dy} * {dy}"
    )
    return (
        f"({log_peak!r}D) - ({diagonal_terms}) / 2 - ({precision_xy!r}D) * {dx} * {dy}"
    )


def _best_start(
    summary: GridSummary, k: int, seed: int, min_variance: float
) -> Mixture:
    """Select the best k-means initialisation, trying `k` clusters and `k - 1` plus a broad outlier component."""
    candidates = []
    for n_clusters in sorted({k, max(k - 1, 1)}):
        for centres in propose_centres(summary, n_clusters, attempts=12, seed=seed)[:4]:
            responsibilities = np.eye(k)[
                squared_distances(summary, centres).argmin(axis=1)
            ]
            responsibilities[:, n_clusters:] = 0.01
            candidates.append(responsibilities)
    fits = [
        _fit_summary(summary, responsibilities, min_variance)
        for responsibilities in candidates
    ]
    return max(fits, key=lambda fit: fit.log_likelihood).mixture


def _fit_summary(
    summary: GridSummary, responsibilities: np.ndarray, min_variance: float
) -> MixtureFit:
    """Run EM with responsibilities shared within each grid cell (Verbeek, Nunnink and Vlassis, DMKD 2006)."""
    products = (
        summary.covariances + summary.means[:, :, None] * summary.means[:, None, :]
    ).reshape(-1, 4)
    terms = np.column_stack(
        [np.ones(len(products)), summary.means, products[:, [0, 1, 3]]]
    )
    log_likelihood = -math.inf
    for _ in range(MAX_SUMMARY_PASSES):
        mixture = Mixture.from_moments(
            (responsibilities + _MIN_MEMBERSHIP).T * summary.counts @ terms,
            min_variance,
        )
        precisions = np.linalg.inv(mixture.covariances)
        prec_means = np.einsum("kij,kj->ki", precisions, mixture.means)
        sq_dists = (
            products @ precisions.reshape(-1, 4).T
            - 2 * summary.means @ prec_means.T
            + (prec_means * mixture.means).sum(1)
        )
        weighted_log_densities = mixture.log_peaks - sq_dists / 2
        log_totals = np.logaddexp.reduce(weighted_log_densities, axis=1)
        responsibilities = np.exp(weighted_log_densities - log_totals[:, None])
        previous = log_likelihood
        log_likelihood = float(np.average(log_totals, weights=summary.counts))
        if log_likelihood - previous < 1e-7:
            break
    return MixtureFit(mixture, log_likelihood)
