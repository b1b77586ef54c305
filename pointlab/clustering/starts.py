"""Centroid initialisation for clustering algorithms that scan the full dataset.

Outliers give k-means many poor local optima, and every restart on the full data would cost
several passes. Restarts therefore run on a fixed-size grid summary, and only the best
initialisation is trained on the full dataset.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, var_pop

from pointlab.functions.grid import canvas_cell
from pointlab.operators.bounds import measure_extent

SUMMARY_SIDE = 128
MAX_SUMMARY_PASSES = 100
# Floating-point sums vary in their last bits between runs. Rounding keeps results reproducible.
STABLE_DECIMALS = 9


class GridSummary(NamedTuple):
    """Point count, mean and covariance matrix of (longitude, latitude) for each non-empty cell."""

    counts: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def summarise_grid(points: DataFrame) -> GridSummary:
    """Aggregate the points into at most `SUMMARY_SIDE` squared grid cells."""
    extent = measure_extent(points)
    if extent is None:
        raise ValueError("There are no points to learn from.")
    cell_stats = points.groupBy(*canvas_cell(extent, SUMMARY_SIDE, SUMMARY_SIDE)).agg(
        count("*"),
        avg("longitude"),
        avg("latitude"),
        var_pop("longitude"),
        covar_pop("longitude", "latitude"),
        var_pop("latitude"),
    )
    stats = np.array(sorted(cell_stats.collect()), dtype=float)[:, 2:].round(
        STABLE_DECIMALS
    )
    return GridSummary(
        stats[:, 0], stats[:, 1:3], stats[:, [3, 4, 4, 5]].reshape(-1, 2, 2)
    )


def propose_centres(
    summary: GridSummary, k: int, *, attempts: int, seed: int
) -> list[np.ndarray]:
    """Run k-means `attempts` times on the summary and return the distinct solutions by ascending cost."""
    rng = np.random.default_rng(seed)
    solutions = {}
    for _ in range(attempts):
        centres = _refine_centres(summary, _init_kmeans_plus_plus(summary, k, rng))
        cost = summary.counts @ squared_distances(summary, centres).min(axis=1)
        solutions.setdefault(float(f"{cost:.9g}"), centres)
    return [solutions[cost] for cost in sorted(solutions)]


def squared_distances(summary: GridSummary, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per cell and one column per centre."""
    delta_lon, delta_lat = (
        summary.means[:, [axis]] - centres[:, axis] for axis in (0, 1)
    )
    return delta_lon * delta_lon + delta_lat * delta_lat


def _init_kmeans_plus_plus(
    summary: GridSummary, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with weighted k-means++ (Arthur and Vassilvitskii, SODA 2007)."""
    chosen: list[int] = []
    weights = summary.counts
    for _ in range(k):
        weights = weights if weights.any() else summary.counts
        chosen.append(rng.choice(len(weights), p=weights / weights.sum()))
        weights = summary.counts * squared_distances(
            summary, summary.means[chosen]
        ).min(axis=1)
    return summary.means[chosen]


def _refine_centres(summary: GridSummary, centres: np.ndarray) -> np.ndarray:
    for _ in range(MAX_SUMMARY_PASSES):
        weights = (
            np.eye(len(centres))[squared_distances(summary, centres).argmin(axis=1)].T
            * summary.counts
        )
        sizes = weights.sum(axis=1, keepdims=True)
        new_centres = np.where(
            sizes > 0, weights @ summary.means / np.maximum(sizes, 1), centres
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
