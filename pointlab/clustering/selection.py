"""Model selection: evaluate mini-batch fits on all points to choose the number of clusters and the seed."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pointlab.clustering.assignment import assign
from pointlab.clustering.minibatch import (
    METRICS,
    Fit,
    FitSettings,
    TooFewPointsError,
    assign_to_fits,
    fit_variants,
)
from pointlab.clustering.model import get_centres
from pointlab.functions.geo import POSITION
from pointlab.functions.metrics import planar_squared
from pointlab.workspace import create_small_df


def compute_costs(points: DataFrame, fits: Sequence[Fit]) -> list[float]:
    """Compute each fit's sum of squared distances from points to their nearest centres, in one pass."""
    if not fits:
        return []
    costs_by_fit = dict(
        assign_to_fits(points, fits, planar_squared)
        .groupBy("fit_no")
        .sum("score")
        .collect()
    )
    return [costs_by_fit[fit_no] for fit_no in range(len(fits))]


def sweep_k(
    points: DataFrame, k_values: Iterable[int], settings: FitSettings = FitSettings()
) -> DataFrame:
    """Fit a model for each `k` with enough points and return its `n_steps`, `converged` and `cost`."""
    fits = fit_variants(points, [replace(settings, k=k) for k in k_values])
    rows = [
        (fit.settings.k, fit.n_steps, fit.converged, cost)
        for fit, cost in zip(fits, compute_costs(points, fits))
    ]
    return create_small_df(
        points.sparkSession, rows, "k INT, n_steps INT, converged BOOLEAN, cost DOUBLE"
    )


def best_of_seeds(
    points: DataFrame, seeds: Iterable[int], settings: FitSettings = FitSettings()
) -> DataFrame:
    """Return the clusters of the lowest-cost fit across `seeds`, with its `seed` and `cost`."""
    fits = _fit_seeds(points, seeds, settings)
    cost, best_fit = min(
        zip(compute_costs(points, fits), fits),
        key=lambda pair: (pair[0], pair[1].settings.seed),
    )
    clusters_df = best_fit.result(points.sparkSession).select(
        "label", "n", "longitude", "latitude"
    )
    return clusters_df.withColumns(
        {"seed": lit(best_fit.settings.seed), "cost": lit(cost)}
    )


def seed_stability(
    points: DataFrame, seeds: Iterable[int], settings: FitSettings = FitSettings()
) -> DataFrame:
    """Compare the cluster assignments from each `seed` with those of the baseline fit from `settings.seed`.

    `agreement` is the adjusted Rand index (Hubert and Arabie, 1985): 1 for identical clusterings up to
    relabelling, and about 0 for unrelated ones. Low values mean the clusters depend heavily on the seed.
    """
    base_fit, *fits = _fit_seeds(points, [settings.seed, *seeds], settings)
    metric = METRICS[settings.metric]
    base_df = assign(points, get_centres(base_fit.model), metric).selectExpr(
        *POSITION, "label AS base_label"
    )
    contingency_tables = np.zeros((len(fits), settings.k, settings.k))
    for *index, n in (
        assign_to_fits(base_df, fits, metric)
        .groupBy("fit_no", "base_label", "label")
        .count()
        .collect()
    ):
        contingency_tables[tuple(index)] = n
    rows = [
        (fit.settings.seed, fit.converged, _adjusted_rand(table))
        for fit, table in zip(fits, contingency_tables)
    ]
    return create_small_df(
        points.sparkSession, rows, "seed INT, converged BOOLEAN, agreement DOUBLE"
    )


def _fit_seeds(
    points: DataFrame, seeds: Iterable[int], settings: FitSettings
) -> list[Fit]:
    fits = fit_variants(points, [replace(settings, seed=seed) for seed in seeds])
    if not fits:
        raise TooFewPointsError(
            f"{settings.k} clusters need {settings.sample_size} points."
        )
    return fits


def _adjusted_rand(contingency: np.ndarray) -> float:
    """Compute the adjusted Rand index from the contingency table of two clusterings."""
    counts = (
        contingency,
        contingency.sum(axis=1),
        contingency.sum(axis=0),
        contingency.sum(),
    )
    shared_pairs, row_pairs, col_pairs, total_pairs = (
        float(np.sum(n * (n - 1) / 2)) for n in counts
    )
    expected = row_pairs * col_pairs / total_pairs
    maximum = (row_pairs + col_pairs) / 2
    return (
        1.0
        if math.isclose(maximum, expected)
        else (shared_pairs - expected) / (maximum - expected)
    )
