"""Full-batch k-means, used to train persisted models and as a baseline for the mini-batch fit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pointlab.clustering.assignment import assign
from pointlab.clustering.model import (
    MAX_CLUSTERS,
    Centre,
    ConvergenceError,
    has_converged,
)
from pointlab.clustering.starts import STABLE_DECIMALS, propose_centres, summarise_grid
from pointlab.functions.metrics import planar_squared
from pointlab.operators.sampling import DEFAULT_SEED
from pointlab.sources.files import write_table
from pointlab.workspace import cached, collect_at_most, create_small_df

CENTRES_SCHEMA = "label INT, longitude DOUBLE, latitude DOUBLE"


def train_kmeans(
    points: DataFrame,
    k: int = 4,
    *,
    seed: int = DEFAULT_SEED,
    attempts: int = 64,
    threshold: float = 0.01,
    max_passes: int = 100,
) -> list[Centre]:
    """Fit `k` centres, labelled from west to east. No cluster is empty given at least `k` distinct positions.

    Raises `ConvergenceError` if any centre still moves by `threshold` or more after `max_passes`.
    """
    with cached(points.select("longitude", "latitude")) as positions_df:
        initial_centres = propose_centres(
            summarise_grid(positions_df), k, attempts=attempts, seed=seed
        )[0]
        centres = _label_west_to_east(initial_centres.tolist())
        for _ in range(max_passes):
            previous_centres = centres
            centres, any_reinitialised = _update_centres(
                _members(positions_df, centres), k
            )
            if not any_reinitialised and has_converged(
                previous_centres, centres, threshold
            ):
                return centres
    raise ConvergenceError(
        f"The centres still moved after {max_passes} passes; allow more with max_passes."
    )


def score_kmeans(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Return each centre with its `n_points` and `cost`, the within-cluster sum of squared distances."""
    totals = assign(points, centres, planar_squared).groupBy("label")
    totals = totals.agg(count("*").alias("n_points"), F.sum("score").alias("cost"))
    return (
        _centres_to_df(points.sparkSession, centres)
        .join(totals, "label", "left")
        .fillna(0, ["n_points", "cost"])
    )


def save_centres(
    spark: SparkSession,
    centres: Sequence[Centre],
    path: str,
    *,
    overwrite: bool = False,
) -> None:
    """Save a model as a Parquet table."""
    write_table(_centres_to_df(spark, centres).coalesce(1), path, overwrite=overwrite)


def load_centres(spark: SparkSession, path: str) -> list[Centre]:
    """Load a model written by `save_centres`."""
    rows = collect_at_most(
        spark.read.schema(CENTRES_SCHEMA).parquet(path),
        MAX_CLUSTERS,
        "centres in one model",
    )
    return sorted(Centre(*row) for row in rows)


def _centres_to_df(spark: SparkSession, centres: Sequence[Centre]) -> DataFrame:
    return create_small_df(
        spark, [(c.label, c.longitude, c.latitude) for c in centres], CENTRES_SCHEMA
    )


def _label_west_to_east(positions: Sequence[Sequence[float]]) -> list[Centre]:
    return [
        Centre(label, *position) for label, position in enumerate(sorted(positions))
    ]


def _members(points: DataFrame, centres: Sequence[Centre]) -> list[Row]:
    """Collect the mean, scatter (sum of squared deviations) and farthest point of each non-empty cluster."""
    by_cluster = assign(points, centres, planar_squared).groupBy("label")
    return sorted(
        by_cluster.agg(
            expr("avg(longitude) AS longitude"),
            expr("avg(latitude) AS latitude"),
            expr("count(*) * (var_pop(longitude) + var_pop(latitude)) AS scatter"),
            expr("max_by(longitude, score) AS far_longitude"),
            expr("max_by(latitude, score) AS far_latitude"),
        ).collect()
    )


def _update_centres(cluster_stats: Sequence[Row], k: int) -> tuple[list[Centre], bool]:
    """Move each centre to its cluster mean, and report whether any empty cluster was reinitialised.

    Empty clusters are reinitialised at the farthest points of the clusters with the highest scatter. If no cluster
    can be split, there are fewer than `k` distinct positions, so the extra centres duplicate another and stay empty.
    """
    means = [
        (round(row.longitude, STABLE_DECIMALS), round(row.latitude, STABLE_DECIMALS))
        for row in cluster_stats
    ]
    splittable = sorted(
        (row for row in cluster_stats if row.scatter > 0), key=lambda row: -row.scatter
    )
    reinitialised = [
        (row.far_longitude, row.far_latitude) for row in splittable[: k - len(means)]
    ]
    padding = [means[0]] * (k - len(means) - len(reinitialised))
    return _label_west_to_east(means + reinitialised + padding), bool(reinitialised)
