"""Queries for fitting clustering models."""

from pyspark.sql import DataFrame, SparkSession

from pointlab.clustering import full_batch, kmeans, minibatch, selection
from pointlab.clustering.discovery import discover_clusters
from pointlab.clustering.hierarchy import branch_path, train_hierarchy
from pointlab.clustering.minibatch import FitSettings
from pointlab.clustering.mixture import train_mixture
from pointlab.clustering.per_set import fit_each_set
from pointlab.operators import sampling
from pointlab.plans.clustering import (
    fit_and_label,
    fit_files,
    fit_resumably,
    fit_with_history,
    read_fit_input,
)
from pointlab.queries.scoring import load_stored_centres
from pointlab.sources.files import write_table
from pointlab.sources.points import filter_point_lines, parse_csv_points
from pointlab.sources.tables import (
    read_device_fixes,
    read_table,
    table_path,
    read_valid_links,
    read_valid_points,
)
from pointlab.workspace import cached, new_scratch_path

POINT_LINES_TABLE = "point_csv_lines"


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mini-batch k-means (k=4) on the point CSV files."""
    return fit_files(spark, table_path(data_dir, POINT_LINES_TABLE))


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the point CSV files and read every iteration back from the JSON history."""
    return fit_with_history(
        spark,
        table_path(data_dir, POINT_LINES_TABLE),
        new_scratch_path(spark, "history"),
    )


def kmeans_fit_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the point CSV files, save the model, and label each point's line with its cluster."""
    return fit_and_label(
        spark,
        table_path(data_dir, POINT_LINES_TABLE),
        new_scratch_path(spark, "fitted"),
    )


def kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the point CSV files for one step, resume the fit, and return the checkpointed states."""
    input_path = table_path(data_dir, POINT_LINES_TABLE)
    checkpoint_path = new_scratch_path(spark, "fit-states")
    fit_resumably(spark, input_path, checkpoint_path, settings=FitSettings(max_steps=1))
    return fit_resumably(spark, input_path, checkpoint_path)


def seed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial cluster moments for the point CSV files."""
    return _get_model_state_after(spark, data_dir, steps=0)


def minibatch_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster moments for the point CSV files after the first mini-batch."""
    return _get_model_state_after(spark, data_dir, steps=1)


def device_location_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=4) on device locations read directly from the raw logs."""
    return fit_files(
        spark, table_path(data_dir, "device_log_lines"), file_format="device_logs"
    )


def link_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=4) on the worldwide link files."""
    return fit_files(spark, table_path(data_dir, "link_lines"), file_format="links")


def kmeans_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=4) on the points using variance-scaled great-circle distance."""
    return minibatch.fit(
        read_valid_points(spark, data_dir), FitSettings(metric="great_circle")
    ).result(spark)


def kmeans_per_point_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=4) per point set. Sets with too few points are recorded in a separate table."""
    fit_results = fit_each_set(read_table(spark, data_dir, "geo_points"))
    write_table(fit_results.too_small, new_scratch_path(spark, "sets-too-small"))
    return fit_results.clusters


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost for each k from 2 to 8."""
    return selection.sweep_k(read_valid_points(spark, data_dir), range(2, 9))


def kmeans_best_of_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost fit across eight random seeds."""
    with cached(read_valid_points(spark, data_dir).drop("point_set")) as points:
        return selection.best_of_seeds(points, range(42, 50))


def kmeans_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster assignment agreement between the default seed and seven other seeds."""
    with cached(read_valid_points(spark, data_dir).drop("point_set")) as points:
        return selection.seed_stability(points, range(43, 50))


def kmeans_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the `fine` model's centroids with full-batch k-means on all points."""
    initial_centroids = load_stored_centres(spark, data_dir, "fine")
    return full_batch.refine_in_plane(
        read_valid_points(spark, data_dir), initial_centroids
    ).result(spark)


def kmeans_spherical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the `world` model's centroids with spherical k-means on all links."""
    refined_fit = full_batch.refine_on_sphere(
        read_valid_links(spark, data_dir), load_stored_centres(spark, data_dir, "world")
    )
    return refined_fit.result(spark).withColumnRenamed("n_points", "n_links")


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of eight points from each point set."""
    sample_df = sampling.seeded_sample(
        read_valid_points(spark, data_dir), 8, groups=["point_set"]
    )
    return sample_df.select("point_set", "draw", "point_id", "latitude", "longitude")


def stride_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full mini-batch schedule for the uploaded points."""
    schedule = sampling.stride_batches(read_valid_points(spark, data_dir))
    return schedule.select("point_id", "file_name", "file_position", "batch")


def stride_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mini-batch index of each scheduled point in the point CSV files."""
    points = filter_point_lines(
        parse_csv_points(read_table(spark, data_dir, POINT_LINES_TABLE))
    )
    schedule = sampling.stride_batches(points.withColumnRenamed("line_id", "point_id"))
    return schedule.selectExpr("batch", "point_id AS line_id", "latitude", "longitude")


def learned_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train k-means (k=4) on all points, then save, reload and score the centroids."""
    points = read_valid_points(spark, data_dir)
    model_path = new_scratch_path(spark, "kmeans-model")
    kmeans.save_centres(spark, kmeans.train_kmeans(points), model_path)
    return kmeans.score_kmeans(points, kmeans.load_centres(spark, model_path))


def learned_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-component, full-covariance Gaussian mixture on the points."""
    return train_mixture(read_valid_points(spark, data_dir)).result(spark)


def learned_cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's branch path in a hierarchical clustering with 16 clusters."""
    points = read_valid_points(spark, data_dir)
    return points.select("point_id", branch_path(train_hierarchy(points)))


def one_pass_cluster_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters and outliers in a single pass over all device locations."""
    return discover_clusters(read_device_fixes(spark, data_dir))


def _get_model_state_after(spark: SparkSession, data_dir: str, steps: int) -> DataFrame:
    fit = read_fit_input(
        spark, table_path(data_dir, POINT_LINES_TABLE), FitSettings(max_steps=steps)
    ).fit()
    return fit.history(spark, [fit.n_steps]).drop("iteration")
