"""Queries that score points, links and device positions against the stored cluster models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pointlab.clustering import moments, reports
from pointlab.clustering.assignment import assign, rank_clusters
from pointlab.clustering.model import Centre, Model, get_centres, load_model
from pointlab.functions.metrics import great_circle
from pointlab.functions.times import calendar_day
from pointlab.operators.devices import cluster_transitions, deduplicate_reports
from pointlab.plans.clustering import (
    update_model_with_batch,
    export_by_cluster,
    export_outlines,
    open_model_table,
)
from pointlab.queries.devices import fixes_by_manufacturer
from pointlab.sources.tables import (
    read_device_fixes,
    read_table,
    read_valid_links,
    read_valid_points,
)
from pointlab.workspace import new_scratch_path


def load_stored_model(spark: SparkSession, data_dir: str, model_name: str) -> Model:
    """Load a model by name from the `cluster_models` table."""
    return load_model(read_table(spark, data_dir, "cluster_models"), model_name)


def load_stored_centres(
    spark: SparkSession, data_dir: str, model_name: str
) -> list[Centre]:
    """Load the cluster centres of the named model."""
    return get_centres(load_stored_model(spark, data_dir, model_name))


def assign_nearest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point a `coarse` cluster and score, and export the results by cluster."""
    points = read_valid_points(spark, data_dir).select(
        "point_id", "latitude", "longitude"
    )
    return export_by_cluster(
        points,
        load_stored_model(spark, data_dir, "coarse"),
        new_scratch_path(spark, "labelled"),
    )


def assign_many_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct device report to a `fine` cluster."""
    labelled = assign(
        read_device_fixes(spark, data_dir), load_stored_centres(spark, data_dir, "fine")
    )
    return deduplicate_reports(labelled, "device_id", "label")


def assign_many_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each link worldwide to a `fine` cluster by great-circle score."""
    labelled = assign(
        read_valid_links(spark, data_dir),
        load_stored_centres(spark, data_dir, "fine"),
        great_circle,
    )
    return labelled.select("link_id", "label", "score")


def mahalanobis_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all `coarse` clusters for each point."""
    ranked = rank_clusters(
        read_valid_points(spark, data_dir),
        load_stored_centres(spark, data_dir, "coarse"),
    )
    return ranked.select("point_id", "label", "score", "choice")


def mahalanobis_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's variance-scaled distance to every `world` cluster."""
    ranked = rank_clusters(
        read_valid_links(spark, data_dir), load_stored_centres(spark, data_dir, "world")
    )
    return ranked.select("link_id", "label", "score")


def great_circle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's great-circle score against every `world` cluster and flag the nearest."""
    ranked = rank_clusters(
        read_valid_links(spark, data_dir),
        load_stored_centres(spark, data_dir, "world"),
        great_circle,
    )
    return ranked.selectExpr("link_id", "label", "score", "choice = 1 AS is_nearest")


def great_circle_cluster_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's great-circle score against every `coarse` cluster."""
    ranked = rank_clusters(
        read_valid_points(spark, data_dir),
        load_stored_centres(spark, data_dir, "coarse"),
        great_circle,
    )
    return ranked.select("point_id", "label", "score")


def cluster_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments of the points assigned to each `coarse` cluster."""
    return moments.cluster_moments(
        assign(
            read_valid_points(spark, data_dir),
            load_stored_centres(spark, data_dir, "coarse"),
        )
    )


def union_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored `coarse` moments with the points' moments, without aggregating."""
    stored_moments = read_table(spark, data_dir, "cluster_models").filter(
        col("model_name") == "coarse"
    )
    return moments.union_moments(stored_moments, cluster_moments(spark, data_dir))


def merge_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the `coarse` model's moments with the points' moments, leaving the stored model unchanged."""
    return moments.merge_moments(union_moments(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each `coarse` cluster's size, centre, ellipse and standard deviation after merging in the points."""
    return moments.summarise_clusters(merge_moments(spark, data_dir))


def cluster_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the `fine` model with all valid points in a writable copy of the model table, and return the copy."""
    table = open_model_table(
        read_table(spark, data_dir, "cluster_models"), new_scratch_path(spark, "models")
    )
    update_model_with_batch(
        table, "fine", read_valid_points(spark, data_dir), batch_id="geo_points"
    )
    return table.read()


def cluster_summary_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics by point set and `coarse` cluster."""
    centres = load_stored_centres(spark, data_dir, "coarse")
    return reports.summary_by_group(
        read_valid_points(spark, data_dir), centres, "point_set"
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device reports that are outliers for every `coarse` cluster."""
    outliers = reports.find_outliers(
        read_device_fixes(spark, data_dir),
        load_stored_centres(spark, data_dir, "coarse"),
    )
    return deduplicate_reports(
        outliers, "device_id", "latitude", "longitude", "label", "score"
    )


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and correct points that only match a `coarse` cluster with latitude and longitude swapped."""
    points = read_table(spark, data_dir, "geo_points")
    return reports.find_swapped_coordinates(
        points, load_stored_centres(spark, data_dir, "coarse")
    )


def cluster_metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the links' `world` cluster assignments across distance metrics."""
    agreement = reports.metric_agreement(
        read_valid_links(spark, data_dir), load_stored_centres(spark, data_dir, "world")
    )
    return agreement.withColumnRenamed("n_points", "n_links")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the points in each `coarse` cluster."""
    return reports.silhouette(
        read_valid_points(spark, data_dir),
        load_stored_centres(spark, data_dir, "coarse"),
    )


def cluster_radius_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise point-to-centre distances in km for each `coarse` cluster."""
    return reports.radius_km(
        read_valid_points(spark, data_dir),
        load_stored_centres(spark, data_dir, "coarse"),
    )


def cluster_representative_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten linked pages nearest to each `world` centre."""
    return reports.representative_links(
        read_valid_links(spark, data_dir), load_stored_centres(spark, data_dir, "world")
    )


def cluster_territory_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the `fine` cluster with the most points in each grid cell."""
    return reports.dominant_cluster_by_cell(
        read_valid_points(spark, data_dir), load_stored_centres(spark, data_dir, "fine")
    )


def cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the outline of each `fine` cluster's points as GeoJSON."""
    model = load_stored_model(spark, data_dir, "fine")
    return export_outlines(
        read_valid_points(spark, data_dir), model, new_scratch_path(spark, "outlines")
    )


def cluster_manufacturer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's share of the reports in each `coarse` cluster."""
    fixes = deduplicate_reports(
        fixes_by_manufacturer(spark, data_dir), "manufacturer", "longitude", "latitude"
    )
    distribution = reports.category_distribution(
        fixes, load_stored_centres(spark, data_dir, "coarse"), "manufacturer"
    )
    return distribution.withColumnRenamed("n_points", "n_fixes")


def cluster_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the `coarse` centres per arrival day, to indicate when to refit the model."""
    day = calendar_day("received_at").alias("arrival_day")
    fixes = deduplicate_reports(
        read_device_fixes(spark, data_dir), day, "longitude", "latitude"
    )
    drift = reports.drift(
        fixes, load_stored_centres(spark, data_dir, "coarse"), "arrival_day"
    )
    return drift.withColumnRenamed("n_points", "n_fixes")


def device_cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device transitions between `fine` clusters."""
    centres = load_stored_centres(spark, data_dir, "fine")
    return cluster_transitions(
        read_device_fixes(spark, data_dir), lambda fixes: assign(fixes, centres)
    )
