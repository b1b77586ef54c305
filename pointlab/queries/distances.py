"""Geospatial distance and proximity queries."""

from pyspark.sql import DataFrame, SparkSession

from pointlab.clustering.crowds import density_clusters
from pointlab.clustering.moments import mean_position
from pointlab.operators import proximity
from pointlab.sources.tables import read_table, read_valid_links, read_valid_points


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance from the centroid of its point set, in kilometres and miles."""
    distances_df = proximity.distance_from_group_mean(
        read_valid_points(spark, data_dir), "point_set"
    )
    return distances_df.select("point_id", "distance_km", "distance_miles")


def nearest_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest geotagged page within 100 km of each point."""
    pages = read_valid_links(spark, data_dir).filter("link IS NOT NULL")
    return proximity.find_nearest_link(read_valid_points(spark, data_dir), pages)


def links_near_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links and distinct pages within 10, 50 and 250 km of each stored centroid."""
    centroids = read_table(spark, data_dir, "cluster_models").select(
        "model_name", "label", *mean_position()
    )
    return proximity.count_links_within_radii(
        centroids, read_valid_links(spark, data_dir), [10, 50, 250]
    )


def link_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geotagged pages by density (DBSCAN)."""
    return density_clusters(read_valid_links(spark, data_dir), "link_id")
