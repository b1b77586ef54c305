"""Summary reports and fit-quality metrics for a stored model applied to a set of points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    least,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from pointlab.clustering.assignment import assign, by_label
from pointlab.clustering.model import OUTLIER_SCORE, Centre
from pointlab.clustering.moments import (
    MOMENTS,
    ellipse_size,
    mean_position,
    moment_aggregates,
)
from pointlab.functions.geo import (
    Position,
    has_position,
    haversine,
    is_valid_position,
    position,
)
from pointlab.functions.grid import CELL, degree_cell
from pointlab.functions.metrics import mahalanobis_squared, planar_squared
from pointlab.operators.ordering import top_n_per_group, rows_at_percentiles
from pointlab.workspace import checkpointed, create_small_df

# Standard deviations below about ten metres are treated as noise.
MIN_REPORTED_STD = 0.0001


def summary_by_group(
    points: DataFrame, centres: Sequence[Centre], group_col: str
) -> DataFrame:
    """Return the moments, centre, ellipse size and standard deviations per `group_col` value and cluster."""
    stddevs = {"std_lon": stddev_pop("longitude"), "std_lat": stddev_pop("latitude")}
    std_exprs = [
        when(std >= MIN_REPORTED_STD, std).otherwise(0.0).alias(name)
        for name, std in stddevs.items()
    ]
    moments_df = (
        assign(points, centres)
        .groupBy(group_col, "label")
        .agg(*moment_aggregates(), *std_exprs)
    )
    return moments_df.select(
        group_col, "label", *MOMENTS, *mean_position(), *ellipse_size(), *stddevs
    )


def find_outliers(
    points: DataFrame, centres: Sequence[Centre], *, max_score: float = OUTLIER_SCORE
) -> DataFrame:
    """Return the points more than `max_score` standard deviations from their nearest cluster."""
    return assign(points, centres).filter(col("score") > max_score)


def find_swapped_coordinates(
    raw_df: DataFrame, centres: Sequence[Centre], *, max_score: float = OUTLIER_SCORE
) -> DataFrame:
    """Return the unvalidated rows that are outliers as given but fit a cluster with latitude and longitude swapped.

    The output contains the corrected position and its `label` and `score`.
    """
    outliers_df = find_outliers(
        raw_df.filter(has_position()), centres, max_score=max_score
    )
    swapped_df = outliers_df.withColumns(
        {"latitude": col("longitude"), "longitude": col("latitude")}
    )
    return assign(swapped_df.filter(is_valid_position()), centres).filter(
        col("score") <= max_score
    )


def metric_agreement(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Count the points for each combination of planar, variance-scaled and great-circle labels."""
    metrics = {
        "planar_label": planar_squared,
        "scaled_label": mahalanobis_squared,
        "sphere_label": haversine,
    }
    for name, metric in metrics.items():
        points = assign(points, centres, metric).withColumnRenamed("label", name)
    return points.groupBy(*metrics).agg(count("*").alias("n_points"))


def silhouette(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Compute each non-empty cluster's mean silhouette coefficient using squared planar distance.

    A point's mean squared distance to a cluster's points is its squared distance to their mean
    plus their variance, so two passes suffice instead of computing all pairwise distances.
    """
    labelled_df = assign(points.select("longitude", "latitude"), centres)
    stats_df = labelled_df.groupBy("label").agg(
        expr("count(*) AS n"),
        expr("avg(longitude) AS longitude"),
        expr("avg(latitude) AS latitude"),
        expr("var_pop(longitude) + var_pop(latitude) AS variance"),
    )
    clusters = stats_df.collect()
    if len(clusters) < 2:
        rows = [(cluster.label, cluster.n, 0.0) for cluster in clusters]
        return create_small_df(
            points.sparkSession, rows, "label INT, n_points BIGINT, silhouette DOUBLE"
        )

    point, label = position(), col("label")
    mean_dists = {
        cluster.label: planar_squared(point, cluster) + cluster.variance
        for cluster in clusters
    }
    intra_dist = coalesce(
        *(
            when(label == cluster_label, dist)
            for cluster_label, dist in mean_dists.items()
        )
    )
    inter_dist = least(
        *(
            when(label != cluster_label, dist)
            for cluster_label, dist in mean_dists.items()
        )
    )
    size = by_label({cluster.label: cluster.n for cluster in clusters})
    dists_df = labelled_df.select(
        "label",
        try_divide(intra_dist * size, size - 1).alias("a"),
        inter_dist.alias("b"),
    )
    return dists_df.groupBy("label").agg(
        expr("count(*) AS n_points"),
        expr("avg(coalesce(try_divide(b - a, greatest(a, b)), 0)) AS silhouette"),
    )


def radius_km(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Return the mean, exact median, exact 95th percentile and maximum point-to-centre distance per cluster."""
    labelled_df = assign(points, centres)
    dists_df = checkpointed(
        labelled_df.select("label", _km_to_centre(centres).alias("km"), "point_id")
    )
    stats_df = dists_df.groupBy("label").agg(
        count("*").alias("n_points"),
        avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    )
    aliases = {50: "median_km", 95: "p95_km"}
    percentile_rows_df = rows_at_percentiles(
        dists_df, ["label"], ["km", "point_id"], list(aliases)
    )
    percentiles_df = percentile_rows_df.groupBy("label").agg(
        *(
            expr(f"max(km) FILTER (WHERE percent = {percent}) AS {alias}")
            for percent, alias in aliases.items()
        )
    )
    return stats_df.join(percentiles_df, "label").select(
        "label", "n_points", "mean_km", *aliases.values(), "max_km"
    )


def representative_links(
    links_df: DataFrame, centres: Sequence[Centre], *, per_cluster: int = 10
) -> DataFrame:
    """Assign links to centres by great-circle distance and return the closest distinct links per cluster."""
    labelled_df = assign(links_df.filter(col("link").isNotNull()), centres, haversine)
    min_dists_df = labelled_df.groupBy("label", "link").agg(
        F.min("score").alias("distance_km")
    )
    ranked_df = top_n_per_group(
        min_dists_df, ["label"], ["distance_km", "link"], per_cluster, "place"
    )
    return ranked_df.select("label", "place", "link", "distance_km")


def dominant_cluster_by_cell(
    points: DataFrame, centres: Sequence[Centre], *, cells_per_degree: int = 4
) -> DataFrame:
    """Return the cluster with the most points in each non-empty grid cell, breaking ties by lowest label."""
    counts_df = (
        assign(points, centres).groupBy(*degree_cell(cells_per_degree), "label").count()
    )
    return counts_df.groupBy(*CELL).agg(
        F.sum("count").alias("n_points"),
        min_by("label", struct(-col("count"), "label")).alias("label"),
        F.max("count").alias("n_in_label"),
        count("*").cast("int").alias("n_labels"),
    )


def category_distribution(
    points: DataFrame, centres: Sequence[Centre], category: str
) -> DataFrame:
    """Return `n_points` per cluster and `category` value, with its `share` of the cluster total."""
    counts_df = checkpointed(
        assign(points, centres)
        .groupBy("label", category)
        .agg(count("*").alias("n_points"))
    )
    totals = dict(counts_df.groupBy("label").sum("n_points").collect())
    return counts_df.withColumn("share", col("n_points") / by_label(totals))


def drift(points: DataFrame, centres: Sequence[Centre], period_col: str) -> DataFrame:
    """Return the mean position per period and cluster, with its distance from the stored centre as `drift_km`."""
    means_df = (
        assign(points, centres)
        .groupBy(period_col, "label")
        .agg(
            count("*").alias("n_points"),
            avg("longitude").alias("longitude"),
            avg("latitude").alias("latitude"),
        )
    )
    return means_df.withColumn("drift_km", _km_to_centre(centres))


def _km_to_centre(centres: Sequence[Centre]) -> Column:
    longitude = by_label({centre.label: centre.longitude for centre in centres})
    latitude = by_label({centre.label: centre.latitude for centre in centres})
    return haversine(position(), Position(longitude=longitude, latitude=latitude))
