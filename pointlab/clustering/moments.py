"""DataFrame operations for aggregating, merging and summarising cluster moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

MOMENTS = ("n", "sum_lon", "sum_lat", "sumsq_lon", "sumsq_lat")

# A cluster's ellipse is drawn at a tenth of the root mean square of its coordinates.
ELLIPSE_DIVISOR = 10


def moment_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the moments of a group of points."""
    return [
        expr("count(*) AS n"),
        expr("sum(longitude) AS sum_lon"),
        expr("sum(latitude) AS sum_lat"),
        expr("sum(longitude * longitude) AS sumsq_lon"),
        expr("sum(latitude * latitude) AS sumsq_lat"),
    ]


def cluster_moments(
    labelled_df: DataFrame, keys: Sequence[str] = ("label",)
) -> DataFrame:
    """Compute each cluster's moments. With partial aggregation, each task shuffles only one row per cluster."""
    return labelled_df.groupBy(*keys).agg(*moment_aggregates())


def union_moments(
    accumulated_df: DataFrame, batch_df: DataFrame, keys: Sequence[str] = ("label",)
) -> DataFrame:
    """Union two DataFrames of moments without merging them, so a cluster may appear twice."""
    return accumulated_df.select(*keys, *MOMENTS).unionByName(
        batch_df.select(*keys, *MOMENTS)
    )


def merge_moments(moments: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Sum the moments of rows that share the same cluster keys."""
    return moments.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MOMENTS))


def mean_position() -> list[Column]:
    """Return mean `longitude` and `latitude` columns from moments. Longitudes do not wrap at the antimeridian."""
    return [expr("sum_lon / n AS longitude"), expr("sum_lat / n AS latitude")]


def ellipse_size() -> list[Column]:
    """Return `width` and `height` columns for plotting. They reflect distance from the origin rather than spread."""
    return [
        expr(f"sqrt(sumsq_lon / n) / {ELLIPSE_DIVISOR} AS width"),
        expr(f"sqrt(sumsq_lat / n) / {ELLIPSE_DIVISOR} AS height"),
    ]


def standard_deviations() -> list[Column]:
    """Return `std_lon` and `std_lat` columns, clamping negative variances from floating-point cancellation to 0."""
    return [
        expr(
            f"sqrt(greatest(sumsq_{axis} / n - pow(sum_{axis} / n, 2), 0)) AS std_{axis}"
        )
        for axis in ("lon", "lat")
    ]


def summarise_clusters(
    moments: DataFrame, keys: Sequence[str] = ("label",)
) -> DataFrame:
    """Return the point count, centre, ellipse size and standard deviations of each cluster."""
    return moments.select(
        *keys, "n", *mean_position(), *ellipse_size(), *standard_deviations()
    )
