"""Point-to-cluster distance metrics.

A metric takes a point (`longitude`, `latitude`) and a cluster (the same, plus `var_lon` and
`var_lat` if the metric scales by variance). The cluster may be a Python object or a struct column.
The squared variants rank clusters in the same order as their square roots.
"""

from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from pointlab.functions.geo import EARTH_RADIUS_KM, Position

Metric = Callable[[Position, Any], Column]


def planar_squared(point: Position, cluster: Any) -> Column:
    """Return the squared Euclidean distance in degrees, without wrapping at the antimeridian."""
    dlon = point.longitude - cluster.longitude
    dlat = point.latitude - cluster.latitude
    return dlon * dlon + dlat * dlat


def mahalanobis_squared(point: Position, cluster: Any) -> Column:
    """Return the squared distance with each axis divided by the cluster's variance, which favours wide clusters."""
    dlon = point.longitude - cluster.longitude
    dlat = point.latitude - cluster.latitude
    return dlon * dlon / cluster.var_lon + dlat * dlat / cluster.var_lat


def mahalanobis(point: Position, cluster: Any) -> Column:
    """Return the distance from the cluster's mean in standard deviations."""
    return sqrt(mahalanobis_squared(point, cluster))


def great_circle_squared(
    point: Position, cluster: Any, maths: ModuleType = F
) -> Column:
    """Divide each axis's distance to the mean, in kilometres, by its variance and sum the squares.

    Both distances use the haversine formula, simplified for two points that share a coordinate.
    Pass NumPy as `maths` to evaluate a point whose coordinates are arrays.
    """
    half_dlon = maths.radians(point.longitude - cluster.longitude) * 0.5
    east_km = maths.asin(
        maths.cos(maths.radians(point.latitude)) * maths.sin(half_dlon)
    ) * (2 * EARTH_RADIUS_KM)
    north_km = maths.radians(point.latitude - cluster.latitude) * EARTH_RADIUS_KM
    return (east_km / cluster.var_lon) ** 2 + (north_km / cluster.var_lat) ** 2


def great_circle(point: Position, cluster: Any) -> Column:
    """Return a variance-scaled great-circle score. Its unit is km per square degree, so use it only for ranking."""
    return sqrt(great_circle_squared(point, cluster))
