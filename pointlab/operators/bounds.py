"""Coordinate extents and map bounds of point sets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from pointlab.functions.geo import is_valid_position
from pointlab.functions.grid import Extent, extent_aggregates, padded_bounds
from pointlab.workspace import materialize_with_metrics

COMPASS = ("west", "east", "south", "north")


def coordinate_extent(points: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return the minimum and maximum longitude and latitude of each group, or of the whole table."""
    return points.groupBy(*groups).agg(*extent_aggregates())


def compute_map_bounds(points: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return padded, whole-degree bounds for each group, or for the whole table."""
    return coordinate_extent(points, groups).select(
        *groups, *padded_bounds(Extent.of_row())
    )


def measure_extent(points: DataFrame) -> Extent | None:
    """Collect the extent of all points to the driver, or return None if there are no points."""
    extent = Extent(*coordinate_extent(points).first())
    return None if extent.min_lon is None else extent


def store_and_measure_extent(
    points: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Extent | None]:
    """Materialize the points with `store` and compute their extent (see `measure_extent`) in the same pass."""
    stored, bounds = materialize_with_metrics(points, store, *extent_aggregates())
    return stored, None if None in bounds else Extent(*bounds)


def profile_groups(rows: DataFrame, group: str) -> DataFrame:
    """Profile unvalidated rows per group: `n_rows`, plus the count, extent and map bounds of valid positions."""
    validated = rows.select(
        group,
        *(
            when(is_valid_position(), col(name)).alias(name)
            for name in ("longitude", "latitude")
        )
    )
    bound_exprs = [
        bound.alias(name)
        for bound, name in zip(extent_aggregates(), COMPASS, strict=True)
    ]
    profile = validated.groupBy(group).agg(
        count("*").alias("n_rows"), count("latitude").alias("n_points"), *bound_exprs
    )
    return profile.select("*", *padded_bounds(Extent(*map(col, COMPASS))))
