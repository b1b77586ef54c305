"""Radius and nearest-neighbour searches on a point store for a table of places, reading only nearby points.

Each place has a `longitude` and a `latitude`. Its other columns form its key and are passed through
unchanged. Places are deduplicated, and those with invalid coordinates never match.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, rint, struct

from pointlab.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    haversine,
    is_valid_position,
    position,
)
from pointlab.functions.grid import explode_bounding_boxes
from pointlab.functions.planning import quoted_column
from pointlab.operators.joins import lookup_join
from pointlab.operators.ordering import top_n_per_group
from pointlab.operators.viewports import (
    resolve_views,
    covering_windows,
    join_points_to_views,
)
from pointlab.sources.point_store import PointStore
from pointlab.workspace import checkpointed, checkpoint_with_metrics

# Rank distances at millimetre precision so that floating-point error does not break ties.
RANK_PRECISION_DIGITS = 6
# The nearest-neighbour search multiplies its radius by this factor until it finds enough positions.
RADIUS_GROWTH_FACTOR = 5
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


def find_points_near_places(
    store: PointStore, places: DataFrame, radius_km: Column | float
) -> DataFrame:
    """Join stored points to every place within `radius_km`, adding a `place` struct and `distance_km`.

    The radius may be a column of `places`; a null, NaN or negative radius matches nothing. A search circle
    may contain a pole or cross the antimeridian. Stored points with invalid coordinates never match.
    """
    circles = places.filter(is_valid_position()).select(
        _place(places), lit(radius_km).cast("double").alias("radius_km")
    )
    circles = circles.filter("radius_km >= 0 AND NOT isnan(radius_km)").distinct()
    viewports = circles.select(
        struct("*").alias("viewport_id"),
        explode_bounding_boxes(position("place."), col("radius_km")),
        *(lit(1).alias(dim) for dim in ("width", "height")),
    )
    views = checkpointed(resolve_views(viewports, store.extents))
    joined = join_points_to_views(
        store.within(covering_windows(views)), views, ["source"]
    )
    candidates = joined.select("source", *POSITION, "viewport_id.*")
    candidates = candidates.withColumn(
        "distance_km", haversine(position(), position("place."))
    )
    return candidates.filter("distance_km <= radius_km").drop("radius_km")


def catchments(
    store: PointStore, places: DataFrame, radius_km: Column | float
) -> DataFrame:
    """Compute `n_points`, `nearest_km` and `mean_km` for each place and `source` with points within the radius."""
    grouped = find_points_near_places(store, places, radius_km).groupBy(
        "place", "source"
    )
    agg_exprs = {
        "n_points": count("*"),
        "nearest_km": F.min("distance_km"),
        "mean_km": avg("distance_km"),
    }
    stats = grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return stats.select(*_place_key_columns(places), "source", *agg_exprs)


def find_nearest_positions(
    store: PointStore,
    places: DataFrame,
    *,
    k: int = 5,
    max_km: float = 250.0,
    first_km: float = 10.0
) -> DataFrame:
    """Return the `k` nearest stored positions within `max_km` of each place, with `rank`, `distance_km` and `n_points`.

    Points with the same coordinates count as one position across all sources. Ties are broken by
    ascending longitude, then latitude. The radius starts at `first_km` and expands only for places with
    too few matches, so places in dense areas read little data and the result still equals a full scan.
    """
    if not (k >= 1 and max_km >= 0 and first_km > 0):
        raise ValueError("A search needs k >= 1, max_km >= 0 and first_km > 0.")
    pending_places = places.filter(is_valid_position()).select(_place(places))
    radius_km = min(first_km, max_km)
    results = []
    while True:
        nearest = _find_nearest_within_radius(
            store, pending_places.select("place.*"), radius_km, k
        )
        if radius_km == max_km:
            results.append(nearest)
            break
        nearest = checkpointed(nearest)
        # Leave a margin so that no position outside the radius can tie with the k-th neighbour.
        is_confirmed_kth = (col("rank") == k) & (
            col("distance_km") < radius_km - 2 * 10**-RANK_PRECISION_DIGITS
        )
        resolved_places = nearest.filter(is_confirmed_kth).select("place")
        results.append(
            lookup_join(nearest, resolved_places, ["place"], "semi").select(
                nearest.columns
            )
        )
        pending_places, (n_pending,) = checkpoint_with_metrics(
            pending_places.subtract(resolved_places), count("*")
        )
        if not n_pending:
            break
        radius_km = (
            max_km
            if radius_km > HALF_CIRCUMFERENCE_KM
            else min(radius_km * RADIUS_GROWTH_FACTOR, max_km)
        )
    neighbours = reduce(DataFrame.union, results)
    return neighbours.select(
        *_place_key_columns(places), "rank", *POSITION, "distance_km", "n_points"
    )


def count_around_places(
    spark: SparkSession, store_path: str, places_path: str, *, radius_km: float = 50.0
) -> DataFrame:
    """Count the stored points within a radius of each place in a Parquet table, grouped by source."""
    return catchments(
        PointStore(spark, store_path), spark.read.parquet(places_path), radius_km
    )


def find_nearest_to_places(
    spark: SparkSession,
    store_path: str,
    places_path: str,
    *,
    k: int = 5,
    max_km: float = 250.0,
    first_km: float = 10.0
) -> DataFrame:
    """Find the nearest positions in a point store for each place in a Parquet table."""
    places = spark.read.parquet(places_path)
    return find_nearest_positions(
        PointStore(spark, store_path), places, k=k, max_km=max_km, first_km=first_km
    )


def _find_nearest_within_radius(
    store: PointStore, places: DataFrame, radius_km: float, k: int
) -> DataFrame:
    by_position = find_points_near_places(store, places, radius_km).groupBy(
        "place", *POSITION
    )
    positions = by_position.agg(
        F.min("distance_km").alias("distance_km"), count("*").alias("n_points")
    )
    return top_n_per_group(
        positions,
        ["place"],
        [rint(col("distance_km") * 10**RANK_PRECISION_DIGITS), *POSITION],
        k,
        "rank",
    )


def _place(places: DataFrame) -> Column:
    return struct(*map(quoted_column, places.columns)).alias("place")


def _place_key_columns(places: DataFrame) -> list[Column]:
    return [
        col("place")[name].alias(name)
        for name in places.columns
        if name not in POSITION
    ]
