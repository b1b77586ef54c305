"""Full-batch k-means (Lloyd's algorithm) in the plane or on the sphere.

Each pass assigns the cached points to clusters without a shuffle, then sums them per label.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pointlab.clustering.assignment import assign
from pointlab.clustering.model import (
    CONVERGENCE_THRESHOLD_DEGREES,
    Centre,
    has_converged,
)
from pointlab.functions.geo import Position, cartesian, position
from pointlab.functions.metrics import Metric, planar_squared
from pointlab.workspace import cached, create_small_df

MAX_PASSES = 20
# Approximate rounding error per point when unit vectors cancel out. Up to this length, the direction is undefined.
MIN_RESULTANT_LENGTH = 1e-15


class Refinement(NamedTuple):
    """Final centres, point counts per label from the last pass, number of passes and convergence status."""

    centres: list[Centre]
    counts: dict[int, int]
    n_passes: int
    converged: bool

    def result(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centre."""
        rows = [
            (
                label,
                longitude,
                latitude,
                self.counts.get(label, 0),
                self.n_passes,
                self.converged,
            )
            for label, longitude, latitude, *_ in self.centres
        ]
        schema = "label INT, longitude DOUBLE, latitude DOUBLE, n_points BIGINT, n_rounds INT, converged BOOLEAN"
        return create_small_df(spark, rows, schema)


def refine_in_plane(
    points: DataFrame,
    centres: Sequence[Centre],
    *,
    threshold: float = CONVERGENCE_THRESHOLD_DEGREES,
    max_passes: int = MAX_PASSES
) -> Refinement:
    """Run planar k-means until every centre moves less than `threshold` on both axes."""

    def update_centre(centre: Centre, total: Row) -> Centre:
        return Centre(centre.label, total.longitude / total.n, total.latitude / total.n)

    def is_converged(previous: list[Centre], current: list[Centre]) -> bool:
        return has_converged(previous, current, threshold)

    return _refine(
        points.select("longitude", "latitude"),
        centres,
        planar_squared,
        update_centre,
        is_converged,
        max_passes,
    )


def refine_on_sphere(
    points: DataFrame,
    centres: Sequence[Centre],
    *,
    threshold: float = CONVERGENCE_THRESHOLD_DEGREES,
    max_passes: int = MAX_PASSES
) -> Refinement:
    """Run spherical k-means until every centre moves less than `threshold` degrees of arc.

    Each centre is the direction of the sum of its points' unit vectors, which correctly handles the
    poles and the antimeridian.
    """

    def update_centre(centre: Centre, total: Row) -> Centre:
        if math.hypot(total.x, total.y, total.z) <= MIN_RESULTANT_LENGTH * total.n:
            return centre
        longitude = math.degrees(math.atan2(total.y, total.x))
        latitude = math.degrees(math.atan2(total.z, math.hypot(total.x, total.y)))
        return Centre(centre.label, _wrap_longitude(longitude), latitude)

    def is_converged(previous: list[Centre], current: list[Centre]) -> bool:
        max_chord = 2 * math.sin(math.radians(threshold) / 2)
        return all(
            math.dist(_unit_vector(old), _unit_vector(new)) < max_chord
            for old, new in zip(previous, current)
        )

    vectors = points.select(
        *(
            value.alias(axis)
            for axis, value in cartesian(position(), radius=1.0).items()
        )
    )
    initial_centres = [
        Centre(centre.label, _wrap_longitude(centre.longitude), centre.latitude)
        for centre in centres
    ]
    return _refine(
        vectors,
        initial_centres,
        _chord_squared,
        update_centre,
        is_converged,
        max_passes,
    )


def _refine(
    points: DataFrame,
    centres: Sequence[Centre],
    metric: Metric,
    update_centre: Callable[[Centre, Row], Centre],
    is_converged: Callable[[list[Centre], list[Centre]], bool],
    max_passes: int,
) -> Refinement:
    """Run Lloyd's algorithm. `update_centre` receives a cluster's `n` and column sums; empty clusters are unchanged."""
    agg_exprs = [
        count("*").alias("n"),
        *(F.sum(name).alias(name) for name in points.columns),
    ]
    state = Refinement(list(centres), {}, 0, False)
    with cached(points):
        while state.n_passes < max_passes and not state.converged:
            labelled_df = assign(points, state.centres, metric)
            totals = {
                row.label: row
                for row in labelled_df.groupBy("label").agg(*agg_exprs).collect()
            }
            new_centres = [
                (
                    update_centre(centre, totals[centre.label])
                    if centre.label in totals
                    else centre
                )
                for centre in state.centres
            ]
            counts = {label: total.n for label, total in totals.items()}
            state = Refinement(
                new_centres,
                counts,
                state.n_passes + 1,
                is_converged(state.centres, new_centres),
            )
    return state


def _chord_squared(_: Position, centre: Centre) -> Column:
    """Return squared chord distance from the row's unit vector, a cheaper way to rank by great-circle distance."""
    deltas = [
        col(axis) - value for axis, value in cartesian(centre, radius=1.0).items()
    ]
    return sum(delta * delta for delta in deltas)


def _wrap_longitude(longitude: float) -> float:
    """Wrap a longitude to the range (-180, 180]."""
    return longitude if -180 < longitude <= 180 else 180 - (180 - longitude) % 360


def _unit_vector(centre: Centre) -> tuple[float, float, float]:
    longitude = math.radians(centre.longitude)
    latitude = math.radians(centre.latitude)
    return (
        math.cos(latitude) * math.cos(longitude),
        math.cos(latitude) * math.sin(longitude),
        math.sin(latitude),
    )
