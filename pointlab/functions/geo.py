"""Geographic positions and distances.

Throughout the library a position is the two columns `latitude` and `longitude`, in degrees.
Coordinate order varies between files, so coordinates are always passed by name, never as pairs.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

from pointlab.functions.numeric import is_finite

# Mean radius of the Earth, and the length of a kilometre in statute miles.
EARTH_RADIUS_KM = 6371.0
MILES_PER_KM = 0.621371

POSITION = ["longitude", "latitude"]


class Position(NamedTuple):
    """Coordinates as columns or numbers. A cluster or a struct with these fields can be used instead."""

    longitude: Column | float
    latitude: Column | float


def position(prefix: str = "") -> Position:
    """Build a position from the columns `<prefix>longitude` and `<prefix>latitude`."""
    return Position(
        longitude=col(f"{prefix}longitude"), latitude=col(f"{prefix}latitude")
    )


def has_position() -> Column:
    """Check that both coordinates are non-null, without validating their range."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def is_valid_position() -> Column:
    """Check that both coordinates are in range. Null, NaN and infinite values do not pass."""
    return col("latitude").between(-90.0, 90.0) & col("longitude").between(
        -180.0, 180.0
    )


def has_nonzero_coordinates() -> Column:
    """Check that neither coordinate is null or zero, which is what a device sends without a GPS fix."""
    return (col("latitude") != 0.0) & (col("longitude") != 0.0)


def is_valid_fix() -> Column:
    """Check that a device report has in-range, non-zero coordinates."""
    return is_valid_position() & has_nonzero_coordinates()


def haversine(start: Position, end: Position, *, miles: bool = False) -> Column:
    """Return the great-circle distance in kilometres or miles. Null and NaN coordinates propagate."""
    start_lat = lit(start.latitude)
    end_lat = lit(end.latitude)
    dlat = radians(end_lat - start_lat)
    dlon = radians(lit(end.longitude) - start.longitude)
    hav = (
        sin(dlat * 0.5) ** 2
        + cos(radians(start_lat)) * cos(radians(end_lat)) * sin(dlon * 0.5) ** 2
    )
    # Rounding can push `hav` above 1 for antipodal points. Clamping with `least` alone would mask null and NaN.
    half_angle = when(
        is_finite(dlat + dlon), asin(sqrt(least(hav, lit(1.0))))
    ).otherwise(dlat + dlon)
    distance_km = half_angle * (2 * EARTH_RADIUS_KM)
    return distance_km * MILES_PER_KM if miles else distance_km


def cartesian(point: Position, radius: float = EARTH_RADIUS_KM) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z` columns, which are continuous at the poles and the antimeridian."""
    latitude = radians(point.latitude)
    longitude = radians(point.longitude)
    return {
        "x": cos(latitude) * cos(longitude) * radius,
        "y": cos(latitude) * sin(longitude) * radius,
        "z": sin(latitude) * radius,
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
