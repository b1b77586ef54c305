"""Bounding boxes and grid cell assignment."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    degrees,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    radians,
    sin,
    struct,
    when,
)

from pointlab.functions.geo import EARTH_RADIUS_KM, Position

CELL = ("cell_x", "cell_y")
NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
# Padding in degrees for a circle's bounding box, well above any rounding error in a distance.
CIRCLE_MARGIN = 1e-6


class Extent(NamedTuple):
    """A bounding box with inclusive bounds, given as numbers or as columns."""

    min_lon: Column | float
    max_lon: Column | float
    min_lat: Column | float
    max_lat: Column | float

    @classmethod
    def of_row(cls) -> "Extent":
        """Build a per-row extent from the columns named after these fields."""
        return cls(*map(col, cls._fields))

    def holds_position(self) -> Column:
        """Check whether the row's position is inside the extent, edges included."""
        lon_in_range = col("longitude").between(self.min_lon, self.max_lon)
        return lon_in_range & col("latitude").between(self.min_lat, self.max_lat)

    def contains(self, other: "Extent") -> bool:
        """Check whether this extent fully contains another. Both must have numeric bounds."""
        lon_in_range = self.min_lon <= other.min_lon and other.max_lon <= self.max_lon
        return (
            lon_in_range
            and self.min_lat <= other.min_lat
            and other.max_lat <= self.max_lat
        )


MAINLAND = Extent(min_lon=-125.0, max_lon=-67.0, min_lat=23.0, max_lat=50.0)


def extent_aggregates(prefix: str = "") -> list[Column]:
    """Return aggregates for the exact extent of a group of positions, whose columns may have a `prefix`."""
    return [
        F.min(f"{prefix}longitude").alias("min_lon"),
        F.max(f"{prefix}longitude").alias("max_lon"),
        F.min(f"{prefix}latitude").alias("min_lat"),
        F.max(f"{prefix}latitude").alias("max_lat"),
    ]


def hull_aggregates() -> list[Column]:
    """Return aggregates for the minimum bounding box of a group's per-row extents."""
    return [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in Extent._fields
    ]


def bounding_boxes(centre: Position, radius_km: float) -> list[Extent]:
    """Return the bounding box of a circle on the globe, split in two if it crosses the antimeridian."""
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM) + CIRCLE_MARGIN
    south = max(centre.latitude - radius_deg, -90.0)
    north = min(centre.latitude + radius_deg, 90.0)
    if abs(centre.latitude) + radius_deg >= 90:
        return [Extent(-180.0, 180.0, south, north)]
    dlon = math.degrees(
        math.asin(
            min(
                math.sin(math.radians(radius_deg))
                / math.cos(math.radians(centre.latitude)),
                1,
            )
        )
    )
    centre_lons = (centre.longitude + offset for offset in (-360, 0, 360))
    lon_ranges = (
        (max(lon - dlon, -180.0), min(lon + dlon, 180.0)) for lon in centre_lons
    )
    return [
        Extent(west, east, south, north) for west, east in lon_ranges if west <= east
    ]


def explode_bounding_boxes(centre: Position, radius_km: Column) -> Column:
    """Explode each row into the `bounding_boxes` of its circle, as the columns of an `Extent`."""
    radius_deg = degrees(radius_km / EARTH_RADIUS_KM) + CIRCLE_MARGIN
    south = greatest(centre.latitude - radius_deg, lit(-90.0))
    north = least(centre.latitude + radius_deg, lit(90.0))
    dlon = degrees(
        asin(least(sin(radians(radius_deg)) / cos(radians(centre.latitude)), lit(1.0)))
    )

    def make_box(west: Column, east: Column) -> Column:
        bounds = greatest(west, lit(-180.0)), least(east, lit(180.0)), south, north
        return struct(
            *(bound.alias(name) for bound, name in zip(bounds, Extent._fields))
        )

    centre_lons = (centre.longitude + offset for offset in (-360, 0, 360))
    shifted_boxes = array(*(make_box(lon - dlon, lon + dlon) for lon in centre_lons))
    polar_boxes = when(
        F.abs(centre.latitude) + radius_deg >= 90,
        array(make_box(lit(-180.0), lit(180.0))),
    )
    return inline(
        polar_boxes.otherwise(
            F.filter(shifted_boxes, lambda box: box.min_lon <= box.max_lon)
        )
    )


def padded_bounds(extent: Extent) -> list[Column]:
    """Return whole-degree plot bounds, each truncated toward zero and then padded by one degree."""
    return [
        (lit(extent.min_lon).cast("int") - 1).alias("min_long"),
        (lit(extent.max_lon).cast("int") + 1).alias("max_long"),
        (lit(extent.min_lat).cast("int") - 1).alias("min_lat"),
        (lit(extent.max_lat).cast("int") + 1).alias("max_lat"),
    ]


def canvas_cell(
    extent: Extent, width: Column | int, height: Column | int
) -> list[Column]:
    """Return the row's cell in a `width` by `height` grid over `extent`. The last cells include the upper edges."""
    return [
        _cell_index(col("longitude"), extent.min_lon, extent.max_lon, width).alias(
            "cell_x"
        ),
        _cell_index(col("latitude"), extent.min_lat, extent.max_lat, height).alias(
            "cell_y"
        ),
    ]


def is_undivided(
    box: Extent, extent: Extent, width: Column | int, height: Column | int
) -> Column:
    """Check whether `box`, given as columns, is disjoint from the grid over `extent` or fits in one `canvas_cell`.

    The cell index is monotonic in the coordinate even with rounding, so checking two corners is sufficient.
    """

    def check_axis(
        start: Column, end: Column, low: Column, high: Column, n_cells: Column | int
    ) -> tuple[Column, Column]:
        same_cell = _cell_index(start, low, high, n_cells) == _cell_index(
            end, low, high, n_cells
        )
        return (end < low) | (start > high), when(
            (start >= low) & (end <= high), same_cell
        ).otherwise(False)

    disjoint_x, in_one_column = check_axis(*box[:2], *extent[:2], width)
    disjoint_y, in_one_row = check_axis(*box[2:], *extent[2:], height)
    return disjoint_x | disjoint_y | (in_one_column & in_one_row)


def degree_cell(cells_per_degree: int) -> list[Column]:
    """Return the row's cell in a global grid whose origin is at latitude 0, longitude 0."""
    return [
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
    ]


def explode_offsets(offsets: list[tuple[int, int]]) -> Column:
    """Explode each row into one row per offset, with the columns `dx` and `dy`."""
    structs_sql = ", ".join(f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in offsets)
    return inline(expr(f"array({structs_sql})"))


def _cell_index(
    value: Column, low: Column | float, high: Column | float, n_cells: Column | int
) -> Column:
    span = lit(high) - low
    cell = least(floor((value - low) * n_cells / span), lit(n_cells - 1))
    return when(span == 0, 0).otherwise(cell).cast("int")
