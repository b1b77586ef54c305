"""Compute density grids for many pan and zoom requests in a single pass over the points."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
)

from pointlab.functions.grid import Extent, canvas_cell, hull_aggregates, is_undivided
from pointlab.functions.numeric import is_finite
from pointlab.functions.planning import json_literal
from pointlab.operators.bounds import measure_extent
from pointlab.operators.density import WORLD, equalize
from pointlab.operators.joins import lookup_join

# Tile size in degrees is TILE_BASE ** exponent, where exponent >= MIN_TILE_EXPONENT.
TILE_BASE = 8
MIN_TILE_EXPONENT = -4
# Beyond this many windows the filter is no longer useful, so they are merged by the grid patch of their minimum corner.
MAX_WINDOWS = 256
PATCH_DEGREES = 30

_SOURCE_EXTENTS = f"ARRAY<STRUCT<source STRING, data STRUCT<{', '.join(f'{name} DOUBLE' for name in Extent._fields)}>>>"


def viewport_densities(
    points: DataFrame, viewports: DataFrame, extent: Extent | None = None
) -> DataFrame:
    """Return an equalised density grid per viewport. Pass the points' `extent` to avoid recomputing it.

    A null bound defaults to the corresponding bound of the data. Viewports with non-finite bounds,
    inverted bounds or no cells produce no rows.
    """
    extent = extent or measure_extent(points) or WORLD
    return densities_in_views(points, resolve_views(viewports, {"points": extent}))


def resolve_views(viewports: DataFrame, extents: Mapping[str, Extent]) -> DataFrame:
    """Return one view for each valid viewport and each `source` whose extent it overlaps.

    Each view has its null bounds filled in, the intersection in `seen_*`, and its tile size `exponent`.
    """
    sources = [
        {"source": source, "data": extent._asdict()}
        for source, extent in extents.items()
    ]
    views = viewports.select("viewport_id", *Extent._fields, "width", "height")
    views = views.select("*", inline(json_literal(sources, _SOURCE_EXTENTS)))
    views = views.withColumns(
        {name: coalesce(name, f"data.{name}") for name in Extent._fields}
    )
    valid = views.filter(forall(array(*Extent._fields), is_finite)).filter(
        "width >= 1 AND height >= 1"
    )
    intersection = {
        f"seen_{name}": (greatest if name.startswith("min") else least)(
            name, f"data.{name}"
        )
        for name in Extent._fields
    }
    overlapping = valid.withColumns(intersection).filter(
        "seen_min_lon <= seen_max_lon AND seen_min_lat <= seen_max_lat"
    )
    span = expr(
        "least(greatest(seen_max_lon - seen_min_lon, seen_max_lat - seen_min_lat), 1e308)"
    )
    exponent = greatest(ceil(log(float(TILE_BASE), span)), lit(MIN_TILE_EXPONENT))
    return overlapping.withColumn("exponent", exponent.cast("int")).drop("data")


def covering_windows(views: DataFrame) -> dict[str, list[Extent]]:
    """Return a bounded number of windows per source that together cover all its views from `resolve_views`."""
    extents = views.select(
        "source", *(col(f"seen_{name}").alias(name) for name in Extent._fields)
    )
    if len(rows := extents.take(MAX_WINDOWS + 1)) > MAX_WINDOWS:
        corner = (
            least(greatest(name, lit(-180)), lit(180))
            for name in ("min_lon", "min_lat")
        )
        rows = extents.groupBy(
            "source", *(floor(coord / PATCH_DEGREES) for coord in corner)
        ).agg(*hull_aggregates())
        rows = rows.select(extents.columns).collect()
    windows = defaultdict(list)
    # Sort so that a nested window, such as a zoomed-in view, comes after any window that contains it.
    for source, *bounds in sorted(
        rows, key=lambda row: (row.min_lon, -row.max_lon, row.min_lat, -row.max_lat)
    ):
        if not any(window.contains(Extent(*bounds)) for window in windows[source]):
            windows[source].append(Extent(*bounds))
    return windows


def can_collapse_to_point(views: DataFrame) -> Column:
    """Return whether all points in a row's extent are indistinguishable in every resolved view of its `source`.

    With more than `MAX_WINDOWS` views, this is true only if the extent is a single point.
    """
    extent = Extent.of_row()
    grids = views.select("source", *Extent._fields, "width", "height")
    if len(rows := grids.take(MAX_WINDOWS + 1)) > MAX_WINDOWS:
        return (extent.min_lon == extent.max_lon) & (extent.min_lat == extent.max_lat)

    def is_collapsible(view: Column) -> Column:
        window = Extent(*(view[name] for name in Extent._fields))
        return (view.source != col("source")) | is_undivided(
            extent, window, view.width, view.height
        )

    views_literal = json_literal(
        [row.asDict() for row in rows], f"ARRAY<{grids.schema.simpleString()}>"
    )
    return forall(views_literal, is_collapsible)


def densities_in_views(
    points: DataFrame,
    views: DataFrame,
    layers: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return an equalised density grid for each view from `resolve_views`, matching points on the `layers` columns.

    If a `weight` column is given, each row counts as that many points.
    """
    n_points = (col(weight) if weight else lit(1)).alias("n_points")
    joined = join_points_to_views(
        points.select(*layers, "longitude", "latitude", n_points), views, layers
    )
    grid_keys = [*layers, "viewport_id"]
    cells = joined.groupBy(
        *grid_keys, *canvas_cell(Extent.of_row(), col("width"), col("height"))
    )
    return equalize(cells.agg(F.sum("n_points").alias("n_points")), grid_keys)


def join_points_to_views(
    points: DataFrame, views: DataFrame, layers: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every view from `resolve_views` that contains it and matches on the `layers` columns.

    This is an equi-join on map tiles. Each view uses the smallest tile size at least as large as the
    view, so it overlaps at most four tiles, and each point probes one tile per size in use.
    """
    tiles = views
    for tile_column, axis in (("tile_x", "lon"), ("tile_y", "lat")):
        tiles = tiles.withColumn(
            tile_column,
            explode(sequence(_tile(f"seen_min_{axis}"), _tile(f"seen_max_{axis}"))),
        )
    join_keys = [*layers, "exponent", "tile_x", "tile_y"]
    exponents = lit(
        [row.exponent for row in views.select("exponent").distinct().collect()]
    ).cast("array<int>")
    probes = points.select("*", explode(exponents).alias("exponent"))
    probes = probes.withColumns(
        {"tile_x": _tile("longitude"), "tile_y": _tile("latitude")}
    )
    joined = lookup_join(
        probes,
        tiles.select(*join_keys, "viewport_id", *Extent._fields, "width", "height"),
        join_keys,
    )
    return joined.filter(Extent.of_row().holds_position())


def _tile(coordinate: str) -> Column:
    return expr(f"floor({coordinate} / pow({TILE_BASE}, exponent))")
