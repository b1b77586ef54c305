"""Density maps: point counts per grid cell, mapped to colour levels by histogram equalization.

Points are shuffled only as partial counts per cell. All later steps work on the non-empty cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, sequence

from pointlab.functions.grid import CELL, Extent, canvas_cell
from pointlab.operators.bounds import coordinate_extent, measure_extent
from pointlab.operators.joins import lookup_join
from pointlab.operators.spreading import (
    DEFAULT_CROWDING,
    DEFAULT_MAX_RADIUS,
    spread_cells,
)
from pointlab.workspace import checkpointed

# The default map is 500 x 500 cells with 20 colour levels. Device maps are rendered larger.
DEFAULT_SIZE = 500
DEFAULT_LEVELS = 20
DEVICE_MAP_SIZE = 700

WORLD = Extent(min_lon=-180.0, max_lon=180.0, min_lat=-90.0, max_lat=90.0)


def density_grid(
    points: DataFrame,
    width: int = DEFAULT_SIZE,
    height: int = DEFAULT_SIZE,
    *,
    window: Extent | None = None,
    layers: Sequence[str] = (),
) -> DataFrame:
    """Count `n_points` per non-empty cell of a grid over `window`, which defaults to the extent of the points.

    With `layers`, each combination of those columns is counted separately on the same grid.
    """
    if window is None:
        window = measure_extent(points) or WORLD
    else:
        points = points.filter(window.holds_position())
    return points.groupBy(*layers, *canvas_cell(window, width, height)).agg(
        count("*").alias("n_points")
    )


def density_grid_per_group(
    points: DataFrame, group: str, width: int = DEFAULT_SIZE, height: int = DEFAULT_SIZE
) -> DataFrame:
    """Count `n_points` per non-empty cell, using a separate grid over each group's extent."""
    with_extent = lookup_join(
        points.select(group, "longitude", "latitude"),
        coordinate_extent(points, [group]),
        [group],
    )
    return with_extent.groupBy(group, *canvas_cell(Extent.of_row(), width, height)).agg(
        count("*").alias("n_points")
    )


def equalize(
    cells: DataFrame, maps: Sequence[str] = (), levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Add a `level` based on each cell's rank in its map, so a few dense cells do not dominate the colour scale."""
    # Most cells contain one point, so shuffling on the count alone would cause severe skew.
    if maps:
        cells = checkpointed(cells)
        with_levels = lookup_join(
            cells,
            _level_scale(cells, maps, levels).drop("n_cells"),
            [*maps, "n_points"],
        )
    else:
        with_levels = cells.join(
            broadcast(_level_scale(cells, maps, levels).drop("n_cells")), "n_points"
        )
    return with_levels.select(*cells.columns, "level")


def level_legend(
    cells: DataFrame, maps: Sequence[str] = (), levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Return the count range and the cell and point totals for each level that `equalize` would assign."""
    return (
        _level_scale(cells, maps, levels)
        .groupBy(*maps, "level")
        .agg(
            expr("min(n_points) AS min_count"),
            expr("max(n_points) AS max_count"),
            expr("sum(n_cells) AS n_cells"),
            expr("sum(n_cells * n_points) AS n_points"),
        )
    )


def density_map(
    points: DataFrame,
    width: int = DEFAULT_SIZE,
    height: int = DEFAULT_SIZE,
    *,
    window: Extent | None = None,
    crowding: float = DEFAULT_CROWDING,
    max_radius: int = DEFAULT_MAX_RADIUS,
) -> DataFrame:
    """Build a density map over `window` or the points' extent: count, equalize, then spread cells if sparse."""
    cells = equalize(density_grid(points, width, height, window=window))
    return spread_cells(cells, width, height, crowding=crowding, max_radius=max_radius)


def tile_pyramid(
    points: DataFrame, *, max_zoom: int = 6, tile_size: int = DEFAULT_SIZE
) -> DataFrame:
    """Build world grids that double in resolution with each `zoom`, including each cell's tile coordinates.

    Points are counted once, at the maximum zoom, and rolled up. Doubling is exact in floating point,
    so halving a cell's index gives exactly the cell that contains its points at the next lower zoom.
    """
    grid_size = tile_size * 2**max_zoom
    finest_grid = density_grid(points, grid_size, grid_size, window=WORLD)
    with_zoom = finest_grid.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
    ancestor_cols = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}") for axis in CELL
    ]
    tile_cols = [
        expr(f"int(cell_{axis} div {tile_size}) AS tile_{axis}") for axis in "xy"
    ]
    counts = with_zoom.groupBy("zoom", *ancestor_cols).agg(
        F.sum("n_points").alias("n_points")
    )
    return counts.select("zoom", *CELL, *tile_cols, "n_points")


def _level_scale(cells: DataFrame, maps: Sequence[str], levels: int) -> DataFrame:
    """Return the `level` and `n_cells` for each distinct point count.

    N points produce at most sqrt(2N) distinct counts, which bounds the number of rows per map.
    """
    histogram = cells.groupBy(*maps, "n_points").agg(count("*").alias("n_cells"))
    map_window = Window.partitionBy(*maps)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n_cells").over(map_window.orderBy("n_points")),
            "total": F.sum("n_cells").over(map_window),
        }
    )
    return cumulative.select(
        *histogram.columns, expr(f"int(({levels} * up_to - 1) div total) AS level")
    )
