"""Dilate the cells of a sparse grid into discs, choosing a radius that limits overlap."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from pointlab.functions.grid import CELL, NEIGHBOURS, explode_offsets
from pointlab.workspace import checkpoint_with_metrics

# By default, the radius is capped at 4 cells and at most 20% of discs may be close to another disc.
DEFAULT_CROWDING = 0.2
DEFAULT_MAX_RADIUS = 4


def spread_cells(
    cells: DataFrame,
    width: int,
    height: int,
    *,
    crowding: float = DEFAULT_CROWDING,
    max_radius: int = DEFAULT_MAX_RADIUS,
) -> DataFrame:
    """Return each grid cell covered by a disc, with its own `n_points`, the maximum covering `level` and `radius`."""
    cells, (n_cells,) = checkpoint_with_metrics(cells, count("*"))
    radius = choose_spread_radius(
        cells, crowding=crowding, max_radius=max_radius, n_cells=n_cells
    )
    if radius > 0:
        offsets = range(-radius, radius + 1)
        disc_offsets = [
            (dx, dy)
            for dx, dy in product(offsets, offsets)
            if dx * dx + dy * dy <= radius * radius
        ]
        dilated = cells.select("*", explode_offsets(disc_offsets)).selectExpr(
            "cell_x + dx AS cell_x",
            "cell_y + dy AS cell_y",
            "if(dx = 0 AND dy = 0, n_points, 0) AS own",
            "level",
        )
        clipped = dilated.filter(
            col("cell_x").between(0, width - 1) & col("cell_y").between(0, height - 1)
        )
        cells = clipped.groupBy(*CELL).agg(
            F.sum("own").alias("n_points"), F.max("level").alias("level")
        )
    return cells.select(*CELL, "n_points", "level", lit(radius).alias("radius"))


def choose_spread_radius(
    cells: DataFrame, *, crowding: float, max_radius: int, n_cells: int | None = None
) -> int:
    """Return the largest r where the fraction of cells with a neighbour within 2r on both axes is at most `crowding`.

    For each r, the grid is split into tiles of side 2r + 1. Cells sharing a tile count as crowded without
    a distance check. A singleton (the only cell in its tile) is checked against the eight adjacent tiles, so
    each cell joins to at most eight singletons. Pass `n_cells` to avoid counting the cells.
    """
    if max_radius < 1:
        return 0
    tile_keys = ["r", "tile_x", "tile_y"]
    tiled = cells.select(
        *CELL, explode(sequence(lit(1), lit(max_radius))).alias("r")
    ).selectExpr(
        "*", "cell_x div (2 * r + 1) AS tile_x", "cell_y div (2 * r + 1) AS tile_y"
    )
    tiles = tiled.groupBy(tile_keys).agg(
        count("*").alias("n"), F.min("cell_x").alias("x"), F.min("cell_y").alias("y")
    )
    singleton_probes = (
        tiles.filter("n = 1")
        .select("*", explode_offsets(NEIGHBOURS))
        .selectExpr("r", "tile_x + dx AS tile_x", "tile_y + dy AS tile_y", "x", "y")
    )
    candidates = singleton_probes.join(tiled, tile_keys, "left").groupBy("r", "x", "y")
    neighbour_counts = candidates.agg(
        expr(
            "count_if(abs(cell_x - x) <= 2 * r AND abs(cell_y - y) <= 2 * r) AS n_close"
        )
    )
    n_isolated = dict(
        neighbour_counts.filter("n_close = 0").groupBy("r").count().collect()
    )
    n_cells = cells.count() if n_cells is None else n_cells
    crowded_fractions = {
        r: (n_cells - n_isolated.get(r, 0)) / max(n_cells, 1)
        for r in range(1, max_radius + 1)
    }
    return max(
        (r for r, fraction in crowded_fractions.items() if fraction <= crowding),
        default=0,
    )
