"""Analyses on the global degree grid: connected regions, peaks, day-over-day change and coverage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from pointlab.functions.grid import CELL, NEIGHBOURS, degree_cell, explode_offsets
from pointlab.operators.components import connected_components
from pointlab.operators.joins import lookup_join
from pointlab.operators.ordering import top_n_per_group
from pointlab.workspace import checkpointed

REGION_COLUMNS = ("region_x", "region_y")

# Connected components are first computed within tiles of 2 ** TILE_BITS cells per side.
TILE_BITS = 8


def with_region(cells: DataFrame, *, tile_bits: int = TILE_BITS) -> DataFrame:
    """Add `region_x` and `region_y`: the lowest (x, y) cell of each cell's 8-connected component."""
    nodes = cells.withColumn("node", _encode_node_id("cell_x", "cell_y"))
    forward_offsets = [(0, 0), *(offset for offset in NEIGHBOURS if offset > (0, 0))]
    candidates = nodes.select("*", explode_offsets(forward_offsets)).select(
        _encode_node_id(
            f"shiftright(cell_x, {tile_bits})", f"shiftright(cell_y, {tile_bits})"
        ).alias("tile"),
        col("node").alias("src"),
        _encode_node_id("cell_x + dx", "cell_y + dy").alias("dst"),
    )
    edges = candidates.join(nodes.selectExpr("node AS dst"), "dst", "semi")
    return nodes.join(connected_components(edges), "node").selectExpr(
        *cells.columns,
        "int(shiftright(component, 32)) AS region_x",
        f"int((component & {2**32 - 1}) - {2**31}) AS region_y",
    )


def find_dense_regions(
    points: DataFrame, *, cells_per_degree: int = 16, min_points: int = 3
) -> DataFrame:
    """Return cells with at least `min_points` points, each with its region and the region's totals."""
    cells = points.groupBy(*degree_cell(cells_per_degree)).agg(
        count("*").alias("n_points")
    )
    dense = checkpointed(
        with_region(checkpointed(cells.filter(col("n_points") >= min_points)))
    )
    totals = dense.groupBy(*REGION_COLUMNS).agg(
        count("*").alias("region_cells"), F.sum("n_points").alias("region_points")
    )
    return lookup_join(dense, totals, REGION_COLUMNS).select(
        *dense.columns, "region_cells", "region_points"
    )


def find_top_peaks(cells: DataFrame, count_column: str, limit: int = 100) -> DataFrame:
    """Return the top `limit` local maxima (cells no neighbour exceeds) by count, with a 1-based rank in `place`."""
    neighbour_counts = cells.select("*", explode_offsets(NEIGHBOURS)).selectExpr(
        "cell_x + dx AS cell_x", "cell_y + dy AS cell_y", count_column
    )
    neighbour_max = neighbour_counts.groupBy(*CELL).agg(
        F.max(count_column).alias("rival")
    )
    peaks = cells.join(neighbour_max, [*CELL], "left").filter(
        f"rival IS NULL OR rival <= {count_column}"
    )
    return top_n_per_group(
        peaks, [], [desc(count_column), *CELL], limit, "place"
    ).select("place", *cells.columns)


def daily_change(cells: DataFrame, date_column: str, count_column: str) -> DataFrame:
    """Compare each day's cell counts with the previous day's, adding `n_before` and `difference`.

    A day is included only if both days have at least one positive count. A cell missing on either day counts as 0.
    """
    cells = checkpointed(cells)
    current_day = cells.selectExpr(date_column, *CELL, count_column, "0L AS n_before")
    previous_day = cells.selectExpr(
        f"date_add({date_column}, 1)", *CELL, "0L", count_column
    )
    combined = current_day.union(previous_day)
    date_flags = combined.groupBy(date_column).agg(
        expr(f"max({count_column}) > 0 AND max(n_before) > 0 AS has_both")
    )
    comparable = lookup_join(
        combined,
        date_flags.filter("has_both").select(date_column),
        [date_column],
        "semi",
    )
    totals = comparable.groupBy(date_column, *CELL).agg(
        *(F.sum(name).alias(name) for name in (count_column, "n_before"))
    )
    return totals.withColumn("difference", col(count_column) - col("n_before"))


def overlay_layers(
    layers: Mapping[str, DataFrame], *, cells_per_degree: int = 4
) -> DataFrame:
    """Return one count column per layer for every cell occupied by any layer, using a single aggregation."""
    tagged_layers = [
        points.select(*degree_cell(cells_per_degree), lit(index).alias("layer"))
        for index, points in enumerate(layers.values())
    ]
    counts = [
        count_if(col("layer") == index).alias(name) for index, name in enumerate(layers)
    ]
    return reduce(DataFrame.union, tagged_layers).groupBy(*CELL).agg(*counts)


def _encode_node_id(x: str, y: str) -> Column:
    """Pack two INT expressions into one BIGINT that sorts by `x`, then `y`."""
    return expr(f"shiftleft(bigint({x}), 32) + ({y}) + {2**31}")
