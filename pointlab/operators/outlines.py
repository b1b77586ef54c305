"""Compute convex hulls of point groups in the longitude-latitude plane.

The hull of a set of partial hulls equals the hull of all their points. Each task therefore reduces
its input to hull vertices, and only those vertices are shuffled, regardless of group size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    expr,
    lit,
    reverse,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)

# Salt buckets per group for the intermediate merge, so no single task reads the vertices of the whole scan.
MERGE_LANES = 64
POINTS_AT_ONCE = 200_000
# Areas below this threshold, in square degrees, are reported as 0.
MIN_AREA = 1e-5
# Collinear decimal coordinates are not exactly collinear as doubles. Treat hulls about this thin (degrees) as lines.
LINE_WIDTH = 1e-12

_CORNERS = "label INT, x DOUBLE, y DOUBLE, n_points BIGINT, place BIGINT"


def compute_convex_hulls(points: DataFrame) -> DataFrame:
    """Return `n_points`, `outline`, `area` and `perimeter` per `label`. Coordinates must be finite.

    The outline is a GeoJSON geometry whose vertices are points of the group: a Point, a LineString
    between the endpoints of collinear points, or a counter-clockwise Polygon. Geometries do not wrap at
    the antimeridian. Measurements are in planar degrees, and the perimeter of a line is twice its length.
    """
    xy_points = points.selectExpr(
        "int(label)", "longitude AS x", "latitude AS y", "1L AS n_points", "0L AS place"
    )
    vertices = xy_points.mapInArrow(_reduce_to_hull_vertices, _CORNERS)
    salted = vertices.withColumn(
        "lane", spark_partition_id() % MERGE_LANES
    ).repartition("label", "lane")
    vertices = salted.drop("lane").mapInArrow(_reduce_to_hull_vertices, _CORNERS)
    vertices = vertices.repartition("label").mapInArrow(
        _reduce_to_hull_vertices, _CORNERS
    )

    sorted_vertices = sort_array(
        collect_list(struct("place", array("x", "y").alias("position")))
    )["position"]
    hulls = vertices.groupBy("label").agg(
        F.sum("n_points").alias("n_points"), sorted_vertices.alias("corners")
    )
    hulls = hulls.withColumn("ring", concat("corners", F.slice("corners", 1, 1)))
    hulls = hulls.withColumns(
        {
            "area": _sum_over_edges(
                "(a[0] - b[0]) * ((a[1] - ring[0][1]) + (b[1] - ring[0][1])) / 2"
            ),
            "perimeter": _sum_over_edges("hypot(a[0] - b[0], a[1] - b[1])"),
        }
    )
    area = when(col("area") >= MIN_AREA, col("area")).otherwise(0.0)
    return hulls.select(
        "label",
        "n_points",
        _geojson_geometry().alias("outline"),
        area.alias("area"),
        "perimeter",
    )


def _sum_over_edges(term: str) -> Column:
    return expr(
        f"aggregate(zip_with(corners, slice(ring, 2, size(corners)), (a, b) -> {term}), 0D, (s, t) -> s + t)"
    )


def _geojson_geometry() -> Column:
    def to_geojson(geometry_type: str, coordinates: Column) -> Column:
        return to_json(
            struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
        )

    west = array_min("corners")
    east = array_max("corners")
    lat_lon_vertices = transform("corners", lambda vertex: reverse(vertex))
    south = reverse(array_min(lat_lon_vertices))
    north = reverse(array_max(lat_lon_vertices))
    endpoints = when(
        east[0] - west[0] >= north[1] - south[1], array(west, east)
    ).otherwise(array(south, north))
    return (
        when(size("corners") == 1, to_geojson("Point", west))
        .when(
            col("area") <= LINE_WIDTH * col("perimeter"),
            to_geojson("LineString", sort_array(endpoints)),
        )
        .otherwise(to_geojson("Polygon", array("ring")))
    )


def _reduce_to_hull_vertices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to its hull vertices, buffering only the current vertices and newly read rows."""
    buffer, n_new_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= max(POINTS_AT_ONCE, len(buffer[0])):
            buffer = [_find_hull_vertices(buffer)]
            n_new_rows = 0
    if buffer:
        yield _find_hull_vertices(buffer)


def _find_hull_vertices(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return each label's hull vertices, counter-clockwise by `place`. The first holds the label's `n_points`."""
    columns = ["label", "x", "y", "n_points"]
    labels, x, y, counts = (
        np.concatenate([batch[name].to_numpy() for batch in batches])
        for name in columns
    )
    order = np.lexsort([y, x, labels])
    labels, x, y = labels[order], x[order], y[order]
    is_first = np.append(True, labels[1:] != labels[:-1])
    totals = np.zeros_like(counts)
    totals[is_first] = np.add.reduceat(counts[order], np.flatnonzero(is_first))

    distinct = np.flatnonzero(
        is_first | np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]))
    )
    is_endpoint = is_first[distinct] | np.roll(is_first[distinct], -1)
    lower = _find_lower_hulls(x, y, distinct, is_endpoint)
    upper = _find_lower_hulls(x, -y, distinct, is_endpoint)
    rows = np.concatenate([lower, np.setdiff1d(upper, lower)[::-1]])
    return pa.record_batch(
        [labels[rows], x[rows], y[rows], totals[rows], np.arange(len(rows))],
        [*columns, "place"],
    )


def _find_lower_hulls(
    x: np.ndarray, y: np.ndarray, rows: np.ndarray, is_endpoint: np.ndarray
) -> np.ndarray:
    """Run Quickhull on all labels at once: split each edge at the farthest point below it and drop points not below."""
    is_vertex = is_endpoint.copy()
    while not is_vertex.all():
        vertices = np.flatnonzero(is_vertex)
        edges = np.cumsum(is_vertex) - 1
        start = rows[vertices[edges]]
        end = rows[vertices.take(edges + 1, mode="clip")]
        depths = (x[rows] - x[start]) * (y[end] - y[start]) - (y[rows] - y[start]) * (
            x[end] - x[start]
        )
        farthest = np.flatnonzero(
            (depths > 0) & (depths == np.maximum.reduceat(depths, vertices)[edges])
        )
        is_vertex[farthest[np.unique(edges[farthest], return_index=True)[1]]] = True
        keep_mask = is_vertex | (depths > 0)
        rows = rows[keep_mask]
        is_vertex = is_vertex[keep_mask]
    return rows
