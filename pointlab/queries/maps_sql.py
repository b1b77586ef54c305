"""DuckDB SQL equivalents of the map queries."""

from pointlab.queries.common_sql import (
    CSV_POINTS,
    DISTINCT_FIXES,
    FIXES,
    KM_TO_CENTRE,
    LINK_POINTS,
    VALID_COORDINATES,
    ON_MAINLAND,
    TSV_POINTS,
    VALID_LINKS,
    VALID_POINTS,
    by_manufacturer,
    centres,
    degree_cell,
)
from pointlab.queries.devices_sql import DEVICE_STATUS_ETL


def _cell(value: str, low: str, high: str, n_cells: int | str) -> str:
    return f"if({high} = {low}, 0, least(floor(({value} - {low}) * {n_cells} / ({high} - {low})), {n_cells} - 1))::INT"


def _density_grid_sql(
    source: str, size: int, layer_columns: str = "", window_spec: str = ""
) -> str:
    """Build SQL that counts points per cell over the source's extent.

    `layer_columns`, if given, must end in a comma. `window_spec` is the window clause used to compute the extent.
    """
    cell_exprs = [
        _cell(
            axis,
            f"min({axis}) OVER ({window_spec})",
            f"max({axis}) OVER ({window_spec})",
            size,
        )
        for axis in ("longitude", "latitude")
    ]
    return f"""
        SELECT {layer_columns} cell_x, cell_y, count(*) AS n_points
        FROM (SELECT {layer_columns} {cell_exprs[0]} AS cell_x, {cell_exprs[1]} AS cell_y FROM {source}) GROUP BY ALL"""


def mainland_grid_sql(source: str, size: int, extra_aggs: str = "") -> str:
    """Build SQL that computes point counts and `extra_aggs` per cell over the mainland bounding box."""
    return f"""
        SELECT {_cell("longitude", "(-125)", "(-67)", size)} AS cell_x,
               {_cell("latitude", "23", "50", size)} AS cell_y, count(*) AS n_points {extra_aggs}
        FROM {source} WHERE {ON_MAINLAND} GROUP BY ALL"""


def _equalise_sql(grid_sql: str, partition_clause: str = "") -> str:
    return f"""
        SELECT *, ((20 * count(*) OVER ({partition_clause} ORDER BY n_points) - 1) // count(*) OVER ({partition_clause}))::INT AS level
        FROM ({grid_sql})"""


def _viewport_density_sql(source: str) -> str:
    grid_sql = f"""
        WITH points AS MATERIALIZED (SELECT longitude, latitude FROM {source}),
        views AS (
            SELECT viewport_id, width, height, coalesce(min_lon, west) AS x0, coalesce(max_lon, east) AS x1,
                   coalesce(min_lat, south) AS y0, coalesce(max_lat, north) AS y1
            FROM viewports, (SELECT {_EXTENT} FROM points))
        SELECT viewport_id, {_cell("longitude", "x0", "x1", "width")} AS cell_x,
               {_cell("latitude", "y0", "y1", "height")} AS cell_y, count(*) AS n_points
        FROM views JOIN points ON longitude BETWEEN x0 AND x1 AND latitude BETWEEN y0 AND y1
        WHERE isfinite(x0) AND isfinite(x1) AND isfinite(y0) AND isfinite(y1) AND width >= 1 AND height >= 1
        GROUP BY ALL"""
    return _equalise_sql(grid_sql, "PARTITION BY viewport_id")


def _spread_density_sql(
    grid_sql: str, crowding_threshold: float, max_radius: int
) -> str:
    offsets = f"range(-{max_radius}, {max_radius} + 1)"
    return f"""
        WITH cells AS MATERIALIZED ({_equalise_sql(grid_sql)}),
        gaps AS (
            SELECT min(nullif(greatest(abs(a.cell_x - b.cell_x), abs(a.cell_y - b.cell_y)), 0)) AS gap
            FROM cells AS a, cells AS b GROUP BY a.cell_x, a.cell_y),
        chosen AS (
            SELECT max(r)::INT AS radius
            FROM (SELECT r FROM range({max_radius} + 1) AS radii(r), gaps GROUP BY r
                  HAVING count(*) FILTER (gap <= 2 * r) <= {crowding_threshold} * count(*)))
        SELECT (cell_x + dx)::INT AS cell_x, (cell_y + dy)::INT AS cell_y,
               max(if(dx = 0 AND dy = 0, n_points, 0)) AS n_points, max(level) AS level, radius
        FROM cells, (SELECT * FROM chosen, {offsets} AS across(dx), {offsets} AS up(dy)
                     WHERE dx * dx + dy * dy <= radius * radius)
        WHERE cells.cell_x + dx BETWEEN 0 AND 499 AND cells.cell_y + dy BETWEEN 0 AND 499 GROUP BY 1, 2, radius"""


_EXTENT = "min(longitude) AS west, max(longitude) AS east, min(latitude) AS south, max(latitude) AS north"
_PADDED_BOUNDS_COLUMNS = """trunc(west)::INT - 1 AS min_long, trunc(east)::INT + 1 AS max_long,
    trunc(south)::INT - 1 AS min_lat, trunc(north)::INT + 1 AS max_lat"""

DENSITY_GRID = _density_grid_sql(VALID_POINTS, 500)
EQUALIZE_DENSITY = _equalise_sql(DENSITY_GRID)
POINT_DENSITY_MAP = _spread_density_sql(_density_grid_sql(TSV_POINTS, 500), 0.32, 25)
LINK_DENSITY_MAP = _spread_density_sql(_density_grid_sql(LINK_POINTS, 500), 0.001, 10)
DENSITY_MAP = _spread_density_sql(_density_grid_sql(VALID_LINKS, 500), 0.2, 4)
SPREAD_DENSITY = _spread_density_sql(_density_grid_sql(TSV_POINTS, 500), 0.2, 4)
DEVICE_DENSITY_MAP = _equalise_sql(_density_grid_sql(f"({DEVICE_STATUS_ETL})", 700))
VIEWPORT_DENSITY = _equalise_sql(mainland_grid_sql(FIXES, 700))
DENSITY_BY_MANUFACTURER = _equalise_sql(
    _density_grid_sql(by_manufacturer(FIXES), 700, "manufacturer,"),
    "PARTITION BY manufacturer",
)

FILTER_VIEWPORT = f"SELECT point_id, point_set, file_name, latitude, longitude FROM geo_points WHERE {ON_MAINLAND}"
VIEWPORT_EXTRACT = (
    f"SELECT link_id, latitude, longitude, link FROM geo_links WHERE {ON_MAINLAND}"
)
PADDED_BOUNDS = (
    f"SELECT {_PADDED_BOUNDS_COLUMNS} FROM (SELECT {_EXTENT} FROM {VALID_POINTS})"
)

COORDINATE_EXTENT = f"""
    SELECT west AS min_lon, east AS max_lon, south AS min_lat, north AS max_lat
    FROM (SELECT {_EXTENT} FROM {VALID_POINTS})"""

POINT_SET_BOUNDS = f"""
    SELECT point_set, n_rows, coalesce(n_valid, 0) AS n_points, west, east, south, north, {_PADDED_BOUNDS_COLUMNS}
    FROM (SELECT point_set, count(*) AS n_rows FROM geo_points GROUP BY ALL)
    LEFT JOIN (SELECT point_set, count(*) AS n_valid, {_EXTENT} FROM {VALID_POINTS} GROUP BY ALL) USING (point_set)"""

LINK_VIEWPORT_DENSITY = _viewport_density_sql(LINK_POINTS)
DEVICE_VIEWPORT_DENSITY = _viewport_density_sql(f"({DEVICE_STATUS_ETL})")

_RAW_SOURCES = {
    "csv": CSV_POINTS,
    "tsv": TSV_POINTS,
    "link": LINK_POINTS,
    "device": f"({DEVICE_STATUS_ETL})",
}
POINT_STORE_PAN_ZOOM = " UNION ALL ".join(
    f"SELECT '{name}' AS source, * FROM ({_viewport_density_sql(points)})"
    for name, points in _RAW_SOURCES.items()
)
POINT_STORE_VIEW_COUNTS = f"""
    SELECT source, viewport_id, sum(n_points)::BIGINT AS n_points FROM ({POINT_STORE_PAN_ZOOM}) GROUP BY ALL"""
POINT_STORE_NEAR_CENTRES = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, longitude, latitude, label, {KM_TO_CENTRE} AS distance_km
        FROM {points}, {centres("world")} WHERE CASE WHEN {VALID_COORDINATES} THEN distance_km <= 500 END"""
    for name, points in _RAW_SOURCES.items()
)
_STORED_POINTS = " UNION ALL ".join(
    f"SELECT '{name}' AS source, longitude, latitude FROM {points}"
    for name, points in _RAW_SOURCES.items()
)
_CENTRE_DISTANCES = f"""(
    SELECT *, CASE WHEN {VALID_COORDINATES} AND abs(mean_lat) <= 90 AND abs(mean_lon) <= 180 THEN {KM_TO_CENTRE} END AS km
    FROM ({_STORED_POINTS}),
         (SELECT model_name, label, sum_lon / n AS mean_lon, sum_lat / n AS mean_lat FROM cluster_models))"""
POINT_STORE_CATCHMENTS = f"""
    SELECT model_name, label, source, count(*) AS n_points, min(km) AS nearest_km, avg(km) AS mean_km
    FROM {_CENTRE_DISTANCES} WHERE km <= 50 GROUP BY ALL"""
POINT_STORE_NEAREST = f"""
    SELECT model_name, label, (row_number() OVER nearest_first)::INT AS rank, longitude, latitude, distance_km, n_points
    FROM (SELECT model_name, label, longitude, latitude, min(km) AS distance_km, count(*) AS n_points
          FROM {_CENTRE_DISTANCES} WHERE km <= 250 GROUP BY ALL)
    WINDOW nearest_first AS (PARTITION BY model_name, label ORDER BY round(distance_km, 6), longitude, latitude)
    QUALIFY rank <= 5"""
POINT_STORE_WEEKLY_LOADS = _viewport_density_sql(DISTINCT_FIXES)
POINT_STORE_WINDOW = " UNION ALL ".join(
    f"SELECT '{name}' AS source, longitude, latitude FROM {points} WHERE {ON_MAINLAND}"
    for name, points in _RAW_SOURCES.items()
)


DENSITY_TILE_PYRAMID = f"""
    SELECT zoom, cell_x, cell_y, cell_x // 500 AS tile_x, cell_y // 500 AS tile_y, count(*) AS n_links
    FROM (SELECT zoom::INT AS zoom, {_cell("longitude", "(-180)", "180", "(500 << zoom)")} AS cell_x,
                 {_cell("latitude", "(-90)", "90", "(500 << zoom)")} AS cell_y
          FROM {VALID_LINKS}, range(7) AS zooms(zoom))
    GROUP BY ALL"""

_POINT_SET_DENSITY_MAPS = _equalise_sql(
    _density_grid_sql(VALID_POINTS, 500, "point_set,", "PARTITION BY point_set"),
    "PARTITION BY point_set",
)
DENSITY_LEVEL_LEGEND = f"""
    SELECT point_set, level, min(n_points) AS min_count, max(n_points) AS max_count, count(*) AS n_cells,
           sum(n_points)::BIGINT AS n_points
    FROM ({_POINT_SET_DENSITY_MAPS}) GROUP BY ALL"""

DENSITY_HOTSPOTS = f"""
    WITH cells AS (
        SELECT {degree_cell(8)}, count(*) AS n_fixes, count(DISTINCT device_id) AS n_devices
        FROM {DISTINCT_FIXES} GROUP BY ALL)
    SELECT (row_number() OVER (ORDER BY n_fixes DESC, cell_x, cell_y))::INT AS place, * FROM cells AS a
    WHERE NOT EXISTS (
        FROM cells AS b WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 AND b.n_fixes > a.n_fixes)
    QUALIFY place <= 100"""

DENSITY_DAILY_MERGE = f"""
    SELECT reported_at::DATE AS report_day, {degree_cell(8)}, count(*) AS n_fixes
    FROM {DISTINCT_FIXES} WHERE reported_at IS NOT NULL GROUP BY ALL"""

DENSITY_DAILY_CHANGE = f"""
    WITH today AS MATERIALIZED ({DENSITY_DAILY_MERGE}),
    yesterday AS (SELECT * REPLACE (report_day + 1 AS report_day) FROM today)
    SELECT report_day, cell_x, cell_y, coalesce(today.n_fixes, 0) AS n_fixes,
           coalesce(yesterday.n_fixes, 0) AS n_before, coalesce(today.n_fixes, 0) - n_before AS difference
    FROM today FULL JOIN yesterday USING (report_day, cell_x, cell_y)
    WHERE report_day IN (SELECT report_day FROM today INTERSECT SELECT report_day FROM yesterday)"""

DENSITY_OVERLAY = f"""
    SELECT {degree_cell(4)}, count(*) FILTER (layer = 1) AS n_fixes, count(*) FILTER (layer = 2) AS n_points,
           count(*) FILTER (layer = 3) AS n_links
    FROM (SELECT 1 AS layer, longitude, latitude FROM {FIXES}
          UNION ALL SELECT 2, longitude, latitude FROM {VALID_POINTS}
          UNION ALL SELECT 3, longitude, latitude FROM {VALID_LINKS})
    GROUP BY ALL"""

DENSE_REGIONS = f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        SELECT {degree_cell(16)}, count(*) AS n_points FROM {VALID_POINTS} GROUP BY ALL HAVING count(*) >= 3),
    touching AS MATERIALIZED (
        SELECT a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y
        FROM cells AS a JOIN cells AS b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1),
    reached(cell_x, cell_y, origin) AS (
        SELECT cell_x, cell_y, [cell_x, cell_y] FROM cells
        UNION SELECT next_x, next_y, origin FROM reached JOIN touching USING (cell_x, cell_y))
    SELECT cell_x, cell_y, n_points, origin[1] AS region_x, origin[2] AS region_y,
           count(*) OVER area AS region_cells, (sum(n_points) OVER area)::BIGINT AS region_points
    FROM cells JOIN (SELECT cell_x, cell_y, min(origin) AS origin FROM reached GROUP BY ALL) USING (cell_x, cell_y)
    WINDOW area AS (PARTITION BY origin)"""
