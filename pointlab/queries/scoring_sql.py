"""DuckDB SQL equivalents of the scoring queries."""

from pointlab.queries.common_sql import (
    DISTINCT_FIXES,
    KM_TO_CENTRE,
    MOMENT_SUMS,
    VALID_COORDINATES,
    PLANAR_DISTANCE_SQUARED,
    SCALED_DISTANCE,
    TRACKED_FIXES,
    VALID_LINKS,
    VALID_POINTS,
    by_manufacturer,
    centres,
    degree_cell,
    km,
    labelled,
)

_GREAT_CIRCLE_SCORE = f"""sqrt(pow({km("latitude", "longitude", "latitude", "mean_lon")} / var_lon, 2)
    + pow({km("latitude", "longitude", "mean_lat", "longitude")} / var_lat, 2))"""
_COARSE_POINTS = labelled(VALID_POINTS, "coarse")
_MOMENT_COLUMNS = "n, sum_lon, sum_lat, sumsq_lon, sumsq_lat"
_MERGED_MOMENT_COLUMNS = """sum(n)::BIGINT AS n, sum(sum_lon) AS sum_lon, sum(sum_lat) AS sum_lat,
    sum(sumsq_lon) AS sumsq_lon, sum(sumsq_lat) AS sumsq_lat"""
_ELLIPSE_COLUMNS = """sum_lon / n AS longitude, sum_lat / n AS latitude,
    sqrt(sumsq_lon / n) / 10 AS width, sqrt(sumsq_lat / n) / 10 AS height"""

ASSIGN_NEAREST_CLUSTER = (
    f"SELECT point_id, latitude, longitude, label, score FROM {_COARSE_POINTS}"
)
ASSIGN_MANY_CLUSTERS = (
    f"SELECT report_id, device_id, label FROM {labelled(DISTINCT_FIXES, 'fine')}"
)
ASSIGN_MANY_GREAT_CIRCLE = f"SELECT link_id, label, score FROM {labelled(VALID_LINKS, 'fine', _GREAT_CIRCLE_SCORE)}"
MAHALANOBIS_DISTANCE = f"SELECT link_id, label, {SCALED_DISTANCE} AS score FROM {VALID_LINKS}, {centres('world')}"

MAHALANOBIS_SCORES = f"""
    SELECT point_id, label, {SCALED_DISTANCE} AS score,
           (row_number() OVER (PARTITION BY point_id ORDER BY score, label))::INT AS choice
    FROM {VALID_POINTS}, {centres("coarse")}"""

GREAT_CIRCLE_SCORES = f"""
    SELECT link_id, label, {_GREAT_CIRCLE_SCORE} AS score,
           row_number() OVER (PARTITION BY link_id ORDER BY score, label) = 1 AS is_nearest
    FROM {VALID_LINKS}, {centres("world")}"""

GREAT_CIRCLE_CLUSTER_DISTANCE = f"""
    SELECT point_id, label, {_GREAT_CIRCLE_SCORE} AS score FROM {VALID_POINTS}, {centres("coarse")}"""

CLUSTER_MOMENTS = f"SELECT label, {MOMENT_SUMS} FROM {_COARSE_POINTS} GROUP BY ALL"
UNION_MOMENTS = f"SELECT label, {_MOMENT_COLUMNS} FROM cluster_models WHERE model_name = 'coarse' UNION ALL {CLUSTER_MOMENTS}"
MERGE_MOMENTS = (
    f"SELECT label, {_MERGED_MOMENT_COLUMNS} FROM ({UNION_MOMENTS}) GROUP BY ALL"
)

CLUSTER_SUMMARY = f"""
    SELECT label, n, {_ELLIPSE_COLUMNS}, sqrt(sumsq_lon / n - longitude * longitude) AS std_lon,
           sqrt(sumsq_lat / n - latitude * latitude) AS std_lat
    FROM ({MERGE_MOMENTS})"""

CLUSTER_MODEL_UPDATE = f"""
    SELECT model_name, label, {_MERGED_MOMENT_COLUMNS}
    FROM (SELECT model_name, label, {_MOMENT_COLUMNS} FROM cluster_models
          UNION ALL SELECT 'fine', label, {MOMENT_SUMS} FROM {labelled(VALID_POINTS, "fine")} GROUP BY label)
    GROUP BY ALL"""

CLUSTER_SUMMARY_BY_SET = f"""
    SELECT point_set, label, {_MOMENT_COLUMNS}, {_ELLIPSE_COLUMNS},
           if(across < 0.0001, 0, across) AS std_lon, if(up < 0.0001, 0, up) AS std_lat
    FROM (SELECT point_set, label, {MOMENT_SUMS}, stddev_pop(longitude) AS across, stddev_pop(latitude) AS up
          FROM {_COARSE_POINTS} GROUP BY ALL)"""

CLUSTER_OUTLIERS = f"""
    SELECT report_id, device_id, latitude, longitude, label, score FROM {labelled(DISTINCT_FIXES, "coarse")}
    WHERE score > 3"""

_SWAPPED_OUTLIERS = f"""(
    SELECT point_id, point_set, file_name, misfit.longitude AS latitude, misfit.latitude AS longitude
    FROM {labelled("geo_points", "coarse")} AS misfit WHERE score > 3)"""
SWAPPED_COORDINATES = f"""
    SELECT point_id, point_set, file_name, latitude, longitude, label, score FROM {labelled(_SWAPPED_OUTLIERS, "coarse")}
    WHERE score <= 3 AND {VALID_COORDINATES}"""

CLUSTER_METRIC_AGREEMENT = f"""
    SELECT planar_label, scaled_label, sphere_label, count(*) AS n_links
    FROM (SELECT first(label ORDER BY {PLANAR_DISTANCE_SQUARED}, label) AS planar_label,
                 first(label ORDER BY {SCALED_DISTANCE}, label) AS scaled_label,
                 first(label ORDER BY {KM_TO_CENTRE}, label) AS sphere_label
          FROM {VALID_LINKS}, {centres("world")} GROUP BY link_id)
    GROUP BY ALL"""

CLUSTER_SILHOUETTE = f"""
    WITH members AS MATERIALIZED (SELECT point_id, label, longitude, latitude FROM {_COARSE_POINTS}),
    apart AS (
        SELECT p.point_id, p.label, q.label AS other,
               avg(pow(p.longitude - q.longitude, 2) + pow(p.latitude - q.latitude, 2)) AS distance
        FROM members AS p JOIN members AS q ON p.point_id <> q.point_id GROUP BY ALL),
    sides AS (
        SELECT point_id, min(distance) FILTER (label = other) AS a, min(distance) FILTER (label <> other) AS b
        FROM apart GROUP BY ALL)
    SELECT label, count(*) AS n_points, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM members LEFT JOIN sides USING (point_id) GROUP BY ALL"""

CLUSTER_RADIUS_KM = f"""
    SELECT label, count(*) AS n_points, avg(km) AS mean_km, list(km ORDER BY km)[(count(*) + 1) // 2] AS median_km,
           list(km ORDER BY km)[(95 * count(*) + 99) // 100] AS p95_km, max(km) AS max_km
    FROM (SELECT label, {KM_TO_CENTRE} AS km FROM {_COARSE_POINTS}) GROUP BY label"""

CLUSTER_REPRESENTATIVE_LINKS = f"""
    SELECT label, (row_number() OVER (PARTITION BY label ORDER BY distance_km, link))::INT AS place, link, distance_km
    FROM (SELECT label, link, min(score) AS distance_km FROM {labelled(VALID_LINKS, "world", KM_TO_CENTRE)}
          WHERE link IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

CLUSTER_TERRITORY_MAP = f"""
    SELECT cell_x, cell_y, sum(n)::BIGINT AS n_points, first(label ORDER BY n DESC, label) AS label,
           max(n) AS n_in_label, count(*)::INT AS n_labels
    FROM (SELECT {degree_cell(4)}, label, count(*) AS n FROM {labelled(VALID_POINTS, "fine")} GROUP BY ALL)
    GROUP BY ALL"""

CLUSTER_MANUFACTURER_MIX = f"""
    SELECT label, manufacturer, count(*) AS n_fixes, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
    FROM {labelled(by_manufacturer(DISTINCT_FIXES), "coarse")} GROUP BY label, manufacturer"""

CLUSTER_DAILY_DRIFT = f"""
    SELECT arrival_day, label, n_fixes, longitude, latitude, {KM_TO_CENTRE} AS drift_km
    FROM (SELECT received_at::DATE AS arrival_day, label, mean_lon, mean_lat, count(*) AS n_fixes,
                 avg(longitude) AS longitude, avg(latitude) AS latitude
          FROM {labelled(DISTINCT_FIXES, "coarse")} GROUP BY ALL)"""

DEVICE_CLUSTER_TRANSITIONS = f"""
    SELECT from_label, label AS to_label, count(*) AS n_moves, count(DISTINCT device_id) AS n_devices
    FROM (SELECT *, lag(label) OVER (PARTITION BY device_id ORDER BY reported_at, report_id) AS from_label
          FROM {labelled(TRACKED_FIXES, "fine")})
    WHERE from_label <> label GROUP BY ALL"""
