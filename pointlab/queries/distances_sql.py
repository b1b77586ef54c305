"""DuckDB reference SQL for the distance queries, using brute-force pairwise comparison."""

from pointlab.queries.common_sql import KM_TO_CENTRE, VALID_LINKS, VALID_POINTS, km

_DISTANCE_KM = km("p.latitude", "p.longitude", "q.latitude", "q.longitude")

HAVERSINE_DISTANCE = f"""
    SELECT point_id, {KM_TO_CENTRE} AS distance_km, distance_km * 0.621371 AS distance_miles
    FROM (SELECT *, avg(longitude) OVER own AS mean_lon, avg(latitude) OVER own AS mean_lat
          FROM {VALID_POINTS} WINDOW own AS (PARTITION BY point_set))"""

NEAREST_LINK = f"""
    WITH tied AS (
        SELECT point_id, link_id, link, {_DISTANCE_KM} AS distance_km
        FROM {VALID_POINTS} AS p JOIN {VALID_LINKS} AS q ON q.latitude BETWEEN p.latitude - 1 AND p.latitude + 1
        WHERE link IS NOT NULL AND distance_km <= 100
        QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY point_id) + 1e-9)
    SELECT point_id, link_id, link, distance_km FROM {VALID_POINTS} LEFT JOIN tied USING (point_id)
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY link_id) = 1"""

LINKS_NEAR_CENTRES = f"""
    WITH near AS (
        SELECT model_name, label, link, {km("latitude", "longitude", "sum_lat / n", "sum_lon / n")} AS km
        FROM cluster_models, {VALID_LINKS} WHERE km <= 250)
    SELECT model_name, label, radius_km, count(*) FILTER (km <= radius_km) AS n_links,
           count(DISTINCT link) FILTER (km <= radius_km) AS n_pages
    FROM cluster_models LEFT JOIN near USING (model_name, label), (VALUES (10), (50), (250)) AS radii(radius_km)
    GROUP BY ALL"""

LINK_DENSITY_CLUSTERS = f"""
    WITH RECURSIVE neighbours AS MATERIALIZED (
        SELECT p.link_id, q.link_id AS other
        FROM {VALID_LINKS} AS p JOIN {VALID_LINKS} AS q ON q.latitude BETWEEN p.latitude - 0.02 AND p.latitude + 0.02
        WHERE {_DISTANCE_KM} <= 2),
    cores AS MATERIALIZED (SELECT link_id FROM neighbours GROUP BY ALL HAVING count(*) >= 4),
    reached(link_id, origin) AS (
        SELECT link_id, link_id FROM cores
        WHERE link_id NOT IN (SELECT link_id FROM neighbours WHERE other < link_id AND other IN (FROM cores))
        UNION SELECT other, origin FROM reached JOIN cores USING (link_id) JOIN neighbours USING (link_id))
    SELECT link_id,
           CASE WHEN link_id IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS kind,
           cluster_id
    FROM {VALID_LINKS}
    LEFT JOIN (SELECT link_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (link_id)"""
