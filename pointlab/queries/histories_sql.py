"""DuckDB reference SQL for the history queries."""

from pointlab.sources.histories import BOUNDS, LISTS

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_ELEMENT_TYPES = {
    name: (
        f"{_JSON_INTEGER_TYPES}, 'DOUBLE'" if dtype == "DOUBLE" else _JSON_INTEGER_TYPES
    )
    for name, dtype in LISTS.items()
}
_HAS_BOUNDS = " AND ".join(
    f"json_type(document, '$.{name}') IN ({_JSON_INTEGER_TYPES})" for name in BOUNDS
)
_HAS_LISTS = " AND ".join(
    f"""json_type(lists, '$.{name}') = 'ARRAY' AND list_has_all([{allowed_types}], json_type(lists, '$.{name}[*]'))
        AND json_array_length(lists, '$.{name}') = len(list_distinct(lists ->> '$.label[*]'))"""
    for name, allowed_types in _ELEMENT_TYPES.items()
)
_CLUSTER_COLUMNS = ", ".join(
    f"unnest(TRY_CAST(lists -> '{name}' AS {dtype}[])) AS {'n' if name == 'count' else name}"
    for name, dtype in LISTS.items()
)

CLUSTER_HISTORY_LOAD = f"""
    WITH documents_read AS MATERIALIZED (
        SELECT run_id, history_json::JSON AS document FROM cluster_histories WHERE json_valid(history_json)),
    iterations AS MATERIALIZED (
        SELECT run_id, {", ".join(f"TRY_CAST(document ->> '{name}' AS INT) AS {name}" for name in BOUNDS)},
               unnest(json_keys(document)) AS name, unnest(document -> '$.*') AS lists
        FROM documents_read WHERE {_HAS_BOUNDS}),
    numbered AS (
        SELECT *, if(regexp_full_match(name, '[0-9]+'), TRY_CAST(name AS INT), NULL) AS iteration
        FROM iterations WHERE name NOT IN {BOUNDS}),
    sound AS (
        SELECT run_id FROM numbered GROUP BY run_id
        HAVING count(DISTINCT iteration) = count(*) AND bool_and(coalesce({_HAS_LISTS}, false)))
    SELECT run_id, iteration, {_CLUSTER_COLUMNS}, {", ".join(BOUNDS)} FROM numbered JOIN sound USING (run_id)"""

SINK_CLUSTER_HISTORY = CLUSTER_HISTORY_LOAD
SINK_CLUSTER_HISTORY_ROWS = CLUSTER_HISTORY_LOAD

HISTORY_SNAPSHOT = f"""
    SELECT run_id, label, iteration, max(iteration) OVER run AS last_iteration, n, longitude, latitude, width, height
    FROM ({CLUSTER_HISTORY_LOAD}) WINDOW run AS (PARTITION BY run_id)
    QUALIFY iteration = max(iteration) FILTER (iteration <= 10) OVER run"""

CENTROID_SHIFT = f"""
    WITH clusters AS MATERIALIZED ({CLUSTER_HISTORY_LOAD})
    SELECT run_id, new.iteration, label, abs(new.longitude - old.longitude) AS shift_lon,
           abs(new.latitude - old.latitude) AS shift_lat, new.n - old.n AS n_added
    FROM clusters AS new JOIN clusters AS old USING (run_id, label) WHERE new.iteration - 1 = old.iteration"""

CONVERGENCE_CHECK = f"""
    WITH states AS MATERIALIZED (
        SELECT run_id, iteration, list(label ORDER BY label) AS labels FROM ({CLUSTER_HISTORY_LOAD}) GROUP BY ALL),
    moves AS (
        SELECT run_id, iteration, max(greatest(shift_lon, shift_lat)) AS shift FROM ({CENTROID_SHIFT}) GROUP BY ALL)
    SELECT new.run_id, max(new.iteration) AS last_iteration,
           min(new.iteration) FILTER (new.labels = old.labels AND shift < 0.1) AS first_settled,
           first_settled IS NOT NULL AS converged
    FROM states AS new LEFT JOIN moves USING (run_id, iteration)
    LEFT JOIN states AS old ON old.run_id = new.run_id AND old.iteration = new.iteration - 1
    GROUP BY new.run_id"""
