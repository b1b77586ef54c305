"""DuckDB reference SQL for the sampling and batching used in model fitting."""

from pointlab.queries.common_sql import CSV_POINTS, VALID_POINTS


def _batch_schedule_sql(source: str, order_by: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY {order_by}) - 1 AS file_position,
               file_position // 50 AS batch
        FROM {source} QUALIFY file_position % 50 < 10)"""


SEEDED_SAMPLE = f"""
    SELECT point_set, (row_number() OVER (PARTITION BY point_set ORDER BY md5('42:' || point_id), point_id) - 1)::INT
               AS draw,
           point_id, latitude, longitude
    FROM {VALID_POINTS} QUALIFY draw < 8"""

STRIDE_BATCHES = f"SELECT point_id, file_name, file_position, batch FROM {_batch_schedule_sql(VALID_POINTS, 'point_id')}"
STRIDE_BATCH = f"SELECT batch, line_id, latitude, longitude FROM {_batch_schedule_sql(CSV_POINTS, 'line_id')}"

SEED_CLUSTERS = f"""
    SELECT (draw // 2)::INT AS label, count(*) AS n, sum(longitude) AS sum_lon, sum(latitude) AS sum_lat,
           sum_lon * sum_lon AS sumsq_lon, sum_lat * sum_lat AS sumsq_lat
    FROM (SELECT *, row_number() OVER (ORDER BY md5('42:' || line_text)) - 1 AS draw FROM {CSV_POINTS})
    WHERE draw < 8 GROUP BY 1"""
