"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from pointlab.queries.common_sql import FIXES, TRACKED_FIXES, labelled
from pointlab.queries.devices_sql import LOCATIONS_BY_LINE
from pointlab.queries.files_sql import WORD_COUNT
from pointlab.queries.histories_sql import CLUSTER_HISTORY_LOAD
from pointlab.queries.maps_sql import DEVICE_VIEWPORT_DENSITY, mainland_grid_sql


def _on_time_filter_sql(source: str, tolerance_hours: int) -> str:
    return f"(SELECT * FROM {source} WHERE abs(epoch_us(received_at) - epoch_us(reported_at)) <= {tolerance_hours} * 3600000000)"


STREAM_DEVICE_ETL = LOCATIONS_BY_LINE
STREAM_WORD_COUNT = WORD_COUNT
STREAM_DENSITY_GRID = mainland_grid_sql(
    "device_status", 700, ", max(received_at) AS last_received_at"
)
STREAM_REPORT_DEDUP = f"SELECT DISTINCT device_id, reported_at, latitude, longitude FROM {_on_time_filter_sql(TRACKED_FIXES, 24)}"

STREAM_HOURLY_CLUSTER_COUNTS = f"""
    SELECT date_trunc('hour', reported_at) AS hour_start, label, count(*) AS n_fixes
    FROM {labelled(_on_time_filter_sql(FIXES, 2), "coarse")} GROUP BY ALL"""

STREAM_DEVICE_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, reported_at - lag(reported_at) OVER (PARTITION BY device_id ORDER BY reported_at) AS gap
        FROM {_on_time_filter_sql(TRACKED_FIXES, 24)}),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY device_id ORDER BY reported_at) AS part
        FROM gaps)
    SELECT device_id, min(reported_at) AS first_at, max(reported_at) AS last_at, count(*) AS n_fixes,
           avg(longitude) AS longitude, avg(latitude) AS latitude
    FROM numbered GROUP BY device_id, part"""

STREAM_HISTORY_ARCHIVE = CLUSTER_HISTORY_LOAD
STREAM_POINT_STORE = DEVICE_VIEWPORT_DENSITY
