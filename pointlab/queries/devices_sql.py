"""DuckDB reference SQL for the device queries."""

from pointlab.queries.common_sql import (
    DISTINCT_FIXES,
    TRACKED_FIXES,
    by_manufacturer,
    fields,
    has_text,
    km,
    number,
    split_model,
)


def _status(split_lines: str) -> str:
    return f"""(
        SELECT *, nullif(f[1], '') AS report_date, nullif(f[2], '') AS model,
               {number("f[13]")} AS latitude, {number("f[14]")} AS longitude
        FROM {split_lines})"""


def _locations(status_sql: str, passthrough_columns: str = "") -> str:
    return f"""
        SELECT {passthrough_columns} report_date, nullif(manufacturer, '') AS manufacturer, nullif(model, '') AS model,
               latitude, longitude
        FROM {by_manufacturer(status_sql)} WHERE latitude <> 0 AND longitude <> 0"""


def _hops(partition_by: str) -> str:
    return f"""(
        SELECT *, CASE WHEN previous_id IS NOT NULL
                       THEN {km("previous_lat", "previous_lon", "latitude", "longitude")} END AS km
        FROM (SELECT *, lag(report_id) OVER track AS previous_id, lag(reported_at) OVER track AS previous_at,
                     lag(latitude) OVER track AS previous_lat, lag(longitude) OVER track AS previous_lon
              FROM {TRACKED_FIXES} WINDOW track AS (PARTITION BY {partition_by} ORDER BY reported_at, report_id)))"""


_STATUS = _status(fields("device_log_lines", "','"))
_DELIMITED = """(
    SELECT * FROM (SELECT *, regexp_extract(line_text, '[,|;]') AS delimiter FROM device_log_lines)
    WHERE delimiter <> '')"""

DEVICE_STATUS_ETL = _locations(_STATUS)
LOCATIONS_BY_LINE = _locations(_STATUS, "line_id,")
DEVICE_ETL_MIXED_DELIMITERS = _locations(
    _status(fields(_DELIMITED, "delimiter")), "line_id, delimiter,"
)

DEVICE_STATUS_LOAD = f"""
    SELECT line_id, report_date, model, nullif(f[3], '') AS device_id,
           {", ".join(f"nullif(f[{n}], '') AS field_{n}" for n in range(4, 13))}, latitude, longitude
    FROM {_STATUS}"""

DEVICE_ETL_QUARANTINE = f"""
    SELECT line_id, file_name, line_text,
           CASE WHEN len(f) < 14 THEN 'too_few_fields'
                WHEN NOT {has_text("model")} THEN 'blank_model'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_coordinate'
                WHEN latitude = 0 OR longitude = 0 THEN 'zero_coordinate' END AS reason
    FROM {_STATUS} WHERE reason IS NOT NULL"""

FILTER_NONBLANK_MODEL = (
    f"SELECT line_id, model FROM {_STATUS} WHERE {has_text('model')}"
)
PROJECT_DEVICE_COLUMNS = (
    f"SELECT line_id, report_date, model, latitude, longitude FROM {_STATUS}"
)
FILTER_NONZERO_COORDS = f"SELECT line_id, latitude, longitude FROM {_STATUS} WHERE latitude <> 0 AND longitude <> 0"
SPLIT_MANUFACTURER_MODEL = (
    f"SELECT line_id, manufacturer, model FROM {split_model(_STATUS)}"
)

DEVICE_LAST_LOCATION_UPSERT = f"""
    SELECT device_id, report_id, reported_at, model, latitude, longitude FROM {TRACKED_FIXES}
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY reported_at DESC, report_id DESC) = 1"""

DEVICE_MODEL_SUMMARY = f"""
    SELECT manufacturer, model, count(*) AS n_fixes, count(DISTINCT device_id) AS n_devices
    FROM {by_manufacturer(DISTINCT_FIXES)} GROUP BY ALL"""

HAVERSINE_HOPS = f"""
    SELECT report_id, device_id, previous_id AS previous_report_id, km AS distance_km,
           km * 0.621371 AS distance_miles
    FROM {_hops("device_id")} WHERE previous_id IS NOT NULL"""

DEVICE_DAILY_TRAVEL = f"""
    SELECT device_id, reported_at::DATE AS report_day, count(*) AS n_fixes, count(*) FILTER (is_jump) AS n_jumps,
           coalesce(sum(km) FILTER (NOT is_jump), 0) AS distance_km
    FROM (SELECT *, km > 1 AND km > 1000 * (epoch_us(reported_at) - epoch_us(previous_at)) / 3.6e9 AS is_jump
          FROM {_hops("device_id, reported_at::DATE")})
    GROUP BY ALL"""

DEVICE_HOME_RANGE = f"""
    WITH homes AS (
        SELECT device_id, avg(longitude) AS home_lon, avg(latitude) AS home_lat FROM {TRACKED_FIXES} GROUP BY ALL)
    SELECT device_id, count(*) AS n_fixes, home_lon AS longitude, home_lat AS latitude,
           if(sqrt(avg(km * km)) < 0.001, 0, sqrt(avg(km * km))) AS range_km,
           if(max(km) < 0.001, 0, max(km)) AS max_km
    FROM (SELECT *, {km("latitude", "longitude", "home_lat", "home_lon")} AS km
          FROM {TRACKED_FIXES} JOIN homes USING (device_id))
    GROUP BY device_id, home_lon, home_lat"""
