"""DuckDB reference SQL for the file queries."""

from pointlab.queries.common_sql import (
    CSV_POINTS,
    LINK_POINTS,
    VALID_COORDINATES,
    TSV_POINTS,
    VALID_POINTS,
    fields,
    has_text,
    number,
)
from pointlab.sources.tables import LINE_TABLES

_FITTING_LINES = f"""(
    SELECT *, first_value(f) OVER file AS names, row_number() OVER file = 1 AS is_header
    FROM {fields("link_lines", "' '")} WHERE line_text <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY len(f) <= len(names))"""

WORD_COUNT = r"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\v\f\r]+')) AS word FROM documents) GROUP BY ALL"""

TEXT_LINE_COUNT = r"""
    SELECT doc_id, coalesce(len(regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+')), 0) AS n_lines
    FROM documents"""

ROW_COUNT = " UNION ALL ".join(
    f"SELECT '{name}' AS source, count(*) AS n_rows FROM {name}" for name in LINE_TABLES
)

FILE_PREVIEW = " UNION ALL ".join(f"""SELECT '{name}' AS source, file_name,
               (row_number() OVER (PARTITION BY file_name ORDER BY line_id))::INT AS line_no, line_text
        FROM {name} QUALIFY line_no <= 5""" for name in LINE_TABLES)

PREVIEW_ROWS = (
    "SELECT link_id, latitude, longitude, link FROM geo_links ORDER BY link_id LIMIT 5"
)
PARSE_POINTS = f"SELECT line_id, latitude, longitude FROM {CSV_POINTS}"
SINK_DELIMITED = f"SELECT latitude, longitude FROM {VALID_POINTS}"
SINK_CSV_HEADER = (
    f"SELECT latitude, longitude, nullif(f[3], '') AS link FROM {LINK_POINTS}"
)

POINT_CSV_VALIDATION = f"""
    SELECT line_id, lines.file_name,
           CASE WHEN NOT {has_text("lines.line_text")} THEN 'blank'
                WHEN NOT contains(lines.line_text, ',') THEN 'too_few_fields'
                WHEN latitude IS NULL THEN 'bad_number'
                WHEN {VALID_COORDINATES} THEN 'ok' ELSE 'off_globe' END AS status,
           latitude, longitude
    FROM point_csv_lines AS lines LEFT JOIN {CSV_POINTS} USING (line_id)"""

POINT_CATALOG_LOAD = f"""
    SELECT 'link' AS source, line_id, file_name, latitude, longitude, nullif(f[3], '') AS link FROM {LINK_POINTS}
    UNION ALL SELECT 'csv', line_id, file_name, latitude, longitude, NULL FROM {CSV_POINTS}
    UNION ALL SELECT 'tsv', line_id, file_name, latitude, longitude, NULL FROM {TSV_POINTS}"""

SPACE_TO_CSV_CONVERSION = f"""
    SELECT line_id, file_name, is_header,
           array_to_string(list_transform(list_resize(f, len(names), ''), lambda field:
               if(regexp_matches(field, '[,"]'), '"' || replace(field, '"', '""') || '"', field)), ',') AS csv_line
    FROM {_FITTING_LINES}"""

_NARROWEST_TYPE = f"""
    CASE WHEN count(value) = 0 THEN 'string'
         WHEN count(TRY_CAST(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) = count(value)
             THEN 'bigint'
         WHEN count({number("value")}) = count(value) THEN 'double' ELSE 'string' END"""

SPACE_FILE_SCHEMA_INFERENCE = f"""
    SELECT file_name, column_no::INT AS column_no, names[column_no] AS column_name, {_NARROWEST_TYPE} AS inferred_type,
           count(*) - 1 - count(value) AS n_missing
    FROM (SELECT *, if(is_header, NULL, nullif(f[column_no], '')) AS value
          FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM {_FITTING_LINES}))
    GROUP BY 1, 2, 3"""

SCAN_INFERRED = f"""
    SELECT file_name, line_id, if(is_header, 'header', 'data') AS line_kind, column_no, column_name, inferred_type,
           if(inferred_type = 'bigint', TRY_CAST(value AS BIGINT), NULL) AS bigint_value,
           if(inferred_type = 'double', {number("value")}, NULL) AS double_value,
           if(inferred_type = 'string', value, NULL) AS string_value
    FROM (SELECT *, if(is_header, NULL, nullif(f[column_no], '')) AS value
          FROM {_FITTING_LINES} JOIN ({SPACE_FILE_SCHEMA_INFERENCE}) USING (file_name))
    UNION ALL BY NAME
    SELECT file_name, line_id, if(line_text = '', 'empty', 'too_long') AS line_kind,
           nullif(line_text, '') AS string_value
    FROM link_lines ANTI JOIN {_FITTING_LINES} USING (line_id)"""

SPACE_FILES_TO_TYPED_TABLES = f"""
    WITH firsts AS (
        SELECT file_name, min(line_id) AS first_id, arg_min(line_text, line_id) AS first_line
        FROM link_lines WHERE line_text <> '' GROUP BY ALL),
    headers AS (
        SELECT file_name, first_id, first_line
        FROM (SELECT *, unnest(string_split(first_line, ' ')) AS name FROM firsts)
        GROUP BY ALL HAVING count(DISTINCT lower(name)) FILTER (name <> '' AND {number("name")} IS NULL) = count(*)),
    kept AS (
        SELECT line_id, f, coalesce(first_line, 'Latitude Longitude Link') AS header, string_split(header, ' ') AS names
        FROM {fields("link_lines", "' '")} LEFT JOIN headers USING (file_name)
        WHERE line_text <> '' AND line_id IS DISTINCT FROM first_id AND len(f) <= len(names)),
    cells AS (
        SELECT line_id, header, place, nullif(f[place], '') AS value
        FROM (SELECT *, generate_subscripts(names, 1) AS place FROM kept)),
    kinds AS (SELECT header, place, {_NARROWEST_TYPE} AS kind FROM cells GROUP BY header, place)
    SELECT line_id, header, string_agg(kind, ' ' ORDER BY place) AS column_types,
           coalesce(list(TRY_CAST(value AS BIGINT) ORDER BY place) FILTER (kind = 'bigint'), []) AS bigint_values,
           coalesce(list(TRY_CAST(value AS DOUBLE) ORDER BY place) FILTER (kind = 'double'), []) AS double_values,
           coalesce(list(value ORDER BY place) FILTER (kind = 'string'), []) AS string_values
    FROM cells JOIN kinds USING (header, place) GROUP BY line_id, header"""
