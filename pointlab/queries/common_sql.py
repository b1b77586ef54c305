"""DuckDB SQL fragments shared by the `*_sql` modules. They favour readability over performance."""

VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
ON_MAINLAND = "longitude BETWEEN -125 AND -67 AND latitude BETWEEN 23 AND 50"

VALID_POINTS = f"(SELECT * FROM geo_points WHERE {VALID_COORDINATES})"
VALID_LINKS = f"(SELECT * FROM geo_links WHERE {VALID_COORDINATES})"
FIXES = f"""(
    SELECT report_id, received_at, reported_at, model, device_id, latitude, longitude FROM device_status
    WHERE {VALID_COORDINATES} AND latitude <> 0 AND longitude <> 0)"""
DISTINCT_FIXES = f"(SELECT DISTINCT * FROM {FIXES})"
TRACKED_FIXES = f"(SELECT * FROM {DISTINCT_FIXES} WHERE device_id IS NOT NULL AND reported_at IS NOT NULL)"

PLANAR_DISTANCE_SQUARED = "(longitude - mean_lon) * (longitude - mean_lon) + (latitude - mean_lat) * (latitude - mean_lat)"
SCALED_DISTANCE = """sqrt((longitude - mean_lon) * (longitude - mean_lon) / var_lon
    + (latitude - mean_lat) * (latitude - mean_lat) / var_lat)"""
MOMENT_SUMS = """count(*) AS n, sum(longitude) AS sum_lon, sum(latitude) AS sum_lat,
    sum(longitude * longitude) AS sumsq_lon, sum(latitude * latitude) AS sumsq_lat"""


def number(expr: str) -> str:
    """Build SQL that casts a string to a double, or null if it is not a finite decimal number."""
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def has_text(expr: str) -> str:
    """Build a predicate that checks whether a string is non-blank (has a character above U+0020)."""
    return rf"coalesce(regexp_matches({expr}, '[^\x00-\x20]'), false)"


def fields(table: str, delimiter: str) -> str:
    """Build a subquery that splits each line on `delimiter` into the list column `f`."""
    return f"(SELECT *, string_split(line_text, {delimiter}) AS f FROM {table})"


def parse_leading_coordinates(table: str, delimiter: str) -> str:
    """Build a subquery that parses the first two fields as latitude and longitude, dropping unparsable lines."""
    return f"""(
        SELECT * FROM (SELECT *, {number("f[1]")} AS latitude, {number("f[2]")} AS longitude
                       FROM {fields(table, delimiter)})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""


def split_model(source: str) -> str:
    """Build a subquery that splits `model` into `manufacturer` and `model`."""
    return f"""(
        SELECT * REPLACE (CASE WHEN contains(model, ' ') THEN substr(model, strpos(model, ' ') + 1) END AS model),
               string_split(model, ' ')[1] AS manufacturer
        FROM {source})"""


def by_manufacturer(source: str) -> str:
    """Build a subquery that drops rows with a blank model and splits `model` into `manufacturer` and `model`."""
    return split_model(f"(SELECT * FROM {source} WHERE {has_text('model')})")


def km(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Build SQL for the haversine distance in kilometres."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"""


def centres(model_name: str) -> str:
    """Build a subquery for the per-cluster means and variances of a stored model."""
    return f"""(
        SELECT label, sum_lon / n AS mean_lon, sum_lat / n AS mean_lat,
               greatest(sumsq_lon / n - mean_lon * mean_lon, 1e-12) AS var_lon,
               greatest(sumsq_lat / n - mean_lat * mean_lat, 1e-12) AS var_lat
        FROM cluster_models WHERE model_name = '{model_name}')"""


def labelled(source: str, model_name: str, distance_expr: str = SCALED_DISTANCE) -> str:
    """Build a subquery that adds the `label`, centroid and `score` of each row's nearest cluster."""
    return f"""(
        SELECT * FROM {source}
        JOIN (SELECT longitude, latitude, unnest(min(struct_pack(score := {distance_expr}, label, mean_lon, mean_lat)))
              FROM (SELECT DISTINCT longitude, latitude FROM {source}), {centres(model_name)}
              GROUP BY longitude, latitude) USING (longitude, latitude))"""


def degree_cell(cells_per_degree: int) -> str:
    """Build SQL for the global grid indices `cell_x` and `cell_y`."""
    return f"""floor({cells_per_degree} * longitude)::INT AS cell_x,
        floor({cells_per_degree} * latitude)::INT AS cell_y"""


KM_TO_CENTRE = km("latitude", "longitude", "mean_lat", "mean_lon")
CSV_POINTS = parse_leading_coordinates("point_csv_lines", "','")
LINK_POINTS = parse_leading_coordinates("link_lines", "' '")
TSV_POINTS = f"""(
    SELECT * FROM (
        SELECT line_id, file_name, {number("f[list_position(names, 'Latitude')]")} AS latitude,
               {number("f[list_position(names, 'Longitude')]")} AS longitude
        FROM (SELECT *, first_value(f) OVER file AS names FROM {fields("point_tsv_lines", "chr(9)")}
              WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY row_number() OVER file > 1))
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""
