"""Parsers for the three point formats: CSV, TSV with a header, and space-delimited link files.

Each parser adds `latitude` and `longitude` to a DataFrame of lines. Missing or non-numeric values
become null, so the caller can decide whether to skip, count or reject malformed lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, least, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pointlab.functions.geo import has_position, is_valid_position
from pointlab.functions.numeric import to_number
from pointlab.functions.planning import pushdown_barrier
from pointlab.functions.text import has_text, split_fields
from pointlab.sources.delimited import parse_fields, read_delimited
from pointlab.sources.lines import (
    get_file_headers,
    scan_lines_with_ids,
    scan_lines,
    with_header,
)

POINT_SCHEMA = StructType(
    [StructField("latitude", DoubleType()), StructField("longitude", DoubleType())]
)
LINK_SCHEMA = StructType([*POINT_SCHEMA, StructField("link", StringType())])


def parse_csv_points(lines: DataFrame) -> DataFrame:
    """Parse headerless `latitude,longitude` lines; further fields are ignored."""
    return parse_fields(lines, POINT_SCHEMA, ",")


def require_valid_points(parsed_df: DataFrame, is_valid: Column) -> None:
    """Raise a ValueError quoting an offending line if any line fails `is_valid`."""
    if invalid_row := parsed_df.filter(~is_valid).first():
        raise ValueError(
            f"A line of {invalid_row.file_name} holds no point: {invalid_row.line_text!r}"
        )


def filter_point_lines(parsed_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Keep the parsed lines that have a position. With `strict`, raise an error on any other line."""
    if strict:
        require_valid_points(parsed_df, has_position())
    return parsed_df.filter(has_position())


def read_csv_points(
    spark: SparkSession, path: str, *, strict: bool = False
) -> DataFrame:
    """Read positions from CSV point files."""
    parsed_df = parse_csv_points(scan_lines(spark, path))
    return filter_point_lines(parsed_df, strict=strict).select(POINT_SCHEMA.names)


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse `latitude longitude link` lines, split at every single space."""
    return parse_fields(lines, LINK_SCHEMA, " ")


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read the position and `link` from link files, skipping lines without a position."""
    return read_delimited(spark, path, LINK_SCHEMA, " ").filter(has_position())


def detect_tsv_layouts(lines: DataFrame) -> DataFrame:
    """Return each TSV file's header, coordinate field indexes, and whether both were found (`is_usable`)."""
    column_names = split_fields(col("header"), "\t")
    layouts = get_file_headers(lines).select(
        "*",
        (array_position(column_names, "Latitude") - 1)
        .cast("int")
        .alias("latitude_field"),
        (array_position(column_names, "Longitude") - 1)
        .cast("int")
        .alias("longitude_field"),
    )
    return layouts.withColumn(
        "is_usable", least("latitude_field", "longitude_field") >= 0
    )


def parse_tsv_points(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse TSV data lines using each file's own header. Files missing a coordinate column yield no rows."""
    layouts = detect_tsv_layouts(lines) if layouts is None else layouts
    data_lines = with_header(lines, layouts).filter("is_usable AND NOT is_header")
    fields_df = data_lines.withColumn("fields", split_fields(col("line_text"), "\t"))
    coordinates = {
        name: to_number(get("fields", f"{name}_field")) for name in POINT_SCHEMA.names
    }
    return fields_df.select(*lines.columns, pushdown_barrier(coordinates))


def read_tsv_points(
    spark: SparkSession, path: str, *, strict: bool = False
) -> DataFrame:
    """Read positions from TSV point files."""
    return filter_point_lines(
        parse_tsv_points(scan_lines_with_ids(spark, path)), strict=strict
    ).select(POINT_SCHEMA.names)


def line_status() -> Column:
    """Return a parsed line's validation status: the first check it fails, or `ok`."""
    return (
        when(~has_text(col("line_text")), "blank")
        .when(col("n_fields") < len(POINT_SCHEMA), "too_few_fields")
        .when(~has_position(), "bad_number")
        .when(~is_valid_position(), "off_globe")
        .otherwise("ok")
    )
