"""Readers and writers for the two device formats: raw 14-field status logs and cleaned location files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_substr
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pointlab.functions.planning import pushdown_barrier
from pointlab.sources.delimited import parse_fields, read_delimited, write_delimited


def _build_position_schema(*string_field_names: str) -> StructType:
    coordinate_fields = [
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
    return StructType(
        [StructField(name, StringType()) for name in string_field_names]
        + coordinate_fields
    )


STATUS_SCHEMA = _build_position_schema(
    "report_date", "model", "device_id", *(f"field_{n}" for n in range(4, 13))
)
LOCATION_SCHEMA = _build_position_schema("report_date", "manufacturer", "model")

LOCATION_SOURCE_FIELDS = ["report_date", "model", "latitude", "longitude"]
KNOWN_DELIMITERS = ",|;"


def parse_status(lines: DataFrame) -> DataFrame:
    """Parse raw log lines and add all 14 fields as typed columns."""
    return parse_fields(lines, STATUS_SCHEMA, ",")


def parse_location_fields(lines: DataFrame, delimiter: str | Column = ",") -> DataFrame:
    """Parse raw log lines and add only the four fields needed for a location record."""
    return parse_fields(lines, STATUS_SCHEMA, delimiter, keep=LOCATION_SOURCE_FIELDS)


def parse_mixed_delimiters(lines: DataFrame) -> DataFrame:
    """Parse each line using the first known `delimiter` it contains. Lines without one are dropped."""
    first_delimiter = regexp_substr("line_text", lit(f"[{KNOWN_DELIMITERS}]"))
    delimited_df = lines.select(
        "*", pushdown_barrier({"delimiter": first_delimiter})
    ).filter(col("delimiter").isNotNull())
    return parse_location_fields(delimited_df, col("delimiter"))


def read_status(spark: SparkSession, path: str) -> DataFrame:
    """Read raw status logs into a DataFrame with all 14 fields."""
    return read_delimited(spark, path, STATUS_SCHEMA)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a directory written by `write_locations`."""
    return read_delimited(spark, path, LOCATION_SCHEMA)


def write_locations(
    locations_df: DataFrame, path: str, *, overwrite: bool = False
) -> None:
    """Write the five location columns as headerless, unquoted CSV files."""
    write_delimited(
        locations_df.select(LOCATION_SCHEMA.names), path, overwrite=overwrite
    )
