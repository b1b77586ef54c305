"""Schemas and readers for the standard Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pointlab.functions.geo import is_valid_fix, is_valid_position
from pointlab.sources.files import repartition_small_scan

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
LINE_TABLES = ("device_log_lines", "point_csv_lines", "point_tsv_lines", "link_lines")

# Only columns read by at least one job are declared.
SCHEMAS = {
    **dict.fromkeys(LINE_TABLES, LINE_SCHEMA),
    "device_status": (
        "report_id BIGINT, received_at TIMESTAMP_NTZ, reported_at TIMESTAMP_NTZ, model STRING,"
        " device_id STRING, latitude DOUBLE, longitude DOUBLE"
    ),
    "geo_points": "point_id BIGINT, point_set STRING, file_name STRING, latitude DOUBLE, longitude DOUBLE",
    "geo_links": "link_id BIGINT, latitude DOUBLE, longitude DOUBLE, link STRING",
    "cluster_histories": "run_id BIGINT, history_json STRING",
    "cluster_models": (
        "model_name STRING, label INT, n BIGINT,"
        " sum_lon DOUBLE, sum_lat DOUBLE, sumsq_lon DOUBLE, sumsq_lat DOUBLE"
    ),
    "viewports": (
        "viewport_id BIGINT, min_lon DOUBLE, max_lon DOUBLE, min_lat DOUBLE, max_lat DOUBLE,"
        " width INT, height INT"
    ),
    "documents": "doc_id BIGINT, text STRING",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`. It may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def is_table(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table without validating its rows."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning small scans so that long texts are processed in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `geo_points` rows with valid coordinates."""
    return read_table(spark, data_dir, "geo_points").filter(is_valid_position())


def read_valid_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `geo_links` rows with valid coordinates."""
    return read_table(spark, data_dir, "geo_links").filter(is_valid_position())


def read_device_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `device_status` rows with a valid fix, including redelivered duplicates."""
    return read_table(spark, data_dir, "device_status").filter(is_valid_fix())
