"""Queries for cleaning device logs and tracking device movement."""

from pyspark.sql import DataFrame, SparkSession

from pointlab.operators import cleaning, devices
from pointlab.plans import daily_loads, device_etl
from pointlab.sources.device_logs import parse_mixed_delimiters, parse_status
from pointlab.sources.tables import read_device_fixes, read_table, table_path
from pointlab.workspace import new_scratch_path

LOGS_TABLE = "device_log_lines"


def device_status_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid log line's date, manufacturer, model and coordinates to location files and read them back."""
    return device_etl.clean_device_logs(
        spark, table_path(data_dir, LOGS_TABLE), new_scratch_path(spark, "locations")
    )


def device_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every log line as 14 typed fields, for analyses that need more than the location."""
    return device_etl.load_device_logs(
        spark, table_path(data_dir, LOGS_TABLE), new_scratch_path(spark, "status")
    )


def device_etl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines rejected during cleaning, each with its rejection reason."""
    return device_etl.quarantine_device_logs(
        spark, table_path(data_dir, LOGS_TABLE), new_scratch_path(spark, "quarantine")
    )


def device_etl_mixed_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned locations, including those from gateways that use `|` or `;` instead of a comma delimiter."""
    status_df = parse_mixed_delimiters(read_table(spark, data_dir, LOGS_TABLE))
    return cleaning.clean_locations(status_df, carry=["line_id", "delimiter"])


def filter_nonblank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log records with a non-blank model."""
    return cleaning.drop_blank_models(_read_status(spark, data_dir)).select(
        "line_id", "model"
    )


def project_device_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date, model and coordinates of every log record."""
    return cleaning.project_location_fields(
        _read_status(spark, data_dir), carry=["line_id"]
    )


def filter_nonzero_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log records with non-null, non-zero coordinates."""
    return cleaning.drop_missing_coordinates(_read_status(spark, data_dir)).select(
        "line_id", "latitude", "longitude"
    )


def split_manufacturer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the manufacturer and model name from every log record."""
    return cleaning.split_model(_read_status(spark, data_dir)).select(
        "line_id", "manufacturer", "model"
    )


def device_last_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fixes in daily batches by arrival date and return each device's latest location."""
    return daily_loads.update_last_locations(
        read_device_fixes(spark, data_dir), new_scratch_path(spark, "last-locations")
    )


def device_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes and distinct devices per manufacturer and model."""
    return devices.count_fixes_and_devices(
        fixes_by_manufacturer(spark, data_dir), ["manufacturer", "model"]
    )


def haversine_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the haversine distance between each device's consecutive fixes."""
    return devices.compute_hop_distances(read_device_fixes(spark, data_dir))


def device_daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distance travelled per device, excluding hops with implausible speeds."""
    return devices.daily_travel(read_device_fixes(spark, data_dir))


def device_home_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each device's fixes and their RMS and maximum distance from it."""
    return devices.home_ranges(read_device_fixes(spark, data_dir))


def fixes_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop fixes with a blank model and split `model` into `manufacturer` and `model`."""
    return cleaning.split_model(
        cleaning.drop_blank_models(read_device_fixes(spark, data_dir))
    )


def _read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_status(read_table(spark, data_dir, LOGS_TABLE))
