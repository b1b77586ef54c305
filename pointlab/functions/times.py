"""Expressions for UTC `TIMESTAMP_NTZ` columns that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, hour, timestamp_add

SECONDS_PER_HOUR = 3600


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds from `start` to `end`. `timestampdiff` would be affected by DST transitions."""
    return expr(f"CAST({end} - {start} AS DECIMAL(19, 6))")


def epoch_second(timestamp: str) -> Column:
    """Return the whole seconds since the Unix epoch."""
    return floor(
        seconds_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)
    ).cast("bigint")


def calendar_day(timestamp: str) -> Column:
    """Return the date of the named timestamp column."""
    return col(timestamp).cast("date")


def clock_hour(timestamp: str) -> Column:
    """Truncate to the hour. `date_trunc` would be affected by the session time zone and its DST transitions."""
    return timestamp_add(
        "HOUR", hour(timestamp), calendar_day(timestamp).cast("timestamp_ntz")
    )
