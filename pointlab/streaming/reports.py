"""Watermarking and deduplication helpers shared by the device stream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr, timestamp_seconds

from pointlab.functions.times import epoch_second

EVENT_TIME = "event_time"


def is_timely(tolerance_hours: int) -> Column:
    """Test whether the report time is non-null and within `tolerance_hours` before or after the arrival time."""
    return expr(
        f"coalesce(abs(received_at - reported_at) <= INTERVAL {tolerance_hours} HOURS, false)"
    )


def filter_on_time_with_watermark(fixes: DataFrame, tolerance_hours: int) -> DataFrame:
    """Keep on-time fixes, add their report time as `EVENT_TIME`, and set a watermark that drops none of them.

    One device clock may be `tolerance_hours` ahead and another equally far behind, so the watermark delay
    is twice that. Fixes with greater clock skew are filtered out first, so they cannot advance the watermark.
    """
    on_time_df = fixes.filter(is_timely(tolerance_hours)).withColumn(
        EVENT_TIME, timestamp_seconds(epoch_second("reported_at"))
    )
    return on_time_df.withWatermark(EVENT_TIME, f"{2 * tolerance_hours} hours 1 second")


def deduplicate_stream(watermarked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `keys` in the first micro-batch that contains it. Requires update mode.

    `dropDuplicates` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle, and its state is still evicted by the watermark. Spark assigns each
    micro-batch its own `current_timestamp` and reuses it when that batch is retried.
    """
    timestamped_df = watermarked_df.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(EVENT_TIME, *keys).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.filter("is_new").select(*keys)
