"""Streaming sessionisation of device activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor
from pyspark.sql.streaming import DataStreamWriter

from pointlab.functions.geo import is_valid_fix
from pointlab.functions.times import SECONDS_PER_HOUR, epoch_second
from pointlab.operators.devices import filter_trackable
from pointlab.sources.stored import AppendTable
from pointlab.streaming.feeds import StreamJob
from pointlab.streaming.reports import deduplicate_stream, filter_on_time_with_watermark
from pointlab.workspace import cached


class DeviceSessionJob(StreamJob):
    """Group each device's fixes into sessions that end after more than `gap_minutes` of inactivity.

    Only fixes that arrive within `hours` of their report time are included. Each micro-batch writes the
    sessions it finalises, plus the open ones that a late fix could still extend or merge. Unlike
    Spark's `session_window`, this also exposes open sessions.
    """

    SCHEMA = (
        "device_id STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ,"
        " n_fixes BIGINT, sum_lon DOUBLE, sum_lat DOUBLE, is_open BOOLEAN"
    )

    def __init__(
        self, spark: SparkSession, path: str, *, gap_minutes: int = 30, hours: int = 24
    ):
        super().__init__(spark, path)
        self.gap_seconds = 60 * gap_minutes
        self.hours = hours
        self.table = AppendTable(
            spark, f"{self.path}/sessions", self.SCHEMA, partition_by="is_open"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_df = filter_on_time_with_watermark(
            filter_trackable(stream_df.filter(is_valid_fix())), self.hours
        )
        fixes = deduplicate_stream(
            on_time_df,
            ["report_id", "device_id", "reported_at", "longitude", "latitude"],
        )
        return {
            "sessions": fixes.writeStream.outputMode("update").foreachBatch(self._store)
        }

    def result(self) -> DataFrame:
        """Return all sessions, closed and open, with their mean positions."""
        sessions = (
            self.table.read()
            .filter("NOT is_open")
            .drop("is_open")
            .unionByName(self.open_sessions())
        )
        centroid_exprs = [
            "sum_lon / n_fixes AS longitude",
            "sum_lat / n_fixes AS latitude",
        ]
        return sessions.selectExpr(
            "device_id", "first_at", "last_at", "n_fixes", *centroid_exprs
        )

    def open_sessions(self) -> DataFrame:
        """Return the sessions that may still change, with their coordinate sums."""
        return self.table.read(self.table.loads[-1:]).filter("is_open").drop("is_open")

    def _store(self, fixes: DataFrame, batch_id: int) -> None:
        fix_spans = fixes.selectExpr(
            "device_id",
            "reported_at AS first_at",
            "reported_at AS last_at",
            "1L AS n_fixes",
            "longitude AS sum_lon",
            "latitude AS sum_lat",
        )
        # Fixes in the same gap-sized time bucket always share a session. Pre-aggregating them leaves
        # at most one row per device and bucket, even when many handsets share a device ID.
        bucket_spans = _merge_spans(
            fix_spans.withColumn(
                "part", floor(epoch_second("first_at") / self.gap_seconds)
            )
        )
        with cached(
            _merge_spans(
                self._number_sessions(bucket_spans.unionByName(self.open_sessions()))
            )
        ) as sessions:
            max_event_time = (
                sessions.agg(F.max(epoch_second("last_at"))).first()[0] or 0
            )
            watermark = max_event_time - 2 * self.hours * SECONDS_PER_HOUR
            is_open = epoch_second("last_at") >= watermark - self.gap_seconds
            self.table.append(
                f"batch-{batch_id}", sessions.withColumn("is_open", is_open)
            )

    def _number_sessions(self, spans: DataFrame) -> DataFrame:
        """Add session number `part`, incremented when a span starts more than the gap after all earlier ones end."""
        device_window = Window.partitionBy("device_id").orderBy("first_at", "last_at")
        prev_end = F.max("last_at").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = spans.withColumn(
            "is_start", col("first_at") - prev_end > timedelta(seconds=self.gap_seconds)
        )
        return flagged_df.withColumn("part", count_if("is_start").over(device_window))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one per device and `part`."""
    merged_df = spans.groupBy("device_id", "part").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in ("n_fixes", "sum_lon", "sum_lat")),
    )
    return merged_df.drop("part")
