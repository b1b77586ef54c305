"""Streaming jobs that clean and deduplicate device data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pointlab.functions.geo import is_valid_fix
from pointlab.operators.cleaning import clean_locations
from pointlab.operators.devices import filter_trackable
from pointlab.sources.device_logs import LOCATION_SCHEMA, parse_location_fields
from pointlab.sources.stored import AppendTable
from pointlab.streaming.feeds import StreamJob, read_text_stream
from pointlab.streaming.reports import deduplicate_stream, filter_on_time_with_watermark


class LogCleaningJob(StreamJob):
    """Append each valid log line's location to a Parquet folder, preceded by the pass-through columns in `carry`."""

    def __init__(
        self, spark: SparkSession, path: str, *, carry: str = "file_name STRING"
    ):
        super().__init__(spark, path)
        self.carry = StructType.fromDDL(carry)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        locations = clean_locations(parse_location_fields(stream_df), self.carry.names)
        return {
            "locations": locations.writeStream.format("parquet").option(
                "path", f"{self.path}/locations"
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.carry, *LOCATION_SCHEMA])
        ).parquet(f"{self.path}/locations")


def clean_new_logs(spark: SparkSession, input_folder: str, job_path: str) -> DataFrame:
    """Stream the log files added to `input_folder` since the last run into a location table."""
    return LogCleaningJob(spark, job_path).catch_up(
        read_text_stream(spark, input_folder)
    )


class ReportDeduplicationJob(StreamJob):
    """Append fixes deduplicated by device, report time and position.

    Only fixes that arrive within `hours` of their report time are accepted, so older state can be evicted.
    """

    SCHEMA = (
        "device_id STRING, reported_at TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE"
    )

    def __init__(self, spark: SparkSession, path: str, *, hours: int = 24):
        super().__init__(spark, path)
        self.hours = hours
        self.table = AppendTable(spark, f"{self.path}/locations", self.SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_df = filter_on_time_with_watermark(
            filter_trackable(stream_df.filter(is_valid_fix())), self.hours
        )
        deduplicated_df = deduplicate_stream(on_time_df, self.table.columns)
        return {
            "locations": deduplicated_df.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.append(f"batch-{batch_id}", batch_df):
            # Spark commits a batch's state as its rows are consumed, so a replayed batch must still be consumed.
            batch_df.write.format("noop").mode("append").save()
