"""Streaming ingestion of device logs into a point store, to keep maps up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from pointlab.functions.geo import POSITION
from pointlab.operators.cleaning import clean_locations
from pointlab.sources.device_logs import parse_location_fields
from pointlab.sources.point_store import PointStore
from pointlab.streaming.feeds import StreamJob, read_text_stream


class PointStoreIngestJob(StreamJob):
    """Append each valid log line's location to the point store at `<path>/store`, exactly once.

    Each micro-batch is committed as one atomic load. A batch that Spark replays after a restart
    is recognised by its load name and content fingerprint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        source: str = "device",
        **size_options: int,
    ):
        """Create the store if needed, so it is readable at once. `size_options` are passed to `PointStore.extend`."""
        super().__init__(spark, path)
        self.source, self.sizes = source, size_options
        self.store_path = f"{self.path}/store"
        PointStore.started(spark, self.store_path)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        points = clean_locations(parse_location_fields(stream_df)).select(
            lit(self.source).alias("source"), *POSITION
        )
        return {"store": points.writeStream.foreachBatch(self._deliver)}

    def store(self) -> PointStore:
        """Open the store as of the last committed micro-batch."""
        return PointStore(self.spark, self.store_path)

    def result(self) -> DataFrame:
        return self.store().sources

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        PointStore.extend(batch_df, self.store_path, f"batch-{batch_id}", **self.sizes)


def ingest_new_logs(spark: SparkSession, input_folder: str, job_path: str) -> DataFrame:
    """Ingest the log files added since the last run into a point store and return its point count and extent."""
    return PointStoreIngestJob(spark, job_path).catch_up(
        read_text_stream(spark, input_folder)
    )
