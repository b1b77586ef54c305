"""Stream readers, the streaming job base class, and backfill from an archived table."""

import math
import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, spark_partition_id, unix_date
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pointlab.functions.times import calendar_day
from pointlab.sources import files
from pointlab.sources.histories import add_run_ids
from pointlab.sources.tables import SCHEMAS, is_table
from pointlab.workspace import new_scratch_path, get_shuffle_partitions

# Micro-batch size limits: file bytes for a live stream, and rows for an archive replay.
BATCH_BYTES_SETTING = "spark.pointlab.batchBytes"
BATCH_ROWS_SETTING = "spark.pointlab.batchRows"
DEFAULT_BATCH_BYTES = 8 * 2**30
DEFAULT_BATCH_ROWS = 50_000_000


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and output under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no checkpoint location or trigger set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, **trigger_options) -> list[StreamingQuery]:
        """Start or resume the job with Spark `trigger_options`, such as `processingTime="1 minute"`."""
        return [
            writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
            .trigger(**trigger_options)
            .start()
            for name, writer in self.writers(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the text files in a folder as `file_name` and `line_text`."""
    lines = _rate_limited_reader(spark).text(folder)
    return lines.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line_text")
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from a Parquet file or a growing Parquet folder, in no particular order."""
    folder, name = posixpath.split(path.rstrip("/"))
    # The file stream source rejects a single file path, but accepts a glob that matches one file.
    return (
        _rate_limited_reader(spark)
        .schema(schema)
        .parquet(posixpath.join(folder, f"{{{name}}}"))
    )


def read_history_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream histories from a Parquet table or JSON files, with the same run IDs as `read_histories`."""
    if is_table(path):
        return read_table_stream(spark, path, SCHEMAS["cluster_histories"]).select(
            "*", "_metadata.file_name"
        )
    return add_run_ids(
        _rate_limited_reader(spark).text(
            path, wholetext=True, recursiveFileLookup=True
        ),
        path,
    )


def replay_in_arrival_order(
    job: StreamJob, reports: DataFrame, *, max_days: int = 3
) -> DataFrame:
    """Backfill a new job by replaying archived reports in arrival order.

    A table's files are unordered, so a job with a watermark would treat on-time rows as late. The
    archive is therefore split by arrival time into slices of at most `max_days` and about
    `BATCH_ROWS_SETTING` rows, which are moved into an input folder one at a time. This bounds a job's
    state to one slice beyond what its watermark needs, regardless of the archive's size.
    """
    spark = reports.sparkSession
    root = new_scratch_path(spark, "replay")
    partitions_per_slice = get_shuffle_partitions(spark)
    n_slices = math.ceil(
        reports.count()
        / int(spark.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS)))
    )
    partitioned_df = reports.repartitionByRange(
        max(n_slices, 1) * partitions_per_slice, "received_at", "report_id"
    )
    # Both terms are non-decreasing in arrival order, so their sum changes whenever either limit is reached.
    slice_id = floor(spark_partition_id() / partitions_per_slice) + floor(
        unix_date(calendar_day("received_at")) / max_days
    )
    partitioned_df.withColumn("slice", slice_id).write.partitionBy("slice").parquet(
        f"{root}/archive"
    )
    slice_paths = files.list_partitions(spark, f"{root}/archive", "slice")
    for slice_name in sorted(slice_paths, key=int):
        files.move(spark, slice_paths[slice_name], f"{root}/inbox/{slice_name}")
        job.catch_up(spark.readStream.schema(reports.schema).parquet(f"{root}/inbox/*"))
    return job.result()


def _rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )
