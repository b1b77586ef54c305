"""Queries that run the streaming jobs over the archived tables until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from pointlab.plans.pan_zoom import query_viewport_densities
from pointlab.queries.scoring import load_stored_model
from pointlab.sources.tables import SCHEMAS, read_table, table_path
from pointlab.streaming.archiving import HistoryArchiveJob
from pointlab.streaming.cleaning import LogCleaningJob, ReportDeduplicationJob
from pointlab.streaming.counts import (
    HourlyClusterCountJob,
    DensityGridJob,
    WordCountJob,
)
from pointlab.streaming.feeds import (
    StreamJob,
    read_history_stream,
    replay_in_arrival_order,
    read_table_stream,
)
from pointlab.streaming.sessions import DeviceSessionJob
from pointlab.streaming.storing import PointStoreIngestJob
from pointlab.streaming.training import DailyTrainingJob
from pointlab.workspace import new_scratch_path


def stream_device_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cleaned locations from the device log stream."""
    job = LogCleaningJob(
        spark, new_scratch_path(spark, "live-locations"), carry="line_id BIGINT"
    )
    return job.catch_up(_read_input_stream(spark, data_dir, "device_log_lines"))


def stream_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the device status stream into a mainland density grid."""
    return DensityGridJob(spark, new_scratch_path(spark, "live-grid")).catch_up(
        _read_input_stream(spark, data_dir, "device_status")
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over the document stream."""
    job = WordCountJob(spark, new_scratch_path(spark, "live-words"), column="text")
    return job.catch_up(_read_input_stream(spark, data_dir, "documents"))


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and resent reports in the device status stream."""
    return _replay_device_status(
        ReportDeduplicationJob(spark, new_scratch_path(spark, "live-reports")), data_dir
    )


def stream_hourly_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time fixes per `coarse` cluster and hour."""
    model = load_stored_model(spark, data_dir, "coarse")
    return _replay_device_status(
        HourlyClusterCountJob(spark, new_scratch_path(spark, "live-hours"), model),
        data_dir,
    )


def stream_minibatch_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the `coarse` model incrementally on the device status stream and return daily snapshots."""
    model = load_stored_model(spark, data_dir, "coarse")
    return _replay_device_status(
        DailyTrainingJob(spark, new_scratch_path(spark, "live-model"), model), data_dir
    )


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each device's activity and compute the centre of each session."""
    return _replay_device_status(
        DeviceSessionJob(spark, new_scratch_path(spark, "live-sessions")), data_dir
    )


def stream_history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cluster histories into an archive and return the clusters of all valid histories."""
    job = HistoryArchiveJob(spark, new_scratch_path(spark, "live-histories"))
    return job.catch_up(
        read_history_stream(spark, table_path(data_dir, "cluster_histories"))
    )


def stream_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream device logs into a point store, then query the density grid of each viewport."""
    job = PointStoreIngestJob(spark, new_scratch_path(spark, "live-points"))
    job.catch_up(_read_input_stream(spark, data_dir, "device_log_lines"))
    return query_viewport_densities(
        job.store(), read_table(spark, data_dir, "viewports")
    ).drop("source")


def _read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_table_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def _replay_device_status(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_in_arrival_order(
        job, read_table(job.spark, data_dir, "device_status").drop("model")
    )
