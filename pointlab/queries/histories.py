"""Queries for loading, repairing and analysing the histories of previous clustering runs."""

from pyspark.sql import DataFrame, SparkSession

from pointlab.clustering import history
from pointlab.plans.histories import load_history_files, repair_history_files
from pointlab.sources.histories import load_histories, load_latest_runs
from pointlab.sources.history_archive import HistoryArchive
from pointlab.sources.tables import table_path
from pointlab.workspace import new_scratch_path

HISTORIES_TABLE = "cluster_histories"


def cluster_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid histories as one row per run, iteration and cluster, and quarantine invalid ones."""
    return load_history_files(
        spark,
        table_path(data_dir, HISTORIES_TABLE),
        new_scratch_path(spark, "bad-histories"),
    )


def cluster_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual runs that can be recovered from each history file."""
    return repair_history_files(
        spark,
        table_path(data_dir, HISTORIES_TABLE),
        new_scratch_path(spark, "repaired"),
    )


def cluster_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of the latest complete run in each history file, including files with appended reruns."""
    return load_latest_runs(spark, table_path(data_dir, HISTORIES_TABLE))


def sink_cluster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid histories as JSON Lines, one record per run, and read the archive back."""
    return HistoryArchive.write(
        _load_cluster_histories(spark, data_dir),
        new_scratch_path(spark, "history-runs"),
    ).read()


def sink_cluster_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid histories as flat JSON Lines, one record per iteration and cluster, and read the archive back."""
    return HistoryArchive.write(
        _load_cluster_histories(spark, data_dir),
        new_scratch_path(spark, "history-rows"),
        layout="rows",
    ).read()


def history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's clusters at iteration 10, or at its final iteration if it ended earlier."""
    return history.snapshot(_load_cluster_histories(spark, data_dir), 10)


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each centroid's shift between consecutive iterations of each run."""
    return history.centroid_shifts(_load_cluster_histories(spark, data_dir))


def convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and at which iteration each run first met the convergence criterion."""
    return history.convergence(_load_cluster_histories(spark, data_dir))


def _load_cluster_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_histories(spark, table_path(data_dir, HISTORIES_TABLE))
