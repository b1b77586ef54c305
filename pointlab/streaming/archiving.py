"""Streaming archival of clustering run histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from pointlab.operators.joins import lookup_join
from pointlab.sources.histories import (
    validate_histories,
    history_rows,
    history_content_hash,
)
from pointlab.sources.history_archive import ROW_SCHEMA, HistoryArchive
from pointlab.sources.stored import AppendTable
from pointlab.streaming.feeds import StreamJob, read_history_stream
from pointlab.workspace import create_small_df, temporary_tables, materialize_parquet


class HistoryArchiveJob(StreamJob):
    """Deduplicate the valid histories from `read_history_stream` and append them to `<path>/archive`.

    Invalid histories never fail the stream; they are quarantined in the `rejected` table with a reason code.
    So are histories that differ from the archived run with the same ID (`already_archived`), and
    conflicting versions of a run within one batch (`rival_versions`), since their order is unknown.
    """

    REJECT_SCHEMA = "run_id BIGINT, file_name STRING, history_json STRING, fault STRING"

    def __init__(self, spark: SparkSession, path: str, **settings: str | int):
        """Initialise the job. `settings` are passed to `HistoryArchive.extend`."""
        super().__init__(spark, path)
        self.settings = settings
        self.archive_path = f"{self.path}/archive"
        self.rejected = AppendTable(spark, f"{self.path}/rejected", self.REJECT_SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "archive": stream_df.select(
                "run_id", "file_name", "history_json"
            ).writeStream.foreachBatch(self._store)
        }

    def result(self) -> DataFrame:
        archive = HistoryArchive.if_started(self.spark, self.archive_path)
        return (
            archive.read() if archive else create_small_df(self.spark, [], ROW_SCHEMA)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Archive a micro-batch, committing rejects last. A retry skips any runs that were already archived."""
        load_id = f"batch-{batch_id}"
        if load_id in self.rejected.loads:
            return
        with temporary_tables(self.spark, "arriving-histories"):
            reject_reason = when(col("run_id").isNull(), "bad_run_id").otherwise(
                col("fault")
            )
            validated_df = validate_histories(batch_df).withColumns(
                {"fault": reject_reason, "version": history_content_hash()}
            )
            validated_df = materialize_parquet(validated_df, "checked")
            validated_df = _mark_runs_invalid(
                validated_df, _find_conflicting_runs(validated_df), "rival_versions"
            )
            if archive := HistoryArchive.if_started(self.spark, self.archive_path):
                validated_df = _mark_runs_invalid(
                    validated_df,
                    archive.conflicting_runs(_deduplicate_history_rows(validated_df)),
                    "already_archived",
                )
            HistoryArchive.extend(
                _deduplicate_history_rows(validated_df),
                self.archive_path,
                **self.settings,
            )
            self.rejected.append(load_id, validated_df.filter("fault IS NOT NULL"))


def archive_new_histories(
    spark: SparkSession,
    input_folder: str,
    job_path: str,
    *,
    layout: str = "runs",
    compression: str = "none",
) -> DataFrame:
    """Archive the histories that arrived since the last run and return all rejections so far."""
    job = HistoryArchiveJob(spark, job_path, layout=layout, compression=compression)
    job.catch_up(read_history_stream(spark, input_folder))
    return job.rejected.read().drop("history_json")


def _find_conflicting_runs(validated_df: DataFrame) -> DataFrame:
    by_run = validated_df.filter("fault IS NULL").groupBy("run_id")
    return (
        by_run.agg((F.min("version") != F.max("version")).alias("differs"))
        .filter("differs")
        .select("run_id")
    )


def _mark_runs_invalid(
    validated_df: DataFrame, runs_df: DataFrame, reject_reason: str
) -> DataFrame:
    """Set `fault` to `reject_reason` for histories of the given runs, unless it is already set."""
    joined_df = lookup_join(
        validated_df,
        runs_df.withColumn("run_fault", lit(reject_reason)),
        ["run_id"],
        "left",
    )
    return joined_df.withColumn("fault", coalesce("fault", "run_fault")).drop(
        "run_fault"
    )


def _deduplicate_history_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows of one valid history per run. Conflicts are already rejected, so duplicates are equivalent."""
    return history_rows(validated_df.filter("fault IS NULL").dropDuplicates(["run_id"]))
