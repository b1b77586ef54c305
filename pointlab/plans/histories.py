"""Jobs that load, repair and archive saved clustering histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, xxhash64

from pointlab.sources.files import output_folder, write_table
from pointlab.sources.histories import (
    validate_histories,
    history_rows,
    read_histories,
    split_histories,
    write_history,
)
from pointlab.sources.history_archive import TARGET_FILE_BYTES, HistoryArchive
from pointlab.workspace import cached, checkpointed, checkpoint_with_metrics


def load_history_files(
    spark: SparkSession, input_path: str, rejects_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Load JSON histories as cluster rows, quarantining invalid histories with their validation error."""
    rows, rejected = _split_rows_and_rejects(read_histories(spark, input_path))
    write_table(rejected, rejects_path, overwrite=overwrite)
    return rows


def repair_history_files(
    spark: SparkSession, input_path: str, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Recover individual runs from concatenated or truncated histories.

    Each recovered object is written to `documents.parquet` as a separate JSON document, with a new
    `run_id` plus `source_run_id` and `document_no`. That table loads like any other history table.
    Unparsable text is written to `remainders.parquet`. The result lists the documents by source run.
    """
    histories = read_histories(spark, input_path)
    with output_folder(spark, output_path, overwrite=overwrite) as output_dir, cached(
        split_histories(histories)
    ) as fragments:
        documents = fragments.filter("document_no IS NOT NULL").withColumnRenamed(
            "run_id", "source_run_id"
        )
        documents = documents.withColumn(
            "run_id", xxhash64("source_run_id", "document_no")
        )
        documents.write.parquet(f"{output_dir}/documents.parquet")
        fragments.filter("document_no IS NULL").select(histories.columns).write.parquet(
            f"{output_dir}/remainders.parquet"
        )
    recovered = spark.read.schema(documents.schema).parquet(
        f"{output_path}/documents.parquet"
    )
    return recovered.drop("run_id", "history_json").withColumnRenamed(
        "source_run_id", "run_id"
    )


def archive_history_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    layout: str = "runs",
    file_bytes: int = TARGET_FILE_BYTES,
    compression: str = "none",
    overwrite: bool = False,
) -> DataFrame:
    """Compact many JSON histories into a few JSON Lines files and return the file index.

    Each line contains a full run or, with the `rows` layout, one cluster at one iteration. Invalid
    histories are quarantined in `<output_path>/rejected`.
    """
    with output_folder(spark, output_path, overwrite=overwrite) as output_dir:
        rows, rejected = _split_rows_and_rejects(read_histories(spark, input_path))
        HistoryArchive.write(
            rows,
            output_dir,
            layout=layout,
            file_bytes=file_bytes,
            compression=compression,
        )
        rejected.write.parquet(f"{output_dir}/rejected")
    return HistoryArchive(spark, output_path).index


def extend_history_archive(
    spark: SparkSession,
    input_path: str,
    archive_path: str,
    rejects_path: str,
    *,
    layout: str = "runs",
    file_bytes: int = TARGET_FILE_BYTES,
    compression: str = "none",
    overwrite: bool = False,
) -> DataFrame:
    """Append new JSON histories to an archive, creating it if needed, and return its index.

    Histories that are already archived are skipped. Invalid ones are written to `rejects_path`,
    which is the only path that `overwrite` applies to.
    """
    rows = load_history_files(spark, input_path, rejects_path, overwrite=overwrite)
    archive = HistoryArchive.extend(
        rows,
        archive_path,
        layout=layout,
        file_bytes=file_bytes,
        compression=compression,
    )
    return archive.index


def compact_history_archive(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    *,
    file_bytes: int = TARGET_FILE_BYTES,
    compression: str = "none",
    overwrite: bool = False,
) -> DataFrame:
    """Compact an archive of many small loads into a few large files and return the new index.

    Raises ValueError if any archived file has changed, since the new index would mask the data loss.
    Use `salvage_history_archive` in that case.
    """
    archive = HistoryArchive(spark, archive_path)
    if changed_file := archive.changed_files().first():
        raise ValueError(f"{changed_file.file_name} has changed since it was archived.")
    write_options = {
        "layout": archive.layout_name,
        "file_bytes": file_bytes,
        "compression": compression,
    }
    return HistoryArchive.write(
        archive.read(), output_path, overwrite=overwrite, **write_options
    ).index


def load_history_archive(
    spark: SparkSession,
    archive_path: str,
    rejects_path: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Load a history archive as cluster rows, quarantining corrupt lines with their file name and error."""
    archive = HistoryArchive(spark, archive_path)
    validated = _materialize_parsed(archive.checked_lines(), "line_text")
    corrupt_lines = validated.filter("fault IS NOT NULL").select(
        "file_name", "line_text", "fault"
    )
    write_table(corrupt_lines, rejects_path, overwrite=overwrite)
    return archive.layout.rows(validated)


def verify_history_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """List the files in a history archive that were deleted, added or modified since it was written."""
    return HistoryArchive(spark, archive_path).changed_files()


def salvage_history_archive(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    *,
    file_bytes: int = TARGET_FILE_BYTES,
    compression: str = "none",
    overwrite: bool = False,
) -> DataFrame:
    """Copy the intact runs of a corrupt history archive to a new archive, and list the unrecoverable runs."""
    archive = HistoryArchive(spark, archive_path)
    return archive.salvage(
        output_path, file_bytes=file_bytes, compression=compression, overwrite=overwrite
    )


def restore_history(
    spark: SparkSession,
    archive_path: str,
    run_id: int | str,
    output_path: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Restore one archived run as a standalone JSON history, reading only the files that contain it."""
    rows, (n_rows,) = checkpoint_with_metrics(
        HistoryArchive(spark, archive_path).read([int(run_id)]), count("*")
    )
    if not n_rows:
        raise ValueError(f"{archive_path} holds no run {run_id}.")
    write_history(rows, output_path, overwrite=overwrite)
    return rows


def _split_rows_and_rejects(histories: DataFrame) -> tuple[DataFrame, DataFrame]:
    validated = _materialize_parsed(validate_histories(histories), "history_json")
    return history_rows(validated), validated.filter("fault IS NOT NULL").select(
        *histories.columns, "fault"
    )


def _materialize_parsed(validated: DataFrame, text_column: str) -> DataFrame:
    """Checkpoint so that valid and rejected rows share one parse, keeping `text_column` only for rejects."""
    return checkpointed(
        validated.withColumn(
            text_column, when(col("fault").isNotNull(), col(text_column))
        )
    )
