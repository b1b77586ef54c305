"""ETL jobs for raw device logs."""

import logging
import uuid
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pointlab.operators.cleaning import clean_locations, rejection_reason
from pointlab.operators.joins import lookup_join
from pointlab.sources.device_logs import (
    LOCATION_SCHEMA,
    STATUS_SCHEMA,
    parse_location_fields,
    parse_status,
    read_locations,
    write_locations,
)
from pointlab.sources.files import write_table
from pointlab.sources.lines import list_files, read_lines, scan_lines
from pointlab.sources.stored import AppendTable
from pointlab.workspace import checkpointed

log = logging.getLogger(__name__)

FILES_PER_LOAD = 10_000


def clean_device_logs(
    spark: SparkSession, input_path: str, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Clean raw device logs and write them to a directory of location files, without a shuffle."""
    return save_locations(
        read_device_locations(spark, input_path), output_path, overwrite=overwrite
    )


def read_device_locations(spark: SparkSession, input_path: str) -> DataFrame:
    """Parse raw device logs into cleaned locations without persisting them."""
    return clean_locations(parse_location_fields(scan_lines(spark, input_path)))


def save_locations(
    locations: DataFrame, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Write a directory of location files and return a DataFrame that reads them back."""
    write_locations(locations, output_path, overwrite=overwrite)
    return read_locations(locations.sparkSession, output_path)


def load_device_logs(
    spark: SparkSession, input_path: str, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Load raw device logs into a typed Parquet table with all 14 fields, keeping every line."""
    parsed = parse_status(read_lines(spark, input_path)).select(
        "line_id", *STATUS_SCHEMA.names
    )
    return write_table(parsed, output_path, overwrite=overwrite)


def quarantine_device_logs(
    spark: SparkSession, input_path: str, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Write rejected log lines partitioned by reason, and reconcile row counts against the input."""
    lines = read_lines(spark, input_path)
    parsed = parse_location_fields(lines)
    rejected = parsed.select(*lines.columns, rejection_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )
    quarantined = write_table(
        rejected, output_path, partition_by=["reason"], overwrite=overwrite
    )
    n_lines = lines.count()
    n_valid = clean_locations(parsed).count()
    n_rejected = quarantined.count()
    if n_valid + n_rejected != n_lines:
        raise RuntimeError(
            f"{n_valid} kept and {n_rejected} rejected lines do not add up to the {n_lines} read."
        )
    log.info("Quarantined %d of %d lines", n_rejected, n_lines)
    return quarantined


class LocationStore:
    """An append-only table of locations, with a ledger of the ingested log files.

    Each run writes its locations, then commits by writing its ledger entry. Readers see only committed
    runs. If a run fails between the two writes, its files are reloaded and the orphaned rows are never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._locations = AppendTable(
            spark, f"{path}/locations", f"file_name STRING, {LOCATION_SCHEMA.toDDL()}"
        )
        self._ledger = AppendTable(
            spark,
            f"{path}/ledger",
            "file_name STRING, n_lines BIGINT, n_rejected BIGINT",
        )

    def not_loaded(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `file_name` is not in the ledger."""
        return lookup_join(
            df, self._ledger.read().select("file_name"), ["file_name"], "anti"
        )

    def load_new_files(self, lines: DataFrame) -> int:
        """Append locations from the files in `lines` that are not yet loaded, and return the number of new files."""
        parsed = parse_location_fields(self.not_loaded(lines))
        count_exprs = [
            count("*").alias("n_lines"),
            count(rejection_reason()).alias("n_rejected"),
        ]
        ledger_entries = checkpointed(parsed.groupBy("file_name").agg(*count_exprs))
        n_files = ledger_entries.count()
        if n_files:
            run_id = uuid.uuid4().hex
            self._locations.append(run_id, clean_locations(parsed, carry=["file_name"]))
            self._ledger.append(run_id, ledger_entries)
        log.info("Loaded %d new log files", n_files)
        return n_files

    def locations(self) -> DataFrame:
        """Return all committed locations with their source file names."""
        return self._locations.read(self._ledger.loads)

    def audit(self) -> DataFrame:
        """Return per-file counts of lines read, rows actually in the table and lines rejected."""
        loaded_counts = (
            self.locations().groupBy("file_name").agg(count("*").alias("n_loaded"))
        )
        audit = (
            self._ledger.read()
            .join(loaded_counts, "file_name", "left")
            .fillna({"n_loaded": 0})
        )
        return audit.select("file_name", "n_lines", "n_loaded", "n_rejected")


def load_new_device_logs(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Incrementally load log files that arrived since the last run into a location store."""
    store = LocationStore(spark, output_path)
    new_files = store.not_loaded(list_files(spark, input_path))
    lines = scan_lines(spark, input_path)
    # Spark pushes the file name filter down to the file listing, so loaded files are never reopened.
    for batch in batched(new_files.toLocalIterator(), FILES_PER_LOAD):
        store.load_new_files(
            lines.filter(col("file_name").isin([row.file_name for row in batch]))
        )
    return store.audit()
