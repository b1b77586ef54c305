"""Incremental loads from the device feed, batched by arrival date.

A batch is the set of reports that a run receives for one arrival date, identified by a fingerprint
of its report IDs. Batches already in the table are skipped and the rest are merged. Loads are therefore
idempotent: a run can take the full feed, only new files or overlapping inputs, in any order, without
losing or double-counting reports.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, xxhash64

from pointlab.functions.grid import CELL
from pointlab.functions.times import calendar_day
from pointlab.operators.devices import daily_density, last_locations
from pointlab.sources.files import write_table
from pointlab.sources.stored import AppendTable, UpsertTable, make_combiner
from pointlab.workspace import new_scratch_path, temporary_tables

LAST_LOCATION_SCHEMA = "device_id STRING, report_id BIGINT, reported_at TIMESTAMP_NTZ, model STRING, latitude DOUBLE, longitude DOUBLE"
DAILY_DENSITY_SCHEMA = "report_day DATE, cell_x INT, cell_y INT, n_fixes BIGINT"

_DAY_COLUMN = "arrival_day"


class _Load(NamedTuple):
    """Identifies a daily batch and the run that merged it."""

    day: str
    fingerprint: str
    run_id: str

    @property
    def load_id(self) -> str:
        return "_".join(self)


def update_last_locations(fixes: DataFrame, table_path: str) -> DataFrame:
    """Upsert the latest position of each device. Older or duplicate reports never overwrite a stored row."""
    table = UpsertTable(
        fixes.sparkSession, table_path, LAST_LOCATION_SCHEMA, last_locations
    )
    new_fixes, loads = _find_new_deliveries(fixes, table)
    if loads:
        _merge_by_day(table, new_fixes, loads, last_locations)
    return table.read()


def update_daily_density(fixes: DataFrame, table_path: str) -> DataFrame:
    """Merge fixes into the density grid of each report day, updating only the affected cells.

    To avoid double-counting, a ledger records the report IDs loaded per run and arrival date. The
    ledger is written first, and an entry takes effect only once its load is committed to the table.
    It is read only for dates that have been loaded before.
    """
    spark = fixes.sparkSession
    combine = make_combiner(["report_day", *CELL], n_fixes=F.sum)
    table = UpsertTable(
        spark, table_path, DAILY_DENSITY_SCHEMA, combine, partition_by="report_day"
    )
    new_fixes, loads = _find_new_deliveries(fixes, table)
    if loads:
        ledger = AppendTable(
            spark,
            f"{table.path}/reports",
            f"report_id BIGINT, {_DAY_COLUMN} DATE",
            partition_by=_DAY_COLUMN,
        )
        days = {load.day for load in loads}
        if loaded_reports := [
            ledger.read([load.run_id]).filter(_arrival_day_filter([load]))
            for load in _loads(table)
            if load.day in days
        ]:
            new_fixes = new_fixes.join(
                reduce(DataFrame.union, loaded_reports), "report_id", "anti"
            )
        ledger.append(loads[0].run_id, new_fixes)
        _merge_by_day(table, new_fixes, loads, daily_density)
    return table.read()


def _loads(table: UpsertTable) -> list[_Load]:
    parsed_ids = [load_id.split("_") for load_id in table.loads]
    if any(len(parts) != len(_Load._fields) for parts in parsed_ids):
        raise ValueError(
            f"{table.path} does not record its deliveries. Load the feed into a new table."
        )
    return [_Load(*parts) for parts in parsed_ids]


def _find_new_deliveries(
    fixes: DataFrame, table: UpsertTable
) -> tuple[DataFrame, list[_Load]]:
    """Return the rows of unloaded batches and one load per batch, in date order. Eagerly scans IDs and dates."""
    dated_fixes = fixes.withColumn(_DAY_COLUMN, calendar_day("received_at"))
    fingerprint = format_string(
        "%sx%s", count("*"), F.sum(xxhash64("report_id").cast("decimal(28)"))
    )
    batches = set(
        map(
            tuple,
            dated_fixes.groupBy(col(_DAY_COLUMN).cast("string"))
            .agg(fingerprint)
            .collect(),
        )
    )
    if any(day is None for day, _ in batches):
        raise ValueError(
            "Some reports have no received_at, and so belong to no day's load."
        )
    run_id = uuid.uuid4().hex[:12]
    loads = [
        _Load(*batch, run_id)
        for batch in sorted(batches - {load[:2] for load in _loads(table)})
    ]
    return dated_fixes.filter(_arrival_day_filter(loads)), loads


def _merge_by_day(
    table: UpsertTable,
    new_fixes: DataFrame,
    loads: Sequence[_Load],
    aggregate_fn: Callable[..., DataFrame],
) -> None:
    """Aggregate all arrival dates in one pass, then merge them one at a time."""
    with temporary_tables(table.spark, "daily-loads"):
        summary = aggregate_fn(new_fixes, also_by=[_DAY_COLUMN])
        staged = write_table(
            summary,
            new_scratch_path(table.spark, "summary"),
            partition_by=[_DAY_COLUMN],
        )
        for load in loads:
            table.merge(
                load.load_id,
                staged.filter(_arrival_day_filter([load])).drop(_DAY_COLUMN),
            )


def _arrival_day_filter(loads: Sequence[_Load]) -> Column:
    return col(_DAY_COLUMN).isin([lit(load.day).cast("date") for load in loads])
