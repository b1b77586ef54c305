"""Incrementally loaded tables are idempotent on replay and recover from failures."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pointlab.plans.daily_loads import update_daily_density, update_last_locations
from pointlab.plans.device_etl import LocationStore, load_new_device_logs
from pointlab.sources import files, stored
from pointlab.sources.stored import AppendTable, UpsertTable, make_combiner
from pointlab.sources.tables import SCHEMAS
from pointlab.workspace import create_small_df
from tests.builders import make_log_line, write_files
from tests.compare import assert_same_rows
from tests.faults import Stopped, fail_before_commit


def make_reports_df(spark, *rows, hour=12):
    """Build reports for one device from (report id, arrival day, report day, latitude) tuples."""
    full_rows = [
        (
            report_id,
            datetime(2024, 3, arrived, hour),
            datetime(2024, 3, reported),
            "Acme X1",
            "device",
            latitude,
            1.0,
        )
        for report_id, arrived, reported, latitude in rows
    ]
    return create_small_df(spark, full_rows, SCHEMAS["device_status"])


def make_totals_table(spark, path):
    return UpsertTable(
        spark, str(path), "id BIGINT, n BIGINT", make_combiner(["id"], n=F.sum)
    )


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    def open_table():
        return AppendTable(spark, str(tmp_path), "id BIGINT")

    assert open_table().read().count() == 0
    open_table().append("odd id/ü-1%", spark.range(2))
    with fail_before_commit(), pytest.raises(Stopped):
        open_table().append("second", spark.range(10, 12))
    assert_same_rows(open_table().read(), [(0,), (1,)])

    for load_id in ("second", "odd id/ü-1%", "second"):
        open_table().append(load_id, spark.range(10, 12))
    assert open_table().loads == ["odd id/ü-1%", "second"]
    assert_same_rows(open_table().read(), [(0,), (1,), (10,), (11,)])


def test_interrupted_load_leaves_previous_locations_readable(spark, tmp_path):
    reports_df = make_reports_df(
        spark, (1, 4, 4, 10.0), (2, 5, 5, 20.0), (3, 6, 3, 30.0)
    )
    with fail_before_commit(after=1), pytest.raises(Stopped):
        update_last_locations(reports_df, str(tmp_path))
    assert update_last_locations(make_reports_df(spark), str(tmp_path)).select(
        "report_id"
    ).collect() == [(1,)]

    # The oldest report arrives last and must not overwrite a newer one.
    assert_same_rows(
        update_last_locations(reports_df, str(tmp_path)).select(
            "report_id", "latitude"
        ),
        [(2, 20.0)],
    )
    paths_before = set(tmp_path.rglob("*"))
    update_last_locations(reports_df, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_late_report_updates_only_its_day_partition(spark, tmp_path):
    reports_df = make_reports_df(
        spark, (1, 4, 4, 1.0), (2, 5, 5, 1.0), (3, 6, 4, 1.0), (3, 6, 4, 1.0)
    )
    with fail_before_commit(after=2), pytest.raises(Stopped):
        update_daily_density(reports_df, str(tmp_path))
    for _ in range(2):
        counts_df = update_daily_density(reports_df, str(tmp_path))
        assert_same_rows(
            counts_df, [(date(2024, 3, 4), 8, 8, 2), (date(2024, 3, 5), 8, 8, 1)]
        )
    latest_version_dir = max(tmp_path.glob("version=*"))
    assert [path.name for path in latest_version_dir.glob("report_day=*")] == [
        "report_day=2024-03-04"
    ]


def test_upserts_write_changed_rows_and_compact_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_LIVE_VERSIONS", 3)
    key_ranges = [(0, 20_000), (7, 8), (8, 9), (7, 8), (0, 20_000), (9, 10)]
    for load_id, key_range in enumerate(key_ranges):
        make_totals_table(spark, tmp_path).merge(
            str(load_id), spark.range(*key_range).withColumn("n", lit(1))
        )
    row_counts = [
        spark.read.parquet(str(version_dir)).count()
        for version_dir in sorted(tmp_path.glob("version=*"))
    ]
    assert row_counts == [20_000, 1, 1, 2, 20_000, 20_000]
    assert_same_rows(
        make_totals_table(spark, tmp_path).read().filter("n != 2"),
        [(7, 4), (8, 3), (9, 3)],
    )


def test_opening_table_requires_one_directory_listing(spark, tmp_path, monkeypatch):
    for load_id in "abc":
        make_totals_table(spark, tmp_path).merge(
            load_id, spark.sql("SELECT 1L AS id, 1L AS n")
        )
    accessed_paths, locate = [], files._locate
    monkeypatch.setattr(
        files,
        "_locate",
        lambda spark, path: accessed_paths.append(path) or locate(spark, path),
    )
    assert make_totals_table(spark, tmp_path).read().collect() == [(1, 3)]
    assert accessed_paths == [f"{tmp_path}/{stored.LOG}"]


def test_partially_loaded_day_can_be_backfilled_in_any_order(spark, tmp_path):
    def load_and_count(df):
        return update_daily_density(df, str(tmp_path)).first().n_fixes

    morning_df = make_reports_df(spark, (1, 5, 4, 1.0), hour=9)
    evening_df = make_reports_df(spark, (2, 5, 4, 1.0), hour=21)
    assert load_and_count(morning_df) == 1
    assert (
        load_and_count(morning_df.union(make_reports_df(spark, (3, 5, 4, 1.0), hour=8)))
        == 2
    )
    assert load_and_count(make_reports_df(spark, (5, 6, 4, 1.0))) == 3
    assert (
        load_and_count(morning_df.union(evening_df)) == load_and_count(evening_df) == 4
    )
    assert load_and_count(make_reports_df(spark, (6, 4, 4, 1.0))) == 5


@pytest.mark.parametrize(
    ("arrival_day", "hour", "with_old_rows"), [(4, 8, True), (6, 12, False)]
)
def test_loads_report_received_at_or_before_latest_loaded_arrival(
    spark, tmp_path, arrival_day, hour, with_old_rows
):
    first_df = make_reports_df(spark, (1, 4, 4, 1.0), (2, 5, 4, 1.0), (3, 6, 4, 1.0))
    late_df = make_reports_df(spark, (4, arrival_day, 4, 1.0), hour=hour)
    second_df = first_df.union(late_df) if with_old_rows else late_df
    for update, column in (update_daily_density, "n_fixes"), (
        update_last_locations,
        "report_id",
    ):
        assert [
            update(df, str(tmp_path / column)).first()[column]
            for df in (first_df, second_df)
        ] == [3, 4]
        paths_before = set(tmp_path.rglob("*"))
        assert (
            update(first_df, str(tmp_path / column)).first()
            == update(second_df, str(tmp_path / column)).first()
        )
        assert set(tmp_path.rglob("*")) == paths_before


def test_reports_committed_only_to_ledger_are_loaded_on_next_run(spark, tmp_path):
    with fail_before_commit(after=1), pytest.raises(Stopped):
        update_daily_density(make_reports_df(spark, (1, 4, 4, 1.0)), str(tmp_path))
    assert (
        update_daily_density(
            make_reports_df(spark, (1, 4, 4, 1.0), (2, 4, 4, 1.0)), str(tmp_path)
        )
        .first()
        .n_fixes
        == 2
    )


@pytest.mark.parametrize("commits_before_stop", [0, 1])
def test_log_files_are_loaded_exactly_once(spark, tmp_path, commits_before_stop):
    store_dir = tmp_path / "store"
    logs_dir = write_files(
        tmp_path / "logs", {"first.log": [make_log_line(), make_log_line(), ""]}
    )
    load_new_device_logs(spark, logs_dir, str(store_dir))

    write_files(
        tmp_path / "logs",
        {"second.log": [make_log_line()], "banner.log": ["# nothing here"]},
    )
    with fail_before_commit(after=commits_before_stop), pytest.raises(Stopped):
        load_new_device_logs(spark, logs_dir, str(store_dir))
    assert LocationStore(spark, str(store_dir)).locations().count() == 2

    expected = [
        ("first.log", 3, 2, 1),
        ("second.log", 1, 1, 0),
        ("banner.log", 1, 0, 1),
    ]
    assert_same_rows(load_new_device_logs(spark, logs_dir, str(store_dir)), expected)
    paths_before = set(store_dir.rglob("*"))
    assert_same_rows(load_new_device_logs(spark, logs_dir, str(store_dir)), expected)
    assert set(store_dir.rglob("*")) == paths_before
