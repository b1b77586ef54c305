"""Point store queries match a full scan and skip most of the data for small bounding boxes."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from pointlab.functions.curves import with_curve_index
from pointlab.functions.grid import Extent
from pointlab.operators import viewports
from pointlab.operators.viewports import viewport_densities
from pointlab.plans.pan_zoom import (
    query_viewport_densities,
    build_point_store,
    compact_point_store,
    extend_point_store,
    extract_stored_window,
    map_stored_viewports,
    store_weekly_fixes,
)
from pointlab.sources import point_store
from pointlab.sources.point_store import PointStore
from pointlab.sources.tables import SCHEMAS
from pointlab.workspace import create_small_df
from tests.builders import make_log_line, write_files
from tests.compare import assert_same_rows
from tests.faults import Stopped, fail_before_commit

N_POINTS = 300_000
TOWN = Extent(-100.0, -99.0, 40.0, 40.5)
FAR_TOWN = Extent(-71.0, -70.0, 25.0, 26.0)


@pytest.fixture(scope="module")
def points(spark):
    """Return unordered points across the mainland, with a third of them at a single fallback position."""
    return spark.range(N_POINTS, numPartitions=4).selectExpr(
        "'gps +ü' AS source",
        "if(id % 3 = 0, -85.0D, -125 + pmod(xxhash64(id), 58000) / 1000) AS longitude",
        "if(id % 3 = 0, 35.0D, 23 + pmod(xxhash64(id, 1), 27000) / 1000) AS latitude",
    )


@pytest.fixture(scope="module")
def store_path(points, tmp_path_factory):
    path = tmp_path_factory.mktemp("store") / "points"
    PointStore.build(points, str(path), points_per_file=30_000, points_per_page=200)
    return path


@pytest.fixture
def store(spark, store_path):
    return PointStore(spark, str(store_path))


def requests(spark, windows):
    return create_small_df(
        spark,
        [(n, *window, 50, 40) for n, window in enumerate(windows)],
        SCHEMAS["viewports"],
    )


def count_scanned_rows(df):
    """Execute `df` and return the number of rows output by its Parquet scans, before Spark-side filtering."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_space_filling_curve_visits_every_cell_in_adjacent_steps(spark):
    cells_df = spark.range(256 * 256).selectExpr("id div 256 AS x", "id % 256 AS y")
    centres_df = cells_df.selectExpr(
        "*",
        "(x - 127.5D) * 360 / 256 AS longitude",
        "(y - 127.5D) * 180 / 256 AS latitude",
    )
    curve = sorted(
        with_curve_index(centres_df, "place", bits=8)
        .select("place", "x", "y")
        .collect()
    )
    assert [cell.place for cell in curve] == list(range(256 * 256))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(curve, curve[1:]))


def test_small_viewports_skip_most_data_and_match_full_scan(
    spark, points, store, monkeypatch
):
    scans, scan = [], store._inside
    monkeypatch.setattr(
        store,
        "_inside",
        lambda windows, files: scans.append(scan(windows, files)) or scans[-1],
    )
    requests_df = requests(
        spark,
        [
            TOWN,
            FAR_TOWN,
            Extent(-99.5, -99.0, 40.0, 40.2),
            Extent(10.0, 20.0, 40.0, 50.0),
        ],
    )
    grids = query_viewport_densities(store, requests_df).drop("source").collect()
    assert len(grids) > 100
    assert_same_rows(grids, viewport_densities(points, requests_df))
    assert (
        count_scanned_rows(scans[0]) < N_POINTS / 100
        and len(scans[0].inputFiles()) <= 4
    )


def test_grids_match_full_scan_when_window_and_file_limits_are_exceeded(
    spark, points, store, monkeypatch
):
    monkeypatch.setattr(viewports, "MAX_WINDOWS", 2)
    monkeypatch.setattr(point_store, "MAX_LISTED_FILES", 1)
    requests_df = requests(
        spark,
        [
            TOWN,
            FAR_TOWN,
            Extent(-85.0, -85.0, None, 35.0),
            Extent(-1e300, -124.0, 49.0, None),
        ],
    )
    assert_same_rows(
        query_viewport_densities(store, requests_df).drop("source"),
        viewport_densities(points, requests_df),
    )


def test_skewed_position_spans_multiple_files_and_index_matches_file_stats(
    store, store_path
):
    files = store.files.collect()
    assert (
        sum(file.n_points for file in files) == N_POINTS
        and max(file.n_points for file in files) < 45_000
    )
    for file in files:
        pdf = pq.ParquetFile(store_path / "points" / file.file).read().to_pandas()
        assert file[2:] == (
            len(pdf),
            *pdf.longitude.agg(["min", "max"]),
            *pdf.latitude.agg(["min", "max"]),
        )


def test_store_is_self_contained_and_unmodified_by_reads(spark, tmp_path):
    # Synthetic raw files with a duplicate, out-of-range coordinates and signed zeros.
    raw = {
        "csv": ["1.23456789012,2"] * 2 + ["95,999", "junk"],
        "link": ["-0.0 -0.0 <a>"],
        "device": [make_log_line()],
    }
    inputs = {
        source: write_files(tmp_path / "raw" / source, {"file": lines})
        for source, lines in raw.items()
    }
    sources_df = build_point_store(spark, str(tmp_path / "built"), **inputs)
    assert sorted(sources_df.collect())[0] == (
        "csv",
        3,
        2.0,
        999.0,
        1.23456789012,
        95.0,
    )
    (tmp_path / "raw").rename(tmp_path / "elsewhere")
    path = str((tmp_path / "built").rename(tmp_path / "store"))
    new_session = spark.newSession()
    original_mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}

    expected = [
        ("csv", 0, 0, 0, 2, 19),
        ("csv", 0, 9, 9, 1, 9),
        ("link", 0, 0, 0, 1, 19),
        ("device", 0, 0, 0, 1, 19),
    ]
    assert_same_rows(map_stored_viewports(new_session, path, size=10), expected)
    extracted_df = extract_stored_window(
        new_session, path, window=Extent(0.0, 2.0, 0.0, 2.0)
    )
    assert sorted(extracted_df.collect()) == [("csv", 2.0, 1.23456789012)] * 2 + [
        ("link", 0.0, 0.0)
    ]
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")
    } == original_mtimes


def test_build_requires_input_and_does_not_overwrite_by_default(
    spark, points, store_path
):
    with pytest.raises(ValueError, match="at least one"):
        build_point_store(spark, str(store_path))
    with pytest.raises(FileExistsError):
        PointStore.build(points.where(lit(False)), str(store_path))


def test_ingestion_is_idempotent_across_failures_replays_and_compaction(
    spark, tmp_path
):
    # Synthetic deliveries. The second repeats a position from the first and expands the extent.
    raw = {"day_1": ["1,2", "3,4"], "day 2/b": ["1,2", "-5,6"]}
    first, second = (
        write_files(tmp_path / f"raw-{n}", {"file": lines})
        for n, lines in enumerate(raw.values())
    )
    path = str(tmp_path / "store")
    compacted_path = str(tmp_path / "compact")
    with pytest.raises(ValueError, match="no point store"):
        map_stored_viewports(spark, path)
    extend_point_store(spark, path, "day_1", csv=first)
    with fail_before_commit(), pytest.raises(Stopped):
        extend_point_store(spark, path, "day 2/b", csv=second)
    interrupted_store = PointStore(spark, path)
    assert (
        interrupted_store.all_points().count() == 2
        and interrupted_store.extents == {"csv": (2.0, 4.0, 1.0, 3.0)}
    )

    expected = [("csv", 4, 2.0, 6.0, -5.0, 3.0)]
    for _ in range(2):
        assert (
            extend_point_store(spark, path, "day 2/b", csv=second).collect() == expected
        )
    assert compact_point_store(spark, path, compacted_path).collect() == expected
    assert (
        extend_point_store(spark, compacted_path, "day_1", csv=first).collect()
        == expected
    )
    for store_dir, n_files in (path, 2), (compacted_path, 1):
        with pytest.raises(ValueError, match="other points as the delivery 'day_1'"):
            extend_point_store(spark, store_dir, "day_1", csv=second)
        extracted_df = extract_stored_window(
            spark, store_dir, window=Extent(0.0, 2.0, 0.0, 2.0)
        )
        assert (
            extracted_df.collect() == [("csv", 2.0, 1.0)] * 2
            and len(extracted_df.inputFiles()) == n_files
        )


def test_weekly_ingestion_defers_incomplete_weeks_and_deduplicates_reports(
    spark, tmp_path
):
    sunday = (1, datetime(2024, 3, 10, 23, 59), 1.0, 2.0)
    monday = (2, datetime(2024, 3, 11), 1.0, 2.0)
    schema = (
        "report_id BIGINT, received_at TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE"
    )
    fixes_df = create_small_df(spark, [sunday, sunday, monday], schema)
    assert (
        store_weekly_fixes(fixes_df, str(tmp_path), today=date(2024, 3, 17))
        .all_points()
        .count()
        == 1
    )
    store = store_weekly_fixes(fixes_df, str(tmp_path), today=date(2024, 3, 18))
    assert [delivery.name for delivery in store.deliveries] == [
        "feed-2024-03-04",
        "feed-2024-03-11",
    ]
    assert store.all_points().collect() == [("feed", 2.0, 1.0)] * 2
    with pytest.raises(PySparkException, match="no received_at"):
        store_weekly_fixes(
            create_small_df(spark, [(3, None, 1.0, 2.0)], schema),
            str(tmp_path),
            today=date(2024, 3, 18),
        )
