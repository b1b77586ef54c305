"""Index-based counts and radius searches on a point store match a full scan."""

import pytest
from pyspark.sql.functions import col

from pointlab.functions.geo import Position, haversine, is_valid_position, position
from pointlab.functions.grid import MAINLAND, Extent, is_undivided, bounding_boxes
from pointlab.operators import viewports
from pointlab.operators.joins import BROADCAST_LIMIT_SETTING
from pointlab.operators.viewports import (
    resolve_views,
    covering_windows,
    can_collapse_to_point,
    viewport_densities,
)
from pointlab.plans import pan_zoom
from pointlab.plans.pan_zoom import (
    query_viewport_densities,
    count_stored_viewports,
    find_points_near_centres,
    search_point_store,
)
from pointlab.plans.store_searches import (
    catchments,
    find_nearest_to_places,
    find_nearest_positions,
)
from pointlab.sources import point_store
from pointlab.sources.point_store import PointStore
from pointlab.sources.tables import SCHEMAS
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows
from tests.test_point_store import count_scanned_rows

PLACES_SCHEMA = "name STRING, longitude DOUBLE, latitude DOUBLE"
N_LATTICE = 361 * 183
N_FALLBACK = N_LATTICE // 2
WIDE_EXTENT = Extent(-170.0, 180.0, -90.0, 91.0)


@pytest.fixture(scope="module")
def points(spark):
    """Return a 1-degree lattice extending one degree past each pole, plus 50% more points at a fallback position."""
    lattice_df = spark.range(N_LATTICE).selectExpr(
        "id % 361 - 180D AS longitude", "id div 361 - 91D AS latitude"
    )
    return lattice_df.union(
        spark.range(N_FALLBACK).selectExpr("-85.5D", "35.5D")
    ).selectExpr("'gps' AS source", "*")


@pytest.fixture(scope="module")
def store_path(points, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("world") / "store")
    PointStore.build(points, path, points_per_file=3_000, points_per_page=100)
    return path


@pytest.fixture
def store(spark, store_path):
    return PointStore(spark, store_path)


def test_extent_is_undivided_only_within_one_cell_or_outside_grid(spark):
    expected = {
        (0.0, 0.9, 0.0, 0.9): True,
        (3.0, 4.0, 1.0, 2.0): True,
        (-0.0, 0.0, 2.0, 2.0): True,
        (4.1, 1e300, -1e300, 1e300): True,
        (0.5, 1.0, 0.0, 0.9): False,
        (0.0, 0.9, 0.5, 1.0): False,
        (-1e300, 0.0, 0.0, 0.9): False,
        (3.5, 4.5, 1.0, 2.0): False,
    }
    extents_df = create_small_df(
        spark, expected, ", ".join(f"{name} DOUBLE" for name in Extent._fields)
    )
    actual = extents_df.select(
        "*", is_undivided(Extent.of_row(), Extent(0.0, 4.0, 0.0, 2.0), 4, 2)
    ).collect()
    assert {row[:4]: row[4] for row in actual} == expected


@pytest.mark.parametrize(
    "limit", [None, (viewports, "MAX_WINDOWS"), (point_store, "MAX_LISTED_FILES")]
)
def test_grids_using_index_counts_match_full_scan(
    spark, points, store, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(*limit, 1)
    fallback_extent = Extent(-85.5, -80.0, 30.0, 35.5)
    rows = [
        (0, *WIDE_EXTENT, 3, 2),
        (1, *MAINLAND, 700, 700),
        (2, *fallback_extent, 4, 4),
        (3, None, None, None, None, 1, 1),
    ]
    requests_df = create_small_df(spark, rows, SCHEMAS["viewports"])
    assert_same_rows(
        query_viewport_densities(store, requests_df).drop("source"),
        viewport_densities(points, requests_df),
    )


@pytest.mark.parametrize(
    "window, size, most_read",
    [(MAINLAND, 700, N_FALLBACK // 4), (WIDE_EXTENT, 1, N_LATTICE // 2)],
)
def test_files_within_one_cell_are_not_scanned(
    spark, points, store, window, size, most_read
):
    views = resolve_views(
        create_small_df(spark, [(0, *window, size, size)], SCHEMAS["viewports"]),
        store.extents,
    )
    weighted_df = store.weighted_within(
        covering_windows(views), can_collapse_to_point(views)
    )
    assert count_scanned_rows(weighted_df) < most_read
    assert (
        weighted_df.groupBy().sum("n_points").first()[0]
        == points.filter(window.holds_position()).count()
    )


def test_viewport_count_includes_boundary_points(spark, store_path):
    assert count_stored_viewports(spark, store_path, window=WIDE_EXTENT).collect() == [
        ("gps", 0, 351 * 182 + N_FALLBACK)
    ]


@pytest.mark.parametrize("max_centres", [1, pan_zoom.MAX_CENTRES])
@pytest.mark.parametrize("radius_km", [0, 700, 4_000])
def test_radius_search_finds_all_points_near_poles_and_across_antimeridian(
    points, store, monkeypatch, radius_km, max_centres
):
    monkeypatch.setattr(pan_zoom, "MAX_CENTRES", max_centres)
    coordinates = [
        (179.5, 10.0),
        (-180.0, -60.0),
        (20.0, 88.0),
        (0.0, -90.0),
        (-85.0, 50.0),
        (100.0, 83.7),
    ]
    centres = {label: Position(*lon_lat) for label, lon_lat in enumerate(coordinates)}
    distances = (haversine(position(), centre) for centre in centres.values())
    distance_rows = points.filter(is_valid_position()).select("*", *distances).collect()
    expected = [
        (*row[:3], label, km)
        for row in distance_rows
        for label, km in enumerate(row[3:])
        if km <= radius_km
    ]
    assert_same_rows(find_points_near_centres(store, centres, radius_km), expected)


def test_small_radius_search_skips_most_data(spark, store_path):
    result_df = search_point_store(spark, store_path, "0", "180", radius_km=120.0)
    assert count_scanned_rows(result_df) < N_LATTICE // 20
    assert sorted({row.longitude for row in result_df.collect()}) == [
        -180,
        -179,
        179,
        180,
    ]


def test_bounding_box_covers_globe_when_radius_exceeds_half_circumference():
    assert bounding_boxes(Position(10.0, 0.0), 20_100) == [Extent(-180, 180, -90, 90)]


@pytest.mark.parametrize(
    "latitude, radius_km", [(91, 1), ("nan", 1), (0, -1), (0, float("nan"))]
)
def test_radius_search_rejects_invalid_arguments(
    spark, store_path, latitude, radius_km
):
    with pytest.raises(ValueError):
        search_point_store(spark, store_path, latitude, 0, radius_km=radius_km)


@pytest.mark.parametrize("broadcast_limit", [0, 2**25])
def test_catchments_use_per_place_radius_and_skip_invalid_places(
    spark, store, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    nan, inf = float("nan"), float("inf")
    valid = [
        ("seam", 180.0, 0.0, 120.0),
        *[(None, -85.5, 35.5, 1.0)] * 2,
        ("all", 0.0, 0.0, inf),
    ]
    invalid = [
        ("odd", *circle)
        for circle in [
            (None, 0.0, 9.0),
            (0.0, 91.0, 500.0),
            (0.0, 0.0, nan),
            (0.0, 0.0, -1.0),
        ]
    ]
    result_df = catchments(
        store,
        create_small_df(spark, valid + invalid, f"{PLACES_SCHEMA}, reach DOUBLE"),
        col("reach"),
    )
    expected = [
        ("seam", 8, 0.0),
        (None, N_FALLBACK, 0.0),
        ("all", 361 * 181 + N_FALLBACK, 0.0),
    ]
    assert_same_rows(result_df.select("name", "n_points", "nearest_km"), expected)


def test_expanding_radius_knn_search_matches_full_scan(spark, points, store):
    places = [
        (None, -85.5, 35.5),
        ("pole", 7.0, 90.0),
        ("seam", -180.0, 0.5),
        ("tie", 0.5, 0.5),
        ("north", -0.0, 80.0),
    ]
    distances = (haversine(position(), Position(*place[1:])) for place in places)
    distance_rows = (
        points.filter(is_valid_position())
        .groupBy("longitude", "latitude")
        .count()
        .select("*", *distances)
        .collect()
    )
    expected = []
    for col_index, (name, *_) in enumerate(places, 3):
        neighbours = sorted(
            (round(row[col_index], 6), *row[:2], row[col_index], row[2])
            for row in distance_rows
        )[:5]
        expected += [
            (name, rank, *row[1:])
            for rank, row in enumerate(neighbours, 1)
            if row[3] <= 130
        ]
    places_df = create_small_df(
        spark, [*places, places[0], ("nowhere", None, None)], PLACES_SCHEMA
    )
    assert_same_rows(
        find_nearest_positions(store, places_df, k=5, max_km=130.0, first_km=20.0),
        expected,
    )


def test_knn_search_stops_expanding_once_every_place_has_k_neighbours(
    spark, store_path, tmp_path, monkeypatch
):
    scans, original_within = [], PointStore.within
    monkeypatch.setattr(
        PointStore,
        "within",
        lambda *args: scans.append(original_within(*args)) or scans[-1],
    )
    create_small_df(spark, [("field", 10.01, 50.0)], PLACES_SCHEMA).write.parquet(
        str(tmp_path / "places")
    )
    result_df = find_nearest_to_places(
        spark, store_path, str(tmp_path / "places"), k=1, max_km=float("inf")
    )
    assert result_df.select("name", "longitude", "latitude").collect() == [
        ("field", 10.0, 50.0)
    ]
    assert len(scans) == 1 and count_scanned_rows(scans[0]) < N_LATTICE // 100


@pytest.mark.parametrize(
    "settings", [{"k": 0}, {"max_km": float("nan")}, {"first_km": 0}]
)
def test_knn_search_rejects_invalid_settings(spark, store, settings):
    with pytest.raises(ValueError):
        find_nearest_positions(
            store, create_small_df(spark, [], PLACES_SCHEMA), **settings
        )
