"""Test density grids, histogram equalization, cell spreading, point thinning and approximate aggregations."""

import math
import random
from collections import defaultdict

import pytest

from pointlab.functions.grid import Extent
from pointlab.operators.approximate import (
    estimate_devices_per_cell,
    find_frequent_positions,
)
from pointlab.operators.bounds import compute_map_bounds
from pointlab.operators.density import density_grid, density_map, equalize
from pointlab.operators.spreading import spread_cells, choose_spread_radius
from pointlab.plans.maps import map_point_files, publish_tiles
from pointlab.queries import maps
from pointlab.queries.common_sql import FIXES, VALID_POINTS, degree_cell
from pointlab.workspace import create_small_df
from tests.builders import make_points_df, write_files
from tests.compare import assert_same_rows, fetch


def test_bounds_truncate_toward_zero(spark):
    assert_same_rows(
        compute_map_bounds(make_points_df(spark, [(-124.7, 24.5), (-68.3, 49.2)])),
        [(-125, -67, 23, 50)],
    )


def test_equalized_grid_has_expected_counts_and_levels(spark):
    points = make_points_df(
        spark, [(0, 0), (1, 1), (1, 0), (2, 2), (4, 4), (3, 0), (5, 5)]
    )
    cells = equalize(density_grid(points, 2, 2, window=Extent(0.0, 4.0, 0.0, 4.0)))
    assert_same_rows(cells, [(0, 0, 3, 19), (1, 1, 2, 13), (1, 0, 1, 6)])


def test_single_position_spreads_to_quarter_disc_at_grid_origin(spark):
    cells = density_map(make_points_df(spark, [(3, 3)] * 2), max_radius=1)
    assert_same_rows(cells, [(0, 0, 2, 19, 1), (1, 0, 0, 19, 1), (0, 1, 0, 19, 1)])


def test_spreading_stops_before_discs_overlap(spark):
    cells = create_small_df(
        spark,
        [(5, 5, 1, 9), (10, 5, 2, 19)],
        "cell_x INT, cell_y INT, n_points BIGINT, level INT",
    )
    assert_same_rows(
        spread_cells(cells, 20, 20).selectExpr(
            "max(radius)", "count(*)", "sum(n_points)"
        ),
        [(2, 26, 3)],
    )


@pytest.mark.parametrize(
    ("n_cells", "crowding"),
    [(2, 0.0), (25, 0.32), (120, 0.32), (120, 0.9), (900, 0.001)],
)
def test_spread_radius_matches_brute_force(spark, n_cells, crowding):
    cells = [
        divmod(index, 300)
        for index in random.Random(n_cells).sample(range(300 * 300), n_cells)
    ]
    nearest_distances = [
        min(max(abs(x - u), abs(y - v)) for u, v in cells if (u, v) != (x, y))
        for x, y in cells
    ]
    expected = max(
        r
        for r in range(26)
        if sum(distance <= 2 * r for distance in nearest_distances) / n_cells
        <= crowding
    )
    cells_df = create_small_df(spark, cells, "cell_x INT, cell_y INT")
    assert choose_spread_radius(cells_df, crowding=crowding, max_radius=25) == expected


def test_reports_tsv_files_missing_coordinate_columns(spark, tmp_path, caplog):
    files = {
        "good.tsv": ["Longitude\tLatitude", "1\t2", "3\t4"],
        "bad.tsv": ["X\tLatitude", "5\t6"],
    }
    cells = map_point_files(
        spark,
        write_files(tmp_path / "in", files),
        str(tmp_path / "rejects"),
        max_radius=0,
    )
    assert_same_rows(cells, [(0, 0, 1, 19, 0), (499, 499, 1, 19, 0)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")), [("bad.tsv", "X\tLatitude")]
    )
    assert "1 files name no Latitude or no Longitude" in caplog.text


def test_tiles_are_partitioned_by_zoom(spark, tmp_path):
    tiles = publish_tiles(
        make_points_df(spark, [(180, 90)]), str(tmp_path / "tiles"), max_zoom=1
    )
    assert_same_rows(tiles, [(0, 499, 499, 0, 0, 1), (1, 999, 999, 1, 1, 1)])
    assert sorted(path.name for path in tmp_path.glob("tiles/zoom=*")) == [
        "zoom=0",
        "zoom=1",
    ]


def test_thinning_samples_input_points_and_weights_sum_to_cell_counts(spark, data_dir):
    points_by_cell = defaultdict(set)
    samples_by_cell = defaultdict(list)
    for row in fetch(
        data_dir,
        f"SELECT {degree_cell(4)}, point_id, latitude, longitude FROM {VALID_POINTS}",
    ):
        points_by_cell[row[:2]].add(row[2:])
    thinned = maps.map_point_thinning(spark, data_dir).collect()
    for row in thinned:
        samples_by_cell[row[:2]].append(row)

    assert samples_by_cell.keys() == points_by_cell.keys()
    for cell, rows in samples_by_cell.items():
        assert sorted(row.slot for row in rows) == list(
            range(1, min(len(points_by_cell[cell]), 10) + 1)
        )
        assert len({row[3:6] for row in rows} & points_by_cell[cell]) == len(rows)
        assert sum(row.weight for row in rows) == pytest.approx(
            len(points_by_cell[cell])
        )
    assert_same_rows(maps.map_point_thinning(spark, data_dir), thinned)


def test_device_estimates_are_within_tolerance_in_every_cell(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT device_id)"
    exact = sorted(
        fetch(
            data_dir, f"SELECT {degree_cell(4)}, {counts_sql} FROM {FIXES} GROUP BY ALL"
        )
    )
    for actual, expected in zip(
        sorted(maps.approx_devices_per_cell(spark, data_dir).collect()),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and abs(
            actual.n_devices - expected[3]
        ) <= max(2, expected[3] / 10)


def test_high_cardinality_device_estimate_ignores_duplicates_and_row_order(spark):
    devices = spark.range(50_000, numPartitions=1)
    fixes = devices.selectExpr(
        "string(id) AS device_id", "1D AS longitude", "1D AS latitude"
    )
    variants = [
        fixes,
        fixes.sortWithinPartitions("device_id"),
        fixes.union(fixes).repartition(5),
    ]
    (estimate,) = {
        estimate_devices_per_cell(variant).first().n_devices for variant in variants
    }
    assert estimate == pytest.approx(50_000, rel=0.03)


def test_robust_extent_is_within_rank_error_bound(spark, data_dir):
    sorted_coords_sql = (
        "list(longitude ORDER BY longitude), list(latitude ORDER BY latitude)"
    )
    exact = sorted(
        fetch(
            data_dir,
            f"SELECT point_set, {sorted_coords_sql} FROM {VALID_POINTS} GROUP BY ALL",
        )
    )
    actual = sorted(maps.approx_robust_extent(spark, data_dir).collect())
    for row, (point_set, longitudes, latitudes) in zip(actual, exact, strict=True):
        assert row[:2] == (point_set, len(longitudes))
        for estimate, values, quantile in zip(
            row[2:], [longitudes, longitudes, latitudes, latitudes], [0.01, 0.99] * 2
        ):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= len(values) / 1000 + 1
            )


def test_frequent_positions_match_exact_heavy_hitters(spark, data_dir):
    counts_sql = f"SELECT latitude, longitude, count(*) AS n FROM {FIXES} GROUP BY ALL"
    exact = fetch(data_dir, f"FROM ({counts_sql}) QUALIFY n >= 0.001 * sum(n) OVER ()")
    assert_same_rows(maps.approx_frequent_positions(spark, data_dir), exact)


def test_detects_heavy_hitter_near_threshold_among_unique_positions(spark):
    fixes = spark.range(200_000, numPartitions=9).selectExpr(
        "if(id % 999 = 0, -1D, id) AS latitude", "2D AS longitude"
    )
    assert_same_rows(find_frequent_positions(fixes), [(-1.0, 2.0, 201)])


def test_density_preview_is_within_sampling_error(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch(
            data_dir, f"SELECT {degree_cell(1)}, count(*) FROM {FIXES} GROUP BY ALL"
        )
    }
    estimates = {
        row[:2]: row.n_estimated
        for row in maps.approx_density_preview(spark, data_dir).collect()
    }
    assert estimates.keys() <= exact.keys() and all(
        estimate % 10 == 0 for estimate in estimates.values()
    )
    pairs = [(estimates.get(cell, 0), count) for cell, count in exact.items()]
    pairs.append((sum(estimates.values()), sum(exact.values())))
    assert all(
        abs(estimate - count) <= 20 + 20 * math.sqrt(count) for estimate, count in pairs
    )
