"""Edge-case tests for distances, nearest neighbours, connected components and density clustering."""

import math
import random

import numpy as np
import pytest

from pointlab.clustering import crowds
from pointlab.clustering.crowds import density_clusters
from pointlab.functions.geo import Position, haversine
from pointlab.operators import components, nearest
from pointlab.operators.components import connected_components
from pointlab.operators.regions import with_region
from pointlab.queries import distances, distances_sql
from pointlab.workspace import create_small_df
from tests.builders import make_points_df, write_tables
from tests.compare import assert_matches_sql, assert_same_rows

DEGREES_PER_KM = 1 / 111.194927


@pytest.fixture(params=[20, nearest.SITES_PER_SEARCH])
def search_size(request, monkeypatch):
    """Set the search size limits. Small limits force multi-level routing and sharding even on test data."""
    monkeypatch.setattr(nearest, "SITES_PER_SEARCH", request.param)
    monkeypatch.setattr(nearest, "QUERIES_PER_SEARCH", request.param)
    monkeypatch.setattr(
        crowds, "MAX_SITES_COMPARED", min(request.param // 5, crowds.MAX_SITES_COMPARED)
    )


def make_link_rows(coordinates):
    ids = random.Random(2).sample(range(10**6), len(coordinates))
    return [
        (link_id, float(y), float(x), f"<{link_id}>")
        for link_id, (x, y) in zip(ids, coordinates)
    ]


@pytest.mark.parametrize(
    ("start", "end", "km"),
    [
        ((0, 0), (1, 0), 111.194927),
        ((0, 60), (1, 60), 55.596934),
        ((0, 0), (0, 90), 10007.543398),
        ((179.5, 0), (-179.5, 0), 111.194927),
        ((10, 2.5), (-170, -2.5), 20015.086796),
        ((12.3, 45.6), (12.3, 45.6), 0),
    ],
)
def test_haversine_matches_known_distances(spark, start, end, km):
    start = Position(*map(float, start))
    end = Position(*map(float, end))
    result_df = spark.range(1).select(
        haversine(start, end), haversine(end, start), haversine(start, end, miles=True)
    )
    assert tuple(result_df.first()) == pytest.approx((km, km, km * 0.621371), rel=1e-7)


def test_haversine_propagates_null_and_nan(spark):
    null_distance, nan_distance = (
        haversine(Position(0.0, 0.0), Position(0.0, value))
        for value in (None, math.nan)
    )
    assert_same_rows(
        spark.range(1).select(null_distance, nan_distance), [(None, math.nan)]
    )


@pytest.mark.parametrize(
    ("n_tiles", "seams_per_task"),
    [(1, 0), (40, 0), (40, 50), (40, components.SEAMS_PER_TASK)],
)
def test_connected_components_of_random_graph(
    spark, monkeypatch, n_tiles, seams_per_task
):
    monkeypatch.setattr(components, "SEAMS_PER_TASK", seams_per_task)
    rng = random.Random(n_tiles)
    edges = [
        (rng.randrange(n_tiles), rng.randrange(-200, 200), rng.randrange(-200, 200))
        for _ in range(260)
    ]
    component_by_node = {}
    for _, *endpoints in edges:
        merged = set(endpoints).union(
            *(component_by_node.get(node, ()) for node in endpoints)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_small_df(spark, edges, "tile BIGINT, src BIGINT, dst BIGINT")
    )
    assert_same_rows(
        result_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_region_stays_connected_across_tiles(spark):
    zigzag = [(x, abs(x % 12 - 6) - 3) for x in range(-150, 150)]
    cells_df = create_small_df(spark, [*zigzag, (0, 10)], "cell_x INT, cell_y INT")
    expected = [(*cell, *zigzag[0]) for cell in zigzag] + [(0, 10, 0, 10)]
    assert_same_rows(with_region(cells_df, tile_bits=2), expected)


def test_nearest_link_matches_sql_across_cluster_densities(
    spark, tmp_path, search_size
):
    rng = np.random.default_rng(1)
    stddevs = [1e-7, 1e-5, 1e-3, 0.1]
    links = np.vstack(
        [
            rng.normal((20 + 0.3 * n, 50), stddev, (400, 2))
            for n, stddev in enumerate(stddevs)
        ]
    )
    samples = [
        rng.normal((20 + 0.3 * n, 50), stddev, (25, 2))
        for n in range(4)
        for stddev in [*stddevs, 1.0]
    ]
    points = [
        (n, "set", "file", float(y), float(x))
        for n, (x, y) in enumerate(np.vstack([*samples, links[::50]]))
    ]
    data_dir = write_tables(
        tmp_path, geo_links=make_link_rows(links), geo_points=points
    )
    assert_matches_sql(
        distances.nearest_link(spark, data_dir), data_dir, distances_sql.NEAREST_LINK
    )


def test_nearest_link_respects_max_distance_and_breaks_ties_by_id(spark, tmp_path):
    links = [
        (1, 0.0, 99.999 * DEGREES_PER_KM, "<in>"),
        (2, 20 + 100.001 * DEGREES_PER_KM, 0.0, "<out>"),
    ]
    links += [
        (link_id, 89.5, 45.0 * link_id - 300, "<ring>") for link_id in range(10, 2, -1)
    ]
    points = [
        (point_id, "set", "file", latitude, 0.0)
        for point_id, latitude in enumerate([0.0, 20.0, 90.0])
    ]
    result_df = distances.nearest_link(
        spark, write_tables(tmp_path, geo_links=links, geo_points=points)
    )
    assert_same_rows(
        result_df.select("point_id", "link_id"), [(0, 1), (1, None), (2, 3)]
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_density_clusters_match_sql_near_distance_threshold(
    spark, tmp_path, search_size, seed
):
    rng = np.random.default_rng(seed)
    blobs = [
        (
            (2.25 * DEGREES_PER_KM * x, 2.25 * DEGREES_PER_KM * y),
            rng.choice([1, 2, 5, 80]),
        )
        for x in range(7)
        for y in range(5)
    ]
    links = np.vstack(
        [rng.normal(centre, 0.07 * DEGREES_PER_KM, (size, 2)) for centre, size in blobs]
    )
    data_dir = write_tables(tmp_path, geo_links=make_link_rows(links))
    assert_matches_sql(
        distances.link_density_clusters(spark, data_dir),
        data_dir,
        distances_sql.LINK_DENSITY_CLUSTERS,
    )


def test_shared_border_point_gets_lower_cluster_id_without_merging_clusters(spark):
    offsets_km = [0, 1.9, 3, 3, -1.9, -3, -3, 50]
    result_df = density_clusters(
        make_points_df(spark, [(offset * DEGREES_PER_KM, 0) for offset in offsets_km]),
        "point_id",
    )
    point_types = [
        "border",
        "core",
        "border",
        "border",
        "core",
        "border",
        "border",
        "noise",
    ]
    assert_same_rows(result_df, zip(range(8), point_types, [1, 1, 1, 1, 4, 4, 4, None]))
