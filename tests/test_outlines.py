"""Convex hulls contain every cluster point, use only those points as vertices, and are exported as GeoJSON."""

import json
import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from pointlab.cli import main
from pointlab.clustering.model import Cluster
from pointlab.operators import outlines
from pointlab.operators.outlines import compute_convex_hulls
from pointlab.plans.clustering import export_outlines
from pointlab.queries import scoring
from pointlab.queries.common_sql import VALID_POINTS, labelled
from pointlab.sources.tables import SCHEMAS
from pointlab.workspace import create_small_df
from tests.builders import make_moments, make_points_df, write_files, write_parquet
from tests.compare import fetch


def compute_outlines(spark, groups, n_tasks=5):
    rows = [
        (label, float(x), float(y))
        for label, points in enumerate(groups)
        for x, y in points
    ]
    points_df = create_small_df(
        spark, rows, "label INT, longitude DOUBLE, latitude DOUBLE"
    )
    return sorted(compute_convex_hulls(points_df.repartition(n_tasks)).collect())


def signed_distance_to_edge(start, end, point):
    cross = (end[0] - start[0]) * (point[1] - start[1]) - (end[1] - start[1]) * (
        point[0] - start[0]
    )
    return cross / math.dist(start, end)


def assert_is_hull(row, points):
    geom_type, coordinates = json.loads(row.outline).values()
    ring = {
        "Point": [coordinates],
        "LineString": [*coordinates, coordinates[0]],
        "Polygon": coordinates[0],
    }[geom_type]
    assert (
        row.n_points == len(points)
        and ring[0] == ring[-1]
        and set(map(tuple, ring)) <= set(points)
    )
    assert [(min(axis), max(axis)) for axis in zip(*ring)] == [
        (min(axis), max(axis)) for axis in zip(*points)
    ]
    assert all(
        signed_distance_to_edge(*edge, point) >= -1e-9
        for edge in pairwise(ring)
        for point in points
    )
    area = sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring)) / 2
    assert row.area == pytest.approx(area if area >= 1e-5 else 0, abs=1e-9)
    assert row.perimeter == pytest.approx(
        sum(math.dist(*edge) for edge in pairwise(ring))
    )


def read_feature_collection(output_dir):
    (file,) = output_dir.glob("part-*")
    return json.loads(file.read_text())


def test_hulls_of_known_shapes(spark):
    groups = [
        [(3, 4)] * 3,
        [(0, 0), (3, -4), (6, -8), (3, -4)],
        [(1, 5), (1, -2), (1, 0)],
        [(x, y) for x in range(4) for y in range(3)],
        [(-100.1, 40.2), (-100.2, 40.3), (-100.4, 40.5), (-100.7, 40.8)],
        [(0, 0), (0.003, 0), (0, 0.004)],
        [(-179, 0), (179, 0)],
        [(0, 0), (1e-14, -5), (2e-14, 1)],
    ]
    actual = [
        (*json.loads(row.outline).values(), row.area, row.perimeter)
        for row in compute_outlines(spark, groups)
    ]
    assert actual == [
        ("Point", [3, 4], 0, 0),
        ("LineString", [[0, 0], [6, -8]], 0, 20),
        ("LineString", [[1, -2], [1, 5]], 0, 14),
        ("Polygon", [[[0, 0], [3, 0], [3, 2], [0, 2], [0, 0]]], 6, 10),
        (
            "LineString",
            [[-100.7, 40.8], [-100.1, 40.2]],
            0,
            pytest.approx(1.2 * 2**0.5),
        ),
        (
            "Polygon",
            [[[0, 0], [0.003, 0], [0, 0.004], [0, 0]]],
            0,
            pytest.approx(0.012),
        ),
        ("LineString", [[-179, 0], [179, 0]], 0, 716),
        ("LineString", [[1e-14, -5], [2e-14, 1]], 0, 12),
    ]


def test_preserves_vertices_across_batches_and_partitions(
    spark, configure, monkeypatch
):
    gauss = random.Random(0).gauss
    circle = [(math.cos(step / 50), math.sin(step / 50)) for step in range(314)]
    groups = [circle + [(0.0, 0.0)] * 2_000, [(gauss(), gauss()) for _ in range(3_000)]]
    single_partition_hulls = compute_outlines(spark, groups, n_tasks=1)
    monkeypatch.setattr(outlines, "POINTS_AT_ONCE", 50)
    monkeypatch.setattr(outlines, "MERGE_LANES", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    assert compute_outlines(spark, groups, n_tasks=8) == single_partition_hulls
    assert (
        len(json.loads(single_partition_hulls[0].outline)["coordinates"][0])
        == len(circle) + 1
    )
    for row, points in zip(single_partition_hulls, groups, strict=True):
        assert_is_hull(row, points)


def test_cluster_outlines_returns_one_hull_per_label(spark, data_dir):
    points_by_label = defaultdict(list)
    for label, *point in fetch(
        data_dir,
        f"SELECT label, longitude, latitude FROM {labelled(VALID_POINTS, 'fine')}",
    ):
        points_by_label[label].append(tuple(point))
    rows = scoring.cluster_outlines(spark, data_dir).collect()
    assert sorted(row.label for row in rows) == sorted(points_by_label)
    for row in rows:
        assert_is_hull(row, points_by_label[row.label])


def test_outline_job_writes_one_feature_per_non_empty_cluster(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.csv": ["1,2", "3,4", "50,60", "95,60", "junk"]}
    )
    clusters = [
        ("fitted", *make_moments(label, x, x, 1, 1))
        for label, x in enumerate([0, -80, 55])
    ]
    write_parquet(tmp_path / "model.parquet", SCHEMAS["cluster_models"], clusters)
    main(["outline", source, str(tmp_path / "model.parquet"), str(tmp_path / "out")])
    line = {"type": "LineString", "coordinates": [[2, 1], [4, 3]]}
    point = {"type": "Point", "coordinates": [60, 50]}
    assert read_feature_collection(tmp_path / "out")["features"] == [
        {
            "type": "Feature",
            "properties": {"label": 0, "n_points": 2},
            "geometry": line,
        },
        {
            "type": "Feature",
            "properties": {"label": 2, "n_points": 1},
            "geometry": point,
        },
    ]


def test_empty_input_writes_empty_feature_collection(spark, tmp_path):
    model = (Cluster(*make_moments(0, 0.0, 0.0, 1, 1)),)
    assert (
        export_outlines(
            make_points_df(spark, []), model, str(tmp_path / "out")
        ).collect()
        == []
    )
    assert read_feature_collection(tmp_path / "out") == {
        "type": "FeatureCollection",
        "features": [],
    }
