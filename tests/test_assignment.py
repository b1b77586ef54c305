"""Cluster assignment is exact for models of any size and shape."""

import numpy as np
import pytest

from pointlab.clustering.assignment import assign, rank_clusters
from pointlab.clustering.contenders import with_great_circle_candidates
from pointlab.clustering.model import Centre, load_model
from pointlab.clustering.moments import cluster_moments, merge_moments, union_moments
from pointlab.clustering.reports import silhouette, find_swapped_coordinates
from pointlab.functions.geo import Position
from pointlab.functions.metrics import (
    great_circle_squared,
    mahalanobis_squared,
    planar_squared,
)
from pointlab.plans.clustering import (
    update_model_with_batch,
    export_by_cluster,
    open_model_table,
)
from pointlab.queries.scoring import load_stored_centres, load_stored_model
from pointlab.sources.tables import read_table, read_valid_points
from tests.builders import make_points_df
from tests.compare import assert_same_rows

LAYOUTS = {
    "scattered": lambda rng, k: rng.uniform((-125, 25), (-67, 49), (k, 2)),
    "huddled with strays": lambda rng, k: np.vstack(
        [rng.normal((10, 50), 0.01, (k - 2, 2)), [(-170, -80), (170, 80)]]
    ),
    "on a line": lambda rng, k: np.column_stack([np.arange(k) / 4, np.zeros(k)]),
    "all in one place": lambda rng, k: np.full((k, 2), 7.0),
}


@pytest.mark.parametrize("k", [3, 300])
@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("metric", [planar_squared, mahalanobis_squared])
def test_assignment_matches_brute_force(spark, k, layout, metric):
    rng = np.random.default_rng(k)
    means = LAYOUTS[layout](rng, k)
    variances = 10.0 ** rng.choice([-12, -3, -1, -1, 0, 0], (k, 2))
    centres = [
        Centre(3 * index, *values)
        for index, values in enumerate(np.hstack([means, variances]).tolist())
    ]
    midpoints = (means[1:] + means[:-1]) / 2
    coords = np.vstack(
        [
            means,
            midpoints,
            means + rng.normal(0, 0.5, (k, 2)),
            rng.uniform(-180, 180, (2000, 2)),
        ]
    )

    distance_terms = (coords[:, None] - means) ** 2 / (
        variances if metric is mahalanobis_squared else 1
    )
    actual = (
        assign(make_points_df(spark, coords), centres[::-1], metric)
        .orderBy("point_id")
        .toArrow()
    )
    assert (
        actual["label"].to_pylist()
        == (3 * distance_terms.sum(axis=2).argmin(axis=1)).tolist()
    )
    assert (
        actual["score"].to_pylist() == distance_terms.sum(axis=2).min(axis=1).tolist()
    )


def make_spherical_model(rng, layout):
    """Generate 500 centres, including an identical pair and one with near-zero variance."""
    means = {
        "worldwide": rng.uniform((-180, -90), (180, 90), (500, 2)),
        "mainland": rng.uniform((-125, 25), (-67, 49), (500, 2)),
        "across the 180th meridian": (
            rng.uniform((170, -30), (190, -10), (500, 2)) + 180
        )
        % 360
        - 180,
        "around a pole": rng.uniform((-180, 80), (180, 90), (500, 2)),
    }[layout]
    centre_params = np.hstack([means, rng.uniform(0.5, 2, (500, 2))])
    centre_params[7], centre_params[9, 2:] = centre_params[3], 1e-12
    return [
        Centre(label, *params) for label, params in enumerate(centre_params.tolist())
    ]


@pytest.mark.parametrize(
    "layout", ["worldwide", "mainland", "across the 180th meridian", "around a pole"]
)
def test_great_circle_bounds_prune_most_centres_without_changing_labels(spark, layout):
    rng = np.random.default_rng(0)
    centres = make_spherical_model(rng, layout)
    model = Centre(*map(np.array, zip(*centres)))
    boundary_coords = [
        (x, y)
        for x in (-180, -179.999, -90, 0, 179.999, 180)
        for y in (-90, -89.99, -20, 0, 89.99, 90)
    ]
    means = np.column_stack([model.longitude, model.latitude])
    random_coords = rng.uniform((-180, -90), (180, 90), (3000, 2))
    out_of_range_coords = [(540, 10), (-999, 999)]
    coords = np.vstack(
        [
            boundary_coords,
            means,
            means + rng.normal(0, 0.3, (500, 2)),
            random_coords,
            out_of_range_coords,
        ]
    )
    points = make_points_df(spark, coords)

    scores = great_circle_squared(Position(coords[:, [0]], coords[:, [1]]), model, np)
    actual = assign(points, centres, great_circle_squared).orderBy("point_id").toArrow()
    assert actual["label"].to_pylist() == scores.argmin(axis=1).tolist()
    assert (
        with_great_circle_candidates(points, centres)
        .selectExpr("avg(size(centres))")
        .first()[0]
        < 50
    )


def test_ranking_breaks_ties_by_label(spark):
    centres = [Centre(5, 1.0, 0.0), Centre(2, -1.0, 0.0), Centre(9, 0.0, 0.0)]
    ranked = rank_clusters(make_points_df(spark, [(0, 0)]), centres).select(
        "choice", "label", "score"
    )
    assert_same_rows(ranked, [(1, 9, 0.0), (2, 2, 1.0), (3, 5, 1.0)])


def test_merged_partial_moments_match_full_aggregation(spark, awkward_dir):
    labelled = assign(
        read_valid_points(spark, awkward_dir),
        load_stored_centres(spark, awkward_dir, "fine"),
    )
    partial_moments = (
        cluster_moments(labelled.filter(condition))
        for condition in ("point_id < 0", "point_id >= 0")
    )
    assert_same_rows(
        merge_moments(union_moments(*partial_moments)), cluster_moments(labelled)
    )


def test_silhouette_is_zero_for_singleton_or_only_cluster(spark):
    centres = [Centre(0, 0.0, 0.0), Centre(1, 10.0, 0.0)]
    assert_same_rows(
        silhouette(make_points_df(spark, [(0, 0), (0, 0), (10, 0)]), centres),
        [(0, 2, 1.0), (1, 1, 0.0)],
    )
    assert_same_rows(
        silhouette(make_points_df(spark, [(0, 0), (1, 0)]), centres), [(0, 2, 0.0)]
    )


def test_corrects_only_points_with_swapped_coordinates(spark):
    points = make_points_df(spark, [(-100, 40), (41, -101), (10, 10), (60, 60)])
    actual = find_swapped_coordinates(
        points, [Centre(0, -100.0, 40.0), Centre(1, 10.0, 10.0)]
    )
    assert_same_rows(
        actual.select("point_id", "longitude", "latitude", "label"),
        [(1, -101.0, 41.0, 0)],
    )


def test_unknown_model_raises_error(spark, awkward_dir):
    with pytest.raises(ValueError, match="no cluster model named 'medium'"):
        load_stored_model(spark, awkward_dir, "medium")


def test_export_is_partitioned_by_label(spark, awkward_dir, tmp_path):
    points = make_points_df(spark, [(-75, 34), (-120, 41)])
    export_by_cluster(
        points, load_stored_model(spark, awkward_dir, "coarse"), str(tmp_path / "out")
    )
    assert sorted(path.name for path in tmp_path.glob("out/label=*")) == [
        "label=0",
        "label=1",
    ]


def test_model_update_is_idempotent_per_batch_id(spark, awkward_dir, tmp_path):
    models = read_table(spark, awkward_dir, "cluster_models")
    points = make_points_df(spark, [(-75, 34)] * 3)
    for batch_id in ("monday", "monday", "tuesday", "monday"):
        table = open_model_table(models, str(tmp_path))
        update_model_with_batch(table, "coarse", points, batch_id)
    assert [cluster.n for cluster in load_model(table.read(), "coarse")] == [
        70,
        64,
        64,
        64,
    ]
    assert load_model(table.read(), "fine") == load_model(models, "fine")
