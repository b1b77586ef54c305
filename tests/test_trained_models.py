"""Check full-dataset clustering algorithms against brute-force results or expected model properties."""

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame

from pointlab.clustering import kmeans, mixture
from pointlab.clustering.discovery import discover_clusters
from pointlab.clustering.full_batch import refine_on_sphere
from pointlab.clustering.hierarchy import branch_path, train_hierarchy
from pointlab.clustering.kmeans import score_kmeans, train_kmeans
from pointlab.clustering.mixture import Mixture, train_mixture
from pointlab.clustering.model import Centre, ConvergenceError
from pointlab.queries import fits
from pointlab.queries.common_sql import FIXES, VALID_LINKS, VALID_POINTS
from tests import brute_force
from tests.builders import make_points_df
from tests.compare import assert_same_rows, fetch


def load_cluster_means(data_dir, model_name):
    return [
        brute_force.mean(cluster)
        for cluster in brute_force.fetch_model_state(data_dir, model_name)
    ]


def compute_weighted_log_densities(positions, weights, means, covariances):
    """Return the log of each component's weighted density at each position."""
    log_densities = []
    for weight, mean, covariance in zip(weights, means, covariances):
        deviations = positions - mean
        mahalanobis_sq = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        log_densities.append(
            math.log(weight / (2 * math.pi * math.sqrt(np.linalg.det(covariance))))
            - mahalanobis_sq / 2
        )
    return np.array(log_densities)


def test_full_batch_refinement(spark, data_dir):
    expected = brute_force.lloyd_kmeans(
        brute_force.fetch_positions(data_dir),
        load_cluster_means(data_dir, "fine"),
        on_sphere=False,
    )
    assert_same_rows(fits.kmeans_full_batch(spark, data_dir), expected)


def test_spherical_refinement(spark, data_dir):
    links = brute_force.fetch_positions(data_dir, VALID_LINKS)
    expected = brute_force.lloyd_kmeans(
        links, load_cluster_means(data_dir, "world"), on_sphere=True
    )
    assert_same_rows(fits.kmeans_spherical(spark, data_dir), expected)


def test_spherical_refinement_handles_antimeridian_and_antipodal_points(spark):
    antimeridian_fit = refine_on_sphere(
        make_points_df(spark, [(179, 0), (-179, 0), (-180, 0)]), [Centre(0, 100.0, 5.0)]
    )
    assert antimeridian_fit.centres == [Centre(0, 180.0, 0.0)]
    antipodal_fit = refine_on_sphere(
        make_points_df(spark, [(0, 0), (180, 0)]), [Centre(0, 190.0, 5.0)]
    )
    assert (antipodal_fit.centres, antipodal_fit.counts, antipodal_fit.converged) == (
        [Centre(0, -170.0, 5.0)],
        {0: 2},
        True,
    )


def test_kmeans_converges_deterministically_and_outperforms_stored_model(
    spark, data_dir
):
    rows = sorted(fits.learned_kmeans(spark, data_dir).collect())
    centres = [(row.longitude, row.latitude) for row in rows]
    assert [row.label for row in rows] == [0, 1, 2, 3] and centres == sorted(centres)
    assert centres == [
        (row.longitude, row.latitude)
        for row in sorted(fits.learned_kmeans(spark, data_dir).collect())
    ]

    positions = np.array(brute_force.fetch_positions(data_dir))
    squared_distances = ((positions[:, None] - centres) ** 2).sum(axis=2)
    for row in rows:
        cluster_mask = squared_distances.argmin(axis=1) == row.label
        assert row.n_points == cluster_mask.sum() > 0
        assert row.cost == pytest.approx(
            squared_distances[cluster_mask, row.label].sum(), rel=1e-9, abs=1e-9
        )
        assert positions[cluster_mask].mean(axis=0) == pytest.approx(
            centres[row.label], abs=0.1
        )
    assert sum(row.cost for row in rows) <= brute_force.cost(
        positions, load_cluster_means(data_dir, "coarse")
    )


def test_kmeans_avoids_empty_clusters_when_possible(spark):
    skewed_df = make_points_df(
        spark, [(10, 10)] * 50 + [(10.0001, 10), (10, 10.0002), (-170, -80)]
    )
    assert sorted(
        row.n_points
        for row in score_kmeans(skewed_df, train_kmeans(skewed_df)).collect()
    ) == [1, 1, 1, 50]
    two_positions_df = make_points_df(spark, [(1, 1), (1, 1), (2, 2)])
    assert sorted(
        row.n_points
        for row in score_kmeans(
            two_positions_df, train_kmeans(two_positions_df)
        ).collect()
    ) == [0, 0, 1, 2]


def test_mixture_is_em_fixed_point_and_outperforms_stored_model(spark, data_dir):
    rows = sorted(fits.learned_gaussian_mixture(spark, data_dir).collect())
    weights = np.array([row.weight for row in rows])
    means = np.array([(row.longitude, row.latitude) for row in rows])
    covariances = np.array(
        [[[row.var_lon, row.covariance], [row.covariance, row.var_lat]] for row in rows]
    )
    assert len(rows) == 4 and list(means[:, 0]) == sorted(means[:, 0])
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    assert np.linalg.eigvalsh(covariances).min() >= 1e-4

    positions = np.array(brute_force.fetch_positions(data_dir))
    log_densities = compute_weighted_log_densities(
        positions, weights, means, covariances
    )
    responsibilities = np.exp(log_densities - np.logaddexp.reduce(log_densities))
    assert rows[0].log_likelihood == pytest.approx(
        np.logaddexp.reduce(log_densities).mean()
    )
    assert responsibilities.mean(axis=1) == pytest.approx(weights, abs=0.01)
    assert responsibilities @ positions / responsibilities.sum(
        axis=1, keepdims=True
    ) == pytest.approx(means, abs=0.1)

    coarse_state = brute_force.fetch_model_state(data_dir, "coarse")
    sizes = np.array([cluster[0] for cluster in coarse_state])
    coarse_covariances = [
        np.diag(brute_force.variances(cluster)) for cluster in coarse_state
    ]
    baseline = compute_weighted_log_densities(
        positions,
        sizes / sizes.sum(),
        load_cluster_means(data_dir, "coarse"),
        coarse_covariances,
    )
    assert rows[0].log_likelihood >= np.logaddexp.reduce(baseline).mean()


def test_mixture_held_out_log_likelihood_is_close_to_true_model(spark):
    true_params = (
        [0.5, 0.5],
        [(-100, 40), (-96, 41)],
        [[[4, 1.8], [1.8, 1]], [[1, -0.9], [-0.9, 2]]],
    )
    rng = np.random.default_rng(3)
    training, held_out = (
        np.vstack(
            [
                rng.multivariate_normal(mean, covariance, 1000)
                for mean, covariance in zip(*true_params[1:])
            ]
        )
        for _ in range(2)
    )
    fitted_params = train_mixture(make_points_df(spark, training), k=2).mixture
    fitted_loglik, true_loglik = (
        np.logaddexp.reduce(compute_weighted_log_densities(held_out, *params)).mean()
        for params in (fitted_params, true_params)
    )
    assert fitted_loglik > true_loglik - 0.02


def test_mixture_enforces_variance_floor_for_identical_points(spark):
    model = train_mixture(make_points_df(spark, [(5, 5)] * 3)).mixture
    assert (
        model.weights.min() > 0 and np.linalg.eigvalsh(model.covariances).min() >= 1e-4
    )


def test_hierarchy_is_deterministic_full_binary_tree_with_compact_leaves(
    spark, data_dir
):
    branches = dict(fits.learned_cluster_hierarchy(spark, data_dir).collect())
    assert branches == dict(fits.learned_cluster_hierarchy(spark, data_dir).collect())
    leaves = defaultdict(list)
    for point_id, *position in fetch(
        data_dir, f"SELECT point_id, longitude, latitude FROM {VALID_POINTS}"
    ):
        leaves[branches.pop(point_id)].append(tuple(position))
    positions = brute_force.fetch_positions(data_dir)

    assert not branches and len(leaves) == 16
    assert not any(
        leaf != other and other.startswith(leaf) for leaf in leaves for other in leaves
    )
    assert sum(2.0 ** -len(leaf) for leaf in leaves) == 1
    assert sum(len(set(members)) for members in leaves.values()) == len(set(positions))
    inertia = sum(
        len(members) * np.var(members, axis=0).sum() for members in leaves.values()
    )
    assert (
        inertia
        <= brute_force.cost(positions, load_cluster_means(data_dir, "coarse")) / 2
    )


@pytest.mark.parametrize(
    "places",
    [[], [(1, 1)] * 3, [(0, 0), (1e-9, 0), (2e-9, 0), (0, 1e-12), (150, 80)] * 2],
)
def test_hierarchy_has_one_leaf_per_distinct_position_for_small_inputs(spark, places):
    points_df = make_points_df(spark, places)
    assert points_df.select(
        branch_path(train_hierarchy(points_df))
    ).distinct().count() == len(set(places))


def test_discovery_accounts_for_every_fix(spark, data_dir):
    clusters_df = fits.one_pass_cluster_discovery(spark, data_dir)
    assert (
        clusters_df.select("region_x", "region_y").distinct().count()
        == clusters_df.count()
    )
    totals = fetch(
        data_dir,
        f"SELECT count(*), sum(longitude), sum(latitude * latitude) FROM {FIXES}",
    )
    assert_same_rows(
        clusters_df.selectExpr("sum(n)", "sum(sum_lon)", "sum(sumsq_lat)"), totals
    )


@pytest.mark.parametrize("scale", [1, 100])
def test_discovery_finds_blobs_linear_cluster_and_outlier_in_noise_at_any_scale(
    spark, scale
):
    blob_centres = [(-110, 35), (-90, 42), (-75, 33)]
    sample_specs = [
        *(
            (3_000, f"{x} + randn({x}) / 10", f"{y} + randn({y}) / 10")
            for x, y in blob_centres
        ),
        (40, "-100 + id % 40 / 16", "25.01D"),
        (1, "10D", "10D"),
        (1_500, "-120 + 50 * rand(1000)", "26 + 20 * rand(2000)"),
    ]
    dfs = [
        spark.range(0, n * scale, 1, 2).selectExpr(
            f"{x} AS longitude", f"{y} AS latitude"
        )
        for n, x, y in sample_specs
    ]
    clusters_pdf = (
        discover_clusters(reduce(DataFrame.union, dfs)).orderBy("longitude").toPandas()
    )
    sizes = {
        kind: (group.n / scale).tolist() for kind, group in clusters_pdf.groupby("kind")
    }

    cores_pdf = clusters_pdf[clusters_pdf.kind == "core"]
    assert cores_pdf[["longitude", "latitude"]].to_numpy() == pytest.approx(
        np.array(blob_centres), abs=0.02
    )
    assert all(2_900 < size < 3_010 for size in sizes["core"])
    assert sizes["grown"] == [40]
    assert (
        clusters_pdf.longitude.iloc[-1],
        clusters_pdf.kind.iloc[-1],
        sizes["outlier"][-1],
    ) == (10, "outlier", 1)
    assert 1_490 < sum(sizes["outlier"]) < 1_650


def test_discovery_without_core_clusters_returns_only_outliers(spark):
    sparse_df = make_points_df(spark, [(x, y) for x in range(40) for y in range(40)])
    assert [row.kind for row in discover_clusters(sparse_df).collect()] == [
        "outlier"
    ] * 1_600


@pytest.mark.parametrize("train", [train_kmeans, train_mixture])
def test_training_raises_when_not_converged(spark, monkeypatch, train):
    points_df = make_points_df(
        spark, np.random.default_rng(6).normal(0, (30, 10), (400, 2))
    )
    poor_initial_centres = np.array([[-80.0, 0], [-70, 0], [-60, 0], [-50, 0]])
    monkeypatch.setattr(
        kmeans, "propose_centres", lambda *_, **__: [poor_initial_centres]
    )
    poor_initial_mixture = Mixture(
        np.full(4, 0.25), poor_initial_centres, np.stack([np.eye(2)] * 4)
    )
    monkeypatch.setattr(mixture, "_best_start", lambda *_: poor_initial_mixture)
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        train(points_df, max_passes=1)
