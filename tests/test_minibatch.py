"""Tests for mini-batch k-means against worked examples and a brute-force reference implementation."""

import json
import logging
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pointlab.clustering import minibatch, per_set
from pointlab.clustering.minibatch import (
    INITIAL_CACHED_STEPS,
    FitSettings,
    TooFewPointsError,
)
from pointlab.clustering.model import VARIANCE_FLOOR, Centre, Cluster, has_converged
from pointlab.clustering.moments import summarise_clusters
from pointlab.clustering.per_set import fit_each_set
from pointlab.clustering.selection import best_of_seeds, sweep_k
from pointlab.functions.geo import Position
from pointlab.operators import ordering
from pointlab.plans.clustering import (
    fit_files,
    fit_resumably,
    fit_with_history,
    read_fit_input,
)
from pointlab.queries import fits
from pointlab.queries.common_sql import CSV_POINTS, LINK_POINTS, VALID_POINTS
from pointlab.queries.devices_sql import LOCATIONS_BY_LINE
from pointlab.sources.stored import LOG
from pointlab.sources.tables import read_table
from tests import brute_force
from tests.builders import make_points_df, write_files
from tests.compare import assert_same_rows, fetch

LOG_POINTS_SQL = f"({LOCATIONS_BY_LINE}) JOIN device_log_lines USING (line_id)"


def load_line_rows(data_dir, source=CSV_POINTS):
    return brute_force.fetch_training_rows(data_dir, source, "line_id", "line_text")


def scattered(n_points, seed=1):
    rng = random.Random(seed)
    return [(rng.uniform(-120, -70), rng.uniform(25, 48)) for _ in range(n_points)]


@pytest.fixture
def point_files(tmp_path):
    lines = [f"{latitude},{longitude}" for longitude, latitude in scattered(420)]
    return write_files(
        tmp_path / "points",
        {"a.csv": ["latitude,longitude", *lines[:300]], "b.csv": lines[300:]},
    )


def test_single_step_matches_worked_example(spark):
    sample = [Position(value, value) for value in (1.0, 3.0, 9.0, 11.0)]
    fit = minibatch.Fit.start(FitSettings(k=2), 2, sample)
    assert fit.model == (Cluster(0, 2, 4, 4, 16, 16), Cluster(1, 2, 20, 20, 400, 400))

    # (2, 4) is a tie, broken by the lower label. (5, 5) is assigned to the farther cluster, which has higher variance.
    minibatch.run_fits(make_points_df(spark, [(2, 4), (5, 5)]), [fit])
    assert fit.model == (Cluster(0, 3, 6, 8, 20, 32), Cluster(1, 3, 25, 25, 425, 425))
    assert (fit.n_steps, fit.converged) == (1, False)
    summary = summarise_clusters(fit.history(spark, [1])).first()
    assert (summary.latitude, summary.width, summary.height) == pytest.approx(
        (2.666667, 0.258199, 0.326599), abs=1e-6
    )


def test_wide_and_exact_seed_moments_apply_variance_floor():
    sample = [Position(-2.0, 3.0), Position(2.0, 3.0)]
    wide_fit, exact_fit = (
        minibatch.Fit.start(FitSettings(k=1, seed_moments=mode), 2, sample)
        for mode in ("wide", "exact")
    )
    assert wide_fit.model[0].centre == Centre(0, 0.0, 3.0, VARIANCE_FLOOR, 9.0)
    assert exact_fit.model[0].centre == Centre(0, 0.0, 3.0, 4.0, VARIANCE_FLOOR)


def test_convergence_requires_shift_strictly_below_threshold():
    assert not has_converged([Centre(0, 0.0, 0.0)], [Centre(0, 0.0, 0.125)], 0.125)
    assert has_converged(
        [Centre(0, 0.0, 0.0), Centre(1, 5.0, 5.0)],
        [Centre(1, 5.0, 5.0), Centre(0, 0.1, -0.1)],
        0.125,
    )


@pytest.mark.parametrize(
    "change",
    [{"k": 0}, {"take": 51}, {"metric": "manhattan"}, {"seed_moments": "tight"}],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        FitSettings(**change)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (fits.kmeans_fit, CSV_POINTS),
        (fits.link_kmeans, LINK_POINTS),
        (fits.device_location_kmeans, LOG_POINTS_SQL),
    ],
    ids=["points", "links", "logs"],
)
def test_file_fits_match_reference(spark, data_dir, query, source):
    assert_same_rows(
        query(spark, data_dir),
        brute_force.summarize_fit(load_line_rows(data_dir, source)),
    )


def test_great_circle_fit_matches_reference(spark, data_dir):
    expected = brute_force.summarize_fit(
        brute_force.fetch_training_rows(data_dir), score=brute_force.great_circle_score
    )
    assert_same_rows(fits.kmeans_great_circle(spark, data_dir), expected)


def test_first_step_and_resumed_states_match_reference(spark, data_dir):
    states, _ = brute_force.minibatch_fit(load_line_rows(data_dir))
    assert_same_rows(
        fits.minibatch_step(spark, data_dir),
        [(label, *cluster) for label, cluster in enumerate(states[1])],
    )
    expected = [
        (step, label, *cluster)
        for step, state in enumerate(states)
        for label, cluster in enumerate(state)
    ]
    assert_same_rows(fits.kmeans_resume(spark, data_dir), expected)


def test_history_matches_reference(spark, data_dir):
    rows = load_line_rows(data_dir)
    states, converged = brute_force.minibatch_fit(rows)
    bounds = [
        int(agg(row[axis] for row in rows)) + pad
        for axis in (3, 4)
        for agg, pad in ((min, -1), (max, 1))
    ]
    expected = [
        (
            step,
            label,
            n,
            sum_lon / n,
            sum_lat / n,
            (sumsq_lon / n) ** 0.5 / 10,
            (sumsq_lat / n) ** 0.5 / 10,
            *bounds,
        )
        for step, state in enumerate(states[:-1] if converged else states)
        for label, (n, sum_lon, sum_lat, sumsq_lon, sumsq_lat) in enumerate(state)
    ]
    assert_same_rows(fits.kmeans_history(spark, data_dir), expected)


def test_k_sweep_and_best_of_seeds_match_reference(spark, data_dir):
    rows = brute_force.fetch_training_rows(data_dir)
    positions = brute_force.fetch_positions(data_dir)

    def fit_with_cost(**options):
        clusters = brute_force.summarize_fit(rows, **options)
        return (
            brute_force.cost(positions, [cluster[2:4] for cluster in clusters]),
            clusters,
        )

    results_by_k = {k: fit_with_cost(k=k) for k in range(2, 9)}
    assert_same_rows(
        fits.kmeans_k_sweep(spark, data_dir),
        [(k, *fit[0][4:], cost) for k, (cost, fit) in results_by_k.items()],
    )
    (cost, best_fit), seed = min(
        (fit_with_cost(seed=seed), seed) for seed in range(42, 50)
    )
    assert_same_rows(
        fits.kmeans_best_of_seeds(spark, data_dir),
        [(*cluster[:4], seed, cost) for cluster in best_fit],
    )


def reference_fits_per_set(data_dir, **options):
    set_names = fetch(
        data_dir,
        f"SELECT point_set FROM {VALID_POINTS} GROUP BY ALL HAVING count(*) >= 8",
    )
    rows_by_set = {
        name: brute_force.fetch_training_rows(
            data_dir, f"{VALID_POINTS} WHERE point_set = '{name}'"
        )
        for (name,) in set_names
    }
    return [
        (name, *cluster)
        for name, set_rows in rows_by_set.items()
        for cluster in brute_force.summarize_fit(set_rows, **options)
    ]


def test_per_set_fits_match_reference(spark, sample_dir):
    assert_same_rows(
        fits.kmeans_per_point_set(spark, sample_dir), reference_fits_per_set(sample_dir)
    )


@pytest.mark.parametrize("max_points_per_task", [0, 550, 10**6])
def test_per_set_fits_match_reference_regardless_of_task_size_limit(
    spark, awkward_dir, monkeypatch, max_points_per_task
):
    monkeypatch.setattr(per_set, "LARGE_SETS_AT_ONCE", 3)
    result = fit_each_set(
        read_table(spark, awkward_dir, "geo_points"),
        max_points_per_task=max_points_per_task,
    )
    assert_same_rows(result.clusters, reference_fits_per_set(awkward_dir))
    assert_same_rows(result.too_small, [("seven", 7), ("invalid", 0)])


def test_per_set_great_circle_fits_match_reference(spark, awkward_dir):
    result = fit_each_set(
        read_table(spark, awkward_dir, "geo_points"), FitSettings(metric="great_circle")
    )
    assert_same_rows(
        result.clusters,
        reference_fits_per_set(awkward_dir, score=brute_force.great_circle_score),
    )


def test_fit_handles_skewed_file_sizes(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SHORT_GROUP_ROWS", 1_000)
    positions = scattered(6_000)
    file_names = [
        "short" if index % 20 == 0 else "long" for index in range(len(positions))
    ]
    points_df = make_points_df(spark, positions).withColumn(
        "file_name", expr("if(point_id % 20 = 0, 'short', 'long')")
    )
    rows = [
        (name, index, index, *position)
        for index, (name, position) in enumerate(zip(file_names, positions))
    ]
    assert_same_rows(
        minibatch.fit(points_df).result_rows(), brute_force.summarize_fit(rows)
    )


def test_fit_continues_past_initial_cached_steps_on_repartitioned_input(spark):
    positions = scattered(4 * INITIAL_CACHED_STEPS + 12)
    options = {"take": 1, "stride": 2, "threshold": 0.0}
    fit = minibatch.fit(
        make_points_df(spark, positions).repartition(5), FitSettings(**options)
    )
    assert fit.n_steps == INITIAL_CACHED_STEPS + 3
    rows = [
        ("file", index, index, *position) for index, position in enumerate(positions)
    ]
    assert_same_rows(fit.result_rows(), brute_force.summarize_fit(rows, **options))


def test_fit_is_unaffected_by_cache_eviction(spark):
    positions = scattered(500)
    points_df = make_points_df(spark, positions)
    fit = minibatch.Fit.start(
        FitSettings(),
        len(positions),
        minibatch.draw_samples(points_df, [FitSettings()])[42],
    )
    minibatch.run_fits(
        points_df, [fit], after_step=lambda _: spark.catalog.clearCache()
    )
    rows = [
        ("file", index, index, *position) for index, position in enumerate(positions)
    ]
    assert_same_rows(fit.result_rows(), brute_force.summarize_fit(rows))


def test_seed_stability_matches_brute_force_adjusted_rand_index(spark, awkward_dir):
    rows = brute_force.fetch_training_rows(awkward_dir)

    def compute_same_cluster_mask(seed):
        states, converged = brute_force.minibatch_fit(rows, seed=seed)
        labels = np.argmin(
            [
                [brute_force.scaled_score(row[3:], cluster) for cluster in states[-1]]
                for row in rows
            ],
            axis=1,
        )
        return (labels[:, None] == labels)[np.triu_indices(len(rows), 1)], converged

    expected, (base_mask, _) = [], compute_same_cluster_mask(42)
    for seed in range(43, 50):
        mask, converged = compute_same_cluster_mask(seed)
        chance_agreement = base_mask.mean() * mask.mean() + (1 - base_mask.mean()) * (
            1 - mask.mean()
        )
        expected.append(
            (
                seed,
                converged,
                float(
                    ((base_mask == mask).mean() - chance_agreement)
                    / (1 - chance_agreement)
                ),
            )
        )
    assert_same_rows(fits.kmeans_seed_stability(spark, awkward_dir), expected)


def test_fit_files_uses_line_order_regardless_of_partition_size(
    spark, configure, point_files
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    indexed_positions = enumerate(scattered(420))
    rows = [
        ("a" if index < 300 else "b", index, f"{y},{x}", x, y)
        for index, (x, y) in indexed_positions
    ]
    assert_same_rows(fit_files(spark, point_files), brute_force.summarize_fit(rows))


def test_empty_batch_stops_fit_without_convergence(spark, tmp_path):
    files = {
        f"{index}.csv": [f"{y},{x}" for x, y in scattered(30, seed=index)]
        for index in range(5)
    }
    result_df = fit_files(spark, write_files(tmp_path, files))
    assert {(row.n_steps, row.converged) for row in result_df.collect()} == {(1, False)}


def test_too_few_points(spark):
    points_df = make_points_df(spark, scattered(7))
    with pytest.raises(TooFewPointsError, match="need 8 points; found 7"):
        minibatch.fit(points_df)
    with pytest.raises(TooFewPointsError):
        best_of_seeds(points_df, [1, 2])
    assert [row.k for row in sweep_k(points_df, range(2, 9)).collect()] == [2, 3]


def test_invalid_lines_are_counted_or_raise_in_strict_mode(spark, point_files, caplog):
    with caplog.at_level(logging.INFO, "pointlab"):
        fit_input = read_fit_input(spark, point_files)
    assert (fit_input.n_points, fit_input.n_skipped) == (420, 1)
    assert "skipped 1 lines" in caplog.text
    with pytest.raises(ValueError, match="a.csv holds no point: 'latitude,longitude'"):
        fit_files(spark, point_files, strict=True)


def test_history_is_written_as_single_json_object_without_appending(
    spark, point_files, tmp_path
):
    output_dir = tmp_path / "history"
    settings = FitSettings(threshold=1000.0)
    fit_with_history(spark, point_files, str(output_dir), settings=settings)
    with pytest.raises(FileExistsError):
        fit_with_history(spark, point_files, str(output_dir), settings=settings)
    fit_with_history(
        spark,
        point_files,
        str(output_dir),
        settings=settings,
        include_final=True,
        overwrite=True,
    )

    (history_file,) = output_dir.glob("part-*")
    document = json.loads(history_file.read_text())
    assert list(document) == ["min_long", "max_long", "min_lat", "max_lat", "0", "1"]
    assert list(document["0"]) == [
        "label",
        "count",
        "longitude",
        "latitude",
        "width",
        "height",
    ]
    assert document["0"]["count"] == [2, 2, 2, 2]


def test_rejects_out_of_range_history_bounds_before_fitting(spark, tmp_path):
    # A single point is too few to fit, so reaching the fit would raise a different error.
    with pytest.raises(ValueError, match="reach too far"):
        fit_with_history(
            spark,
            write_files(tmp_path / "in", {"a.csv": ["1e10,5"]}),
            str(tmp_path / "out"),
        )


def test_resume_ignores_uncommitted_state_and_is_noop_when_finished(
    spark, point_files, tmp_path
):
    uninterrupted_rows = fit_resumably(
        spark, point_files, str(tmp_path / "whole")
    ).collect()
    checkpoint_dir = tmp_path / "stopped"
    fit_resumably(
        spark, point_files, str(checkpoint_dir), settings=FitSettings(max_steps=2)
    )
    max((checkpoint_dir / LOG).iterdir()).unlink()

    assert_same_rows(
        fit_resumably(spark, point_files, str(checkpoint_dir)), uninterrupted_rows
    )
    checkpoint_paths = set(checkpoint_dir.rglob("*"))
    assert_same_rows(
        fit_resumably(spark, point_files, str(checkpoint_dir)), uninterrupted_rows
    )
    assert set(checkpoint_dir.rglob("*")) == checkpoint_paths
    with pytest.raises(ValueError, match="other points or settings"):
        fit_resumably(
            spark, point_files, str(checkpoint_dir), settings=FitSettings(k=3)
        )
