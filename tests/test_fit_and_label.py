"""Tests for the job that fits raw point files, saves the model and writes lines partitioned by cluster label."""

import logging

import pytest

from pointlab.clustering.minibatch import TooFewPointsError
from pointlab.plans.clustering import fit_and_label
from pointlab.queries import fits
from pointlab.queries.common_sql import CSV_POINTS
from tests import brute_force
from tests.builders import write_files
from tests.compare import assert_same_rows, fetch


def find_best_label_and_score(latitude, longitude, state):
    scores = [
        brute_force.scaled_score((longitude, latitude), cluster) ** 0.5
        for cluster in state
    ]
    return scores.index(min(scores)), min(scores)


def test_labels_all_points_using_final_moments(spark, data_dir):
    states, _ = brute_force.minibatch_fit(
        brute_force.fetch_training_rows(data_dir, CSV_POINTS, "line_id", "line_text")
    )
    lines = fetch(
        data_dir,
        f"SELECT line_id, file_name, line_text, latitude, longitude FROM {CSV_POINTS}",
    )
    expected = [
        (*line, *find_best_label_and_score(*line[3:], states[-1])) for line in lines
    ]
    assert_same_rows(fits.kmeans_fit_and_label(spark, data_dir), expected)


def test_writes_model_table_and_lines_partitioned_by_label(spark, tmp_path, caplog):
    points = [
        ("a.csv", n, f"{8 * n}, {-5 * n},note {n}", -5.0 * n, 8.0 * n)
        for n in range(14)
    ]
    source = write_files(
        tmp_path / "in", {"a.csv": [*(point[2] for point in points), "", "lat,lon"]}
    )
    with caplog.at_level(logging.INFO, "pointlab"):
        labelled_df = fit_and_label(
            spark, source, str(tmp_path / "out"), model_name="mine"
        )
    assert "Read 14 points and skipped 2 lines" in caplog.text

    final_state = brute_force.minibatch_fit(points)[0][-1]
    model_df = spark.read.parquet(str(tmp_path / "out/model"))
    assert model_df.columns == [
        "model_name",
        "label",
        "n",
        "sum_lon",
        "sum_lat",
        "sumsq_lon",
        "sumsq_lat",
    ]
    assert_same_rows(
        model_df,
        [("mine", label, *cluster) for label, cluster in enumerate(final_state)],
    )
    expected = [
        (n, name, text, y, x, *find_best_label_and_score(y, x, final_state))
        for name, n, text, x, y in points
    ]
    assert_same_rows(labelled_df, expected)
    assert {path.name for path in tmp_path.glob("out/lines/label=*")} == {
        f"label={row[5]}" for row in expected
    }


def test_too_few_points_raises_without_writing_output(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": [f"{n},{n}" for n in range(7)]})
    with pytest.raises(TooFewPointsError, match="need 8 points; found 7"):
        fit_and_label(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
