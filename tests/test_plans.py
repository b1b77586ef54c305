"""Physical plans retain the properties needed to scale to large inputs."""

import re

import pytest

from pointlab.clustering.assignment import assign
from pointlab.queries import devices, distances, files, fits, histories, maps, scoring
from pointlab.sources.lines import scan_lines
from pointlab.sources.tables import read_valid_points
from tests.builders import write_files


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_cleaning_splits_each_line_once_and_does_not_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(devices.device_etl_mixed_delimiters(spark, sample_dir))
    assert count_shuffles(plan) == 0 and plan.count("split(line_text") == 1


@pytest.mark.parametrize("model", ["coarse", "fine"])
def test_assignment_does_not_shuffle(spark, sample_dir, plan_of, model):
    plan = plan_of(
        assign(
            read_valid_points(spark, sample_dir),
            scoring.load_stored_centres(spark, sample_dir, model),
        )
    )
    assert count_shuffles(plan) == 0 and "from_json" not in plan


def test_map_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(maps.viewport_density(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<latitude:double,longitude:double>" in plan
    assert "GreaterThanOrEqual(longitude,-125.0)" in plan


def test_file_name_filter_prunes_files(spark, tmp_path):
    # The second file has a .gz extension but is not gzip data, so reading it would fail.
    input_dir = write_files(
        tmp_path, {"new.log": ["line"], "old.log.gz": ["not compressed"]}
    )
    assert (
        len(
            scan_lines(spark, input_dir)
            .where("file_name IN ('new.log', 'next.log')")
            .collect()
        )
        == 1
    )


def test_sample_applies_partial_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(fits.seeded_sample(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        files.word_count,
        histories.centroid_shift,
        scoring.device_cluster_transitions,
        scoring.great_circle_scores,
        maps.link_viewport_density,
        distances.links_near_centres,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, plan_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(query(spark, sample_dir))
    )
