"""Jobs avoid redundant input scans and unnecessary materialization."""

import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pointlab import workspace
from pointlab.clustering.assignment import assign
from pointlab.clustering.minibatch import INITIAL_CACHED_STEPS, FitSettings
from pointlab.clustering.per_set import fit_each_set
from pointlab.operators import bounds, joins
from pointlab.operators.density import equalize
from pointlab.operators.devices import cluster_transitions, filter_trackable
from pointlab.operators.ordering import with_slices
from pointlab.operators.proximity import find_nearest_link
from pointlab.operators.sampling import stride_batches
from pointlab.plans import clustering, point_files
from pointlab.queries import files, fits, maps, scoring
from pointlab.sources.lines import read_lines
from pointlab.sources.points import read_tsv_points
from pointlab.sources.tables import (
    read_device_fixes,
    read_table,
    table_path,
    read_valid_links,
    read_valid_points,
)
from pointlab.workspace import temporary_tables, materialize_parquet
from tests.builders import make_points_df, write_files


class RowReadCounter:
    """Wrap a DataFrame as `frame` and count the rows read from it with an accumulator."""

    def __init__(self, df):
        self._n_rows = df.count()
        self._read = rows_read = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        self.frame = df.mapInArrow(count_rows, df.schema)

    @property
    def passes(self):
        return self._read.value / self._n_rows


@contextmanager
def capture_job_ids(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def test_fit_parses_input_files_once(spark, awkward_dir, monkeypatch):
    counter = RowReadCounter(
        read_table(spark, awkward_dir, "point_csv_lines").withColumnRenamed(
            "line_id", "line_order"
        )
    )
    monkeypatch.setattr(clustering, "scan_lines", lambda *_, **__: counter.frame)
    fits.kmeans_history(spark, awkward_dir).collect()
    assert counter.passes == 1


def test_initial_batches_use_one_shuffle_with_partial_group_limit(
    spark, sample_dir, capsys
):
    stride_batches(
        read_valid_points(spark, sample_dir), n_batches=INITIAL_CACHED_STEPS
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and re.search(
        r"WindowGroupLimit .*Partial", plan
    )


@pytest.mark.parametrize(
    ("metric", "max_points_per_task"), [("mahalanobis", 550), ("great_circle", 10**6)]
)
def test_fit_each_set_scans_input_twice(
    spark, awkward_dir, metric, max_points_per_task
):
    counter = RowReadCounter(read_table(spark, awkward_dir, "geo_points"))
    settings = FitSettings(metric=metric, max_steps=2)
    for result_df in fit_each_set(
        counter.frame, settings, max_points_per_task=max_points_per_task
    ):
        result_df.collect()
    assert counter.passes == 2


def test_conversion_scans_input_twice(spark, awkward_dir, monkeypatch):
    counter = RowReadCounter(read_table(spark, awkward_dir, "link_lines"))
    monkeypatch.setattr(point_files, "read_lines", lambda *_: counter.frame)
    files.space_to_csv_conversion(spark, awkward_dir).collect()
    assert counter.passes == 2


def test_transitions_label_each_fix_once(spark, awkward_dir):
    centres = scoring.load_stored_centres(spark, awkward_dir, "fine")
    counters = []

    def add_label(fixes_df):
        counters.append(RowReadCounter(assign(fixes_df, centres)))
        return counters[-1].frame

    cluster_transitions(
        filter_trackable(read_device_fixes(spark, awkward_dir)), add_label
    ).collect()
    assert [counter.passes for counter in counters] == [1]


def test_checkpoints_urls_of_nearest_links_only(spark, sample_dir, monkeypatch):
    checkpoints = []
    checkpoint = workspace.checkpointed
    for module in joins, workspace:
        monkeypatch.setattr(
            module,
            "checkpointed",
            lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
        )
    links_df = read_valid_links(spark, sample_dir)
    find_nearest_link(
        make_points_df(spark, links_df.select("longitude", "latitude").take(3)),
        links_df,
    ).collect()
    assert 0 < max(df.count() for df in checkpoints if "link" in df.columns) <= 3


@pytest.mark.parametrize(
    ("maps", "broadcast_limit"), [([], 0), (["zoom"], 0), (["zoom"], 2**25)]
)
def test_equalize_spreads_single_point_cells_across_partitions(
    spark, configure, maps, broadcast_limit
):
    configure(joins.BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    cells_df = spark.range(8_000, numPartitions=8).selectExpr(
        "id", "6 AS zoom", "if(id % 10 = 0, id, 1) AS n_points"
    )
    sizes = [
        size
        for _, size in equalize(cells_df, maps)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 8_000 and max(sizes) < 4_000


@pytest.mark.parametrize("empty_tasks", [0, 30])
def test_finds_slice_boundaries_for_large_file_in_one_scan(spark, empty_tasks):
    df = spark.range(
        -5_000 * empty_tasks, 40_000, numPartitions=8 + empty_tasks
    ).filter("id >= 0")
    counter = RowReadCounter(
        df.selectExpr(
            "id AS point_id", "if(id < 30000, 'huge', string(id % 50)) AS file_name"
        )
    )
    sliced_df = with_slices(counter.frame, ["file_name"], ["point_id"])
    assert counter.passes == 1
    assert (
        sliced_df.groupBy("file_name", "slice").count().agg(F.max("count")).first()[0]
        < 40_000 / 8
    )


def test_counts_and_extents_trigger_no_extra_jobs(spark, awkward_dir):
    with capture_job_ids(spark) as job_ids:
        source = clustering.read_fit_input(
            spark, table_path(awkward_dir, "point_csv_lines")
        )
    assert len(job_ids) == 1
    assert (source.n_points, source.extent) == (
        source.points.count(),
        bounds.measure_extent(source.points),
    )
    assert (
        source.n_points + source.n_skipped
        == read_table(spark, awkward_dir, "point_csv_lines").count()
    )

    with capture_job_ids(spark) as job_ids:
        joins.lookup_join(source.points, source.points.select("point_id"), ["point_id"])
    assert len(job_ids) == 1


@pytest.mark.parametrize(
    "query",
    [maps.link_density_map, maps.device_density_map, maps.link_viewport_density],
)
def test_raw_file_maps_do_not_compute_extent_separately(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(bounds, "coordinate_extent", None)
    assert query(spark, awkward_dir).count() > 0


def test_multi_split_file_loads_without_materializing_a_copy(
    spark, configure, tmp_path, own_shared_folder
):
    n_lines = 20_000
    lines = [
        "Note\tLongitude\tLatitude",
        *(f"{n:0>80}\t{n % 90}\t{n}" for n in range(n_lines)),
    ]
    source = write_files(
        tmp_path / "in",
        {"long.tsv": lines, "short.tsv": ["Latitude\tLongitude", "-1\t0"]},
    )
    configure("spark.sql.files.maxPartitionBytes", 200_000)
    points_df = read_tsv_points(spark, source)
    lines_df = read_lines(spark, source)
    # Later scans must reuse the same input splits, even though Spark would now plan different ones.
    configure("spark.sql.files.maxPartitionBytes", 330_000)
    assert sorted(row.latitude for row in points_df.collect()) == list(
        range(-1, n_lines)
    )
    assert [row.line_text for row in sorted(lines_df.collect())][: len(lines)] == lines
    assert (
        0
        < sum(
            path.stat().st_size
            for path in own_shared_folder.rglob("*")
            if path.is_file()
        )
        < n_lines
    )


def test_temporary_tables_cleans_up_only_its_own_tables_on_error(spark):
    retained_df = materialize_parquet(spark.range(3), "lasting")
    with pytest.raises(ZeroDivisionError), temporary_tables(spark, "run"):
        temp_dir = Path(
            urlparse(
                materialize_parquet(spark.range(3), "passing").inputFiles()[0]
            ).path
        ).parents[1]
        assert temp_dir.name.startswith("run-")
        raise ZeroDivisionError
    assert not temp_dir.exists() and retained_df.count() == 3
