"""Tests for the CLI and the shared working directory used by jobs."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from pointlab.cli import JOBS, main
from pointlab.clustering.minibatch import FitSettings
from pointlab.workspace import (
    checkpointed,
    collect_at_most,
    new_scratch_path,
    get_shared_folder,
)
from tests.builders import write_files


@pytest.fixture(autouse=True)
def keep_time_zone(spark, configure):
    """Restore the time zone after each test, because the CLI sets it on the active session."""
    configure("spark.sql.session.timeZone", "UTC")


def make_fake_cluster_session(checkpoint_dir):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert f"usage: pointlab {job}" in capsys.readouterr().out


def test_fit_job_applies_options_and_saves_result(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.txt": [f"{n} {-n} <page>" for n in range(1, 9)]}
    )
    main(
        [
            "fit",
            source,
            "--file-format",
            "links",
            "--k",
            "2",
            "--max-steps",
            "0",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert [
        (row.n, row.n_steps)
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == [(2, 0)] * 2


def test_map_job_applies_window_option(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.txt": ["30 -100 <inside>", "30 100 <outside>"]}
    )
    main(
        [
            "map-links",
            source,
            "--size",
            "1",
            "--window",
            "-125",
            "-67",
            "23",
            "50",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).select("n_points").collect() == [
        (1,)
    ]


def test_query_job_prints_result(awkward_dir, capsys):
    main(["query", "maps.padded_bounds", awkward_dir])
    assert "|-181    |181     |-91    |91     |" in capsys.readouterr().out


def test_unknown_query_exits_with_error_message(awkward_dir):
    with pytest.raises(SystemExit, match="pointlab: There is no query 'maps.atlas'"):
        main(["query", "maps.atlas", awkward_dir])


def test_checkpoints_are_written_to_configured_directory(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    original_dir = get_shared_folder(spark)
    spark.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    try:
        checkpointed(checkpointed(spark.range(3)).filter("id > 0"))
    finally:
        spark.conf.set("spark.checkpoint.dir", original_dir)
    (checkpoint_dir,) = tmp_path.iterdir()
    assert len(list(checkpoint_dir.glob("rdd-*"))) == 2


def test_cluster_session_requires_checkpoint_directory():
    assert new_scratch_path(
        make_fake_cluster_session("hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/pointlab/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session(None))


def test_executors_do_not_need_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['pointlab'] = None; print(pickle.load(sys.stdin.buffer).k)"
    payload = cloudpickle.dumps(FitSettings(k=7))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", unpickle_script], input=payload
        ).strip()
        == b"7"
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
