"""Test archive recovery from corruption, interruptions and bad input. All runs and corruption are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from pointlab.plans.histories import salvage_history_archive
from pointlab.sources.histories import load_histories
from pointlab.sources.history_archive import LAYOUTS, HistoryArchive
from pointlab.sources.tables import SCHEMAS
from pointlab.streaming.archiving import HistoryArchiveJob, archive_new_histories
from pointlab.streaming.feeds import read_history_stream
from tests.awkward_tables import history
from tests.builders import write_files, write_parquet
from tests.compare import assert_same_rows
from tests.faults import fail_before_commit
from tests.test_history_archive import list_part_files, overwrite_lines, runs

WEST = json.dumps(
    history({0: {0: (-120.0, 40.0), 1: (-110.0, 35.0)}, 1: {0: (-121.0, 41.0)}})
)
WEST_REORDERED = json.dumps(
    history({1: {0: (-121.0, 41.0)}, 0: {1: (-110.0, 35.0), 0: (-120.0, 40.0)}}),
    indent=2,
)
EAST = json.dumps(history({0: {0: (-70.0, 42.0)}}))


def parse_run_id(line):
    return json.loads(line)["run_id"]


def deliver(input_dir, name, histories):
    input_dir.mkdir(exist_ok=True)
    write_parquet(
        input_dir / f"{name}.parquet", SCHEMAS["cluster_histories"], histories
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_salvage_keeps_only_intact_runs_and_allows_backfill(spark, tmp_path, layout):
    runs_df = runs(spark, 200)
    corrupt_dir = tmp_path / "damaged"
    salvaged_dir = str(tmp_path / "salvaged")
    HistoryArchive.write(runs_df, str(corrupt_dir), layout=layout, file_bytes=20_000)
    missing_file, modified_file, truncated_file = list_part_files(corrupt_dir)[:3]
    missing_lines, (first, *rest), (*leading, last) = (
        file.read_text().splitlines()
        for file in (missing_file, modified_file, truncated_file)
    )
    missing_file.unlink()
    overwrite_lines(
        modified_file,
        [
            first.replace("-125", "-124"),
            *rest,
            "junk",
            first.replace('"run_id":', '"run_id":9999'),
        ],
    )
    overwrite_lines(truncated_file, [*leading, last[:40]])

    lost_runs = {
        row.run_id: row
        for row in salvage_history_archive(
            spark, str(corrupt_dir), salvaged_dir
        ).collect()
    }
    assert lost_runs.keys() == {*map(parse_run_id, [*missing_lines, first, last])}
    assert tuple(lost_runs[-1]) == (-1, 1 if layout == "runs" else 4, 0)
    archive = HistoryArchive(spark, salvaged_dir)
    assert archive.layout_name == layout and archive.changed_files().isEmpty()
    assert sorted(archive.read().collect()) == [
        row for row in runs_df.collect() if row.run_id not in lost_runs
    ]
    assert (
        sorted(HistoryArchive.extend(runs_df, salvaged_dir).read().collect())
        == runs_df.collect()
    )


def test_salvage_skips_unreadable_file_and_missing_segment(spark, tmp_path):
    runs_df = runs(spark, 6)
    corrupt_dir = tmp_path / "damaged"
    for max_run_id in (0, 2, 4):
        archive = HistoryArchive.extend(
            runs_df.filter(f"run_id <= {max_run_id}"),
            str(corrupt_dir),
            compression="gzip",
        )
    unreadable_segment, missing_segment, _ = (
        corrupt_dir / "lines" / segment for segment in archive.segments
    )
    (file,) = unreadable_segment.glob("part-*")
    file.write_bytes(file.read_bytes()[:30])
    missing_segment.rename(tmp_path / "elsewhere")

    assert sorted(
        row.run_id for row in archive.salvage(str(tmp_path / "salvaged")).collect()
    ) == [-1, 0, 1, 2]
    assert_same_rows(
        HistoryArchive(spark, str(tmp_path / "salvaged")).read(),
        runs_df.filter("run_id > 2"),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_stream_deduplicates_runs_and_quarantines_conflicts(spark, tmp_path, layout):
    input_dir = tmp_path / "inbox.parquet"
    job = HistoryArchiveJob(spark, str(tmp_path / "job"), layout=layout)
    deliver(
        input_dir,
        "a",
        [
            (1, WEST),
            (1, WEST_REORDERED),
            (2, WEST),
            (2, EAST),
            (3, EAST),
            (3, EAST[:9]),
            (None, EAST),
        ],
    )
    assert sorted(
        job.catch_up(read_history_stream(spark, str(input_dir)))
        .groupBy("run_id")
        .count()
        .collect()
    ) == [(1, 3), (3, 1)]

    deliver(input_dir, "b", [(1, WEST_REORDERED), (2, EAST), (3, WEST), (4, None)])
    archived = job.catch_up(read_history_stream(spark, str(input_dir)))
    assert sorted(archived.groupBy("run_id").count().collect()) == [
        (1, 3),
        (2, 1),
        (3, 1),
    ]
    assert sorted(map(tuple, job.rejected.read().collect()), key=repr) == sorted(
        [
            (2, "a.parquet", WEST, "rival_versions"),
            (2, "a.parquet", EAST, "rival_versions"),
            (3, "a.parquet", EAST[:9], "not_one_object"),
            (None, "a.parquet", EAST, "bad_run_id"),
            (3, "b.parquet", WEST, "already_archived"),
            (4, "b.parquet", None, "not_one_object"),
        ],
        key=repr,
    )


@pytest.mark.parametrize("commits", [0, 1])
def test_file_stream_resumes_after_failure_and_matches_batch_load(
    spark, tmp_path, commits
):
    input_dir = write_files(
        tmp_path / "inbox",
        {"west.json": [WEST], "later/east.json": [EAST], "cut.json": [EAST[:9]]},
    )
    job_path = str(tmp_path / "job")
    with fail_before_commit(commits), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        archive_new_histories(spark, input_dir, job_path)
    rejected = archive_new_histories(spark, input_dir, job_path)
    assert rejected.select("file_name", "fault").collect() == [
        ("cut.json", "not_one_object")
    ]
    assert_same_rows(
        HistoryArchiveJob(spark, job_path).result(), load_histories(spark, input_dir)
    )


def test_job_without_input_returns_empty_result_with_schema(spark, tmp_path):
    result = HistoryArchiveJob(spark, str(tmp_path / "job")).result()
    assert result.dtypes == runs(spark, 1).dtypes and result.isEmpty()
