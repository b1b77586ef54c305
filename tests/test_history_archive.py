"""Tests for the JSON Lines history archive. All runs and corrupt records are synthetic."""

import gzip
import json

import pytest
from pyspark.errors import PySparkException

from pointlab.plans import histories
from pointlab.sources.histories import load_histories
from pointlab.sources.history_archive import LAYOUTS, HistoryArchive
from tests.awkward_tables import history
from tests.builders import write_files
from tests.compare import assert_same_rows
from tests.faults import Stopped, fail_before_commit


def runs(spark, n_runs, n_iterations=2):
    """Generate cluster rows with two clusters per iteration and doubles that require full precision."""
    return spark.range(n_runs * n_iterations * 2, numPartitions=3).selectExpr(
        f"id div {2 * n_iterations} - 1 AS run_id",
        f"int(id div 2 % {n_iterations}) AS iteration",
        "int(id % 2) AS label",
        "id + 9007199254740993 AS n",
        *(
            f"(id + 1) / {divisor} AS {name}"
            for name, divisor in [("longitude", -7), ("latitude", 3e300)]
        ),
        *(
            "0.1D AS width",
            "0D AS height",
            "-125 AS min_long",
            "-67 AS max_long",
            "23 AS min_lat",
            "50 AS max_lat",
        ),
    )


def list_part_files(archive_dir):
    return sorted(archive_dir.glob("lines/*/part-*"))


def overwrite_lines(path, lines):
    """Overwrite a file and delete its stale checksum, which would make local file system reads fail."""
    path.write_text("".join(f"{line}\n" for line in lines))
    path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_round_trip_is_lossless_and_files_are_split_by_target_size(
    spark, tmp_path, layout
):
    runs_df = runs(spark, 2_000)
    archive = HistoryArchive.write(
        runs_df, str(tmp_path / "small"), layout=layout, file_bytes=200_000
    )
    assert (
        archive.read().dtypes == runs_df.dtypes
        and sorted(archive.read().collect()) == runs_df.collect()
    )
    file_sizes = [path.stat().st_size for path in list_part_files(tmp_path / "small")]
    assert (
        len(file_sizes) == -(-sum(file_sizes) // 200_000) and max(file_sizes) < 300_000
    )

    gzip_archive = HistoryArchive.write(
        runs_df, str(tmp_path / "large"), layout=layout, compression="gzip"
    )
    (part_file,) = list_part_files(tmp_path / "large")
    run_ids = [
        json.loads(line)["run_id"]
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ]
    assert (
        run_ids == sorted(run_ids)
        and len(set(run_ids)) == 2_000
        and gzip_archive.read().count() == 8_000
    )


def test_rows_layout_writes_flat_json_and_splits_large_run_across_files(
    spark, tmp_path
):
    runs_df = runs(spark, 1, n_iterations=1_000)
    archive = HistoryArchive.write(
        runs_df, str(tmp_path / "out"), layout="rows", file_bytes=100_000
    )
    lines = [
        line
        for path in list_part_files(tmp_path / "out")
        for line in path.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [row.asDict() for row in runs_df.collect()]
    assert (
        len(list_part_files(tmp_path / "out")) > 3
        and archive.read([-1]).count() == 2_000
    )


def test_archives_histories_and_restores_run_without_reading_other_files(
    spark, tmp_path
):
    documents = {
        f"{n}.json": history({i: {0: (n, i), 1: (1, 2)} for i in range(12)})
        for n in range(6)
    }
    source = write_files(
        tmp_path / "in",
        {name: [json.dumps(doc)] for name, doc in documents.items()} | {"x": ["{"]},
    )
    archive_dir = str(tmp_path / "archive")
    target_entry, *other_entries = histories.archive_history_files(
        spark, source, archive_dir, file_bytes=3_000
    ).collect()
    assert_same_rows(
        HistoryArchive(spark, archive_dir).read(), load_histories(spark, source)
    )
    assert spark.read.parquet(f"{archive_dir}/rejected").select(
        "file_name"
    ).collect() == [("x",)]
    with pytest.raises(FileExistsError):
        histories.archive_history_files(spark, source, archive_dir)

    for entry in other_entries:
        overwrite_lines(tmp_path / "archive/lines" / entry.file_name, ["unreadable"])
    histories.restore_history(
        spark, archive_dir, str(target_entry.first_run), str(tmp_path / "one")
    )
    (restored_file,) = tmp_path.glob("one/part-*")
    assert other_entries and json.loads(restored_file.read_text()) in json.loads(
        json.dumps(list(documents.values()))
    )
    with pytest.raises(ValueError, match="holds no run"):
        histories.restore_history(spark, archive_dir, 2**63 - 1, str(tmp_path / "none"))


@pytest.mark.parametrize(
    ("layout", "n_lost", "fault"), [("runs", 20, "bad_lists"), ("rows", 5, "bad_width")]
)
def test_corrupt_lines_raise_or_are_quarantined(spark, tmp_path, layout, n_lost, fault):
    archive_dir = str(tmp_path / "archive")
    rejects_dir = str(tmp_path / "rejects")
    assert (
        HistoryArchive.write(runs(spark, 10), archive_dir, layout=layout)
        .changed_files()
        .isEmpty()
    )
    (part_file,) = list_part_files(tmp_path / "archive")
    name = f"{part_file.parent.name}/{part_file.name}"
    a, b, c, d, e, *valid_lines = part_file.read_text().splitlines()
    overwrite_lines(
        part_file,
        [
            a[:-9],
            b + c,
            d.replace("run_id", "id"),
            e.replace("width", "wide"),
            *valid_lines,
        ],
    )

    with pytest.raises(PySparkException, match=f"A line of {name} is damaged"):
        HistoryArchive(spark, archive_dir).read().count()
    assert (
        histories.load_history_archive(spark, archive_dir, rejects_dir).count()
        == 40 - n_lost
    )
    faults = sorted(row.fault for row in spark.read.parquet(rejects_dir).collect())
    assert faults == sorted(["not_one_object", "not_one_object", "bad_run_id", fault])
    assert histories.verify_history_archive(spark, archive_dir).collect() == [
        (name, len(valid_lines) + 5, len(valid_lines) + 4)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extend_is_idempotent_and_rejects_conflicting_runs(spark, tmp_path, layout):
    runs_df = runs(spark, 30)
    archive_dir = str(tmp_path)
    HistoryArchive.extend(runs_df.filter("run_id < 20"), archive_dir, layout=layout)
    original_contents = {path: path.read_bytes() for path in list_part_files(tmp_path)}
    for _ in range(2):
        archive = HistoryArchive.extend(runs_df.filter("run_id >= 10"), archive_dir)
    with pytest.raises(ValueError, match="another history as run 7"):
        HistoryArchive.extend(
            runs(spark, 40).filter("run_id != 7 OR iteration = 0"), archive_dir
        )

    assert (
        HistoryArchive(spark, archive_dir).segments == archive.segments
        and len(archive.segments) == 2
    )
    assert (
        archive.layout_name == layout
        and sorted(archive.read().collect()) == runs_df.collect()
    )
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_interrupted_load_commits_nothing_and_can_be_retried(spark, tmp_path):
    runs_df = runs(spark, 6)
    archive_dir = str(tmp_path / "archive")
    with pytest.raises(ValueError, match="no archive"):
        HistoryArchive(spark, archive_dir)
    HistoryArchive.extend(runs_df.filter("run_id < 2"), archive_dir)
    with fail_before_commit(), pytest.raises(Stopped):
        HistoryArchive.extend(runs_df, archive_dir)
    assert (
        len(list_part_files(tmp_path / "archive")) == 2
        and HistoryArchive(spark, archive_dir).read().count() == 12
    )
    assert (
        sorted(HistoryArchive.extend(runs_df, archive_dir).read().collect())
        == runs_df.collect()
    )


def test_incremental_loads_are_compacted_unless_lines_are_missing(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    compacted_dir = str(tmp_path / "compact")
    for n in range(2):
        source = write_files(
            tmp_path / "in",
            {f"{n}.json": [json.dumps(history({0: {0: (n, 1), 1: (1, 2)}}))]},
        )
        index_df = histories.extend_history_archive(
            spark, source, archive_dir, str(tmp_path / f"rejects-{n}")
        )
    assert [entry.n_lines for entry in index_df.collect()] == [1, 1]
    assert [
        entry.n_lines
        for entry in histories.compact_history_archive(
            spark, archive_dir, compacted_dir
        ).collect()
    ] == [2]
    assert_same_rows(
        HistoryArchive(spark, compacted_dir).read(), load_histories(spark, source)
    )

    overwrite_lines(list_part_files(tmp_path / "archive")[0], [])
    with pytest.raises(ValueError, match="has changed"):
        histories.compact_history_archive(spark, archive_dir, str(tmp_path / "other"))
