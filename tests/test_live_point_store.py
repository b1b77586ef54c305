"""Tests that streaming ingestion writes each valid line to the point store exactly once, wherever it is interrupted."""

import pytest
from pyspark.errors import StreamingQueryException

from pointlab.plans.pan_zoom import extract_stored_window
from pointlab.streaming.storing import PointStoreIngestJob, ingest_new_logs
from tests.builders import make_log_line, write_files
from tests.compare import assert_same_rows
from tests.faults import Stopped, fail_before_commit


def test_ingests_exactly_once_across_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    job_path = str(tmp_path / "job")
    input_dir.mkdir()

    def run_ingestion():
        return ingest_new_logs(spark, str(input_dir), job_path).collect()

    def read_stored_points():
        return extract_stored_window(spark, f"{job_path}/store").drop("source")

    assert run_ingestion() == []
    write_files(
        input_dir,
        {
            "first": [
                make_log_line(latitude=1, longitude=2),
                make_log_line(latitude=0),
                "a made-up banner",
            ]
        },
    )
    assert run_ingestion() == [("device", 1, 2.0, 2.0, 1.0, 1.0)]

    write_files(
        input_dir,
        {
            "second": [
                make_log_line(latitude=1, longitude=2),
                make_log_line(latitude=-3, longitude=4),
            ]
        },
    )
    with fail_before_commit(), pytest.raises(StreamingQueryException):
        run_ingestion()
    assert read_stored_points().collect() == [(2.0, 1.0)]

    original_deliver = PointStoreIngestJob._deliver

    def deliver_then_fail(*args):
        original_deliver(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PointStoreIngestJob, "_deliver", deliver_then_fail)
        run_ingestion()
    assert run_ingestion() == [("device", 3, 2.0, 4.0, -3.0, 1.0)]
    assert_same_rows(read_stored_points(), [(2.0, 1.0), (2.0, 1.0), (4.0, -3.0)])
