"""Streaming jobs match the batch result regardless of micro-batch boundaries, failures and replays."""

from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from pointlab.queries import streams, streams_sql
from pointlab.queries.common_sql import FIXES
from pointlab.queries.scoring import load_stored_model
from pointlab.sources.tables import SCHEMAS
from pointlab.streaming.cleaning import (
    LogCleaningJob,
    ReportDeduplicationJob,
    clean_new_logs,
)
from pointlab.streaming.counts import (
    HourlyClusterCountJob,
    DensityGridJob,
    WordCountJob,
)
from pointlab.streaming.feeds import (
    BATCH_BYTES_SETTING,
    BATCH_ROWS_SETTING,
    replay_in_arrival_order,
    read_table_stream,
)
from pointlab.streaming.sessions import DeviceSessionJob
from pointlab.streaming.training import DailyTrainingJob
from pointlab.workspace import create_small_df
from tests import brute_force
from tests.builders import make_log_line, write_files, write_parquet
from tests.compare import assert_same_rows, fetch
from tests.faults import fail_before_commit

NOON = datetime(2024, 3, 4, 12)


class StreamFixture:
    """Manage the input directory for one table and the working directory of the job that reads it."""

    def __init__(self, spark, base_dir, table="device_status"):
        self.spark, self.table = spark, table
        self.inbox = base_dir / "inbox"
        self.job_folder = base_dir / "job"
        self.inbox.mkdir()

    def deliver(self, rows):
        write_parquet(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
            SCHEMAS[self.table],
            rows,
        )

    def run(self, make_job):
        job = make_job(self.spark, str(self.job_folder))
        job.catch_up(
            read_table_stream(self.spark, str(self.inbox), SCHEMAS[self.table])
        )
        return job

    def forget_last_batch(self):
        """Delete the last checkpoint commit so Spark replays the batch, as if the job crashed just after writing."""
        (commits_dir,) = self.job_folder.glob("checkpoints/*/commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_with_mishaps(self, make_job, data_dir, order_by, *, stoppable=True):
        """Stream a table in three uneven chunks, with a batch replay and, if `stoppable`, a mid-write failure."""
        columns = ", ".join(
            field.split()[0] for field in SCHEMAS[self.table].split(",")
        )
        rows = fetch(
            data_dir, f"SELECT {columns} FROM {self.table} ORDER BY {order_by}"
        )
        first, second, third = (
            rows[a:b]
            for a, b in pairwise([0, len(rows) // 4, len(rows) * 9 // 10, None])
        )
        self.deliver(first)
        self.run(make_job)
        self.deliver(second)
        if stoppable:
            with fail_before_commit(), pytest.raises(StreamingQueryException):
                self.run(make_job)
        self.run(make_job)
        self.forget_last_batch()
        self.run(make_job)
        self.deliver(third)
        return self.run(make_job)


def make_report(report_id, offset_minutes, *, late=0):
    reported_at = NOON + timedelta(minutes=offset_minutes)
    return (
        report_id,
        reported_at + timedelta(minutes=late),
        reported_at,
        None,
        "device",
        40.0,
        -100.0,
    )


def build_daily_model_rows(data_dir):
    state, rows = brute_force.fetch_model_state(data_dir, "coarse"), []
    fixes = fetch(
        data_dir,
        f"SELECT received_at::DATE, longitude, latitude FROM {FIXES} ORDER BY 1",
    )
    for day, day_fixes in groupby(fixes, key=lambda fix: fix[0]):
        state = brute_force.update_state(state, [fix[1:] for fix in day_fixes])
        rows += [
            (day, label, cluster[0], *brute_force.mean(cluster))
            for label, cluster in enumerate(state)
        ]
    return rows


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        (ReportDeduplicationJob, streams_sql.STREAM_REPORT_DEDUP),
        (DensityGridJob, streams_sql.STREAM_DENSITY_GRID),
        (DeviceSessionJob, streams_sql.STREAM_DEVICE_SESSIONS),
    ],
    ids=["deduplication", "grid", "sessions"],
)
def test_report_jobs_recover_from_failures(
    spark, awkward_dir, tmp_path, configure, make_job, sql
):
    # Disable trailing empty batches so that the replayed batch contains data.
    configure("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    job = StreamFixture(spark, tmp_path).run_with_mishaps(
        make_job, awkward_dir, "received_at"
    )
    assert_same_rows(job.result(), fetch(awkward_dir, sql))


def test_hourly_counts_recover_from_failures_and_quarantine_uncounted_fixes(
    spark, awkward_dir, tmp_path
):
    model = load_stored_model(spark, awkward_dir, "coarse")
    stream = StreamFixture(spark, tmp_path)
    job = stream.run_with_mishaps(
        lambda *args: HourlyClusterCountJob(*args, model), awkward_dir, "received_at"
    )
    expected = fetch(awkward_dir, streams_sql.STREAM_HOURLY_CLUSTER_COUNTS)
    assert_same_rows(job.result(), expected)
    assert job.untimely.read().count() == len(fetch(awkward_dir, FIXES)) - sum(
        row[2] for row in expected
    )


def test_training_recovers_from_failures(spark, awkward_dir, tmp_path):
    model = load_stored_model(spark, awkward_dir, "coarse")
    stream = StreamFixture(spark, tmp_path)
    job = stream.run_with_mishaps(
        lambda *args: DailyTrainingJob(*args, model), awkward_dir, "received_at"
    )
    assert_same_rows(job.result(), build_daily_model_rows(awkward_dir))


def test_word_counts_recover_from_failures(spark, awkward_dir, tmp_path):
    stream = StreamFixture(spark, tmp_path, "documents")
    job = stream.run_with_mishaps(
        lambda *args: WordCountJob(*args, column="text"), awkward_dir, "doc_id"
    )
    assert_same_rows(job.result(), fetch(awkward_dir, streams_sql.STREAM_WORD_COUNT))


def test_log_cleaning_recovers_from_batch_replay(spark, awkward_dir, tmp_path):
    stream = StreamFixture(spark, tmp_path, "device_log_lines")
    job = stream.run_with_mishaps(
        lambda *args: LogCleaningJob(*args, carry="line_id BIGINT"),
        awkward_dir,
        "1",
        stoppable=False,
    )
    assert_same_rows(job.result(), fetch(awkward_dir, streams_sql.STREAM_DEVICE_ETL))


def test_replayed_training_matches_brute_force(spark, data_dir):
    assert_same_rows(
        streams.stream_minibatch_kmeans(spark, data_dir),
        build_daily_model_rows(data_dir),
    )


def test_training_resumes_mid_batch_and_rejects_out_of_order_day(
    spark, awkward_dir, tmp_path
):
    model = load_stored_model(spark, awkward_dir, "coarse")
    stream = StreamFixture(spark, tmp_path)

    def make_job(*args):
        return DailyTrainingJob(*args, model)

    stream.deliver([make_report(day, 24 * 60 * day) for day in (1, 2, 3)])
    with fail_before_commit(after=2), pytest.raises(StreamingQueryException):
        stream.run(make_job)
    totals_df = (
        stream.run(make_job)
        .result()
        .groupBy("arrival_day")
        .sum("n")
        .orderBy("arrival_day")
    )
    assert [total - 4 * 64 for _, total in totals_df.collect()] == [1, 2, 3]

    stream.deliver([make_report(4, 0)])
    with pytest.raises(StreamingQueryException, match="must be in arrival order"):
        stream.run(make_job)


def test_late_fix_merges_sessions_and_expired_sessions_are_closed(spark, tmp_path):
    stream = StreamFixture(spark, tmp_path)
    stream.deliver([make_report(1, 0), make_report(2, 60)])
    assert stream.run(DeviceSessionJob).result().count() == 2
    stream.deliver([make_report(3, 30, late=600), make_report(4, 5 * 24 * 60)])
    job = stream.run(DeviceSessionJob)
    assert_same_rows(
        job.result().select("first_at", "n_fixes"),
        [(NOON, 3), (NOON + timedelta(days=5), 1)],
    )
    assert job.open_sessions().count() == 1


def test_deduplication_evicts_expired_state(spark, tmp_path):
    stream = StreamFixture(spark, tmp_path)
    stream.deliver(
        [make_report(1, 0), make_report(2, 0, late=5), make_report(3, 3 * 24 * 60)]
    )
    assert stream.run(ReportDeduplicationJob).result().count() == 2
    assert (
        spark.read.format("statestore")
        .load(str(stream.job_folder / "checkpoints/locations"))
        .count()
        == 1
    )


def test_replay_state_stays_bounded_as_archive_grows(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure(BATCH_ROWS_SETTING, 4 * 48)

    class SpyJob(ReportDeduplicationJob):
        def start(self, stream_df, **trigger):
            queries.extend(started := super().start(stream_df, **trigger))
            return started

    peak_state_rows = []
    for n_days in (8, 20):
        queries, hours = [], range(24 * n_days)
        archive_df = create_small_df(
            spark,
            [make_report(hour, 60 * hour) for hour in hours] * 2,
            SCHEMAS["device_status"],
        )
        result_df = replay_in_arrival_order(
            SpyJob(spark, str(tmp_path / str(n_days))), archive_df, max_days=10**6
        )
        assert_same_rows(
            result_df.select("reported_at"),
            [(NOON + timedelta(hours=hour),) for hour in hours],
        )
        peak_state_rows.append(
            max(
                batch.stateOperators[0].numRowsTotal
                for query in queries
                for batch in query.recentProgress
            )
        )
    # Each replay batch holds four days of hourly reports, and the watermark retains two more days.
    assert peak_state_rows == pytest.approx([6 * 24] * 2, abs=4)


def test_stream_respects_configured_batch_size(spark, tmp_path, configure):
    configure(BATCH_BYTES_SETTING, 1)
    stream = StreamFixture(spark, tmp_path, "documents")
    for doc_id in range(3):
        stream.deliver([(doc_id, "word")])
    job = stream.run(lambda *args: WordCountJob(*args, column="text"))
    assert (len(job.table.loads), job.result().collect()) == (3, [("word", 3)])


def test_text_logs_are_cleaned_incrementally(spark, tmp_path):
    for name in ("first", "second"):
        input_dir = write_files(
            tmp_path / "inbox", {f"{name}.log": [make_log_line(name), ""]}
        )
        locations_df = clean_new_logs(spark, input_dir, str(tmp_path / "job"))
    assert_same_rows(
        locations_df.select("file_name", "manufacturer"),
        [("first.log", "first"), ("second.log", "second")],
    )
