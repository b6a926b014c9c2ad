"""Test streaming jobs, including a crash after a batch is written but before Spark commits it."""

import os
import random
import time
from datetime import UTC, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pinproof.queries import streams_sql
from pinproof.queries.dataset import Dataset
from pinproof.sources import folders
from pinproof.streaming import checks
from tests.builders import arrow_table, frame, build_boundary_map, read_rows
from tests.compare import assert_same_rows, query_table

JOBS = {
    checks.CheckFlagging: (["boundaries"], streams_sql.FLAGGED_CHECKS),
    checks.LatestChecks: ([], streams_sql.LATEST_CHECKS),
    checks.HourlyAnomalies: (["register", "boundaries"], streams_sql.HOURLY_ANOMALIES),
    checks.OpenAnomalies: (["register", "boundaries"], streams_sql.OPEN_ANOMALIES),
    checks.OfficerSessions: ([], streams_sql.OFFICER_SESSIONS),
    checks.ConflictAlerts: ([], streams_sql.CONFLICTING_CHECKS),
}


def run_and_crash(job, start_job, monkeypatch):
    original_write = job.write

    def write_then_crash(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(job, "write", write_then_crash)
        start_job().awaitTermination()


@pytest.mark.parametrize("job_class", JOBS)
def test_result_is_unaffected_by_out_of_order_data_and_batch_replay(
    spark, odd_dir, tmp_path, monkeypatch, job_class
):
    input_names, sql = JOBS[job_class]
    inputs = [getattr(Dataset(spark, odd_dir), name)() for name in input_names]
    rows = read_rows(odd_dir, "ground_checks")
    random.Random(1).shuffle(rows)
    (inbox := tmp_path / "inbox").mkdir()
    for batch_index, batch_rows in enumerate([rows[:200], rows[200:-40], rows[-40:]]):
        pq.write_table(
            arrow_table("ground_checks", batch_rows), inbox / f"{batch_index}.parquet"
        )
        job = job_class(spark, tmp_path / "job", *inputs)
        stream = checks.read_check_stream(spark, str(inbox))
        if batch_index == 1:
            run_and_crash(job, partial(job.start, stream), monkeypatch)
        else:
            job.start(stream).awaitTermination()
    expected = query_table(odd_dir, sql)
    assert_same_rows(job.result().select(expected.column_names), expected)


def wait_for(condition, job_run):
    deadline = time.monotonic() + 120
    try:
        while not condition():
            assert time.monotonic() < deadline and all(
                query.isActive for query in job_run.queries
            )
            time.sleep(0.5)
    finally:
        job_run.stop()


def write_check_to_inbox(inbox, check_id, minute, **overrides):
    checked_at = datetime.fromtimestamp(60 * minute, UTC)
    check = {
        "check_id": check_id,
        "gc_username": "a",
        "checked_at": checked_at,
    } | overrides
    pq.write_table(arrow_table("ground_checks", [check]), inbox / f".{check_id}")
    (inbox / f".{check_id}").rename(inbox / f"{check_id}.parquet")


def test_both_queries_of_running_job_process_new_data(spark, empty_dir, tmp_path):
    dataset = Dataset(spark, empty_dir)
    (inbox := tmp_path / "inbox").mkdir()
    job = checks.HourlyAnomalies(
        spark, tmp_path / "job", dataset.register(), dataset.boundaries(), 1
    )
    job_run = job.start(checks.read_check_stream(spark, str(inbox)), every="1 second")
    write_check_to_inbox(inbox, 1, 70, gcs_result="1")
    wait_for(lambda: job.result().count() > 0, job_run)
    assert_same_rows(job.result(), [(datetime(1970, 1, 1, 1), None, 1, 0, 1)])


def test_late_check_merges_sessions_without_reading_stored_sessions(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    job = checks.OfficerSessions(spark, tmp_path / "job", partitions=1)
    for check_id, minute in enumerate((0, 60, 91)):
        write_check_to_inbox(inbox, check_id, minute)
    job.start(checks.read_check_stream(spark, str(inbox))).awaitTermination()
    assert job.result().count() == 3

    # Temporarily corrupt the stored sessions so the next batch fails if it reads them.
    backups = {
        path: path.read_bytes()
        for path in (tmp_path / "job").glob("sessions/*/*.parquet")
    }
    for path in backups:
        path.write_text("made-up damage")
    write_check_to_inbox(inbox, 9, 30, gcs_result="1")
    job.start(checks.read_check_stream(spark, str(inbox))).awaitTermination()
    for path, content in backups.items():
        path.write_bytes(content)
    sessions_df = job.result().selectExpr(
        "unix_seconds(ended_at) DIV 60", "checks", "found"
    )
    assert_same_rows(sessions_df, [(60, 3, 1), (91, 1, 0)])


def test_open_anomalies_update_per_batch_without_python_state_operator(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    empty_boundaries = build_boundary_map(spark, [])

    def process_checks(regency, *new_checks):
        for check_id, minute, idsbr, result in new_checks:
            write_check_to_inbox(
                inbox, check_id, minute, idsbr=idsbr, gcs_result=result
            )
        records = [{"record_no": 1, "idsbr": idsbr, "nmkab": regency} for idsbr in "ab"]
        register_df = frame(spark, "register_records", records)
        job = checks.OpenAnomalies(
            spark, tmp_path / "job", register_df, empty_boundaries, 1
        )
        job_run = job.start(
            checks.read_check_stream(spark, str(inbox), files_per_batch=1)
        )
        job_run.awaitTermination()
        operators = job_run.queries[-1].lastProgress.stateOperators
        assert [operator.operatorName for operator in operators] == ["stateStoreSave"]
        return job.result()

    assert_same_rows(
        process_checks("A", (1, 10, "a", "1"), (2, 10, "b", "1")), [("A", 2, 2)]
    )
    # Business "a" gets two newer checks in one run and changes regency; the check for "b" is stale.
    next_checks = (3, 30, "a", "3"), (4, 20, "a", "1"), (5, 5, "b", "3")
    assert_same_rows(process_checks("B", *next_checks), [("A", 1, 1), ("B", 1, 0)])
