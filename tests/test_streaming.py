"""Tests for streaming jobs with late data, duplicate delivery and crash recovery."""

from __future__ import annotations

import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.schemas import FACTS, PAYLOADS, RESPONSES, STAGED
from skyledger.streaming import boards
from skyledger.streaming.feeds import run_available_now, replay_table
from skyledger.streaming.ingest import ingest_payloads
from tests import builders as b
from tests.builders import collect_tuples, utc
from tests.faults import stopped_at_commit

NOON = "2024-06-15T12:00"


class StreamingJobHarness:
    """Write files to a source directory, restarting the job from its checkpoint for each one."""

    def __init__(self, spark, base_dir, schema, job):
        self._files = base_dir / "inbox"
        self._progress = str(base_dir / "progress")
        self._files.mkdir()
        self._stream = spark.readStream.schema(schema).parquet(str(self._files))
        self._job = job

    def deliver(
        self, *rows: dict, crash_at: str | None = None, renames: int = 0
    ) -> None:
        pq.write_table(
            b.to_arrow_table(rows, self._stream.schema),
            self._files / f"{uuid.uuid4()}.parquet",
        )
        if crash_at:
            expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
            with stopped_at_commit(crash_at, renames), expect_failure:
                run_available_now(self._job(self._stream), self._progress)
        run_available_now(self._job(self._stream), self._progress)


def test_replay_delivers_each_row_once_across_micro_batches(spark):
    batches = {}

    def job(stream_df):
        return stream_df.writeStream.foreachBatch(
            lambda df, batch_id: batches.update({batch_id: collect_tuples(df)})
        )

    replay_table(spark.range(100), job, "id")
    assert list(batches) == [0, 1, 2]
    assert sorted(row for rows in batches.values() for row in rows) == [
        (n,) for n in range(100)
    ]


def test_late_arriving_fetch_does_not_overwrite_newer_data(spark, tmp_path, warehouse):
    def make_fetch(payload_id, hour, temperature, **overrides):
        hourly_data = b.make_hourly([NOON], temperature)
        fetched_at = utc(f"2024-06-15T0{hour}:00")
        return b.make_payload(
            payload_id, "LON", hourly_data, fetched_at=fetched_at, **overrides
        )

    harness = StreamingJobHarness(
        spark,
        tmp_path,
        PAYLOADS,
        lambda stream_df: ingest_payloads(stream_df, warehouse),
    )
    invalid_payload = make_fetch(2, 9, 9.0, timezone="Nowhere")
    harness.deliver(
        make_fetch(1, 5, None), invalid_payload, crash_at="fact_weather_metrics"
    )
    harness.deliver(make_fetch(3, 1, 1.0), invalid_payload)
    (fact_row,) = warehouse.facts.read().collect()
    assert fact_row.temperature_c is None
    assert (fact_row.first_origin.sequence, fact_row.last_origin.sequence) == (3, 1)
    quarantine_df = spark.read.parquet(f"{warehouse.path}/rejected_payloads")
    assert collect_tuples(quarantine_df, "payload_id") == [(2,)]


def test_daily_summary_excludes_superseded_values(spark, tmp_path):
    sink = boards.DailySummarySink(spark, str(tmp_path))
    harness = StreamingJobHarness(spark, tmp_path, STAGED, sink.follow)
    original_row = b.make_staged_row(1, "LON", NOON, 50.0)
    harness.deliver(original_row, b.make_staged_row(2, "LON", "2024-06-15T13:00", 10.0))
    assert collect_tuples(sink.table.read(), "max_temp_c") == [(50.0,)]
    harness.deliver(
        original_row, b.make_staged_row(3, "LON", NOON, None), crash_at="summary"
    )
    assert collect_tuples(sink.table.read(), "hourly_record_count", "max_temp_c") == [
        (2, 10.0)
    ]


def test_snapshot_keeps_latest_event_time_across_restarts(spark, tmp_path):
    sink = boards.LatestSnapshotSink(b.registry(spark), str(tmp_path / "board"))
    harness = StreamingJobHarness(spark, tmp_path, STAGED, sink.follow)
    harness.deliver(
        b.make_staged_row(1, "LON", NOON, 1.0), b.make_staged_row(2, "NYC", NOON, 2.0)
    )
    earlier_hour_row = b.make_staged_row(
        3, "LON", "2024-06-15T11:00", 3.0, fetched_at=utc("2024-06-20")
    )
    harness.deliver(
        earlier_hour_row, b.make_staged_row(4, "NYC", NOON, 4.0), crash_at="board"
    )
    assert collect_tuples(sink.table.read(), "city_id", "temperature_c") == [
        ("LON", 1.0),
        ("NYC", 4.0),
    ]


@pytest.mark.parametrize("renames", [0, 2])
def test_restart_does_not_double_count_batches(spark, tmp_path, renames):
    monitor = boards.QualityMonitor(b.registry(spark), str(tmp_path / "counts"))
    harness = StreamingJobHarness(spark, tmp_path, STAGED, monitor.follow)
    harness.deliver(b.make_staged_row(1, "LON", NOON, 99.0))
    harness.deliver(
        b.make_staged_row(2, "???", NOON, 99.0), crash_at="counts", renames=renames
    )
    counts = collect_tuples(
        monitor.table.read(), "row_count", "bad_temperatures", "unknown_city_rows"
    )
    assert counts == [(2, 2, 1)]


def test_alerts_are_emitted_once_using_initial_baseline(spark, tmp_path):
    baseline_temperatures = iter([(9.0, 11.0), (9.0, 11.0), (-50.0, 50.0)])

    def job(stream_df):
        facts = [
            b.make_fact("LON", f"2024-01-0{n + 1}", t)
            for n, t in enumerate(next(baseline_temperatures))
        ]
        return boards.AnomalyAlerts(
            b.create_df(spark, facts, FACTS), str(tmp_path)
        ).follow(stream_df)

    harness = StreamingJobHarness(spark, tmp_path, STAGED, job)
    harness.deliver(
        b.make_staged_row(1, "LON", NOON, 12.1),
        b.make_staged_row(2, "LON", NOON, 8.0),
        crash_at="alerts",
    )
    harness.deliver(
        b.make_staged_row(3, "LON", NOON, 13.0), b.make_staged_row(4, "LON", NOON, 7.9)
    )
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert collect_tuples(alerts_df, "direction", "baseline_stddev") == [
        ("high", 1.0),
        ("low", 1.0),
    ]


@pytest.mark.parametrize("crash_at", ["sessions", "fetches"])
def test_late_fetch_merges_two_sessions_and_is_counted_once(spark, tmp_path, crash_at):
    sessions = boards.FetchSessions(spark, str(tmp_path))
    harness = StreamingJobHarness(spark, tmp_path, RESPONSES, sessions.follow)
    first_fetch, late_fetch, second_fetch, isolated_fetch = (
        b.make_response(run, run, "LON") for run in (22, 24, 26, 28)
    )
    isolated_fetch["run_at"] += timedelta(microseconds=1)
    harness.deliver(first_fetch, second_fetch, isolated_fetch)
    assert sessions.table.read().count() == 3
    harness.deliver(late_fetch, first_fetch, crash_at=crash_at)
    assert collect_tuples(sessions.table.read().drop("city_id", "last_intake")) == [
        (first_fetch["run_at"], second_fetch["run_at"], 3),
        (isolated_fetch["run_at"], isolated_fetch["run_at"], 1),
    ]
