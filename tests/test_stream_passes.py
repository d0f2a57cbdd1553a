"""Tests for how often streaming queries scan their input and state. All records are synthetic."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms import jobs
from fleet_alarms.model import HOUR_MS, OPEN, TIMED_OUT
from fleet_alarms.plain_sql import load_job_sql
from fleet_alarms.sources.replay import Replay
from fleet_alarms.streaming.clocks import ManualClock
from fleet_alarms.streaming.episodes import start_event_time_tracking
from fleet_alarms.streaming.live import LiveConfig, LiveJob
from tests.builders import T0, A, B, make_record, make_telemetry_df, write_tables
from tests.compare import assert_matches_sql, plan_of, collect_sorted_rows
from tests.test_streaming import MicroBatchDriver

EDGE_CASE_RECORDS = [
    make_record(0, A, odo=None),
    make_record(0, A),
    make_record(1, A, vin=None),
    make_record(2, A, vin=""),
    make_record(3, B, ts=None),
    make_record(4, B, ts=0),
    make_record(20_000, B, **{A: None}),
    make_record(HOUR_MS, A),
    make_record(HOUR_MS, A),
    make_record(HOUR_MS + 1, B, ts=T0),
    make_record(2 * HOUR_MS, A, vin="V2"),
    make_record(2 * HOUR_MS + 1, vin=None),
]


@contextmanager
def running(
    spark, folder, start: Callable, *columns: str
) -> Iterator[MicroBatchDriver]:
    driver = MicroBatchDriver(spark, folder, start, *columns)
    with ExitStack() as stack:
        for query in driver.queries:
            stack.callback(query.stop)
        yield driver


@pytest.fixture
def played(monkeypatch) -> list[StreamingQuery]:
    """Capture the streaming queries passed to `Replay.play`."""
    captured_queries, original_play = [], Replay.play

    def capture_and_play(replay, *queries, **kwargs):
        captured_queries.extend(queries)
        original_play(replay, *queries, **kwargs)

    monkeypatch.setattr(Replay, "play", capture_and_play)
    return captured_queries


def get_executed_batches(query: StreamingQuery) -> list:
    return [batch for batch in query.recentProgress if "addBatch" in batch.durationMs]


def count_input_rows(query: StreamingQuery) -> int:
    return sum(batch.numInputRows for batch in get_executed_batches(query))


def test_reordering_reads_each_row_once_and_non_alarm_rows_advance_watermark(
    spark, tmp_path
):
    clock, late_rows = ManualClock(spark), []

    def start(stream, sink, checkpoint_dir):
        def collect_late_rows(batch_df, _):
            late_rows.extend(collect_sorted_rows(batch_df, "vin"))

        return start_event_time_tracking(
            stream, sink, collect_late_rows, checkpoint_dir, ticks=clock.ticks()
        )

    with running(spark, tmp_path, start, "vin", "status") as driver:
        hits = [make_record(10 * i, A, vin=f"V{i}") for i in range(3)]
        assert driver.feed(*hits, make_record(300_000, vin=None, ts=None)) == [
            ("V0", OPEN)
        ]
        assert driver.feed(make_record(300_010, A, vin="slow", ts=T0)) == [("V1", OPEN)]
        assert count_input_rows(driver.queries[1]) == 5
        clock.set(T0 + 300_020)
        assert driver.feed() == [("V2", OPEN)]
    assert late_rows == [("slow",)]


def test_event_time_tracking_handles_missing_values_and_duplicates(spark, tmp_path):
    job = jobs.stream_event_time_tracking
    data_dir = write_tables(tmp_path, telemetry=EDGE_CASE_RECORDS)
    assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir)


def test_event_time_tracking_times_out_vehicles_without_empty_batches(
    spark, tmp_path, played
):
    records = [make_record(i * HOUR_MS, A, vin=f"V{i % 3}") for i in range(6)]
    updates_df = jobs.stream_event_time_tracking(
        spark, write_tables(tmp_path, telemetry=records)
    )
    timeouts_df = updates_df.filter(F.col("status") == TIMED_OUT)
    assert collect_sorted_rows(timeouts_df, "trigger_ts") == [
        (T0 + i * HOUR_MS + 900_000,) for i in range(5)
    ]

    batches = get_executed_batches(played[-1])
    assert all(batch.numInputRows for batch in batches)
    assert batches[-1].stateOperators[0].numRowsTotal == 1


def test_event_time_tracking_handles_empty_input(spark, tmp_path):
    assert jobs.stream_event_time_tracking(spark, write_tables(tmp_path)).isEmpty()


def test_quiet_feed_timeouts_reads_each_batch_once_and_skips_empty_batches(
    spark, tmp_path, played
):
    job = jobs.quiet_feed_timeouts
    data_dir = write_tables(tmp_path, telemetry=EDGE_CASE_RECORDS)
    timeouts_df = job(spark, data_dir)
    assert_matches_sql(timeouts_df, load_job_sql(job), data_dir)
    assert "received_ts" not in plan_of(timeouts_df)

    batches = get_executed_batches(played[0])
    feed_progress = [
        source
        for batch in batches
        for source in batch.sources
        if "inbox" in source.description
    ]
    assert sum(source.numInputRows for source in feed_progress) == len(
        EDGE_CASE_RECORDS
    )
    assert all(batch.numInputRows for batch in batches)
    assert batches[-1].stateOperators[0].numRowsTotal == 0


@pytest.mark.parametrize(
    ("received", "expected"),
    [([], []), ([-2 * HOUR_MS, -HOUR_MS], [("V0", False), ("V1", True)])],
    ids=["empty", "before the epoch"],
)
def test_quiet_feed_timeouts_when_feed_never_advances_watermark(
    spark, tmp_path, received, expected
):
    records = [
        make_record(0, A, vin=f"V{i}", received_ts=received_ts)
        for i, received_ts in enumerate(received)
    ]
    timeouts_df = jobs.quiet_feed_timeouts(
        spark, write_tables(tmp_path, telemetry=records)
    )
    assert collect_sorted_rows(timeouts_df, "vin", "after_feed") == expected


def test_watermark_preserves_source_event_time_column(spark):
    def decode(df):
        return df.withColumn("ts", F.col("event_time"))

    telemetry_df = make_telemetry_df(
        spark, make_record(0, A, ts=T0 - 1), make_record(HOUR_MS, vin=None)
    )
    job = LiveJob(spark, LiveConfig.for_replay(spark), decode=decode)
    with Replay(
        telemetry_df.withColumnRenamed("ts", "event_time"), "seq", n_batches=1
    ) as replay:
        replay.play(job.start(replay.stream()))
    assert collect_sorted_rows(job.sink.updates(), "start_ts", "status") == [
        (T0 - 1, OPEN),
        (T0 - 1, TIMED_OUT),
    ]
