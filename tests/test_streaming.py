"""Tests for streaming-specific behavior: output timing, state eviction and failure recovery."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from fleet_alarms import jobs
from fleet_alarms.model import CLOSED, HOUR_MS, OPEN, TIMED_OUT
from fleet_alarms.operators.alert_rules import LongEpisodeRule
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.plain_sql import load_job_sql
from fleet_alarms.sources.episode_table import EpisodeTable
from fleet_alarms.sources.replay import Replay, await_idle
from fleet_alarms.sources.stored import BatchLog, drain_batch
from fleet_alarms.sources.tables import SCHEMAS, read_table, read_telemetry
from fleet_alarms.streaming import alerts
from fleet_alarms.streaming.clocks import ManualClock, build_watermark_stream
from fleet_alarms.streaming.control import start_foreach_batch
from fleet_alarms.streaming.dashboards import (
    VehicleStatusTable,
    WindowCountTable,
    find_heavy_hitters,
)
from fleet_alarms.streaming.episodes import (
    start_episode_upsert,
    start_event_time_tracking,
    start_finished_episodes,
)
from fleet_alarms.streaming.ingest import FeedIngest, start_resend_filter
from fleet_alarms.streaming.live import track_live
from tests.builders import (
    T0,
    A,
    B,
    make_arrow_table,
    numbered,
    make_record,
    make_input_df,
    make_telemetry_df,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

HEAT = "alm_common_temp_high"
FAULT = "alm_common_insulation"


class MicroBatchDriver:
    """Test harness that feeds a running job's queries one micro-batch at a time."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, start: Callable, *columns: str
    ) -> None:
        self._inbox = base_dir / "inbox"
        self._n_batches = 0
        self._output = []
        self._inbox.mkdir()
        stream = spark.readStream.schema(SCHEMAS["telemetry"]).parquet(str(self._inbox))
        queries = start(
            stream,
            lambda batch_df, _: self._output.extend(
                collect_sorted_rows(batch_df, *columns)
            ),
            str(base_dir),
        )
        self.queries = queries if isinstance(queries, list) else [queries]

    def feed(self, *records: dict) -> list[tuple]:
        """Process the records and return the selected columns of the new output.

        With no records, return any output triggered by the clock advancing.
        """
        if records:
            self._n_batches += 1
            pq.write_table(
                make_arrow_table("telemetry", numbered(records, self._n_batches << 32)),
                self._inbox / ".draft",
            )
            (self._inbox / ".draft").rename(self._inbox / str(self._n_batches))
        for query in self.queries:
            await_idle(query)
        output, self._output = self._output, []
        return output

    def state(self, metric: str = "numRowsTotal") -> int:
        """Return a state store metric from the last query's most recently executed batch."""
        batches = [
            batch
            for batch in self.queries[-1].recentProgress
            if "addBatch" in batch.durationMs
        ]
        return getattr(batches[-1].stateOperators[0], metric)


@pytest.fixture
def stepper(spark, tmp_path) -> Iterator[Callable[..., MicroBatchDriver]]:
    with ExitStack() as stack:

        def start_driver(*args) -> MicroBatchDriver:
            driver = MicroBatchDriver(spark, tmp_path, *args)
            for query in driver.queries:
                stack.callback(query.stop)
            return driver

        yield start_driver


def start_tracker(stream, sink, checkpoint_dir, slack_ms=0, ticks=None):
    updates_df = track_live(
        extract_alarms(stream), build_watermark_stream(stream, slack_ms, ticks)
    )
    return start_foreach_batch(updates_df, sink, checkpoint_dir)


def outputs_per_batch(telemetry_df, start, *columns: str) -> list[list[tuple]]:
    """Replay one record per batch, restarting the query each time, and return each batch's output."""
    outputs = []
    with Replay(telemetry_df, "seq", n_batches=10 * telemetry_df.count()) as replay:
        while replay.n_waiting:
            outputs.append([])
            query = start(
                replay.stream(),
                lambda batch_df, _: outputs[-1].extend(
                    collect_sorted_rows(batch_df, *columns)
                ),
            )
            replay.play(query, n_batches=1)
    return outputs


def test_replay_delivers_each_row_once_in_ordered_batches(spark, tmp_path):
    batches = []
    with Replay(
        spark.range(1_000).selectExpr("id * 7919 % 1000 AS seq"), "seq", n_batches=5
    ) as replay:
        replay.play(
            start_foreach_batch(
                replay.stream(),
                lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
                str(tmp_path),
            )
        )
    assert len(batches) == 5
    assert [seq for batch in batches for (seq,) in batch] == list(range(1_000))


@pytest.mark.parametrize(
    "name",
    [
        *(name for name in jobs.__all__ if name.startswith("stream_")),
        "approx_noisiest_sources",
        "episode_table_upsert",
    ],
)
def test_job_replays_all_input_rows(spark, rough_dir, monkeypatch, name):
    def raise_with_row_count(_, input_df, *__):
        raise InterruptedError(f"{input_df.count()} rows")

    monkeypatch.setattr(Replay, "__init__", raise_with_row_count)
    with pytest.raises(
        InterruptedError, match=f"^{read_telemetry(spark, rough_dir).count()} rows"
    ):
        getattr(jobs, name)(spark, rough_dir)


def test_any_record_advances_watermark_and_timeout_evicts_state(stepper):
    driver = stepper(start_tracker, "event_name", "status")
    assert driver.feed(make_record(0, A)) == [(A, OPEN)]
    assert driver.feed(make_record(900_000, vin=None)) == []
    assert driver.feed(make_record(900_001, vin=None)) == [(A, TIMED_OUT)]
    assert driver.state() == 0


def test_timeouts_respect_watermark_delay_and_fire_without_new_records(spark, stepper):
    clock = ManualClock(spark)
    driver = stepper(
        partial(start_tracker, slack_ms=HOUR_MS, ticks=clock.ticks()),
        "event_name",
        "status",
    )
    assert driver.feed(make_record(0, A), make_record(HOUR_MS, vin=None)) == [(A, OPEN)]
    assert driver.feed(make_record(20_000, B)) == [(A, CLOSED), (B, OPEN)]
    clock.set(T0 + 920_000 + HOUR_MS)
    assert driver.feed() == []
    clock.set(T0 + 920_001 + HOUR_MS)
    assert driver.feed() == [(B, TIMED_OUT)]


def test_event_time_tracking_buffers_records_until_watermark(stepper):
    def start(stream, sink, checkpoint_dir):
        return start_event_time_tracking(
            stream, sink, lambda batch_df, _: drain_batch(batch_df), checkpoint_dir
        )

    driver = stepper(start, "vin", "start_ts", "status")
    assert driver.feed(make_record(10_000, A)) == []
    assert driver.feed(
        make_record(0, A, received_ts=T0 + 299_999), make_record(300_000)
    ) == [("V1", T0, OPEN)]
    updates = driver.feed(make_record(910_001, A, vin="V2"), make_record(1_210_001))
    assert sorted(updates) == [("V1", T0, TIMED_OUT), ("V2", T0 + 910_001, OPEN)]
    assert driver.state() == 1


def test_open_alert_is_emitted_in_same_batch_as_its_record(spark, stepper):
    lookup_tables = {
        "catalog": make_input_df(spark, "alarm_catalog", []),
        "vehicles": make_input_df(spark, "vehicles", []),
    }
    driver = stepper(
        partial(alerts.start_open_alerts, **lookup_tables), "start_ts", "severity"
    )
    assert driver.feed(make_record(0, A)) == [(T0, None)]
    assert driver.feed(make_record(15_000, A), make_record(-1, A)) == []
    assert driver.feed(make_record(15_000, A)) == [(T0 + 15_000, None)]


def test_long_episode_alerts_once_and_updates_state_only_for_vehicles_in_batch(stepper):
    driver = stepper(alerts.start_long_episode_alerts, "alert_ts", "n_hits")
    other_vehicle_records = [make_record(0, A, vin=str(i)) for i in range(200)]
    assert (
        driver.feed(
            *other_vehicle_records,
            *(make_record(offset_ms, A) for offset_ms in (0, 15_000, 15_000, 30_000)),
        )
        == []
    )
    assert driver.feed(
        *(make_record(offset_ms, A) for offset_ms in (20_000, 45_000, 60_000))
    ) == [(T0 + 60_000, 5)]
    assert driver.feed(make_record(65_000, A)) == []
    assert (driver.state(), driver.state("numRowsUpdated")) == (201, 1)


def test_thermal_escalation_waits_for_late_heat_alarms_and_evicts_expired_state(
    stepper,
):
    driver = stepper(alerts.start_thermal_escalation, "ts", "n_heat_rows")
    assert driver.feed(make_record(-1, HEAT), make_record(60_000, FAULT, HEAT)) == []
    assert driver.feed(
        make_record(0, HEAT, received_ts=T0 + 299_999), make_record(419_999)
    ) == [(T0 + 60_000, 1)]
    assert driver.feed(make_record(479_999)) == []
    assert driver.state() == 0


def test_heavy_hitters_state_is_bounded(stepper):
    def start(stream, sink, checkpoint_dir):
        return start_foreach_batch(
            find_heavy_hitters(stream, share=0.1), sink, checkpoint_dir, mode="complete"
        )

    driver = stepper(start, "vin", "est_hits", "total_hits")
    for batch_id in range(3):
        rare_vin_records = [
            make_record(0, A, vin=f"{batch_id}-{i}") for i in range(1800)
        ]
        ((vin, estimate, total),) = driver.feed(
            *rare_vin_records, *[make_record(0, A, vin=" NOISY 1")] * 200
        )
    assert (vin, total, driver.state()) == (" NOISY 1", 6000, 1)
    assert abs(estimate - 600) <= 0.025 * total


def test_silence_warning_fires_without_new_records_from_vehicle(spark, tmp_path):
    telemetry_df = make_telemetry_df(
        spark,
        make_record(0, A),
        make_record(900_000, vin=None),
        make_record(900_001, vin=None),
    )
    start = partial(alerts.start_silence_warnings, checkpoint_dir=str(tmp_path))
    assert outputs_per_batch(telemetry_df, start, "warn_ts") == [
        [],
        [],
        [(T0 + 900_000,)],
    ]


def test_episode_is_emitted_when_watermark_reaches_end_of_session_gap(spark, tmp_path):
    telemetry_df = make_telemetry_df(
        spark, make_record(0, A), make_record(614_999, B), make_record(615_000, B)
    )
    start = partial(start_finished_episodes, checkpoint_dir=str(tmp_path))
    assert outputs_per_batch(telemetry_df, start, "event_name") == [[], [], [(A,)]]


def test_resend_filter_deduplicates_across_batches_and_evicts_expired_state(
    spark, tmp_path
):
    telemetry_df = make_telemetry_df(
        spark,
        make_record(0),
        make_record(0, received_ts=T0 + 299_999),
        make_record(HOUR_MS),
        make_record(HOUR_MS + 1),
    )
    start = partial(start_resend_filter, checkpoint_dir=str(tmp_path))
    assert outputs_per_batch(telemetry_df, start, "seq") == [[(0,)], [], [(2,)], [(3,)]]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/query")
    assert state_df.count() == 2
    assert "veh_odo" not in state_df.schema.simpleString()


def replay_with_batch_retry(replay: Replay, start, checkpoint_dir) -> None:
    """Simulate a failure after the second batch is processed but before it is committed, then restart."""
    replay.play(start(), n_batches=2)
    for commit_file in checkpoint_dir.glob("query/commits/*1*"):
        commit_file.unlink()
    replay.play(start())


def start_upserting(episodes: EpisodeTable, stream, checkpoint_dir: str):
    return start_episode_upsert(stream, episodes, checkpoint_dir)


@pytest.mark.parametrize(
    ("job", "order_by", "kind", "start"),
    [
        (
            jobs.stream_vehicle_status,
            "seq",
            VehicleStatusTable,
            VehicleStatusTable.start,
        ),
        (
            jobs.stream_alarm_windows,
            "received_ts",
            WindowCountTable,
            WindowCountTable.start,
        ),
        (jobs.episode_table_upsert, "seq", EpisodeTable, start_upserting),
    ],
    ids=["status", "windows", "episodes"],
)
def test_table_write_is_idempotent_on_batch_retry(
    spark, rough_dir, tmp_path, job, order_by, kind, start
):
    open_table = partial(kind, spark, str(tmp_path / "table"))
    with Replay(read_telemetry(spark, rough_dir), order_by) as replay:
        replay_with_batch_retry(
            replay,
            lambda: start(open_table(), replay.stream(), str(tmp_path)),
            tmp_path,
        )
    assert_matches_sql(
        open_table().read().drop("window_day", "start_day", "open_seq"),
        load_job_sql(job),
        rough_dir,
    )


def test_feed_ingest_is_idempotent_on_batch_retry(spark, rough_dir, tmp_path):
    ingest = FeedIngest(spark, str(tmp_path / "tables"))
    lines_df = read_table(spark, rough_dir, "telemetry_lines")
    with Replay(lines_df, "seq") as replay:
        replay_with_batch_retry(
            replay, lambda: ingest.start(replay.stream(), str(tmp_path)), tmp_path
        )
    assert_matches_sql(ingest.account(), load_job_sql(jobs.feed_ingest), rough_dir)
    assert (
        ingest.quarantine.read().select(*lines_df.columns).exceptAll(lines_df).isEmpty()
    )


def test_resend_filter_is_idempotent_on_batch_retry(spark, rough_dir, tmp_path):
    deduplicated_log = BatchLog(spark, str(tmp_path / "kept"), SCHEMAS["telemetry"])
    with Replay(read_telemetry(spark, rough_dir), "received_ts") as replay:
        start = partial(
            start_resend_filter, replay.stream(), deduplicated_log.append, str(tmp_path)
        )
        replay_with_batch_retry(replay, start, tmp_path)
    expected_sql = f"SELECT seq FROM ({load_job_sql(jobs.stream_resend_filter)})"
    assert_matches_sql(deduplicated_log.read().select("seq"), expected_sql, rough_dir)


def test_crash_after_sink_write_preserves_exactly_once_output(
    spark, rough_dir, tmp_path
):
    log = BatchLog(spark, str(tmp_path / "alerts"), LongEpisodeRule.output_schema)

    def append_then_fail(batch_df, batch_id):
        log.append(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("made to fail")

    with Replay(read_telemetry(spark, rough_dir), "seq", n_batches=5) as replay:
        with pytest.raises(StreamingQueryException, match="made to fail"):
            replay.play(
                alerts.start_long_episode_alerts(
                    replay.stream(), append_then_fail, str(tmp_path)
                )
            )
        replay.play(
            alerts.start_long_episode_alerts(replay.stream(), log.append, str(tmp_path))
        )
    assert_matches_sql(
        log.read(), load_job_sql(jobs.stream_long_episode_alerts), rough_dir
    )
