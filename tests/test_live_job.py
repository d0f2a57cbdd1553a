"""End-to-end tests for the live job, from config to output tables, using a text file source."""

import json
import os
import threading
import time
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleet_alarms.__main__ import main
from fleet_alarms.model import CLOSED, OPEN, TIMED_OUT, TrackingRules
from fleet_alarms.sources.feeds import Feed, get_landing_queue, start_receiver
from fleet_alarms.sources.replay import await_idle
from fleet_alarms.streaming.control import session_settings, stop_gracefully
from fleet_alarms.streaming.live import LiveConfig, LiveJob
from tests.builders import T0, A, B, make_lines_df
from tests.compare import collect_sorted_rows


@pytest.fixture
def config(tmp_path) -> LiveConfig:
    (tmp_path / "feed").mkdir()
    config_path = tmp_path / "live.toml"
    config_path.write_text(f"""
        checkpoint_dir = "{tmp_path}/checkpoint"
        output_dir = "{tmp_path}/output"
        batch_interval = "200 milliseconds"

        [feed]
        format = "text"
        path = "{tmp_path}/feed"

        [rules]
        gap_ms = 1000
    """)
    return LiveConfig.from_file(str(config_path))


def make_raw_line(offset_ms: int, alarm: str) -> str:
    return str({"vin": "V1", "ts": T0 + offset_ms, alarm: 1})


def deliver(config: LiveConfig, *raw_lines: str) -> None:
    feed_dir = Path(config.feed.options["path"])
    temp_file = feed_dir / ".draft"
    temp_file.write_text("\n".join(raw_lines))
    temp_file.rename(feed_dir / f"{time.time_ns()}.txt")


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline, "the job did not get there in time"
        time.sleep(0.2)


@pytest.mark.parametrize("idle_clock", ["receiver", "wall"])
def test_job_drains_on_stop_and_resumes_episodes_on_restart(spark, config, idle_clock):
    # The malformed lines are synthetic.
    runs = [
        [make_raw_line(0, A), "KEEPALIVE", "{'vin':", "", make_raw_line(1_000, A)],
        [make_raw_line(2_000, A), make_raw_line(3_001, B)],
    ]
    for raw_lines in runs:
        job = LiveJob(spark, replace(config, idle_clock=idle_clock))
        job.start()
        deliver(config, *raw_lines)
        job.stop()

    assert not spark.streams.active
    updates = collect_sorted_rows(
        job.sink.updates(), "event_name", "status", "duration_ms"
    )
    assert updates == [(A, CLOSED, 2_000), (A, OPEN, 0), (B, OPEN, 0)]
    assert collect_sorted_rows(job.sink.closed_episodes.read()) == [
        ("V1", A, T0, T0 + 2_000, 2_000)
    ]
    assert sorted(
        len(bundle.updates) for bundle in job.sink.bundles.read().collect()
    ) == [1, 2]
    with pytest.raises(ValueError, match="another checkpoint"):
        LiveJob(
            spark, replace(config, checkpoint_dir=f"{config.checkpoint_dir}-new")
        ).start()


def test_wall_clock_times_out_idle_feed_and_bundles_are_printed(spark, config, capsys):
    job = LiveJob(
        spark,
        replace(
            config,
            rules=TrackingRules(1_000, 1_000),
            clock_slack_ms=0,
            print_bundles=True,
        ),
    )
    deliver(config, make_raw_line(0, A), make_raw_line(500, A))
    job.start()
    try:
        wait_until(lambda: job.sink.updates().count() == 2)
    finally:
        job.stop()

    printed = [
        json.loads(line)["updates"] for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(
        (update["status"], update["duration_ms"]) for (update,) in printed
    ) == [(OPEN, 0), (TIMED_OUT, 500)]
    assert (
        spark.read.format("statestore")
        .load(f"{config.checkpoint_dir}/tracker/query")
        .isEmpty()
    )


def test_stage_failure_stops_job_and_propagates_error(spark, config):
    def failing_extract(decoded):
        return decoded.filter(F.assert_true(F.col("ts") < 0, "made to fail").isNull())

    deliver(config, make_raw_line(0, A))
    with pytest.raises(StreamingQueryException, match="made to fail"):
        LiveJob(spark, config, extract=failing_extract).run_until(threading.Event())
    assert not spark.streams.active


def test_config_defaults_and_validation(config):
    assert config.rules == TrackingRules(gap_ms=1_000, idle_ms=900_000)
    assert LiveConfig("checkpoint", "output").batch_interval == "1 second"
    with pytest.raises(ValueError, match="idle_clock"):
        replace(config, idle_clock="sundial")
    with pytest.raises(ValueError, match="format"):
        Feed("pigeon")


def test_socket_feed_is_planned_without_connecting(spark):
    stream = Feed.socket("feed.example", 9000).read(spark)
    assert stream.isStreaming
    assert "raw_line" in stream.columns


def receive_all(spark, feed: Feed, tmp_path) -> list[str]:
    landing_queue = get_landing_queue(spark, str(tmp_path / "lines"))
    stop_gracefully(
        start_receiver(spark, feed, landing_queue, str(tmp_path / "checkpoint"))
    )
    return [
        raw_line
        for _, raw_line in collect_sorted_rows(landing_queue.read(), "seq", "raw_line")
    ]


def test_parallel_file_reads_preserve_arrival_order(spark, config, tmp_path):
    for file_index, name in enumerate("cab"):
        file = tmp_path / "feed" / name
        file.write_text("".join(f"{1000 * file_index + i}\n" for i in range(1000)))
        os.utime(file, (1_000_000 + file_index, 1_000_000 + file_index))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert receive_all(spark, config.feed, tmp_path) == [
            str(i) for i in range(3000)
        ]


def test_reconnect_appends_lines_after_previous_connection(spark, tmp_path):
    class FakeSocketFeed(Feed):
        """Fake socket feed that reads from a directory to avoid opening a port."""

        def read(self, spark):
            return Feed("text", self.options).read(spark)

    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines").write_text(name)
        landed_lines = receive_all(
            spark, FakeSocketFeed("socket", {"path": str(tmp_path / name)}), tmp_path
        )
    assert landed_lines == ["first", "second"]


def test_landed_parquet_feed_skips_receiver(spark, config, tmp_path):
    make_lines_df(spark, make_raw_line(0, A)).write.parquet(str(tmp_path / "landed"))
    job = LiveJob(
        spark,
        replace(
            config,
            feed=Feed("parquet", {"path": f"{tmp_path}/landed"}),
            idle_clock="receiver",
        ),
    )
    assert job.queries == [job.start()]
    job.stop()
    assert collect_sorted_rows(job.sink.updates(), "event_name", "status") == [
        (A, OPEN)
    ]


def test_clock_regression_is_logged_and_late_line_is_processed(
    spark, config, tmp_path, caplog
):
    feed = Feed("parquet", config.feed.options)
    job = LiveJob(
        spark, replace(config, feed=feed, idle_clock="receiver", clock_slack_ms=100)
    )
    query = job.start()
    try:
        for regression_ms, alarm, excess_ms in [(0, A, 0), (350, B, 250)]:
            lines = make_lines_df(spark, make_raw_line(0, alarm)).withColumn(
                "received_ts", F.lit(T0 - regression_ms)
            )
            lines.write.mode("append").parquet(feed.options["path"])
            await_idle(query)
            assert job.check_clock() == excess_ms
    finally:
        job.stop()
    assert "stepped back 250 ms" in caplog.text
    assert collect_sorted_rows(job.sink.updates(), "event_name") == [(A,), (B,)]


def test_processed_lines_are_archived_from_landing_directory(spark, config):
    job = LiveJob(spark, replace(config, idle_clock="receiver"))
    output_dir = Path(config.output_dir)
    job.start()
    try:
        for n_lines in range(1, 4):
            deliver(config, make_raw_line(n_lines, A))
            wait_until(
                lambda: len(list(output_dir.glob("tracked_lines/**/part-*"))) == n_lines
            )
    finally:
        job.stop()
    assert [path.name for path in (output_dir / "lines").iterdir()] == ["batch_id=2"]


def test_cli_lists_and_runs_jobs(spark, small_sample_dir, tmp_path, capsys):
    main(["list"])
    assert "alarm_episodes" in capsys.readouterr().out
    main(
        ["run", "alarm_episodes", small_sample_dir, "--save", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
