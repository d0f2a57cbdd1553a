"""Streaming job that turns a feed of raw lines into bundles of episode updates."""

from __future__ import annotations

import logging
import threading
import tomllib
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.decode import decode_alarm_lines
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.stages import Stage
from fleet_alarms.operators.tracker import TrackerRule, build_tracker_updates
from fleet_alarms.sources.feeds import Feed, get_landing_queue, start_receiver
from fleet_alarms.sources.folders import Folder
from fleet_alarms.sources.workspace import new_folder
from fleet_alarms.streaming.clocks import split_rows_and_watermark, wall_clock_ticks
from fleet_alarms.streaming.control import (
    IMMEDIATE_TRIGGER,
    BatchHandler,
    start_foreach_batch,
    stop_gracefully,
)
from fleet_alarms.streaming.sinks import UpdateSink, print_from_task
from fleet_alarms.streaming.state import apply_streaming_rule

_WATCH_SECONDS = 0.5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveConfig:
    """Configuration for the live job.

    Attributes:
        checkpoint_dir: Stores source offsets and open episode state. A restarted job resumes from here.
        output_dir: Location of the `bundles` and `closed_episodes` tables. Plain-text feeds are staged in
            `lines`, and processed files are archived to `tracked_lines`.
        feed: The input source, used unless a stream is passed to `LiveJob.start`.
        batch_interval: The micro-batch trigger interval.
        idle_clock: With `wall`, cluster time advances the watermark while the feed is idle. With
            `receiver`, only arrival times advance it, which suits replaying historical data.
        clock_slack_ms: How far arrival times may lag the job's clock. Timeouts are delayed by the same amount.
        print_bundles: Whether to also print each bundle as a JSON line.
        print_in_tasks: Whether to print from the tasks to their executor logs, which avoids routing all
            bundles through the driver. In local mode the output goes to stderr.
    """

    checkpoint_dir: str
    output_dir: str
    feed: Feed | None = None
    rules: TrackingRules = DEFAULT_RULES
    batch_interval: str = "1 second"
    idle_clock: str = "wall"
    clock_slack_ms: int = 5_000
    print_bundles: bool = False
    print_in_tasks: bool = False

    def __post_init__(self) -> None:
        if self.idle_clock not in ("receiver", "wall"):
            raise ValueError(
                f"unknown idle_clock {self.idle_clock!r}; use receiver or wall"
            )

    @classmethod
    def from_file(cls, path: str) -> LiveConfig:
        """Load the config from a TOML file with top-level settings and `[feed]` and `[rules]` sections."""
        settings = tomllib.loads(Path(path).read_text())
        options = settings.pop("feed")
        feed = Feed(options.pop("format"), options)
        return cls(
            feed=feed, rules=TrackingRules(**settings.pop("rules", {})), **settings
        )

    @classmethod
    def for_replay(
        cls, spark: SparkSession, idle_clock: str = "receiver", **settings: object
    ) -> LiveConfig:
        """Create a config with new checkpoint and output directories and no delay between micro-batches."""
        work_dir = new_folder(spark, "live")
        dirs = f"{work_dir}/checkpoint", f"{work_dir}/output"
        return cls(
            *dirs, batch_interval=IMMEDIATE_TRIGGER, idle_clock=idle_clock, **settings
        )


def track_live(
    records: DataFrame, clock: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Track episodes on a stream, timing out idle vehicles and evicting their state as the watermark advances."""
    return build_tracker_updates(
        apply_streaming_rule(records, TrackerRule(rules), clock),
        has_expired=F.lit(True),
    )


class LiveJob:
    """Streaming pipeline with pluggable decode, extract and track stages and a pluggable clock.

    Invalid lines and lines without alarms are dropped. After a stop or a crash, a new job with the
    same config resumes the open episodes without losing or duplicating updates.

    Args:
        track: Tracking stage that takes the alarm records and the watermark stream, like `track_live`.
        ticks: Stream that advances the watermark while the feed is idle. Overrides the configured `idle_clock`.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: LiveConfig,
        decode: Stage = decode_alarm_lines,
        extract: Stage | None = None,
        track: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        ticks: DataFrame | None = None,
    ) -> None:
        echo = print_from_task if config.print_in_tasks else print
        self.sink = UpdateSink(
            spark,
            config.output_dir,
            echo if config.print_bundles else None,
            config.print_in_tasks,
        )
        self.queries: list[StreamingQuery] = []
        self._spark = spark
        self._config = config
        self._decode = decode
        self._extract = extract or partial(extract_alarms, rules=config.rules)
        self._track = track or partial(track_live, rules=config.rules)
        self._ticks = (
            wall_clock_ticks(spark)
            if ticks is None and config.idle_clock == "wall"
            else ticks
        )
        self._checked_batch_id = -1

    def start(self, stream: DataFrame | None = None) -> StreamingQuery:
        """Start on the configured feed, or on any stream with `seq` and `received_ts`; return the tracking query."""
        config = self._config
        if self.sink.bundles.next_batch_id() and "tracker" not in Folder(
            self._spark, config.checkpoint_dir
        ):
            raise ValueError(
                f"{config.output_dir} holds the batches of another checkpoint; choose a new folder"
            )
        stream, sink = self._open_feed() if stream is None else (stream, self.sink)
        stream, watermark_df = split_rows_and_watermark(
            stream, config.clock_slack_ms, self._ticks
        )
        records = stream.transform(self._decode).transform(self._extract)
        updates = self._track(records, watermark_df)
        query = start_foreach_batch(
            updates, sink, f"{config.checkpoint_dir}/tracker", config.batch_interval
        )
        self.queries.append(query)
        return query

    def stop(self) -> None:
        """Stop the receiver, drain the pending input, then stop the tracker. Re-raises any query failure."""
        with ExitStack() as stack:
            while self.queries:
                stack.callback(stop_gracefully, self.queries.pop())

    def run_until(self, stop_requested: threading.Event) -> None:
        """Run on the configured feed until a stop is requested or a query fails."""
        try:
            self.start()
            while all(
                query.isActive for query in self.queries
            ) and not stop_requested.wait(_WATCH_SECONDS):
                self.check_clock()
        finally:
            self.stop()

    def check_clock(self) -> int:
        """Warn if lines arrived behind the watermark since the last check, and return the maximum lateness in ms.

        Late lines are still tracked, but their vehicles may have timed out too early.
        """
        lateness = timedelta()
        for batch in self.queries[-1].recentProgress:
            if batch.batchId > self._checked_batch_id and "min" in batch.eventTime:
                earliest, watermark = (
                    datetime.fromisoformat(batch.eventTime[name])
                    for name in ("min", "watermark")
                )
                self._checked_batch_id, lateness = batch.batchId, max(
                    lateness, watermark - earliest
                )
        if lateness_ms := lateness // timedelta(milliseconds=1):
            _log.warning(
                "arrival times stepped back %d ms beyond clock_slack_ms; timeouts may be early",
                lateness_ms,
            )
        return lateness_ms

    def _open_feed(self) -> tuple[DataFrame, BatchHandler]:
        """Return the stream of landed lines and the sink for its query, starting a receiver if needed."""
        config = self._config
        if config.feed is None:
            raise ValueError("configure a feed, or pass a stream")
        if config.feed.is_landed:
            return config.feed.read(self._spark), self.sink
        landing = get_landing_queue(self._spark, f"{config.output_dir}/lines")
        checkpoint_dir = f"{config.checkpoint_dir}/receiver"
        self.queries.append(
            start_receiver(
                self._spark, config.feed, landing, checkpoint_dir, config.batch_interval
            )
        )
        return landing.read_stream(
            archive_dir=f"{config.output_dir}/tracked_lines"
        ), landing.sweeping(self.sink)


def start_socket_tracking(
    spark: SparkSession,
    host: str,
    port: int,
    work_dir: str,
    rules: TrackingRules = DEFAULT_RULES,
) -> LiveJob:
    """Start the live job on a TCP socket source with wall-clock timeouts, printing bundles on the executors."""
    feed = Feed.socket(host, port)
    config = LiveConfig(
        f"{work_dir}/checkpoint",
        work_dir,
        feed,
        rules,
        print_bundles=True,
        print_in_tasks=True,
    )
    job = LiveJob(spark, config)
    job.start()
    return job
