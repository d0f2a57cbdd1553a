"""Replay recorded feeds through the live job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.functions.alarms import flag_mask
from fleet_alarms.functions.validity import is_plausible_time
from fleet_alarms.model import DEFAULT_RULES, PRODUCTION_RULES, TIMED_OUT, TrackingRules
from fleet_alarms.operators.decode import decode_any_alarms
from fleet_alarms.operators.records import filter_plausible_time, filter_has_vin
from fleet_alarms.operators.stages import Stage
from fleet_alarms.sources.replay import Replay, await_idle
from fleet_alarms.sources.tables import read_table, read_telemetry
from fleet_alarms.streaming.clocks import ManualClock
from fleet_alarms.streaming.control import (
    DATA_BATCHES_ONLY_CONF,
    await_fresh_batch,
    session_settings,
)
from fleet_alarms.streaming.live import LiveConfig, LiveJob
from fleet_alarms.streaming.sinks import UpdateSink


def live_alarm_tracking(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Run the live job over the recorded raw feed, reporting each episode as it opens, closes or times out."""
    updates, _ = _run_tracking_replay(
        Replay(read_table(spark, data_dir, "telemetry_lines"), "seq"), rules
    )
    return updates.drop("trigger_ts")


def resumable_tracking(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Track typed telemetry in two runs, where the second is a new job restored from the first one's checkpoint.

    Batches end on an alarm record, so the restart happens while that record's episodes are still open.
    """
    is_alarm_record = (
        F.col("vin").isNotNull()
        & is_plausible_time(rules)
        & (flag_mask(rules.alarms) != 0)
    )
    replay = Replay(read_telemetry(spark, data_dir), "seq", cut_after=is_alarm_record)
    updates, _ = _run_tracking_replay(
        replay, rules, interrupt=True, decode=_passthrough_decode
    )
    return updates.drop("trigger_ts")


def quiet_feed_timeouts(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the live job's timeouts for a replay in which the clock keeps advancing after the feed ends.

    Records are processed in arrival-time order. `after_feed` flags timeouts that were not triggered by a record.
    """
    telemetry = read_telemetry(spark, data_dir)
    replay = Replay(telemetry, "received_ts")
    updates, last_ts = _run_tracking_replay(
        replay, rules, silence_ms=rules.idle_ms + 1, decode=_with_arrival_order
    )
    # The clock is clamped to the Unix epoch, so rescan the feed only if no arrival time is after the epoch.
    feed_end_ts = (
        last_ts if last_ts > 0 else telemetry.agg(F.max("received_ts")).scalar()
    )
    after_feed = F.col("trigger_ts") >= feed_end_ts
    return updates.filter(F.col("status") == TIMED_OUT).select(
        "vin",
        "event_name",
        "open_seq",
        "start_ts",
        "end_ts",
        "start_mileage",
        F.col("trigger_ts").alias("due_ts"),
        after_feed.alias("after_feed"),
    )


def vendor_alarm_tracking(
    spark: SparkSession, data_dir: str, rules: TrackingRules = PRODUCTION_RULES
) -> DataFrame:
    """Run the live job with stages that keep every `alm_` field, including those not in the alarm catalogue."""
    replay = Replay(read_table(spark, data_dir, "telemetry_lines"), "seq")
    updates, _ = _run_tracking_replay(
        replay,
        rules,
        decode=decode_any_alarms,
        extract=partial(_filter_valid_records, rules=rules),
    )
    return updates.drop("event_type", "duration_ms", "trigger_ts")


def socket_feed_tracking(
    spark: SparkSession,
    data_dir: str,
    print_bundles: bool = True,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Replay recorded lines through the `start_socket_tracking` job, with wall-clock timeouts and bundle printing.

    No socket is opened. `received_ts` is the current time, so a replay shorter than the idle timeout has no timeouts.
    """
    config = LiveConfig.for_replay(
        spark, "wall", rules=rules, print_bundles=print_bundles, print_in_tasks=True
    )
    job = LiveJob(spark, config)
    with Replay(read_table(spark, data_dir, "telemetry_lines"), "seq") as replay:
        query = job.start(
            replay.stream().withColumn(
                "received_ts", F.unix_millis(F.current_timestamp())
            )
        )
        try:
            while replay.deliver():
                await_fresh_batch(query)
        finally:
            job.stop()
    return job.sink.updates().drop("trigger_ts")


def _run_tracking_replay(
    replay: Replay,
    rules: TrackingRules,
    interrupt: bool = False,
    silence_ms: int = 0,
    **stages: Stage
) -> tuple[DataFrame, int]:
    """Replay a recorded feed through the live job, then advance the clock by `silence_ms`.

    Returns all updates and the clock timestamp at the end of the feed.
    With `interrupt`, the job is stopped halfway and a new job resumes from its checkpoint.
    """
    with replay:
        spark = replay.stream().sparkSession
        last_ts, slack_ms = replay.reach_and_step_back("received_ts")
        config = LiveConfig.for_replay(spark, rules=rules, clock_slack_ms=slack_ms)
        clock = ManualClock(spark)
        advance_ms = slack_ms + silence_ms

        def start_query() -> StreamingQuery:
            # Timeouts fire with the next batch or tick. A no-data batch would scan most vehicles' state again.
            with session_settings(spark, DATA_BATCHES_ONLY_CONF):
                return LiveJob(spark, config, ticks=clock.ticks(), **stages).start(
                    replay.stream()
                )

        def advance_clock(query: StreamingQuery) -> None:
            clock.set(last_ts + advance_ms)
            if advance_ms:
                # Each batch uses the previous batch's watermark, so the new time needs a second tick to take effect.
                await_idle(query)
                clock.set(last_ts + advance_ms)

        if interrupt:
            replay.play(start_query(), n_batches=replay.n_waiting // 2)
        query = start_query()
        replay.play(query, then=partial(advance_clock, query))
    return UpdateSink(spark, config.output_dir).updates(), last_ts


def _passthrough_decode(telemetry: DataFrame) -> DataFrame:
    return telemetry


def _with_arrival_order(telemetry: DataFrame) -> DataFrame:
    return telemetry.withColumn("turn", F.col("received_ts"))


def _filter_valid_records(records: DataFrame, rules: TrackingRules) -> DataFrame:
    return filter_plausible_time(filter_has_vin(records), rules)
