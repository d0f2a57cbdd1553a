"""Measure late and out-of-order records and their effect on episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.times import period_start
from fleet_alarms.model import DEFAULT_RULES, HOUR_MS, OPEN, TrackingRules
from fleet_alarms.operators.episodes import build_episodes
from fleet_alarms.operators.merges import MAX
from fleet_alarms.operators.numbering import build_arrival_episodes
from fleet_alarms.operators.quantiles import approx_quantiles, exact_quantiles
from fleet_alarms.operators.records import extract_alarms, valid_records
from fleet_alarms.operators.slices import with_running_aggregates
from fleet_alarms.plans.tracking.changes import arrival_order_updates, episode_updates
from fleet_alarms.sources.tables import read_telemetry


def late_record_profile(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Report each vehicle's out-of-order alarm record count, maximum lateness and median arrival delay."""
    records = extract_alarms(read_telemetry(spark, data_dir), rules)
    arrivals = with_running_aggregates(
        records.selectExpr("vin", "seq", "ts", "received_ts - ts AS delay_ms"),
        ["vin"],
        ["seq"],
        before={"newest_ts": (MAX, F.col("ts"))},
    )
    lateness_ms = F.greatest(F.col("newest_ts") - F.col("ts"), F.lit(0))
    lateness_stats = arrivals.groupBy("vin").agg(
        F.count("*").alias("n_records"),
        F.count_if(lateness_ms > 0).alias("n_behind"),
        F.max(lateness_ms).alias("max_behind_ms"),
    )
    return lateness_stats.join(
        exact_quantiles(arrivals, ["vin"], "delay_ms", {"median_delay_ms": 50}), "vin"
    )


def arrival_order_drift(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile episodes built in arrival order with those built in event-time order, per alarm."""
    records = extract_alarms(read_telemetry(spark, data_dir), rules)
    key = ["vin", "event_name", "start_ts", "end_ts"]
    by_event = build_episodes(records, rules).select(
        *key, F.lit(True).alias("by_event")
    )
    by_arrival = build_arrival_episodes(records, rules).select(
        *key, F.lit(False).alias("by_event")
    )
    n_event = F.col("n_event")
    n_arrival = F.col("n_arrival")
    return (
        by_event.unionByName(by_arrival)
        .groupBy(*key)
        .agg(
            F.count_if("by_event").alias("n_event"),
            F.count_if(~F.col("by_event")).alias("n_arrival"),
        )
        .groupBy("event_name")
        .agg(
            F.sum(n_event).alias("n_event_order"),
            F.sum(n_arrival).alias("n_arrival_order"),
            F.sum(F.when(n_arrival > 0, n_event).otherwise(0)).alias("n_matched"),
            F.sum(
                F.when(F.col("end_ts") < F.col("start_ts"), n_arrival).otherwise(0)
            ).alias("n_negative"),
        )
    )


def compare_change_logs(live: DataFrame, replay: DataFrame) -> DataFrame:
    """Compare two change logs and count updates by vehicle, `phase` and match result (`kind`).

    Updates are matched on vehicle, alarm, start time and phase. A replay has at most one update per key. The live
    tracker can have several when late hits reopen an episode, in which case only the first is matched.
    """
    phase = F.when(F.col("status") == OPEN, "open").otherwise("end").alias("phase")
    key = ["vin", "event_name", "start_ts"]
    combined = live.select(
        *key, phase, F.struct("open_seq", "status", "end_ts").alias("live")
    ).unionByName(
        replay.select(*key, phase, F.struct("status", "end_ts").alias("replay")),
        allowMissingColumns=True,
    )
    match_kind = """CASE WHEN replay IS NULL THEN 'live_only' WHEN live IS NULL THEN 'replay_only'
                   WHEN live.status <> replay.status THEN 'status_differs'
                   WHEN live.end_ts <> replay.end_ts THEN 'end_differs' ELSE 'same' END"""
    return (
        combined.groupBy(*key, "phase")
        .agg(
            F.min("live").alias("live"),
            F.count("live").alias("n_live"),
            F.min("replay").alias("replay"),
        )
        .selectExpr(
            "vin",
            "phase",
            f"stack(2, {match_kind}, 1L, 'live_only', n_live - 1) AS (kind, n_updates)",
        )
        .filter("n_updates > 0")
        .groupBy("vin", "phase", "kind")
        .agg(F.sum("n_updates").alias("n_updates"))
    )


def live_replay_drift(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the live tracker's updates with the event-time replay, per vehicle and kind of difference."""
    return compare_change_logs(
        arrival_order_updates(spark, data_dir, rules),
        episode_updates(spark, data_dir, rules),
    )


def approx_arrival_delay(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate hourly quantiles of arrival delay, to help choose a streaming watermark delay."""
    return (
        valid_records(read_telemetry(spark, data_dir), rules)
        .withColumn("delay_ms", F.col("received_ts") - F.col("ts"))
        .groupBy(period_start("received_ts", HOUR_MS).alias("hour_ts"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max("delay_ms").alias("max_delay_ms"),
            *approx_quantiles("delay_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}),
        )
    )
