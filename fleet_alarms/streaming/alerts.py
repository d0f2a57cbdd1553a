"""Real-time streaming alerts for ongoing alarm conditions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.functions.alarms import flag_mask, mask_as_text
from fleet_alarms.functions.times import period_start
from fleet_alarms.functions.validity import is_plausible_time, is_within_clock_skew
from fleet_alarms.model import DEFAULT_RULES, END_OF_CALENDAR, MINUTE_MS, TrackingRules
from fleet_alarms.operators.alert_rules import LongEpisodeRule, OpeningRule
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.records import extract_alarms, valid_records
from fleet_alarms.sources.replay import replay_into_log
from fleet_alarms.sources.tables import read_catalog, read_table, read_telemetry
from fleet_alarms.sources.workspace import discarding_intermediates, materialize
from fleet_alarms.streaming.clocks import ManualClock, build_watermark_stream
from fleet_alarms.streaming.control import (
    LOCAL_SESSION_MERGE_CONF,
    BatchHandler,
    session_settings,
    start_foreach_batch,
)
from fleet_alarms.streaming.event_clock import MAX_SKEW_MS, format_interval
from fleet_alarms.streaming.state import apply_streaming_rule

OPEN_ALERT_SCHEMA = (
    f"{OpeningRule.output_schema}, subsystem STRING, severity INT, model_name STRING"
)
ESCALATION_SCHEMA = "seq BIGINT, vin STRING, ts BIGINT, n_heat_rows BIGINT, first_heat_ts BIGINT, last_heat_ts BIGINT"
SILENCE_WARNING_SCHEMA = (
    "seq BIGINT, vin STRING, ts BIGINT, warn_ts BIGINT, alarms STRING"
)

# For batches with up to this many alerts, prefilter the vehicles table by broadcast VIN hashes to avoid a full shuffle.
_MAX_BROADCAST_VINS = 1_000_000


def start_open_alerts(
    telemetry: DataFrame,
    sink: BatchHandler,
    checkpoint_dir: str,
    catalog: DataFrame,
    vehicles: DataFrame,
    rules: TrackingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that alerts on each hit that opens an episode in arrival order, within the same micro-batch."""

    def enrich_batch(alerts: DataFrame, batch_id: int) -> None:
        with discarding_intermediates():
            alerts, models = materialize(alerts), vehicles.select("vin", "model_name")
            if alerts.count() <= _MAX_BROADCAST_VINS:
                vin_hashes = F.broadcast(
                    alerts.select(F.xxhash64("vin").alias("vin_hash"))
                )
                models = models.join(
                    vin_hashes, F.xxhash64("vin") == F.col("vin_hash"), "left_semi"
                )
            with_models = skew_aware_join(
                alerts, models, ["vin"], salt_by="seq", how="left"
            )
            sink(with_models.join(catalog, "event_name", "left"), batch_id)

    alerts = apply_streaming_rule(
        extract_alarms(telemetry, rules), OpeningRule(rules.gap_ms)
    )
    return start_foreach_batch(alerts.drop("released"), enrich_batch, checkpoint_dir)


def stream_open_alerts(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Emit an alert as soon as an episode opens, enriched with alarm severity and vehicle model."""
    catalog = read_catalog(spark, data_dir)
    vehicles = read_table(spark, data_dir, "vehicles")
    start_query = partial(
        start_open_alerts, catalog=catalog, vehicles=vehicles, rules=rules
    )
    return replay_into_log(
        read_telemetry(spark, data_dir), "seq", start_query, OPEN_ALERT_SCHEMA
    )


def start_long_episode_alerts(
    telemetry: DataFrame,
    sink: BatchHandler,
    checkpoint_dir: str,
    rules: TrackingRules = DEFAULT_RULES,
    long_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Start a query that alerts on the hit at which an episode reaches `long_ms`, within the same micro-batch."""
    alerts = apply_streaming_rule(
        extract_alarms(telemetry, rules), LongEpisodeRule(rules.gap_ms, long_ms)
    )
    return start_foreach_batch(alerts.drop("released"), sink, checkpoint_dir)


def stream_long_episode_alerts(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Emit one escalation alert for each open episode when its duration reaches one minute."""
    start_query = partial(start_long_episode_alerts, rules=rules)
    return replay_into_log(
        read_telemetry(spark, data_dir),
        "seq",
        start_query,
        LongEpisodeRule.output_schema,
    )


def start_thermal_escalation(
    telemetry: DataFrame,
    sink: BatchHandler,
    checkpoint_dir: str,
    rules: TrackingRules = DEFAULT_RULES,
    ticks: DataFrame | None = None,
    within_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Start a query that matches each insulation fault to recent overheating records from the same vehicle.

    A stream-stream join would produce every fault/overheating pair, so event time is instead split into buckets of
    `within_ms`. For each bucket, the state store holds its faults and the overheating counts per timestamp for that
    bucket and the previous one. Once the watermark passes the bucket, its rows are emitted together and evicted.
    """
    bucket_end = period_start("ts", within_ms) + within_ms - 1
    stacked_flags = F.expr(
        f"""stack(3, alm_common_insulation, seq, 0, alm_common_temp_high, NULL, 0,
                  alm_common_temp_high, NULL, {within_ms}) AS (flag, fault_seq, later_ms)"""
    )
    events = (
        valid_records(telemetry, rules)
        .filter(is_within_clock_skew(MAX_SKEW_MS))
        .select("vin", "ts", stacked_flags)
        .filter("flag = 1")
        .select(
            F.timestamp_millis(bucket_end + F.col("later_ms")).alias("event_time"),
            "vin",
            "ts",
            "fault_seq",
        )
    )
    watermarked = build_watermark_stream(telemetry, MAX_SKEW_MS, ticks).unionByName(
        events, allowMissingColumns=True
    )

    def match_batch(buckets: DataFrame, batch_id: int) -> None:
        with discarding_intermediates():
            sink(
                _match_faults_to_overheating(materialize(buckets), within_ms), batch_id
            )

    return start_foreach_batch(
        watermarked.groupBy(*events.columns).count(), match_batch, checkpoint_dir
    )


def _match_faults_to_overheating(buckets: DataFrame, within_ms: int) -> DataFrame:
    """Join each fault to aggregates of the overheating records in the preceding `within_ms`.

    The lookback covers earlier records in the fault's bucket, plus the previous bucket from the same offset onward.
    """
    key_cols = ["event_time", "vin", "ts"]
    is_previous_bucket = F.col("ts") <= F.unix_millis("event_time") - within_ms
    bucket_window = Window.partitionBy("event_time", "vin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    frames = [
        (~is_previous_bucket, bucket_window.orderBy("ts")),
        (
            is_previous_bucket,
            bucket_window.orderBy((F.col("ts") % within_ms).desc(), "ts"),
        ),
    ]

    def build_heat_aggs(agg_fn, col_name: str) -> list:
        return [
            agg_fn(F.when(cond & (F.col("n") > 0), F.col(col_name))).over(window)
            for cond, window in frames
        ]

    heat_stats = (
        buckets.groupBy(*key_cols)
        .agg(
            F.expr("sum(if(fault_seq IS NULL, count, 0)) AS n"),
            F.count("fault_seq").alias("n_faults"),
        )
        .select(
            *key_cols,
            "n_faults",
            sum(map(F.zeroifnull, build_heat_aggs(F.sum, "n"))).alias("n_heat_rows"),
            F.least(*build_heat_aggs(F.min, "ts")).alias("first_heat_ts"),
            F.greatest(*build_heat_aggs(F.max, "ts")).alias("last_heat_ts"),
        )
        .filter("n_faults > 0 AND n_heat_rows > 0")
        .drop("n_faults")
    )
    faults = buckets.filter("fault_seq IS NOT NULL").selectExpr(
        *key_cols, "fault_seq AS seq"
    )
    # Force a sort-merge join. Spark estimates batch size from its input, and buckets are emitted in no-data
    # batches, so it would otherwise broadcast all of them.
    return skew_aware_join(
        faults, heat_stats.hint("merge"), key_cols, salt_by="seq"
    ).drop("event_time")


def stream_thermal_escalation(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Detect insulation faults in the stream that follow battery overheating on the same vehicle within a minute."""
    clock = ManualClock(spark)
    start_query = partial(start_thermal_escalation, rules=rules, ticks=clock.ticks())
    end_input = partial(clock.set, END_OF_CALENDAR)
    return replay_into_log(
        read_telemetry(spark, data_dir),
        "received_ts",
        start_query,
        ESCALATION_SCHEMA,
        then=end_input,
    )


def start_silence_warnings(
    telemetry: DataFrame,
    sink: BatchHandler,
    checkpoint_dir: str,
    rules: TrackingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that warns when a vehicle goes idle and its last valid record had an active alarm.

    Each vehicle's records are sessionized by receive time. The watermark closes a session as soon as
    any row arrives more than the idle timeout later. Invalid rows also advance the watermark, but
    their gap duration of 0 excludes them from sessions.
    """
    is_valid = F.col("vin").isNotNull() & is_plausible_time(rules)
    gap = F.when(is_valid, format_interval(rules.idle_ms)).otherwise(format_interval(0))
    mask = flag_mask(set(telemetry.columns) & set(rules.alarms))
    # Sessionization sorts all records, so pack the flags into a bitmask first.
    warnings = (
        telemetry.withColumns(
            {"alarm_mask": mask, "received_time": F.timestamp_millis("received_ts")}
        )
        .withWatermark("received_time", format_interval(1))
        .groupBy("vin", F.session_window("received_time", gap))
        .agg(F.max(F.struct("received_ts", "seq", "ts", "alarm_mask")).alias("last"))
        .filter(F.col("last.alarm_mask") != 0)
        .select(
            "last.seq",
            "vin",
            "last.ts",
            (F.col("last.received_ts") + rules.idle_ms).alias("warn_ts"),
            mask_as_text("last.alarm_mask").alias("alarms"),
        )
    )
    with session_settings(telemetry.sparkSession, LOCAL_SESSION_MERGE_CONF):
        return start_foreach_batch(warnings, sink, checkpoint_dir)


def stream_silent_vehicles(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Emit a warning when a vehicle stops reporting and its last record had an active alarm."""
    start_query = partial(start_silence_warnings, rules=rules)
    return replay_into_log(
        read_telemetry(spark, data_dir),
        "received_ts",
        start_query,
        SILENCE_WARNING_SCHEMA,
    )
