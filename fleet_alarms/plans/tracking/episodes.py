"""Batch queries that build alarm episode tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.functions.times import period_start
from fleet_alarms.model import DEFAULT_RULES, HOUR_MS, TrackingRules
from fleet_alarms.operators.chains import to_cells, with_chain_start
from fleet_alarms.operators.endings import with_status
from fleet_alarms.operators.episodes import (
    ALARM_KEY,
    episodes_from_telemetry,
    hit_spans,
    latest_per_alarm,
)
from fleet_alarms.operators.merges import SUM
from fleet_alarms.operators.numbering import (
    EVENT_ORDER,
    build_arrival_episodes,
    number_hits,
)
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.sources.tables import read_telemetry

EPISODE_COLUMNS = (
    "vin",
    "event_name",
    "start_ts",
    "end_ts",
    "duration_ms",
    "start_mileage",
)


def alarm_episodes(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each vehicle's alarm episodes with their duration, starting mileage and hit count."""
    return episodes_from_telemetry(read_telemetry(spark, data_dir), rules).select(
        *EPISODE_COLUMNS, "n_hits"
    )


def episode_durations(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each episode's time range and duration, so the scan can prune the odometer and arrival order columns."""
    episodes = episodes_from_telemetry(read_telemetry(spark, data_dir), rules)
    return episodes.select("vin", "event_name", "start_ts", "end_ts", "duration_ms")


def alarm_hits(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return every alarm hit with its episode start and hit number, for drilling down from episodes to records."""
    hits = number_hits(
        extract_alarms(read_telemetry(spark, data_dir), rules), EVENT_ORDER, rules
    )
    return hits.select(
        "seq",
        alarm_name("alarm_no").alias("event_name"),
        "vin",
        "ts",
        "veh_odo",
        "start_ts",
        "hit_no",
    )


def arrival_order_episodes(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Build episodes in arrival order, where a late hit overwrites the end time."""
    episodes = build_arrival_episodes(
        extract_alarms(read_telemetry(spark, data_dir), rules), rules
    )
    return episodes.select(
        "vin",
        "event_name",
        "open_seq",
        "start_ts",
        "end_ts",
        "duration_ms",
        "start_mileage",
        "n_hits",
    )


def latest_episodes(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest episode per vehicle and alarm with its status: open, closed or timed out."""
    episodes = episodes_from_telemetry(read_telemetry(spark, data_dir), rules).select(
        *EPISODE_COLUMNS
    )
    return latest_per_alarm(with_status(episodes, rules).drop("timeout_ts"))


def build_snapshots(
    records: DataFrame, period_ms: int, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Build point-in-time snapshots of the open episodes at each multiple of `period_ms` up to the latest hit.

    Cells are also split at snapshot boundaries, so the last cell before a snapshot gives the episode's state
    as of that time.
    """
    lookback_ms = rules.gap_ms + rules.idle_ms
    if period_ms <= lookback_ms:
        raise ValueError(
            f"snapshots must lie more than {lookback_ms} ms apart, the gap plus the idle time"
        )
    snapshot = F.col("snapshot_ts")
    spans = hit_spans(records).withColumn(
        "snapshot_ts", period_start(F.col("end_ts") + period_ms - 1, period_ms)
    )
    cells = to_cells(spans, [*ALARM_KEY, "snapshot_ts"], rules.gap_ms, {"n_hits": SUM})
    window = Window.partitionBy(*ALARM_KEY, "chain_start_ts").orderBy("start_ts")
    state = F.struct(
        "end_ts",
        F.col("chain_start_ts").alias("start_ts"),
        F.sum("n_hits").over(window).alias("n_hits"),
    )
    recent_episodes = (
        with_chain_start(cells, ALARM_KEY, rules.gap_ms)
        .withColumn("known", state)
        .filter(
            (F.col("end_ts") >= snapshot - lookback_ms)
            & (snapshot <= records.agg(F.max("ts")).scalar())
        )
        .groupBy(*ALARM_KEY, "snapshot_ts")
        .agg(F.max("known").alias("known"))
        .withColumn(
            "last_hit_ts",
            F.max("known.end_ts").over(Window.partitionBy("vin", "snapshot_ts")),
        )
    )
    is_open = F.col("last_hit_ts").between(
        snapshot - rules.idle_ms, F.col("known.end_ts") + rules.gap_ms
    )
    return recent_episodes.filter(is_open).select(
        snapshot,
        "vin",
        alarm_name("alarm_no").alias("event_name"),
        "known.start_ts",
        "known.end_ts",
        "known.n_hits",
    )


def open_episode_snapshots(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return point-in-time snapshots of the episodes open at each hour boundary."""
    return build_snapshots(
        extract_alarms(read_telemetry(spark, data_dir), rules), HOUR_MS, rules
    )
