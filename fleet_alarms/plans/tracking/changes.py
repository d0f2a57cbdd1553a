"""Episode change logs from history replayed in event-time order: full, bundled, and by change type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import has_alarm, mask_as_text
from fleet_alarms.model import (
    CLOSED,
    DEFAULT_RULES,
    EVENT_TYPE,
    OPEN,
    TIMED_OUT,
    TrackingRules,
)
from fleet_alarms.operators.endings import ended_episodes, with_status
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.tracker import track_arrivals
from fleet_alarms.operators.updates import (
    build_updates,
    bundle_updates,
    build_close_log,
)
from fleet_alarms.plans.tracking.episodes import EPISODE_COLUMNS, episode_durations
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import new_folder


def episode_updates(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Replay history into the full change log of episode opens, closes and timeouts."""
    return build_updates(
        extract_alarms(read_telemetry(spark, data_dir), rules), rules
    ).drop("open_seq")


def update_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the change log in its consumer format, one bundle per trigger, and return the bundles as text."""
    updates = build_updates(
        extract_alarms(read_telemetry(spark, data_dir), rules), rules
    )
    bundles = overwrite_table(
        bundle_updates(updates), output_dir or new_folder(spark, "bundles")
    )
    formatted_updates = F.transform(
        "updates",
        lambda u: F.concat_ws(",", u.event_name, u.status, u.start_ts, u.end_ts),
    )
    return bundles.select(
        "vin",
        "trigger_ts",
        "trigger_seq",
        F.size("updates").alias("n_updates"),
        F.array_join(formatted_updates, ";").alias("updates"),
    )


def emitting_records(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """List the records that open or close an episode; the tracker emits no updates for other records."""
    return (
        episode_updates(spark, data_dir, rules)
        .filter(F.col("trigger_seq").isNotNull())
        .groupBy(
            F.col("trigger_seq").alias("seq"), "vin", F.col("trigger_ts").alias("ts")
        )
        .agg(
            F.count_if(F.col("status") == OPEN).alias("n_opens"),
            F.count_if(F.col("status") == CLOSED).alias("n_closes"),
        )
    )


def episode_opens(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the change log's open events, which need no lookup of what ends each episode."""
    return episodes_from_telemetry(read_telemetry(spark, data_dir), rules).select(
        "vin",
        "event_name",
        "start_ts",
        F.col("start_ts").alias("end_ts"),
        F.lit(OPEN).alias("status"),
        F.lit(EVENT_TYPE).alias("event_type"),
        "start_mileage",
        F.col("open_seq").alias("trigger_seq"),
    )


def episode_rollovers(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Find where an alarm recurs after the gap threshold, so that one record closes an episode and opens the next."""
    episodes = ended_episodes(
        extract_alarms(read_telemetry(spark, data_dir), rules), rules
    )
    return episodes.filter(has_alarm("trigger_mask", "alarm_no")).selectExpr(
        "vin",
        "event_name",
        "start_ts",
        "end_ts",
        "start_mileage",
        "trigger_seq",
        "trigger_ts AS next_start_ts",
        "trigger_mileage AS next_start_mileage",
        "trigger_ts - end_ts AS quiet_ms",
    )


def cross_alarm_closes(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Find episodes closed by a record that contains only other alarms."""
    episodes = ended_episodes(
        extract_alarms(read_telemetry(spark, data_dir), rules), rules
    )
    return episodes.filter(~has_alarm("trigger_mask", "alarm_no")).select(
        "vin",
        "event_name",
        "start_ts",
        "end_ts",
        "trigger_ts",
        "trigger_seq",
        mask_as_text("trigger_mask").alias("closing_alarms"),
    )


def idle_timeouts(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Find episodes that timed out because their vehicle sent no alarm within the idle timeout."""
    episodes = episodes_from_telemetry(read_telemetry(spark, data_dir), rules).select(
        *EPISODE_COLUMNS
    )
    return (
        with_status(episodes, rules).filter(F.col("status") == TIMED_OUT).drop("status")
    )


def closed_episode_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the log of episodes closed by a gap. Reruns overwrite it, so they create no duplicates."""
    episodes = with_status(episode_durations(spark, data_dir, rules), rules)
    return overwrite_table(
        build_close_log(episodes), output_dir or new_folder(spark, "closed-episodes")
    )


def arrival_order_updates(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Reproduce the streaming tracker's change log in a single batch, to rebuild or audit its output."""
    telemetry = read_telemetry(spark, data_dir)
    max_received_ts = telemetry.agg(F.max("received_ts")).scalar()
    return track_arrivals(
        extract_alarms(telemetry, rules), rules, max_received_ts
    ).drop("trigger_ts")
