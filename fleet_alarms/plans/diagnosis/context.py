"""Telemetry context before the start and after the end of each alarm episode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_bit, alarm_name, flag_mask, has_alarm
from fleet_alarms.functions.times import period_no
from fleet_alarms.functions.validity import is_valid_odometer
from fleet_alarms.model import ALARMS, DEFAULT_RULES, MINUTE_MS, TrackingRules
from fleet_alarms.operators.episodes import (
    EPISODE_KEY,
    episodes_from_telemetry,
    with_next_start,
)
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.merges import BIT_OR, MAX, MIN, SUM
from fleet_alarms.operators.ranges import aggregate_range
from fleet_alarms.operators.records import valid_records
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize


def episode_lead_up(
    spark: SparkSession,
    data_dir: str,
    lookback_ms: int = 5 * MINUTE_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the vehicle's telemetry over the `lookback_ms` (five minutes by default) before each episode."""
    telemetry = read_telemetry(spark, data_dir)
    km = F.when(is_valid_odometer(), F.col("veh_odo"))
    records = valid_records(telemetry, rules).withColumns(
        {
            "n_rows": F.lit(1),
            "n_alarm_rows": (F.col("alarm_mask") != 0).cast("int"),
            "min_km": km,
            "max_km": km,
        }
    )
    lookback_stats = aggregate_range(
        episodes_from_telemetry(telemetry, rules).select(*EPISODE_KEY),
        records,
        ["vin"],
        since=F.col("start_ts") - lookback_ms,
        width_ms=lookback_ms,
        measures={
            "n_rows": SUM,
            "n_alarm_rows": SUM,
            "alarm_mask": BIT_OR,
            "min_km": MIN,
            "max_km": MAX,
        },
    )
    other_alarms = F.col("alarm_mask").bitwiseAND(F.bitwise_not(alarm_bit("alarm_no")))
    return lookback_stats.fillna(0, ["n_rows", "n_alarm_rows", "alarm_mask"]).select(
        "vin",
        alarm_name("alarm_no").alias("event_name"),
        "start_ts",
        "n_rows",
        "n_alarm_rows",
        F.bit_count(other_alarms).alias("n_other_alarms"),
        (F.col("max_km") - F.col("min_km")).alias("distance_km"),
    )


def with_next_off_ts(episodes: DataFrame, records: DataFrame) -> DataFrame:
    """Add `off_ts`, the first timestamp after each episode's end at which the vehicle reported its flag as 0.

    Tasks buffer only episodes and per-minute aggregates, never raw records. Each episode is compared only with
    the records of its end minute, which are streamed through a join salted against skew from frozen clocks. Later
    minutes are pre-aggregated to the first 0 per flag before any shuffle, at most 1,440 rows per vehicle per day.
    """
    # Build a hash table on the episodes so that neither join has to sort its much larger side.
    episode_ends = materialize(
        episodes.withColumn("minute", period_no("end_ts", MINUTE_MS))
    ).hint("shuffle_hash")
    off_flags = records.select(
        "vin",
        "ts",
        "seq",
        period_no("ts", MINUTE_MS).alias("minute"),
        flag_mask(value=0).alias("off_mask"),
    )
    same_minute = (
        skew_aware_join(off_flags, episode_ends, ["vin", "minute"], salt_by="seq")
        .filter((F.col("ts") > F.col("end_ts")) & has_alarm("off_mask", "alarm_no"))
        .select(*episodes.columns, "ts")
    )

    later_window = "(PARTITION BY vin ORDER BY minute DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later_offs_sql = ", ".join(f"min({name}) OVER {later_window}" for name in ALARMS)
    minutes = (
        off_flags.groupBy("vin", "minute")
        .agg(
            *(
                F.expr(f"min(if(getbit(off_mask, {i}) = 1, ts, NULL)) AS {name}")
                for i, name in enumerate(ALARMS)
            )
        )
        .selectExpr("vin", "minute", f"array({later_offs_sql}) AS later_offs")
    )
    later_minutes = episode_ends.join(minutes, ["vin", "minute"]).selectExpr(
        *episodes.columns, "later_offs[alarm_no] AS ts"
    )
    return (
        same_minute.unionByName(later_minutes)
        .groupBy(*episodes.columns)
        .agg(F.min("ts").alias("off_ts"))
    )


def episode_clear_times(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each episode by whether its alarm was explicitly cleared or just stopped being reported."""
    telemetry = read_telemetry(spark, data_dir)
    episodes = with_next_start(
        episodes_from_telemetry(telemetry, rules).select(*EPISODE_KEY, "end_ts")
    )
    clear_ts = F.when(F.col("off_ts") >= F.col("next_start_ts"), None).otherwise(
        F.col("off_ts")
    )
    outcome = (
        F.when(clear_ts <= F.col("end_ts") + rules.gap_ms, "cleared")
        .when(clear_ts.isNotNull(), "cleared_late")
        .when(F.col("next_start_ts").isNotNull(), "refired")
        .otherwise("unknown")
    )
    return with_next_off_ts(episodes, valid_records(telemetry, rules)).select(
        "vin",
        alarm_name("alarm_no").alias("event_name"),
        "start_ts",
        "end_ts",
        clear_ts.alias("clear_ts"),
        outcome.alias("outcome"),
    )
