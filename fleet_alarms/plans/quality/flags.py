"""Detect missing, invalid and stuck alarm flags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import (
    alarm_bit,
    alarm_name,
    all_alarms,
    flag_mask,
    has_alarm,
)
from fleet_alarms.functions.times import period_no
from fleet_alarms.model import DAY_MS, DEFAULT_RULES, HOUR_MS, TrackingRules
from fleet_alarms.operators.chains import as_spans
from fleet_alarms.operators.episodes import ALARM_KEY
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.merges import MAX, MIN, SUM, merge_aggregates
from fleet_alarms.operators.records import (
    explode_hits,
    explode_mask,
    valid_records,
    filter_has_alarm,
)
from fleet_alarms.operators.vehicles import with_model
from fleet_alarms.sources.tables import read_table, read_telemetry
from fleet_alarms.sources.workspace import materialize

_STREAK_MEASURES = {"start_ts": MIN, "end_ts": MAX, "n_rows": SUM}


def flag_quality_profile(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Count on, off, missing and invalid flag values by vehicle model and alarm.

    Each vehicle has few distinct flag patterns, so rows are pre-aggregated by pattern before
    being exploded to one row per alarm.
    """
    patterns = (
        valid_records(read_telemetry(spark, data_dir), rules)
        .groupBy(
            "vin",
            "alarm_mask",
            flag_mask(value=0).alias("off_mask"),
            flag_mask(value=None).alias("null_mask"),
        )
        .count()
    )
    masks = {"n_on": "alarm_mask", "n_off": "off_mask", "n_null": "null_mask"}
    per_vehicle = (
        patterns.select("*", F.posexplode(all_alarms()).alias("alarm_no", "event_name"))
        .groupBy("vin", "event_name")
        .agg(
            F.sum("count").alias("n_rows"),
            *(
                F.sum(F.col("count") * has_alarm(mask, "alarm_no").cast("int")).alias(
                    name
                )
                for name, mask in masks.items()
            ),
        )
    )
    return (
        with_model(per_vehicle, read_table(spark, data_dir, "vehicles"))
        .groupBy("model_name", "event_name")
        .agg(
            *(F.sum(name).alias(name) for name in masks),
            F.expr("sum(n_rows - n_on - n_off - n_null) AS n_other"),
            F.expr("count_if(n_null = n_rows) AS n_mute_vins"),
        )
    )


def find_stuck_flags(
    telemetry: DataFrame,
    min_rows: int = 50,
    threshold_ms: int = DAY_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find streaks longer than `threshold_ms` where a flag is 1 with no intervening 0, and when each was cleared.

    To avoid sorting records, time is bucketed into blocks shorter than a qualifying streak. Only the 1s before
    a block's first 0 or after its last 0 can belong to such a streak, and those only need to be aggregated.
    """
    records = valid_records(telemetry, rules).withColumn(
        "block", period_no("ts", max(1, min(HOUR_MS, threshold_ms)))
    )
    spans = as_spans(records).withColumn("n_rows", F.lit(1))
    is_long = (F.col("n_rows") >= min_rows) & (
        F.col("end_ts") - F.col("start_ts") > threshold_ms
    )
    off_bounds = materialize(_get_candidate_off_bounds(spans, is_long))

    # Each block has three ordered slots: leading 1s, 0s, and trailing 1s.
    off_slot = 3 * F.col("block")
    sort_key = F.struct("ts", "seq")
    is_leading = F.col("first_off").isNull() | (sort_key < F.col("first_off"))
    on_segments = (
        skew_aware_join(
            explode_hits(filter_has_alarm(spans)),
            off_bounds,
            [*ALARM_KEY, "block"],
            salt_by="seq",
            how="left",
        )
        .filter(is_leading | (sort_key > F.col("last_off")))
        .groupBy(
            *ALARM_KEY,
            F.when(is_leading, off_slot - 1).otherwise(off_slot + 1).alias("slot"),
        )
        .agg(*merge_aggregates(_STREAK_MEASURES))
    )
    next_off = (
        "lead(first_off) IGNORE NULLS OVER (PARTITION BY vin, alarm_no ORDER BY slot)"
    )
    streaks = (
        on_segments.unionByName(
            off_bounds.withColumn("slot", off_slot), allowMissingColumns=True
        )
        .withColumn("next_off", F.expr(next_off))
        .filter(F.col("n_rows").isNotNull())
        .groupBy(*ALARM_KEY, "next_off")
        .agg(*merge_aggregates(_STREAK_MEASURES))
    )
    return streaks.filter(is_long).select(
        "vin",
        alarm_name("alarm_no").alias("event_name"),
        *_STREAK_MEASURES,
        F.col("next_off.ts").alias("cleared_ts"),
    )


def _get_candidate_off_bounds(spans: DataFrame, is_long: Column) -> DataFrame:
    """Return the first and last 0 per block, only for flags whose combined 1s could form a long streak."""
    sort_key = F.struct("ts", "seq")
    bounds = {"first_off": MIN, "last_off": MAX}
    patterns = materialize(
        spans.withColumns({"first_off": sort_key, "last_off": sort_key})
        .groupBy(
            "block",
            "vin",
            "alarm_mask",
            flag_mask(spans.columns, value=0).alias("off_mask"),
        )
        .agg(*merge_aggregates(_STREAK_MEASURES | bounds))
    )
    candidates = (
        explode_mask(patterns)
        .groupBy(*ALARM_KEY)
        .agg(*merge_aggregates(_STREAK_MEASURES))
        .filter(is_long)
        .groupBy("vin")
        .agg(F.bit_or(alarm_bit("alarm_no")).alias("suspect_mask"))
    )
    candidate_patterns = patterns.join(candidates, "vin").withColumn(
        "off_mask", F.expr("off_mask & suspect_mask")
    )
    return (
        explode_mask(candidate_patterns, "off_mask")
        .groupBy("block", *ALARM_KEY)
        .agg(*merge_aggregates(bounds))
    )


def stuck_flags(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Find flags that stay on for over a day without clearing, which suggests a faulty sensor."""
    return find_stuck_flags(read_telemetry(spark, data_dir), rules=rules)
