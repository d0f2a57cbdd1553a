"""Daily and hourly fleet alarm reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name, all_alarms, has_alarm
from fleet_alarms.functions.times import date_of_day, period_no, utc_date
from fleet_alarms.model import DAY_MS, DEFAULT_RULES, HOUR_MS, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry, split_by_period
from fleet_alarms.operators.records import explode_hits, extract_alarms, valid_records
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import new_folder

# A HyperLogLog sketch with 2 ** 15 registers takes at most 32 KB and has a relative error of about 0.6%.
_SKETCH_BITS = 15


def summarize_days(episodes: DataFrame) -> DataFrame:
    """Aggregate episodes by alarm and by each UTC day they overlap."""
    return (
        split_by_period(episodes, DAY_MS)
        .groupBy(date_of_day(F.col("period")).alias("alarm_day"), "event_name")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if("starts_here").alias("n_started"),
            F.count_distinct("vin").alias("n_vins"),
            F.sum(F.col("part_end_ts") - F.col("part_start_ts")).alias("alarm_ms"),
        )
    )


def daily_alarm_summary(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Report episode count, vehicle count and total duration per day and alarm, splitting episodes at midnight."""
    return summarize_days(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules)
    )


def fleet_alarm_concurrency(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Find the peak number of concurrent episodes per hour; an episode stays active for `gap_ms` after its end.

    Episodes are split at hour boundaries, so each hour has an independent running sum over one row per timestamp.
    """
    active_intervals = episodes_from_telemetry(
        read_telemetry(spark, data_dir), rules
    ).withColumn("end_ts", F.col("end_ts") + rules.gap_ms)
    deltas = split_by_period(active_intervals, HOUR_MS).selectExpr(
        "period",
        "stack(2, part_start_ts, 1, starts_here, part_end_ts + 1, -1, false) AS (ts, change, is_start)",
    )
    cumulative_window = (
        Window.partitionBy("period")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        deltas.groupBy("period", "ts")
        .agg(F.sum("change").alias("change"), F.count_if("is_start").alias("n_started"))
        .withColumn("load", F.sum("change").over(cumulative_window))
        .filter(F.col("n_started") > 0)
        .groupBy("period")
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max("load").alias("peak_active"),
            F.max_by("ts", F.struct("load", -F.col("ts"))).alias("peak_ts"),
        )
        .select(
            (F.col("period") * HOUR_MS).alias("hour_ts"),
            "n_started",
            "peak_active",
            "peak_ts",
        )
    )


def alarm_surges(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 7,
    factor: int = 2,
    min_vins: int = 5,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Flag days on which the share of reporting vehicles with an alarm exceeds `factor` times its trailing baseline."""
    daily_counts = (
        valid_records(read_telemetry(spark, data_dir), rules)
        .groupBy(period_no("ts", DAY_MS).alias("day"), "vin")
        .agg(F.bit_or("alarm_mask").alias("alarm_mask"))
        .select(
            "day",
            "alarm_mask",
            F.posexplode(all_alarms()).alias("alarm_no", "event_name"),
        )
        .groupBy("day", "event_name")
        .agg(
            F.count_if(has_alarm("alarm_mask", "alarm_no")).alias("n_vins"),
            F.count("*").alias("n_reporting"),
        )
    )
    baseline_window = (
        Window.partitionBy("event_name").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "base_vins": F.sum("n_vins").over(baseline_window),
            "base_reporting": F.sum("n_reporting").over(baseline_window),
        }
    )
    n_vins = F.col("n_vins")
    # Compare the shares by cross-multiplying, using decimals to avoid overflow.
    exceeds_threshold = n_vins.cast("decimal(18)") * F.col("base_reporting") > (
        F.col("n_reporting").cast("decimal(18)") * (factor * F.col("base_vins"))
    )
    return with_baseline.filter(n_vins > 0).select(
        date_of_day(F.col("day")).alias("alarm_day"),
        "event_name",
        n_vins,
        "n_reporting",
        (F.col("base_vins") / F.col("base_reporting")).alias("baseline_share"),
        F.coalesce((n_vins >= min_vins) & exceeds_threshold, F.lit(False)).alias(
            "is_surge"
        ),
    )


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Build one bounded-size summary per day and alarm: `n_hits` and a mergeable HyperLogLog `sketch` of the VINs."""
    # Sketches ignore empty strings, so hash the VIN to count an empty one as a vehicle too.
    vin_sketch = F.hll_sketch_agg(F.xxhash64("vin"), _SKETCH_BITS)
    return (
        explode_hits(records)
        .groupBy(utc_date("ts").alias("alarm_day"), "alarm_no", "vin")
        .count()
        .groupBy("alarm_day", alarm_name("alarm_no").alias("event_name"))
        .agg(F.sum("count").alias("n_hits"), vin_sketch.alias("sketch"))
    )


def estimate_affected(sketches: DataFrame) -> DataFrame:
    """Estimate affected vehicles per day and trailing week, using only the output of `build_daily_sketches`."""
    week_window = (
        Window.partitionBy("event_name")
        .orderBy(F.unix_date("alarm_day"))
        .rangeBetween(-6, Window.currentRow)
    )
    return sketches.select(
        "alarm_day",
        "event_name",
        "n_hits",
        F.hll_sketch_estimate("sketch").alias("vins_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "vins_week"
        ),
    )


def approx_affected_vehicles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate how many vehicles each alarm affected per day and trailing week, from stored daily sketches.

    Each run overwrites only the daily partitions it has hits for, so the input must contain complete days.
    """
    sketches = build_daily_sketches(
        extract_alarms(read_telemetry(spark, data_dir), rules)
    )
    output_dir = output_dir or new_folder(spark, "daily-sketches")
    return estimate_affected(
        overwrite_table(
            sketches, output_dir, partition_by="alarm_day", keep_others=True
        )
    )
