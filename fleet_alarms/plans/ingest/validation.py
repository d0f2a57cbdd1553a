"""Individual and combined validation checks applied to typed telemetry before alarm tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import flag_mask, mask_as_text
from fleet_alarms.functions.times import utc_date
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.records import (
    extract_alarms,
    with_active_alarms,
    filter_plausible_time,
    filter_has_vin,
)
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import new_folder

VALID_VERDICTS = ("no_alarm", "alarm")


def require_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records that have a VIN."""
    return filter_has_vin(read_telemetry(spark, data_dir))


def plausible_time(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the records whose timestamp is in the plausible range (years 2000 to 2286 by default)."""
    return filter_plausible_time(read_telemetry(spark, data_dir), rules)


def active_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each record's active alarm flags into a map, serialized as JSON."""
    records = with_active_alarms(read_telemetry(spark, data_dir))
    return records.select(
        "seq", "vin", "ts", "veh_odo", F.to_json("alarms").alias("alarms")
    )


def alarm_records(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Filter telemetry to valid records with at least one alarm, listing the active alarms of each."""
    return extract_alarms(read_telemetry(spark, data_dir), rules).select(
        "seq",
        "vin",
        "ts",
        "veh_odo",
        mask_as_text("alarm_mask").alias("alarms"),
        F.bit_count("alarm_mask").alias("n_alarms"),
    )


def with_verdict(
    telemetry: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Add a `verdict`: the first check that a record fails, or one of the `VALID_VERDICTS`."""
    verdict = (
        F.when(F.col("vin").isNull(), "no_vin")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("ts") <= rules.earliest_ts, "too_early")
        .when(F.col("ts") >= rules.latest_ts, "too_late")
        .when(flag_mask(set(telemetry.columns) & set(rules.alarms)) != 0, "alarm")
        .otherwise("no_alarm")
    )
    return telemetry.withColumn("verdict", verdict)


def telemetry_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Split telemetry into the `valid` and `quarantine` tables and return row counts by day and verdict.

    The counts are read back from the output tables, so they reflect what was actually written.
    """
    output_dir = output_dir or new_folder(spark, "validation")
    classified = with_verdict(read_telemetry(spark, data_dir), rules)
    is_valid = F.col("verdict").isin(*VALID_VERDICTS)
    valid = overwrite_table(classified.filter(is_valid), f"{output_dir}/valid")
    quarantine = overwrite_table(
        classified.filter(~is_valid), f"{output_dir}/quarantine"
    )
    return (
        valid.unionByName(quarantine)
        .groupBy(utc_date("received_ts").alias("received_day"), "verdict")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("vin").alias("n_vins"),
            F.min("seq").alias("first_seq"),
        )
    )
