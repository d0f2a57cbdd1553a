"""Detect faulty odometer readings and impute invalid episode start mileages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.times import period_no
from fleet_alarms.functions.validity import max_odometer_increase_km, is_valid_odometer
from fleet_alarms.model import DEFAULT_RULES, MINUTE_MS, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.merges import MAX, MIN, merge_aggregates
from fleet_alarms.operators.records import valid_records
from fleet_alarms.operators.slices import with_running_aggregates
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize


def with_previous_reading(records: DataFrame) -> DataFrame:
    """Return each record's `seq`, `vin`, `ts` and `veh_odo` with the vehicle's previous valid odometer reading.

    The previous reading is added as `prev_ts` and `prev_odo`, which are null if there is none.
    """
    columns = ["seq", "vin", "ts", "veh_odo"]
    valid_reading = F.when(is_valid_odometer(), F.struct("ts", "seq", "veh_odo"))
    lagged = with_running_aggregates(
        records.select(*columns),
        ["vin"],
        ["ts", "seq"],
        before={"prev": (MAX, valid_reading)},
    )
    return lagged.selectExpr(*columns, "prev.ts AS prev_ts", "prev.veh_odo AS prev_odo")


def odometer_faults(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Find odometer readings that are out of range, decrease, or increase faster than a vehicle can drive."""
    records = valid_records(read_telemetry(spark, data_dir), rules)
    readings = with_previous_reading(records.filter(F.col("veh_odo").isNotNull()))
    delta_km = F.col("veh_odo") - F.col("prev_odo")
    fault = (
        F.when(~is_valid_odometer(), "out_of_range")
        .when(delta_km < 0, "rollback")
        .when(
            delta_km > max_odometer_increase_km(F.col("ts") - F.col("prev_ts")), "jump"
        )
    )
    return readings.withColumn("fault", fault).dropna(subset=["fault"])


def repair_start_mileage(episodes: DataFrame, records: DataFrame) -> DataFrame:
    """Impute missing or invalid start mileages from the vehicle's previous valid reading, falling back to the next."""
    key = ["vin", "event_name", "start_ts"]
    episodes = materialize(episodes.select(*key, "open_seq", "start_mileage"))
    is_valid = F.coalesce(is_valid_odometer("start_mileage"), F.lit(False))
    valid = episodes.filter(is_valid).selectExpr(
        *key, "start_mileage", "'own' AS origin", "start_ts AS reading_ts"
    )
    imputed = _with_nearest_readings(
        episodes.filter(~is_valid).drop("start_mileage"), records
    ).selectExpr(
        *key,
        "coalesce(earlier, later).veh_odo AS start_mileage",
        "nvl2(earlier, 'earlier', nvl2(later, 'later', 'none')) AS origin",
        "coalesce(earlier, later).ts AS reading_ts",
    )
    return valid.unionByName(imputed)


def _with_nearest_readings(episodes: DataFrame, records: DataFrame) -> DataFrame:
    """Add the nearest valid readings before (`earlier`) and after (`later`) each episode's first hit.

    Only readings in the episode's start minute are compared with it row by row. For other minutes only the
    first and last readings matter, so they aggregate to at most 1,440 rows per vehicle per day.
    """
    starts = episodes.withColumn("minute", period_no("start_ts", MINUTE_MS))
    readings = records.filter(is_valid_odometer()).select(
        "vin",
        period_no("ts", MINUTE_MS).alias("minute"),
        F.struct("ts", "seq", "veh_odo").alias("reading"),
    )
    is_earlier = "(reading.ts, reading.seq) < (start_ts, open_seq)"
    same_minute_matches = skew_aware_join(
        readings, starts, ["minute", "vin"], salt_by="reading"
    ).selectExpr(
        *episodes.columns,
        f"if({is_earlier}, reading, NULL) AS earlier",
        f"if({is_earlier}, NULL, reading) AS later",
    )

    minute_window = "(PARTITION BY vin ORDER BY minute)"
    minute_bounds = (
        readings.unionByName(starts.select("vin", "minute"), allowMissingColumns=True)
        .groupBy("minute", "vin")
        .agg(F.min("reading").alias("first"), F.max("reading").alias("last"))
        .withColumn("earlier", F.expr(f"lag(last) IGNORE NULLS OVER {minute_window}"))
        .withColumn("later", F.expr(f"lead(first) IGNORE NULLS OVER {minute_window}"))
    )
    other_minute_matches = starts.join(minute_bounds, ["minute", "vin"]).select(
        *same_minute_matches.columns
    )
    nearest_aggs = merge_aggregates({"earlier": MAX, "later": MIN})
    return (
        same_minute_matches.unionByName(other_minute_matches)
        .groupBy(*episodes.columns)
        .agg(*nearest_aggs)
    )


def start_mileage_repair(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each episode's start mileage, imputed from a neighbouring reading where missing or invalid."""
    telemetry = read_telemetry(spark, data_dir)
    return repair_start_mileage(
        episodes_from_telemetry(telemetry, rules), valid_records(telemetry, rules)
    )
