"""Alarm metrics by vehicle, model, mileage and battery lot."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.validity import max_odometer_increase_km, is_valid_odometer
from fleet_alarms.model import DAY_MS, DEFAULT_RULES, MINUTE_MS, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry, split_by_period
from fleet_alarms.operators.records import valid_records
from fleet_alarms.operators.vehicles import with_model
from fleet_alarms.plans.quality.odometer import with_previous_reading
from fleet_alarms.sources.tables import read_catalog, read_table, read_telemetry
from fleet_alarms.sources.workspace import materialize


def vehicle_alarm_scorecard(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Report episode count, total alarm time and most frequent alarm per vehicle, including those without alarms.

    Overlapping time is counted once: within each day, an episode adds only the time not covered by earlier ones.
    """
    telemetry = read_telemetry(spark, data_dir)
    preceding_window = (
        Window.partitionBy("vin", "period")
        .orderBy("part_start_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_start_ts = F.greatest(
        "part_start_ts", F.max("part_end_ts").over(preceding_window)
    )
    alarm_stats = (
        split_by_period(episodes_from_telemetry(telemetry, rules), DAY_MS)
        .withColumn(
            "added_ms", F.greatest(F.col("part_end_ts") - effective_start_ts, F.lit(0))
        )
        .groupBy("vin", "event_name")
        .agg(
            F.count_if("starts_here").alias("n"),
            F.sum("added_ms").alias("added_ms"),
            F.max("end_ts").alias("end_ts"),
        )
        .groupBy("vin")
        .agg(
            F.sum("n").alias("n_episodes"),
            F.count("*").cast("int").alias("n_alarms"),
            F.sum("added_ms").alias("alarm_ms"),
            F.min_by("event_name", F.struct(-F.col("n"), "event_name")).alias(
                "top_alarm"
            ),
            F.max("end_ts").alias("last_hit_ts"),
        )
    )
    record_counts = (
        valid_records(telemetry, rules).groupBy("vin").agg(F.count("*").alias("n_rows"))
    )
    return record_counts.join(alarm_stats, "vin", "left").fillna(
        0, ["n_episodes", "n_alarms", "alarm_ms"]
    )


def compute_distance_driven(records: DataFrame) -> DataFrame:
    """Compute each VIN's `distance_km` as the sum of plausible increases between valid odometer readings."""
    delta_km = F.col("veh_odo") - F.col("prev_odo")
    is_plausible = is_valid_odometer() & delta_km.between(
        0, max_odometer_increase_km(F.col("ts") - F.col("prev_ts"))
    )
    distance = F.sum(F.when(is_plausible, delta_km).otherwise(0.0))
    return (
        with_previous_reading(records).groupBy("vin").agg(distance.alias("distance_km"))
    )


def model_alarm_rates(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare vehicle models by alarm episodes per 1000 km driven."""
    telemetry = read_telemetry(spark, data_dir)
    vehicle_stats = compute_distance_driven(valid_records(telemetry, rules)).join(
        episodes_from_telemetry(telemetry, rules).groupBy("vin").count(), "vin", "left"
    )
    return (
        with_model(vehicle_stats, read_table(spark, data_dir, "vehicles"))
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_vins"),
            F.sum("distance_km").alias("distance_km"),
            F.sum(F.zeroifnull("count")).alias("n_episodes"),
        )
        .withColumn(
            "per_1000_km", F.try_divide(1000 * F.col("n_episodes"), "distance_km")
        )
    )


def mileage_band_alarms(
    spark: SparkSession,
    data_dir: str,
    band_km: int = 10_000,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each alarm's frequency per mileage band, normalized by the number of records in the band."""

    def mileage_band(mileage_col: str) -> Column:
        return (F.floor(F.col(mileage_col) / band_km) * band_km).alias("band_km")

    telemetry = read_telemetry(spark, data_dir)
    exposure = (
        valid_records(telemetry, rules)
        .filter(is_valid_odometer())
        .groupBy(mileage_band("veh_odo"))
        .agg(F.count("*").alias("n_band_rows"))
    )
    return (
        episodes_from_telemetry(telemetry, rules)
        .filter(is_valid_odometer("start_mileage"))
        .groupBy(mileage_band("start_mileage"), "event_name")
        .agg(F.count("*").alias("n_episodes"), F.count_distinct("vin").alias("n_vins"))
        .join(exposure, "band_km")
        .withColumn("per_1000_rows", 1000 * F.col("n_episodes") / F.col("n_band_rows"))
    )


def battery_lot_outliers(
    spark: SparkSession,
    data_dir: str,
    sustained_ms: int = MINUTE_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute a z-score for each battery lot's share of vehicles with sustained battery alarms against the fleet's."""
    telemetry = read_telemetry(spark, data_dir)
    battery_alarms = read_catalog(spark, data_dir).filter(
        F.col("subsystem") == "battery"
    )
    affected_vins = (
        episodes_from_telemetry(telemetry, rules)
        .filter(F.col("duration_ms") >= sustained_ms)
        .join(battery_alarms, "event_name", "left_semi")
        .select("vin", F.lit(True).alias("affected"))
    )
    reporting_vins = (
        valid_records(telemetry, rules)
        .select("vin", F.lit(False).alias("affected"))
        .unionByName(affected_vins)
        .groupBy("vin")
        .agg(F.bool_or("affected").alias("affected"))
    )
    lots = materialize(
        read_table(spark, data_dir, "vehicles")
        .dropna(subset=["battery_lot"])
        .join(reporting_vins, "vin")
        .groupBy("battery_lot")
        .agg(
            F.count("*").alias("n_vehicles"), F.count_if("affected").alias("n_affected")
        )
    )
    fleet_share = lots.agg(F.sum("n_affected") / F.sum("n_vehicles")).scalar()
    expected_count = F.col("n_vehicles") * fleet_share
    stddev = F.sqrt(expected_count * (1 - fleet_share))
    return lots.withColumn(
        "z_score", F.try_divide(F.col("n_affected") - expected_count, stddev)
    )
