"""Time until an alarm recurs on the same vehicle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.validity import is_valid_odometer
from fleet_alarms.model import DEFAULT_RULES, HOUR_MS, TrackingRules
from fleet_alarms.operators.episodes import (
    alarm_window,
    episodes_from_telemetry,
    with_next_start,
)
from fleet_alarms.operators.quantiles import exact_quantiles
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize


def measure_recurrence(episodes: DataFrame) -> DataFrame:
    """Return the recurrence count, mean and median time, and median distance for each alarm that has recurred."""
    start_km = F.when(is_valid_odometer("start_mileage"), F.col("start_mileage"))
    recurrences = materialize(
        with_next_start(episodes)
        .withColumn("km", F.lead(start_km).over(alarm_window()) - start_km)
        .filter(F.col("next_start_ts").isNotNull())
        .selectExpr(
            "event_name",
            "double(next_start_ts - end_ts) AS quiet_ms",
            "if(km >= 0, km, NULL) AS km",
        )
    )
    medians = (
        exact_quantiles(
            recurrences.unpivot("event_name", ["quiet_ms", "km"], "measure", "value"),
            ["event_name", "measure"],
            "value",
            {"median": 50},
        )
        .groupBy("event_name")
        .agg(
            F.expr(
                "bigint(max(median) FILTER (WHERE measure = 'quiet_ms')) AS median_quiet_ms"
            ),
            F.expr("max(median) FILTER (WHERE measure = 'km') AS median_km"),
        )
    )
    totals = recurrences.groupBy("event_name").agg(
        F.count("*").alias("n_returns"), F.avg("quiet_ms").alias("mean_quiet_ms")
    )
    return totals.join(medians, "event_name")


def alarm_recurrence(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the time and distance between consecutive episodes of an alarm."""
    return measure_recurrence(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules)
    )


def compute_recurrence_times(
    telemetry: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `wait_ms` from each episode's end until its alarm recurs, right-censored at the latest `received_ts`."""
    observation_end_ts = telemetry.agg(F.max("received_ts")).scalar()
    recurrence_times = with_next_start(
        episodes_from_telemetry(telemetry, rules)
    ).select(
        "alarm_no",
        "event_name",
        (F.coalesce("next_start_ts", observation_end_ts) - F.col("end_ts")).alias(
            "wait_ms"
        ),
        F.col("next_start_ts").isNotNull().alias("returned"),
    )
    return recurrence_times.filter(F.col("wait_ms") > 0)


def recurrence_survival(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that each alarm has not recurred after a number of whole hours.

    The window functions run on one pre-aggregated row per alarm and hour, not on individual recurrence times.
    """
    cumulative_window = Window.partitionBy("event_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    conditional_survival = 1 - F.col("n_returned") / F.col("n_at_risk")
    return (
        compute_recurrence_times(read_telemetry(spark, data_dir), rules)
        .groupBy("event_name", F.floor(F.col("wait_ms") / HOUR_MS).alias("wait_hours"))
        .agg(F.count_if("returned").alias("n_returned"), F.count("*").alias("n_waits"))
        .withColumn(
            "n_at_risk",
            F.sum("n_waits").over(cumulative_window.orderBy(F.desc("wait_hours"))),
        )
        .filter(F.col("n_returned") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(
                cumulative_window.orderBy("wait_hours")
            ),
        )
        .drop("n_waits")
    )
