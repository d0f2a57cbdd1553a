"""Anomaly detection for vehicle-days that deviate from their vehicle model's baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.functions.times import utc_date
from fleet_alarms.model import ALARMS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.merges import SUM
from fleet_alarms.operators.records import valid_records
from fleet_alarms.operators.slices import with_running_aggregates
from fleet_alarms.operators.vehicles import with_model
from fleet_alarms.sources.tables import read_table, read_telemetry
from fleet_alarms.sources.workspace import materialize

# Smooth the mean deviance with this many zero-deviance days, so a lone outlier is not normalized against itself.
_PRIOR_DAYS = 5


def rank_unusual_days(
    telemetry: DataFrame, vehicles: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return vehicle-days with more episodes than expected, with their rank per model (`place`) and top alarm.

    The baseline is the rate of episodes per record for each vehicle model and alarm. Counts above it are
    scored by Poisson deviance. Some alarms are inherently bursty, so each deviance is normalized by the
    smoothed geometric mean for that model and alarm before being summed into `score`.
    """
    vehicle_days = materialize(
        with_model(_aggregate_vehicle_days(telemetry, rules), vehicles)
    )
    counts = vehicle_days.select(
        "*", F.posexplode("episode_counts").alias("alarm_no", "n_episodes")
    ).drop("episode_counts")
    baseline_key = ["model_name", "alarm_no"]
    observed = F.col("n_episodes")
    expected = F.col("expected")

    rates = counts.groupBy(*baseline_key).agg(
        (F.sum(observed) / F.sum("n_rows")).alias("rate")
    )
    deviances = materialize(
        counts.filter(observed > 0)
        .join(rates, baseline_key)
        .withColumn("expected", F.col("rate") * F.col("n_rows"))
        .filter(observed > expected)
        .withColumn(
            "deviance", 2 * (observed * F.ln(observed / expected) - observed + expected)
        )
    )
    mean_deviances = deviances.groupBy(*baseline_key).agg(
        F.exp(F.sum(F.log1p("deviance")) / (F.count("*") + _PRIOR_DAYS)).alias("usual")
    )
    scored = (
        deviances.join(mean_deviances, baseline_key)
        .withColumn("surprise", F.col("deviance") / F.col("usual"))
        .groupBy("model_name", "vin", "alarm_day", "n_rows")
        .agg(
            F.sum("surprise").alias("score"),
            F.max(F.struct("surprise", "alarm_no", observed, expected)).alias("lead"),
        )
        .withColumn("calm", -F.col("score"))
    )
    ranked = with_running_aggregates(
        scored,
        ["model_name"],
        ["calm", "vin", "alarm_day"],
        before={"n_ahead": (SUM, F.lit(1))},
    )
    return ranked.select(
        "model_name",
        (F.zeroifnull("n_ahead") + 1).alias("place"),
        "vin",
        "alarm_day",
        "n_rows",
        "score",
        alarm_name("lead.alarm_no").alias("lead_alarm"),
        F.col("lead.n_episodes").alias("lead_episodes"),
        F.col("lead.expected").alias("lead_expected"),
    )


def _aggregate_vehicle_days(telemetry: DataFrame, rules: TrackingRules) -> DataFrame:
    """Compute `n_rows` and per-alarm `episode_counts` for each vehicle and day with telemetry."""
    records = valid_records(telemetry, rules).select(
        "vin", utc_date("ts").alias("alarm_day")
    )
    episodes = episodes_from_telemetry(telemetry, rules).select(
        "vin", utc_date("start_ts").alias("alarm_day"), "alarm_no"
    )
    counts_sql = ", ".join(f"count_if(alarm_no = {i})" for i in range(len(ALARMS)))
    return (
        records.unionByName(episodes, allowMissingColumns=True)
        .groupBy("vin", "alarm_day")
        .agg(
            F.expr("count_if(alarm_no IS NULL) AS n_rows"),
            F.expr(f"array({counts_sql}) AS episode_counts"),
        )
    )


def unusual_vehicle_days(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each vehicle model's baseline alarm rates and rank vehicle-days by anomaly score."""
    return rank_unusual_days(
        read_telemetry(spark, data_dir),
        read_table(spark, data_dir, "vehicles"),
        rules=rules,
    )
