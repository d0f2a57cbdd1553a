"""Predict which vehicles will need a repair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.validity import is_valid_odometer
from fleet_alarms.model import DEFAULT_CUTOFF_TS, DEFAULT_RULES, WEEK_MS, TrackingRules
from fleet_alarms.operators.records import valid_records
from fleet_alarms.plans.learning.logistic import with_predicted_probability
from fleet_alarms.plans.reliability.repairs import deduplicate_repairs
from fleet_alarms.sources.tables import read_table, read_telemetry
from fleet_alarms.sources.workspace import materialize

# Smoothing weight: a vehicle's own alarm rates outweigh the fleet-wide prior beyond this many records.
_PRIOR_ROWS = 100


def predict_repairs(
    records: DataFrame, repairs: DataFrame, cutoff_ts: int, horizon_ms: int = WEEK_MS
) -> DataFrame:
    """Return the `risk` of a repair within the horizon and the `repaired` label for each vehicle known at the cutoff.

    The model is trained on features as of one horizon before the cutoff, labelled with the repairs
    that followed. The training and scoring snapshots are computed in a single pass over the records.
    """
    snapshot_times = F.explode(F.lit([cutoff_ts - horizon_ms, cutoff_ts]))
    as_of = F.col("as_of")
    n_hits = F.bit_count("alarm_mask")
    alarm_history = (
        records.filter(F.col("received_ts") < cutoff_ts)
        .withColumn("as_of", snapshot_times)
        .filter(F.greatest("ts", "received_ts") < as_of)
        .groupBy("vin", as_of)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(n_hits > 0).alias("n_alarm_rows"),
            F.sum(n_hits).alias("n_hits"),
            F.sum(F.when(F.col("ts") >= as_of - horizon_ms, n_hits).otherwise(0)).alias(
                "n_recent_hits"
            ),
            F.avg(F.when(is_valid_odometer(), F.ln("veh_odo"))).alias("log_km"),
        )
    )
    repair_history = (
        repairs.withColumn("as_of", snapshot_times)
        .filter(F.col("visit_ts").between(as_of - horizon_ms, as_of + horizon_ms - 1))
        .groupBy("vin", as_of)
        .agg(
            F.count_if(F.col("visit_ts") < as_of).alias("n_recent_repairs"),
            F.bool_or(F.col("visit_ts") >= as_of).alias("repaired"),
        )
    )
    snapshots = materialize(
        alarm_history.join(repair_history, ["vin", "as_of"], "left").fillna(
            {"repaired": False, "n_recent_repairs": 0, "log_km": 0.0}
        )
    )
    features = snapshots.withColumn("features", _build_features(fleet=snapshots))
    scored = with_predicted_probability(
        features.filter(as_of == cutoff_ts),
        features.filter(as_of < cutoff_ts),
        "repaired",
        "risk",
    )
    return scored.select("vin", "repaired", "risk")


def _build_features(fleet: DataFrame) -> Column:
    """Build the feature array, using smoothed rates and per-horizon counts to be comparable across history lengths."""
    count_cols = ("n_alarm_rows", "n_hits")
    fleet_rates = fleet.agg(
        *((F.sum(name) + 1) / (F.sum("n_rows") + 1) for name in count_cols)
    ).first()
    smoothed_log_rates = (
        F.ln(
            (F.col(name) + _PRIOR_ROWS * F.lit(rate)) / (F.col("n_rows") + _PRIOR_ROWS)
        )
        for name, rate in zip(count_cols, fleet_rates, strict=True)
    )
    return F.array(
        *smoothed_log_rates,
        F.log1p("n_recent_hits"),
        "log_km",
        F.log1p("n_recent_repairs")
    )


def repair_risk_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: int = DEFAULT_CUTOFF_TS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict from alarm and repair history which vehicles will need a repair in the week after the cutoff."""
    repairs = deduplicate_repairs(read_table(spark, data_dir, "repair_visits"))
    return predict_repairs(
        valid_records(read_telemetry(spark, data_dir), rules), repairs, cutoff_ts
    )
