"""Episode duration reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.quantiles import approx_quantiles, exact_quantiles
from fleet_alarms.operators.vehicles import UNKNOWN, with_model
from fleet_alarms.sources.tables import read_catalog, read_table, read_telemetry
from fleet_alarms.sources.workspace import materialize


def rank_longest(episodes: DataFrame, places: int = 10) -> DataFrame:
    """Return the `places` longest episodes of each alarm. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy("event_name").orderBy(
        F.desc("duration_ms"), "start_ts", "open_seq"
    )
    return (
        episodes.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "event_name",
            "place",
            "vin",
            "start_ts",
            "end_ts",
            "duration_ms",
            "start_mileage",
        )
    )


def longest_episodes(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """List the longest episodes of each alarm, ten by default."""
    return rank_longest(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules), places
    )


def subsystem_rollup(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Roll episodes up from alarm to subsystem to fleet, with vehicles affected and exact duration percentiles."""
    group_cols = ["grain", "subsystem", "event_name"]
    episodes = (
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules)
        .join(read_catalog(spark, data_dir), "event_name", "left")
        .fillna({"subsystem": UNKNOWN})
        .select("subsystem", "event_name", "vin", "duration_ms")
    )
    episodes_by_grain = materialize(episodes).selectExpr(
        """stack(3, 'alarm', subsystem, event_name, 'subsystem', subsystem, 'ALL', 'fleet', 'ALL', 'ALL')
           AS (grain, subsystem, event_name)""",
        "vin",
        "duration_ms",
    )
    totals = episodes_by_grain.groupBy(*group_cols).agg(
        F.count("*").alias("n_episodes"),
        F.count_distinct("vin").alias("n_vins"),
        F.sum("duration_ms").alias("total_duration_ms"),
    )
    return totals.join(
        exact_quantiles(
            episodes_by_grain, group_cols, "duration_ms", {"p50_ms": 50, "p95_ms": 95}
        ),
        group_cols,
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 episode durations for each vehicle model and alarm."""
    return (
        with_model(
            episodes_from_telemetry(read_telemetry(spark, data_dir), rules),
            read_table(spark, data_dir, "vehicles"),
        )
        .groupBy("model_name", "event_name")
        .agg(
            F.count("*").alias("n_episodes"),
            *approx_quantiles(
                "duration_ms", {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}
            ),
        )
    )
