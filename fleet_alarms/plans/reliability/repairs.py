"""Repair effectiveness and service cases, based on workshop visits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.model import DEFAULT_RULES, WEEK_MS, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.merges import MIN, SUM
from fleet_alarms.operators.slices import with_running_aggregates
from fleet_alarms.sources.tables import read_catalog, read_table, read_telemetry


def deduplicate_repairs(visits: DataFrame) -> DataFrame:
    """Deduplicate visits by vehicle, time and subsystem, keeping the lowest id and dropping rows with null keys."""
    dedup_keys = ["vin", "visit_ts", "subsystem"]
    return (
        visits.dropna(subset=dedup_keys)
        .groupBy(*dedup_keys)
        .agg(F.min("visit_id").alias("visit_id"))
    )


def compare_around_repairs(
    repairs: DataFrame, episodes: DataFrame, window_ms: int = WEEK_MS
) -> DataFrame:
    """Count the episodes of each repair's `vin` and `subsystem` that start within `window_ms` before and after it.

    To avoid a range join, each repair adds three markers to the timeline of episode starts. The
    counts are the differences between the running totals of starts at these markers.
    """
    keys = ["vin", "subsystem"]
    markers = repairs.withColumn("mark", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "ts",
        F.coalesce(
            F.try_add("visit_ts", F.col("mark").cast("bigint") * window_ms), "visit_ts"
        ),
    )
    starts = episodes.select(*keys, F.col("start_ts").alias("ts"))
    timeline = markers.unionByName(starts, allowMissingColumns=True).withColumn(
        "is_start", F.col("mark").isNull()
    )
    running_counts = with_running_aggregates(
        timeline,
        keys,
        ["ts", "is_start"],
        before={"n_ahead": (SUM, F.col("is_start").cast("int"))},
        after={"next_start_ts": (MIN, F.when(F.col("is_start"), F.col("ts")))},
    )

    def value_at_marker(marker: int, col_name: str) -> Column:
        return F.max(F.when(F.col("mark") == marker, F.col(col_name)))

    return (
        running_counts.filter(~F.col("is_start"))
        .fillna({"n_ahead": 0})
        .groupBy("visit_id", "vin", "visit_ts", "subsystem")
        .agg(
            (value_at_marker(0, "n_ahead") - value_at_marker(-1, "n_ahead")).alias(
                "n_before"
            ),
            (value_at_marker(1, "n_ahead") - value_at_marker(0, "n_ahead")).alias(
                "n_after"
            ),
            value_at_marker(0, "next_start_ts").alias("first_return_ts"),
        )
    )


def repair_effect(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare a subsystem's episode counts in the week before and the week after each repair."""
    episodes = episodes_from_telemetry(read_telemetry(spark, data_dir), rules).join(
        read_catalog(spark, data_dir), "event_name"
    )
    return compare_around_repairs(
        deduplicate_repairs(read_table(spark, data_dir, "repair_visits")), episodes
    )


def build_repair_cases(episodes: DataFrame, repairs: DataFrame) -> DataFrame:
    """Group episodes into one case per `vin`, `subsystem` and next repair, which is null for open cases.

    Each episode is assigned the first repair after its start, using a unioned timeline to avoid a range join.
    """
    keys = ["vin", "subsystem"]
    visits = repairs.selectExpr(
        *keys, "visit_ts AS start_ts", "struct(visit_ts, visit_id) AS visit"
    )
    timeline = episodes.select(*keys, "start_ts", "end_ts", "severity").unionByName(
        visits, allowMissingColumns=True
    )
    # A visit has a null `end_ts`, so it sorts before episodes that start at the same timestamp.
    with_next_repair = with_running_aggregates(
        timeline, keys, ["start_ts", "end_ts"], after={"repair": (MIN, F.col("visit"))}
    )
    cases = with_next_repair.filter("visit IS NULL").groupBy(*keys, "repair")
    return cases.agg(
        F.min("start_ts").alias("opened_ts"),
        F.max("end_ts").alias("last_hit_ts"),
        F.count("*").alias("n_episodes"),
        F.max("severity").alias("max_severity"),
    ).select(
        *keys,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("opened_ts"))
        .cast("long")
        .alias("case_no"),
        "opened_ts",
        "last_hit_ts",
        "n_episodes",
        "max_severity",
        "repair.visit_id",
        (F.col("repair.visit_ts") - F.col("opened_ts")).alias("wait_ms"),
    )


def service_cases(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Group each vehicle's episodes into service cases that stay open until the subsystem is repaired."""
    episodes = episodes_from_telemetry(read_telemetry(spark, data_dir), rules).join(
        read_catalog(spark, data_dir), "event_name"
    )
    return build_repair_cases(
        episodes, deduplicate_repairs(read_table(spark, data_dir, "repair_visits"))
    )
