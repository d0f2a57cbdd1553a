"""Publish the fleet reports together, using the same tracking rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.model import PRODUCTION_RULES, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.plans.diagnosis.cascades import trace_cascades
from fleet_alarms.plans.diagnosis.incidents import alarm_incidents
from fleet_alarms.plans.reliability.recurrence import measure_recurrence
from fleet_alarms.plans.reports.durations import rank_longest
from fleet_alarms.plans.reports.timeline import summarize_days
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import new_folder


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str, rules: TrackingRules
) -> dict[str, DataFrame]:
    """Overwrite the `episodes` table and the five report tables, and return the written reports."""
    episodes = overwrite_table(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules),
        f"{output_dir}/episodes",
    )
    reports = {
        "daily_summary": summarize_days(episodes),
        "longest_episodes": rank_longest(episodes),
        "recurrence": measure_recurrence(episodes),
        "incidents": alarm_incidents(spark, data_dir, rules),
        "cascades": trace_cascades(episodes, rules),
    }
    return {
        name: overwrite_table(report, f"{output_dir}/{name}")
        for name, report in reports.items()
    }


def build_overview(reports: dict[str, DataFrame]) -> DataFrame:
    """Build one overview row per alarm, using only the published reports."""
    totals = (
        F.sum("n_started").alias("n_episodes"),
        F.sum("alarm_ms").alias("alarm_ms"),
        F.count("*").alias("n_days"),
    )
    overview = reports["daily_summary"].groupBy("event_name").agg(*totals)
    max_durations = (
        reports["longest_episodes"]
        .filter("place = 1")
        .selectExpr("event_name", "duration_ms AS longest_ms")
    )
    first_alarm_counts = (
        reports["incidents"]
        .groupBy("first_alarm")
        .count()
        .toDF("event_name", "n_incidents_led")
    )
    root_counts = (
        reports["cascades"]
        .filter("depth = 0")
        .groupBy("event_name")
        .agg(F.count("*").alias("n_roots"))
    )
    for metrics in (
        max_durations,
        reports["recurrence"],
        first_alarm_counts,
        root_counts,
    ):
        overview = overview.join(metrics, "event_name", "left")
    return overview.fillna(0, ["n_incidents_led", "n_roots"]).select(
        "event_name",
        "n_episodes",
        "alarm_ms",
        "longest_ms",
        "n_days",
        "median_quiet_ms",
        "n_incidents_led",
        "n_roots",
    )


def production_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = PRODUCTION_RULES,
) -> DataFrame:
    """Publish the fleet reports with the production gap of 30 seconds, and return one overview row per alarm."""
    return build_overview(
        publish_reports(
            spark, data_dir, output_dir or new_folder(spark, "reports"), rules
        )
    )
