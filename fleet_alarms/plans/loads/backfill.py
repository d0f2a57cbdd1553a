"""Rebuild the episode table from archived raw lines."""

from pyspark.sql import DataFrame, SparkSession

from fleet_alarms.functions.times import utc_date
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.endings import with_status
from fleet_alarms.operators.episodes import build_episodes
from fleet_alarms.operators.stages import PipelineStages
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_line_archive
from fleet_alarms.sources.workspace import new_folder


def backfill_episodes(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the episode table, partitioned by start day, from a directory of archived text files.

    The files may be unordered and contain duplicate lines. Invalid lines are dropped, and a rerun
    overwrites the previous output.
    """
    episodes = PipelineStages.under(rules, build_episodes)(
        read_line_archive(spark, archive_dir)
    ).select(
        "vin",
        "event_name",
        "start_ts",
        "end_ts",
        "duration_ms",
        utc_date("start_ts").alias("start_day"),
        "start_mileage",
    )
    output_dir = output_dir or new_folder(spark, "backfill")
    return overwrite_table(
        with_status(episodes, rules).drop("timeout_ts"),
        output_dir,
        partition_by="start_day",
    )
