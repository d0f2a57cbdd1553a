"""Scheduled incremental loads into the stored episode table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.model import DEFAULT_CUTOFF_TS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.sources.episode_table import EpisodeTable
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import new_folder


def load_until(
    table: EpisodeTable,
    telemetry: DataFrame,
    cutoff_ts: int,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge records received since the table's last load and before `cutoff_ts`, and return the changes.

    The cutoff is stored as the table version. It is the high-water mark for the next load and
    makes this load idempotent.
    """
    is_new = F.col("received_ts") < cutoff_ts
    if table.version is not None:
        is_new &= F.col("received_ts") >= table.version
    before = table.read()
    is_rewritten = F.col("start_day").isin(
        table.merge(extract_alarms(telemetry.filter(is_new), rules), cutoff_ts)
    )
    return diff_episodes(before.filter(is_rewritten), table.read().filter(is_rewritten))


def diff_episodes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the episode table."""
    key = ["vin", "event_name", "start_ts"]
    values = F.struct("end_ts", "n_hits")
    joined = old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), key, "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).selectExpr(
        *key,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind",
        "old.end_ts AS old_end_ts",
        "old.n_hits AS old_n_hits",
        "new.end_ts AS new_end_ts",
        "new.n_hits AS new_n_hits",
    )


def incremental_episode_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_ts: int = DEFAULT_CUTOFF_TS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the episode table up to a cutoff, then merge all later records and return the changes they caused."""
    telemetry = read_telemetry(spark, data_dir)
    table = EpisodeTable(spark, output_dir or new_folder(spark, "episodes"))
    load_until(table, telemetry, cutoff_ts, rules)
    last_received = (
        telemetry.filter(F.col("received_ts") >= table.version)
        .agg(F.max("received_ts"))
        .first()[0]
    )
    return load_until(
        table,
        telemetry,
        table.version if last_received is None else last_received + 1,
        rules,
    )
