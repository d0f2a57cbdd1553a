"""Compact and audit a legacy tracker's update bundles, which have duplicate and missing updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.times import period_no
from fleet_alarms.model import CLOSED, EARLIEST_TS, LATEST_TS, OPEN, TIMED_OUT, WEEK_MS
from fleet_alarms.operators.episodes import with_duration
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.sources.stored import VersionedTable
from fleet_alarms.sources.tables import read_table
from fleet_alarms.sources.workspace import materialize, new_folder

# Sentinel that the archive uses for missing values.
MISSING = -999

_EPISODE_KEY = ["vin", "event_name", "start_ts"]


def extract_archived_updates(bundles: DataFrame) -> DataFrame:
    """Return one row per valid update, with its `bundle_seq` and position in the bundle (`place`), deduplicating replays."""
    return (
        bundles.select(
            "bundle_seq", "vin", F.posexplode("updates").alias("place", "update")
        )
        .select("bundle_seq", "place", "vin", "update.*")
        .drop("event_type")
        .dropna(subset=["event_name", "start_ts"])
        .filter(F.col("status").isin(CLOSED, OPEN, TIMED_OUT))
        .distinct()
    )


def compact_updates(updates: DataFrame) -> DataFrame:
    """Return one row per episode, taken from its first close or timeout, or from its latest update if it has neither."""
    update = F.struct("bundle_seq", "place", "end_ts", "status", "start_mileage")
    selected_update = F.coalesce(
        F.min(F.when(F.col("status") != OPEN, update)), F.max(update)
    )
    episodes = updates.groupBy(*_EPISODE_KEY).agg(
        selected_update.alias("deciding"), F.count("*").alias("n_updates")
    )
    cleaned = episodes.select("*", "deciding.*").withColumns(
        {
            name: F.nullif(F.col(name), F.lit(MISSING))
            for name in ("end_ts", "start_mileage")
        }
    )
    return with_duration(cleaned).select(
        *_EPISODE_KEY,
        "end_ts",
        "status",
        "start_mileage",
        "duration_ms",
        "bundle_seq",
        "n_updates",
    )


def load_bundles(bundles: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the episodes in `bundles` into the `episodes` table and return its contents.

    The `updates` table stores every distinct update, and each load recompacts the affected weekly partitions
    from it. Loads can therefore safely overlap, be rerun, arrive out of order or fail partway.
    """
    spark = bundles.sparkSession
    # Clamp out-of-range timestamps to the first or last valid week to bound the number of partitions.
    week = period_no(
        F.least(F.greatest("start_ts", F.lit(EARLIEST_TS)), F.lit(LATEST_TS)), WEEK_MS
    )
    incoming = extract_archived_updates(bundles).withColumn("start_week", week)
    weeks = [
        row.start_week for row in incoming.select("start_week").distinct().collect()
    ]
    is_affected = F.col("start_week").isin(weeks)

    updates = VersionedTable(
        spark, f"{output_dir}/updates", incoming.schema, partition_by="start_week"
    )
    updates.replace(
        updates.read().filter(is_affected).unionByName(incoming).distinct(),
        partitions=weeks,
    )

    compacted = compact_updates(updates.read().filter(is_affected)).withColumn(
        "start_week", week
    )
    episodes = VersionedTable(
        spark, f"{output_dir}/episodes", compacted.schema, partition_by="start_week"
    )
    episodes.replace(compacted, partitions=weeks)
    return episodes.read().drop("start_week")


def archive_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact archived update bundles into a stored table with one current row per episode."""
    return load_bundles(
        read_table(spark, data_dir, "archived_bundles"),
        output_dir or new_folder(spark, "archive"),
    )


def count_lifecycle_violations(updates: DataFrame) -> DataFrame:
    """Count lifecycle violations by episode and type. An episode must open exactly once and end at most once."""
    updates = materialize(updates)
    status = F.col("status")
    send_order = F.struct("bundle_seq", "place")
    first_closes = (
        updates.filter(status == CLOSED)
        .groupBy(*_EPISODE_KEY)
        .agg(F.min(send_order).alias("first_close"))
    )
    late_timeouts = (
        skew_aware_join(
            updates.filter(status == TIMED_OUT),
            first_closes,
            _EPISODE_KEY,
            salt_by="bundle_seq",
        )
        .filter(send_order > F.col("first_close"))
        .select(*_EPISODE_KEY, F.lit(True).alias("is_late_timeout"))
    )
    n_opens = F.count_if(status == OPEN)
    violation_counts = {
        "no_open": (n_opens == 0).cast("bigint"),
        "repeated_open": n_opens - 1,
        "repeated_close": F.count_if(status == CLOSED) - 1,
        "timeout_after_close": F.count("is_late_timeout"),
        "changed_end": F.count_distinct(F.when(status != OPEN, F.col("end_ts"))) - 1,
        "negative_duration": F.count_if(F.col("end_ts") < F.col("start_ts")),
    }
    return (
        updates.unionByName(late_timeouts, allowMissingColumns=True)
        .groupBy(*_EPISODE_KEY)
        .agg(*(count.alias(violation) for violation, count in violation_counts.items()))
        .unpivot(_EPISODE_KEY, list(violation_counts), "defect", "n_cases")
        .filter(F.col("n_cases") > 0)
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archived change log for episode lifecycle violations."""
    return count_lifecycle_violations(
        extract_archived_updates(read_table(spark, data_dir, "archived_bundles"))
    )
