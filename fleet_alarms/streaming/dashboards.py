"""Continuously updated dashboard tables of current fleet status."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.functions.alarms import alarm_name, mask_as_text
from fleet_alarms.functions.times import utc_date
from fleet_alarms.functions.validity import is_valid_odometer
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import ALARM_KEY
from fleet_alarms.operators.merges import MAX, SUM, merge_aggregates
from fleet_alarms.operators.records import explode_hits, extract_alarms, valid_records
from fleet_alarms.sources.replay import Replay
from fleet_alarms.sources.stored import KeyedTable, VersionedTable, drain_batch
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import (
    discarding_intermediates,
    materialize,
    new_folder,
)
from fleet_alarms.streaming.control import start_foreach_batch
from fleet_alarms.streaming.event_clock import MAX_SKEW_MS, with_event_time_watermark


class VehicleStatusTable(KeyedTable):
    """Table with one row per vehicle, holding its latest reading, latest valid mileage and latest alarm."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "vin STRING, last_ts BIGINT, active_alarms STRING, last_mileage DOUBLE, last_alarm_ts BIGINT, n_rows BIGINT"
        super().__init__(spark, path, schema, key="vin")

    def start(
        self,
        telemetry: DataFrame,
        checkpoint_dir: str,
        rules: TrackingRules = DEFAULT_RULES,
        max_skew_ms: int = MAX_SKEW_MS,
    ) -> StreamingQuery:
        """Start the upsert query, ignoring records whose `ts` is `max_skew_ms` or more ahead of `received_ts`.

        Every aggregate is a max or a count, so partial aggregation reduces a high-volume vehicle to one
        row per task before the shuffle, and a late record never overwrites a newer one.
        """
        updates = (
            valid_records(telemetry, rules)
            .filter(F.col("ts") < F.col("received_ts") + max_skew_ms)
            .groupBy("vin")
            .agg(
                F.max(F.struct("ts", "seq", "alarm_mask")).alias("newest"),
                F.max(F.when(is_valid_odometer(), F.struct("ts", "seq", "veh_odo")))[
                    "veh_odo"
                ].alias("last_mileage"),
                F.max(F.when(F.col("alarm_mask") != 0, F.col("ts"))).alias(
                    "last_alarm_ts"
                ),
                F.count("*").alias("n_rows"),
            )
            .withColumns(
                {
                    "last_ts": F.col("newest.ts"),
                    "active_alarms": mask_as_text("newest.alarm_mask"),
                }
            )
            .drop("newest")
        )
        return start_foreach_batch(updates, self.upsert, checkpoint_dir, mode="update")


def stream_vehicle_status(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Maintain a live table of each vehicle's latest reading, mileage and active alarms."""
    work_dir = new_folder(spark, "vehicle-status")
    table = VehicleStatusTable(spark, f"{work_dir}/status")
    with Replay(read_telemetry(spark, data_dir), "seq") as replay:
        replay.play(table.start(replay.stream(), f"{work_dir}/checkpoint", rules))
    return table.read()


class WindowCountTable(VersionedTable):
    """Table of hit counts and exact distinct vehicle counts per alarm and sliding event-time window."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "window_start_ts BIGINT, event_name STRING, n_hits BIGINT, n_vins BIGINT, window_day DATE"
        super().__init__(spark, path, schema, partition_by="window_day")

    def start(
        self,
        telemetry: DataFrame,
        checkpoint_dir: str,
        rules: TrackingRules = DEFAULT_RULES,
        window_duration: str = "15 minutes",
        slide_duration: str = "5 minutes",
    ) -> StreamingQuery:
        """Start a query that upserts window counts into the table.

        Streaming aggregations do not support distinct counts. The state therefore holds one row per window, alarm
        and vehicle to detect vehicles first seen in this batch, plus a row with a null VIN for the total hit count.
        """
        updates = (
            with_event_time_watermark(explode_hits(extract_alarms(telemetry, rules)))
            .withColumn("vin", F.explode(F.array("vin", F.lit(None))))
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(
                F.window("event_time", window_duration, slide_duration), *ALARM_KEY
            )
            .agg(
                F.count("*").alias("n_hits"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .select(
                F.unix_millis("window.start").alias("window_start_ts"),
                alarm_name("alarm_no").alias("event_name"),
                "n_hits",
                (F.col("is_new") & F.col("vin").isNotNull())
                .cast("int")
                .alias("n_vins"),
            )
        )
        return start_foreach_batch(updates, self._upsert, checkpoint_dir, mode="update")

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Merge cumulative hit counts and incremental vehicle counts, rewriting only the affected day partitions."""
        if self.has_version(batch_id):
            drain_batch(updates)
            return
        keys = ["window_day", "window_start_ts", "event_name"]
        aggs = merge_aggregates({"n_hits": MAX, "n_vins": SUM})
        with discarding_intermediates():
            with_day = updates.withColumn("window_day", utc_date("window_start_ts"))
            batch_counts = materialize(with_day.groupBy(*keys).agg(*aggs))
            days = [
                row.window_day
                for row in batch_counts.select("window_day").distinct().collect()
            ]
            existing = self.read().filter(F.col("window_day").isin(days))
            self.replace(
                existing.unionByName(batch_counts).groupBy(*keys).agg(*aggs),
                partitions=days,
                version=batch_id,
            )


def stream_alarm_windows(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Maintain live hit and distinct vehicle counts per alarm over sliding 15-minute windows."""
    work_dir = new_folder(spark, "alarm-windows")
    table = WindowCountTable(spark, f"{work_dir}/counts")
    with Replay(read_telemetry(spark, data_dir), "received_ts") as replay:
        replay.play(table.start(replay.stream(), f"{work_dir}/checkpoint", rules))
    return table.read().drop("window_day")


def find_heavy_hitters(
    telemetry: DataFrame, share: float = 0.002, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return every (vehicle, alarm) pair with at least `share` of all hits so far, and none below `share / 2`.

    Write the result in complete output mode. The state is a single row: a total count and a mergeable
    frequent-items sketch with `16 / share` counters, whose estimation error is below `share / 4`.
    """
    top_k = math.ceil(2 / share)
    n_counters = math.ceil(16 / share)
    sketch = F.expr(
        f"approx_top_k(concat(alarm_no, ' ', vin), {top_k}, {n_counters}) AS sources"
    )
    return (
        explode_hits(extract_alarms(telemetry, rules))
        .agg(sketch, F.count("*").alias("total_hits"))
        .selectExpr("inline(sources) AS (source, est_hits)", "total_hits")
        .filter(F.col("est_hits") >= 0.75 * share * F.col("total_hits"))
        .withColumns(
            {
                "vin": F.split("source", " ", 2)[1],
                "alarm_no": F.split("source", " ", 2)[0].cast("int"),
            }
        )
        .select(
            "vin", alarm_name("alarm_no").alias("event_name"), "est_hits", "total_hits"
        )
    )


def approx_noisiest_sources(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Find the (vehicle, alarm) pairs with a large share of all hits in the stream, using bounded memory."""
    work_dir = new_folder(spark, "noisiest-sources")
    with Replay(read_telemetry(spark, data_dir), "seq") as replay:
        sources = find_heavy_hitters(replay.stream(), rules=rules)
        report = VersionedTable(spark, f"{work_dir}/report", sources.schema)
        query = start_foreach_batch(
            sources,
            lambda df, _: report.replace(df),
            f"{work_dir}/checkpoint",
            mode="complete",
        )
        replay.play(query)
    return report.read()
