"""Detect and correct constant vehicle clock offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.quantiles import quantiles_of_counts
from fleet_alarms.operators.records import valid_records
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize, new_folder


def find_clock_offsets(
    records: DataFrame,
    min_rows: int = 10,
    tolerance_ms: int = 5_000,
    max_jitter_ms: int = 1_000,
) -> DataFrame:
    """Return vehicles with a clock offset, where `offset_ms` is the median of `ts - received_ts`.

    The median's absolute value must exceed `tolerance_ms`, and at least 75% of the differences must be within
    `max_jitter_ms` of the median. This distinguishes a clock offset from network latency.
    """
    offset = F.col("ts") - F.col("received_ts")
    # Zero out values too small to be near a reportable offset, so an accurate clock aggregates to a few rows.
    thresholded_offset = (
        F.when(F.abs(offset) > tolerance_ms - max_jitter_ms, offset)
        .otherwise(0)
        .alias("lead")
    )
    counts = materialize(
        records.groupBy("vin", thresholded_offset).agg(F.count("*").alias("n_equal"))
    )
    medians = quantiles_of_counts(counts, ["vin"], "lead", {"offset_ms": 50}).filter(
        F.abs("offset_ms") > tolerance_ms
    )
    is_near_median = F.abs(F.col("lead") - F.col("offset_ms")) <= max_jitter_ms
    return (
        skew_aware_join(counts, medians, ["vin"], salt_by="lead")
        .groupBy("vin", "offset_ms")
        .agg(
            F.sum("n_equal").alias("n_rows"),
            F.sum(F.when(is_near_median, F.col("n_equal"))).alias("n_steady"),
        )
        .filter(
            (F.col("n_rows") >= min_rows)
            & (4 * F.col("n_steady") >= 3 * F.col("n_rows"))
        )
    )


def clock_offset_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the detected vehicle clock offsets and return all episodes with corrected timestamps.

    A constant offset does not affect the intervals between hits, so episodes are built as usual and then shifted.
    """
    telemetry = read_telemetry(spark, data_dir)
    offsets = overwrite_table(
        find_clock_offsets(valid_records(telemetry, rules)),
        output_dir or new_folder(spark, "offsets"),
    )
    episodes = materialize(
        episodes_from_telemetry(telemetry, rules).drop(
            "alarm_no", "open_seq", "duration_ms"
        )
    )
    return (
        skew_aware_join(episodes, offsets, ["vin"], salt_by="start_ts", how="left")
        .fillna({"offset_ms": 0})
        .withColumns(
            {name: F.col(name) - F.col("offset_ms") for name in ("start_ts", "end_ts")}
        )
        .select(
            "vin",
            "event_name",
            "start_ts",
            "end_ts",
            "offset_ms",
            "n_hits",
            "start_mileage",
        )
    )
