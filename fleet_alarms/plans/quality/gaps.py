"""Tune the gap threshold that separates episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.functions.times import period_no, periods_between
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.chains import chain_spans, chain_cells
from fleet_alarms.operators.episodes import ALARM_KEY, hit_spans, with_duration
from fleet_alarms.operators.records import explode_hits, extract_alarms
from fleet_alarms.sources.tables import read_telemetry

TRIAL_GAPS_MS = (5_000, 15_000, 30_000, 60_000, 300_000)


def gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    gaps_ms: Sequence[int] = TRIAL_GAPS_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare episode counts and durations across several gap thresholds.

    Episodes for larger gaps are built by merging those for the smallest gap, so the records are read only once.
    """
    base_episodes = chain_spans(
        hit_spans(extract_alarms(read_telemetry(spark, data_dir), rules)),
        ALARM_KEY,
        min(gaps_ms),
    )
    trials = base_episodes.withColumn(
        "gap_ms", F.explode(F.lit(sorted(set(gaps_ms))).cast("array<bigint>"))
    )
    return (
        with_duration(chain_cells(trials, [*ALARM_KEY, "gap_ms"], F.col("gap_ms"), {}))
        .groupBy("gap_ms", alarm_name("alarm_no").alias("event_name"))
        .agg(
            F.count("*").alias("n_episodes"),
            F.count_if(F.col("duration_ms") == 0).alias("n_instant"),
            F.sum("duration_ms").alias("total_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
    )


def count_steps(records: DataFrame, max_step_ms: int) -> DataFrame:
    """Count intervals up to `max_step_ms` between a vehicle's consecutive distinct hit times, by `alarm_no` and `step_ms`.

    The window is partitioned into time blocks of `4 * max_step_ms`, so no task sorts all of a vehicle's hits.
    Hits just before a block are replicated into it to capture intervals that cross the boundary.
    """
    block_ms = 4 * max_step_ms
    alarms_by_ts = (
        records.groupBy("vin", "ts")
        .agg(F.bit_or("alarm_mask").alias("alarm_mask"))
        .withColumn(
            "block",
            F.explode(periods_between("ts", F.col("ts") + max_step_ms, block_ms)),
        )
    )
    block_window = Window.partitionBy("block", *ALARM_KEY).orderBy("ts")
    return (
        explode_hits(alarms_by_ts)
        .withColumn("step_ms", F.col("ts") - F.lag("ts").over(block_window))
        .filter(
            (F.col("block") == period_no("ts", block_ms))
            & (F.col("step_ms") <= max_step_ms)
        )
        .groupBy("alarm_no", "step_ms")
        .count()
    )


def learned_episode_gaps(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Learn the gap threshold per alarm that best separates intervals within episodes from those between episodes.

    Applies Otsu's method to the log intervals: maximizing between-class variance is equivalent to
    minimizing within-class variance. The threshold is computed exactly, from a histogram with at
    most one row per millisecond up to `rules.idle_ms`.
    """
    histogram = count_steps(
        extract_alarms(read_telemetry(spark, data_dir), rules), rules.idle_ms
    )
    alarm_window = Window.partitionBy("alarm_no")
    cumulative_window = alarm_window.orderBy("step_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weighted_log_step = F.col("count") * F.ln("step_ms")
    splits = histogram.withColumns(
        {
            "n_within": F.sum("count").over(cumulative_window),
            "n_steps": F.sum("count").over(alarm_window),
            "logs_within": F.sum(weighted_log_step).over(cumulative_window),
            "logs": F.sum(weighted_log_step).over(alarm_window),
        }
    )
    otsu_score = F.expr(
        "try_divide(pow(logs_within - logs * n_within / n_steps, 2) / n_within, n_steps - n_within)"
    )
    best_split = F.max(
        F.when(otsu_score.isNotNull(), F.struct(otsu_score, "step_ms", "n_within"))
    )
    return splits.groupBy(alarm_name("alarm_no").alias("event_name"), "n_steps").agg(
        best_split["step_ms"].alias("gap_ms"), best_split["n_within"].alias("n_within")
    )
