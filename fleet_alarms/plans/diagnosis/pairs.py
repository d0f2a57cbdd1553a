"""Pairwise alarm analysis: overlaps, follow-on alarms and root cause ranking."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.model import ALARMS, DEFAULT_RULES, MINUTE_MS, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.neighbours import with_earlier_episodes, with_later_starts
from fleet_alarms.sources.tables import read_telemetry, create_local_df

DAMPING = 0.85


def alarm_overlaps(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute how often and for how long each pair of alarms overlaps on the same vehicle.

    Each overlap is counted once, at the later of the two start times.
    """
    episodes = with_earlier_episodes(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules),
        reach_ms=0,
        break_ties=True,
    )
    other_name = alarm_name("other.alarm_no")
    return (
        episodes.withColumn("other", F.explode("earlier"))
        .filter(F.col("other").isNotNull())
        .withColumns(
            {
                "alarm_a": F.least("event_name", other_name),
                "alarm_b": F.greatest("event_name", other_name),
            }
        )
        .groupBy("alarm_a", "alarm_b")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("vin").alias("n_vins"),
            F.sum(F.least("end_ts", "other.end_ts") - F.col("start_ts")).alias(
                "overlap_ms"
            ),
        )
    )


def alarm_followers(
    spark: SparkSession,
    data_dir: str,
    within_ms: int = MINUTE_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute how often each alarm is followed by each other alarm within `within_ms`, and the mean lag."""
    return (
        with_later_starts(
            episodes_from_telemetry(read_telemetry(spark, data_dir), rules), within_ms
        )
        .select(
            "alarm_no",
            "start_ts",
            F.posexplode("later_starts").alias("follower_no", "follower_ts"),
        )
        .filter(F.col("follower_no") != F.col("alarm_no"))
        .groupBy("alarm_no", "follower_no")
        .agg(
            F.count("*").alias("n_episodes"),
            F.count("follower_ts").alias("n_followed"),
            F.avg(F.col("follower_ts") - F.col("start_ts")).alias("mean_lag_ms"),
        )
        .filter(F.col("n_followed") > 0)
        .select(
            alarm_name("alarm_no").alias("event_name"),
            alarm_name("follower_no").alias("follower"),
            "n_episodes",
            "n_followed",
            (F.col("n_followed") / F.col("n_episodes")).alias("followed_share"),
            "mean_lag_ms",
        )
    )


def alarm_root_cause_rank(
    spark: SparkSession,
    data_dir: str,
    within_ms: int = MINUTE_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank alarms as likely root causes, using PageRank on a graph with edges from effect to cause.

    Spark aggregates the fleet's episodes into one edge weight per alarm pair. PageRank is then
    solved exactly on the driver for the resulting 19 x 19 matrix.
    """
    is_within_window = F.col("start_ts") - F.col("cause.start_ts") <= within_ms
    edges = (
        with_earlier_episodes(
            episodes_from_telemetry(read_telemetry(spark, data_dir), rules), within_ms
        )
        .select(
            "alarm_no", "start_ts", F.posexplode("earlier").alias("cause_no", "cause")
        )
        .groupBy("alarm_no", "cause_no")
        .agg(
            F.count_if(
                is_within_window & (F.col("cause_no") != F.col("alarm_no"))
            ).alias("weight")
        )
        .collect()
    )
    weights = np.zeros((len(ALARMS), len(ALARMS)), dtype=np.int64)
    for edge in edges:
        weights[edge.alarm_no, edge.cause_no] = edge.weight
    nodes = sorted({edge.alarm_no for edge in edges})
    weights = weights[np.ix_(nodes, nodes)]
    ranks = zip(
        [ALARMS[i] for i in nodes], weights.sum(axis=0), page_rank(weights), strict=True
    )
    return create_local_df(
        spark, ranks, "event_name STRING, in_weight BIGINT, score DOUBLE"
    )


def page_rank(weights: np.ndarray) -> np.ndarray:
    """Compute PageRank for a row-to-column adjacency matrix. Dangling nodes distribute their score uniformly."""
    n = len(weights)
    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions = adjusted_weights / adjusted_weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(n) - DAMPING * transitions.T, np.full(n, 1 - DAMPING) / n
    )
