"""Nuisance alarm detection and notification throttling to reduce alarm fatigue."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.model import DEFAULT_RULES, MINUTE_MS, TrackingRules
from fleet_alarms.operators.chunks import rebatch_by_group
from fleet_alarms.operators.episodes import (
    ALARM_KEY,
    EPISODE_KEY,
    alarm_window,
    episodes_from_telemetry,
)
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.tables import read_telemetry


def chattering_alarms(
    spark: SparkSession,
    data_dir: str,
    burst_ms: int = 5 * MINUTE_MS,
    min_episodes: int = 3,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find alarms that open at least `min_episodes` times within `burst_ms` on a vehicle, with their peak burst."""
    burst_window = alarm_window().rangeBetween(Window.currentRow, burst_ms)
    peak_burst = F.min(F.struct((-F.col("burst_size")).alias("rank"), "start_ts"))
    return (
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules)
        .withColumn("burst_size", F.count("*").over(burst_window))
        .groupBy(*ALARM_KEY, "event_name")
        .agg(
            F.max("burst_size").alias("peak_episodes"),
            peak_burst["start_ts"].alias("peak_start_ts"),
            F.count("*").alias("n_episodes"),
        )
        .where(F.col("peak_episodes") >= min_episodes)
        .drop("alarm_no")
    )


def throttle_notifications(episodes: DataFrame, silence_ms: int) -> DataFrame:
    """Return the episodes that trigger a notification, each suppressing that vehicle's alarm for `silence_ms`.

    Each decision depends on the previous one, which a window function cannot express. A pandas function instead
    searches the sorted start times, vectorized across vehicles and alarms. Group size is bounded by the time range.
    """
    sorted_episodes = (
        episodes.select(*EPISODE_KEY)
        .repartition(*ALARM_KEY)
        .sortWithinPartitions(*EPISODE_KEY)
    )
    notifications = sorted_episodes.mapInPandas(
        pickle_by_value(partial(_find_notifications, silence_ms=silence_ms)),
        "vin string, alarm_no int, start_ts long, notice_no long, n_suppressed long",
    )
    return notifications.select(
        "vin",
        alarm_name("alarm_no").alias("event_name"),
        "start_ts",
        "notice_no",
        "n_suppressed",
    )


def _find_notifications(
    batches: Iterator[pd.DataFrame], silence_ms: int
) -> Iterator[pd.DataFrame]:
    for batch in rebatch_by_group(batches, list(ALARM_KEY)):
        is_group_start = np.r_[~batch.duplicated(list(ALARM_KEY)), True]
        # Complex numbers sort by their real part first, so one binary search call covers all vehicles and alarms.
        sort_keys = np.cumsum(is_group_start[:-1]) + 1j * batch.start_ts.to_numpy()
        next_eligible_idx = np.searchsorted(
            sort_keys, sort_keys + 1j * silence_ms, side="right"
        )
        notification_nos = np.zeros(len(batch), np.int64)
        current_idx = np.flatnonzero(is_group_start[:-1])
        notification_no = 1
        while len(current_idx):
            notification_nos[current_idx], next_idx = (
                notification_no,
                next_eligible_idx[current_idx],
            )
            current_idx = next_idx[~is_group_start[next_idx]]
            notification_no = notification_no + 1
        n_suppressed = next_eligible_idx - np.arange(len(batch)) - 1
        yield batch.assign(notice_no=notification_nos, n_suppressed=n_suppressed)[
            notification_nos > 0
        ]


def alert_throttling(
    spark: SparkSession,
    data_dir: str,
    silence_ms: int = 15 * MINUTE_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Select the episodes that notify the vehicle's driver and count the episodes each notification suppresses."""
    return throttle_notifications(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules), silence_ms
    )
