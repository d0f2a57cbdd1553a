"""Predictions made at the start of an episode.

Models are trained only on data before a cutoff and score the episodes that start at or after it.
To avoid leakage, an episode's features use no data reported after its start.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name, all_alarms
from fleet_alarms.model import (
    ALARMS,
    DEFAULT_CUTOFF_TS,
    DEFAULT_RULES,
    SECOND_MS,
    TrackingRules,
)
from fleet_alarms.operators.episodes import (
    EPISODE_KEY,
    alarm_window,
    episodes_from_telemetry,
)
from fleet_alarms.operators.neighbours import with_earlier_episodes, with_later_starts
from fleet_alarms.plans.learning.logistic import with_predicted_probability
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize

# A context's own counts outweigh the backoff distribution once it has more than this many observations.
_BACKOFF_WEIGHT = 10
_NO_CONTEXT = len(ALARMS)


def predict_long(
    episodes: DataFrame,
    cutoff_ts: int,
    long_ms: int = 30 * SECOND_MS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict `p_long`, the probability of lasting at least `long_ms`, for each episode at or after the cutoff.

    The features are the alarm type and its history on the vehicle. The actual label is returned as `is_long`.
    """
    history_window = alarm_window().rowsBetween(Window.unboundedPreceding, -1)
    n_long = F.count_if("is_long").over(history_window)
    n_total = F.count("*").over(history_window)
    since_previous_ms = F.col("start_ts") - F.lag("end_ts").over(alarm_window())
    history_features = F.array(
        F.ln((n_long + 1) / (n_total - n_long + 1)),
        F.log1p(n_total),
        F.lag("is_long", default=False).over(alarm_window()).cast("double"),
        F.ln(F.least(since_previous_ms, F.lit(rules.idle_ms))),
    )
    labelled = materialize(
        episodes.withColumn("is_long", F.col("duration_ms") >= long_ms).select(
            *EPISODE_KEY, "is_long", history_features.alias("history")
        )
    )
    one_hot_sql = ", ".join(f"double(alarm_no = {i})" for i in range(len(ALARMS)))
    features_df = labelled.withColumn(
        "features", F.expr(f"concat(array({one_hot_sql}), history)")
    )

    # The record that makes an episode long can occur up to `gap_ms` after `long_ms`; only then is the label final.
    train_df = features_df.filter(
        F.col("start_ts") + long_ms + rules.gap_ms < cutoff_ts
    )
    scored = with_predicted_probability(
        features_df.filter(F.col("start_ts") >= cutoff_ts),
        train_df,
        "is_long",
        "p_long",
    )
    return scored.select(
        "vin",
        alarm_name("alarm_no").alias("event_name"),
        "start_ts",
        "is_long",
        "p_long",
    )


def long_episode_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: int = DEFAULT_CUTOFF_TS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict at the start of each episode whether it will be long-running or transient."""
    return predict_long(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules),
        cutoff_ts,
        rules=rules,
    )


def predict_next_alarm(
    episodes: DataFrame, cutoff_ts: int, within_ms: int = DEFAULT_RULES.idle_ms
) -> DataFrame:
    """Return the actual `next_alarm` and the prediction for each episode at or after the cutoff that has a successor.

    The model counts transitions per alarm and *context*, the other alarm that most recently started
    before it. Spark aggregates these to one count per (alarm, context, next alarm) triple.
    """
    ages = F.transform("earlier", lambda other: F.col("start_ts") - other.start_ts)
    context_df = with_earlier_episodes(episodes, within_ms).select(
        *EPISODE_KEY,
        F.coalesce(_argmin_other_alarm(ages), F.lit(_NO_CONTEXT)).alias("context"),
    )
    transitions = materialize(
        with_later_starts(context_df, within_ms)
        .withColumn("next_no", _argmin_other_alarm(F.col("later_starts")))
        .selectExpr(*context_df.columns, "next_no", "later_starts[next_no] AS next_ts")
    ).dropna()
    counts = (
        transitions.filter(F.col("next_ts") < cutoff_ts)
        .groupBy("alarm_no", "context", "next_no")
        .count()
        .collect()
    )
    successors = _predict_next_alarms(counts)
    predicted_no = F.lit(successors.ravel())[
        F.col("alarm_no") * successors.shape[1] + F.col("context")
    ]
    return transitions.filter(F.col("start_ts") >= cutoff_ts).select(
        "vin",
        alarm_name("alarm_no").alias("event_name"),
        "start_ts",
        alarm_name("next_no").alias("next_alarm"),
        all_alarms()[predicted_no].alias("predicted_alarm"),
    )


def _argmin_other_alarm(values: Column) -> Column:
    """Return the `alarm_no` with the smallest value, excluding the row's own and breaking ties by alarm name."""
    candidates = F.transform(
        values,
        lambda value, i: F.when(
            value.isNotNull() & (i != F.col("alarm_no")),
            F.struct(value, all_alarms()[i], i.alias("alarm_no")),
        ),
    )
    return F.array_min(candidates)["alarm_no"]


def _predict_next_alarms(counts: list[Row]) -> np.ndarray:
    """Return a lookup table of the most likely next `alarm_no`, indexed by alarm and context.

    A rare context backs off to its alarm's overall successor distribution, mixed with the rate at which
    context alarms recur. A rare alarm backs off to the global successor distribution.
    """
    n = len(ALARMS)
    transition_counts = np.zeros((n, n + 1, n))
    for alarm_no, context, next_no, count in counts:
        transition_counts[alarm_no, context, next_no] = count

    def smooth(observed: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (observed + _BACKOFF_WEIGHT * prior) / (
            observed.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
        )

    successor_probs = smooth(
        transition_counts.sum(axis=1), smooth(transition_counts.sum(axis=(0, 1)), 1 / n)
    )
    recurrence_mask = np.eye(n + 1, n)
    recurrence_rate = (transition_counts * recurrence_mask).sum() / max(
        transition_counts[:, :n].sum(), 1
    )
    probs = smooth(
        transition_counts,
        (1 - recurrence_rate) * successor_probs[:, None, :]
        + recurrence_rate * recurrence_mask,
    )
    probs[np.arange(n), :, np.arange(n)] = -1
    return probs.argmax(axis=-1)


def next_alarm_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: int = DEFAULT_CUTOFF_TS,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict at the start of each episode which other alarm will occur next on that vehicle."""
    return predict_next_alarm(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules),
        cutoff_ts,
        rules.idle_ms,
    )
