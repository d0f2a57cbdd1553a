"""Assign individual hits to episodes, for queries that cannot be answered from pre-aggregated cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import ALARM_KEY, with_duration
from fleet_alarms.operators.records import explode_hits
from fleet_alarms.operators.slices import with_segments

EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)


def number_hits(
    records: DataFrame, order_by: Sequence[str], rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per hit, with its episode's `start_ts` and `open_seq` and its 1-based `hit_no`.

    Hits are sorted by `order_by` within each vehicle and alarm. A hit opens an episode if it is the
    first or if its `ts` exceeds the previous hit's by more than the gap.
    """
    hits = explode_hits(records).select(*ALARM_KEY, "ts", "seq", "veh_odo")
    return with_segments(
        hits, ALARM_KEY, order_by, rules.gap_ms, ["ts", "seq"]
    ).selectExpr(
        *hits.columns,
        "opener.ts AS start_ts",
        "opener.seq AS open_seq",
        "place AS hit_no"
    )


def build_arrival_episodes(
    records: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the episode table in arrival order, without sorting by event time.

    A late-arriving hit joins the current episode and sets its end, so durations can be negative.
    """
    episodes = (
        number_hits(records, ARRIVAL_ORDER, rules)
        .groupBy(*ALARM_KEY, "open_seq", "start_ts")
        .agg(
            F.max_by("ts", "seq").alias("end_ts"),
            F.min_by("veh_odo", "seq").alias("start_mileage"),
            F.count("*").alias("n_hits"),
        )
    )
    return with_duration(episodes.withColumn("event_name", alarm_name("alarm_no")))
