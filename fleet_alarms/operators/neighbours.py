"""For each episode, find the nearest episode of every alarm on the same vehicle.

A self-join would pair all episodes of a vehicle. Instead, one running aggregate per alarm is computed
over a window partitioned by vehicle and day, with episodes replicated to each day within their range.
The results are arrays indexed by `alarm_no`, with null where no episode is in range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.functions.times import period_no, periods_between
from fleet_alarms.model import ALARMS, DAY_MS


def with_earlier_episodes(
    episodes: DataFrame, reach_ms: int, break_ties: bool = False
) -> DataFrame:
    """Add `earlier`: per alarm, the last episode that started before this one and ended at most `reach_ms` before.

    The elements are structs of `alarm_no`, `start_ts` and `end_ts`. With `break_ties`, if two
    episodes have the same start time, the one with the smaller `alarm_no` counts as earlier.
    """
    order_by = f"start_ts * {len(ALARMS)} + alarm_no" if break_ties else "start_ts"
    days = periods_between("start_ts", F.col("end_ts") + reach_ms, DAY_MS)
    candidates = _running_aggregate_per_alarm(
        episodes, days, order_by, "max", "struct(alarm_no, start_ts, end_ts)"
    )
    in_range = F.transform(
        "found",
        lambda candidate: F.when(
            candidate.end_ts + reach_ms >= F.col("start_ts"), candidate
        ),
    )
    return candidates.select(*episodes.columns, in_range.alias("earlier"))


def with_later_starts(episodes: DataFrame, reach_ms: int) -> DataFrame:
    """Add `later_starts`: per alarm, the first start time that is 1 to `reach_ms` ms after this episode's start."""
    days = periods_between(F.col("start_ts") - reach_ms, "start_ts", DAY_MS)
    candidates = _running_aggregate_per_alarm(
        episodes, days, "start_ts DESC", "min", "start_ts"
    )
    in_range = F.transform(
        "found", lambda start: F.when(start <= F.col("start_ts") + reach_ms, start)
    )
    return candidates.select(*episodes.columns, in_range.alias("later_starts"))


def _running_aggregate_per_alarm(
    episodes: DataFrame, days: Column, order_by: str, agg_func: str, value: str
) -> DataFrame:
    window = f"(PARTITION BY vin, seen_on ORDER BY {order_by} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    per_alarm = ", ".join(
        f"{agg_func}(if(alarm_no = {alarm_no}, {value}, NULL)) OVER {window}"
        for alarm_no in range(len(ALARMS))
    )
    return (
        episodes.withColumn("seen_on", F.explode(days))
        .withColumn("found", F.expr(f"array({per_alarm})"))
        .filter(F.col("seen_on") == period_no("start_ts", DAY_MS))
    )
