"""Build episodes by sessionizing the hits of each vehicle and alarm in event time.

An episode table has the columns `vin`, `alarm_no`, `event_name`, `start_ts`, `end_ts`,
`duration_ms`, `open_seq`, `start_mileage` and `n_hits`. Episodes for the same vehicle and alarm are
more than a gap apart, so there are at most 5,760 per day at the default gap. This bound makes
`alarm_window` safe even for a skewed VIN that accounts for a third of all records.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.functions.times import periods_between
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.chains import chain_spans
from fleet_alarms.operators.merges import MIN, SUM
from fleet_alarms.operators.records import explode_hits, extract_alarms

ALARM_KEY = ("vin", "alarm_no")
EPISODE_KEY = (*ALARM_KEY, "start_ts")
EPISODE_MEASURES = {"first_hit": MIN, "n_hits": SUM}


def alarm_window() -> WindowSpec:
    """Return a window over episodes or cells, partitioned by vehicle and alarm and ordered by start time."""
    return Window.partitionBy(*ALARM_KEY).orderBy("start_ts")


def hit_spans(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each hit to a zero-length span with the `EPISODE_MEASURES` and any `extra_columns`.

    Timestamp ties are broken by `seq`. Without that column there is no arrival order,
    so the smallest non-null odometer value comes first.
    """
    seq_expr = "seq" if "seq" in records.columns else "bigint(veh_odo IS NULL)"
    return explode_hits(records).selectExpr(
        *ALARM_KEY,
        "ts AS start_ts",
        "ts AS end_ts",
        f"struct(ts, {seq_expr} AS seq, veh_odo) AS first_hit",
        "1L AS n_hits",
        *extra_columns,
    )


def episode_spans(episodes: DataFrame) -> DataFrame:
    """Convert episodes to the `hit_spans` schema so they can be merged with new hits."""
    first_hit = (
        "struct(start_ts AS ts, open_seq AS seq, start_mileage AS veh_odo) AS first_hit"
    )
    return episodes.selectExpr(*ALARM_KEY, "start_ts", "end_ts", first_hit, "n_hits")


def with_duration(episodes: DataFrame) -> DataFrame:
    """Add `duration_ms` as `end_ts - start_ts`, which is 0 for a single-hit episode."""
    return episodes.withColumn("duration_ms", F.col("end_ts") - F.col("start_ts"))


def chains_to_episodes(chains: DataFrame) -> DataFrame:
    """Convert sessionized `hit_spans` to the episode table schema."""
    episode_columns = {
        "event_name": alarm_name("alarm_no"),
        "open_seq": F.col("first_hit.seq"),
        "start_mileage": F.col("first_hit.veh_odo"),
    }
    return with_duration(chains.withColumns(episode_columns).drop("first_hit"))


def build_episodes(
    records: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Run the batch tracking stage on alarm records, returning one row per episode, including open ones."""
    return chains_to_episodes(
        chain_spans(hit_spans(records), ALARM_KEY, rules.gap_ms, EPISODE_MEASURES)
    )


def episodes_from_telemetry(
    telemetry: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Build episodes from typed, unvalidated telemetry."""
    return build_episodes(extract_alarms(telemetry, rules), rules)


def with_next_start(episodes: DataFrame) -> DataFrame:
    """Add `next_start_ts`, the start of the next episode for the same vehicle and alarm, or null if there is none."""
    return episodes.withColumn("next_start_ts", F.lead("start_ts").over(alarm_window()))


def latest_per_alarm(episodes: DataFrame) -> DataFrame:
    """Return the episode with the latest `end_ts` for each `vin` and `event_name`."""
    keys = ("vin", "event_name")
    value_columns = [name for name in episodes.columns if name not in keys]
    return episodes.groupBy(*keys).agg(
        *(F.max_by(name, "end_ts").alias(name) for name in value_columns)
    )


def split_by_period(episodes: DataFrame, period_ms: int) -> DataFrame:
    """Explode each episode into one row per period it overlaps.

    Each row gets the `period` index, the episode's bounds clipped to that period as `part_start_ts` and
    `part_end_ts`, and a `starts_here` flag for whether the episode starts in that period.
    """
    period_start = F.col("period") * period_ms
    return episodes.withColumn(
        "period", F.explode(periods_between("start_ts", "end_ts", period_ms))
    ).withColumns(
        {
            "part_start_ts": F.greatest("start_ts", period_start),
            "part_end_ts": F.least("end_ts", period_start + period_ms),
            "starts_here": F.col("start_ts") >= period_start,
        }
    )
