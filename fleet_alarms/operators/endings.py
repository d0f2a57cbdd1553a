"""Determine how episodes end in event time.

An episode is *closed* by the vehicle's first alarm record more than a gap after the episode's last
hit, regardless of which alarms that record contains. If the vehicle instead sends no alarm for longer
than the idle timeout, the episode *times out*. Otherwise it is still *open*. A flag of 0 never ends an episode.

The idle timeout is evaluated at the `as_of` timestamp, which defaults to that of the latest hit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.functions.times import period_no, periods_between
from fleet_alarms.model import CLOSED, DEFAULT_RULES, OPEN, TIMED_OUT, TrackingRules
from fleet_alarms.operators.chains import to_cells, with_cell, with_chain_start
from fleet_alarms.operators.episodes import EPISODE_KEY, build_episodes
from fleet_alarms.operators.records import with_alarm_mask
from fleet_alarms.sources.workspace import materialize

# Length of the time blocks searched for closing records, as a multiple of the lookahead.
_BLOCK_TO_LOOKAHEAD = 4


def _max_ts(df: DataFrame, ts_col: str) -> Column:
    return df.agg(F.max(ts_col)).scalar()


def with_runs(episodes: DataFrame, rules: TrackingRules = DEFAULT_RULES) -> DataFrame:
    """Add `run_start_ts` and `run_end_ts`, the timestamps of the first and last hit in each episode's run.

    The episodes are read twice, so pass a stored or materialized table.
    """
    cells = with_chain_start(
        to_cells(episodes, ["vin"], rules.idle_ms, {}), ["vin"], rules.idle_ms
    )
    runs = cells.select(
        "vin",
        "cell",
        F.col("chain_start_ts").alias("run_start_ts"),
        F.max("end_ts")
        .over(Window.partitionBy("vin", "chain_start_ts"))
        .alias("run_end_ts"),
    )
    return with_cell(episodes, rules.idle_ms).join(runs, ["vin", "cell"]).drop("cell")


def with_status(
    episodes: DataFrame,
    rules: TrackingRules = DEFAULT_RULES,
    as_of: Column | None = None,
) -> DataFrame:
    """Add each episode's `status`, and `timeout_ts` if it timed out, using only the episodes.

    This is cheaper than `with_endings` when the closing record is not needed: an episode is closed if
    its run continues for more than a gap after the episode ends.
    """
    episodes = materialize(episodes)
    as_of = _max_ts(episodes, "end_ts") if as_of is None else as_of
    timeout_ts = F.col("run_end_ts") + rules.idle_ms
    is_closed = F.col("run_end_ts") > F.col("end_ts") + rules.gap_ms
    return with_runs(episodes, rules).select(
        *episodes.columns,
        F.when(is_closed, CLOSED)
        .when(as_of > timeout_ts, TIMED_OUT)
        .otherwise(OPEN)
        .alias("status"),
        F.when(~is_closed & (as_of > timeout_ts), timeout_ts).alias("timeout_ts"),
    )


def with_endings(
    episodes: DataFrame,
    records: DataFrame,
    rules: TrackingRules = DEFAULT_RULES,
    as_of: Column | None = None,
) -> DataFrame:
    """Add each episode's `status` and the trigger that ended it, using the source alarm records.

    A closed episode gets `trigger_ts`, `trigger_seq`, `trigger_mileage` and `trigger_mask` from the closing
    record. For a timeout, `trigger_ts` is when the idle timeout expired. All other trigger values are null.
    """
    as_of = _max_ts(records, "ts") if as_of is None else as_of
    timeout_ts = F.col("previous_ts") + rules.idle_ms
    is_closed = F.col("next.ts") <= timeout_ts
    is_timed_out = as_of > timeout_ts
    return _with_records_around_gap(episodes, records, rules).select(
        "vin",
        "episode.*",
        F.when(is_closed, CLOSED)
        .when(is_timed_out, TIMED_OUT)
        .otherwise(OPEN)
        .alias("status"),
        F.when(is_closed, F.col("next.ts"))
        .when(is_timed_out, timeout_ts)
        .alias("trigger_ts"),
        F.when(is_closed, F.col("next.seq")).alias("trigger_seq"),
        F.when(is_closed, F.col("next.veh_odo")).alias("trigger_mileage"),
        F.when(is_closed, F.col("next.alarm_mask")).alias("trigger_mask"),
    )


def _with_records_around_gap(
    episodes: DataFrame, records: DataFrame, rules: TrackingRules
) -> DataFrame:
    """As-of join each episode to the vehicle's last record up to the end of its gap, and the first record after.

    These records only matter within a gap plus the idle timeout of the episode's end. The search is therefore
    partitioned into blocks of about an hour, each with a copy of the records in its lookahead. Records are
    deduplicated beforehand to the first arrival per vehicle and timestamp.
    """
    lookahead_ms = rules.gap_ms + rules.idle_ms
    block_ms = _BLOCK_TO_LOOKAHEAD * lookahead_ms
    deduplicated = records.groupBy("vin", "ts").agg(
        *(
            F.min_by(name, "seq").alias(name)
            for name in ("seq", "veh_odo", "alarm_mask")
        )
    )
    block_records = deduplicated.select(
        "vin",
        "ts",
        F.explode(periods_between(F.col("ts") - lookahead_ms, "ts", block_ms)).alias(
            "block"
        ),
        F.struct("ts", "seq", "veh_odo", "alarm_mask").alias("record"),
    )
    gap_ends = episodes.select(
        "vin",
        (F.col("end_ts") + rules.gap_ms).alias("ts"),
        period_no("end_ts", block_ms).alias("block"),
        F.struct(*episodes.drop("vin").columns).alias("episode"),
    )
    window_sql = "(PARTITION BY block, vin ORDER BY ts, is_gap_end)"
    return (
        block_records.unionByName(gap_ends, allowMissingColumns=True)
        .withColumn("is_gap_end", F.col("record").isNull())
        .selectExpr(
            "vin",
            "episode",
            f"lag(record.ts) IGNORE NULLS OVER {window_sql} AS previous_ts",
            f"lead(record) IGNORE NULLS OVER {window_sql} AS next",
        )
        .filter(F.col("episode").isNotNull())
    )


def ended_episodes(
    records: DataFrame,
    rules: TrackingRules = DEFAULT_RULES,
    as_of: Column | None = None,
) -> DataFrame:
    """Build episodes from alarm records that have a `seq`, and apply `with_endings`. The input is read once."""
    records = materialize(
        with_alarm_mask(records).select("vin", "ts", "seq", "veh_odo", "alarm_mask")
    )
    episodes = build_episodes(records, rules).select(
        *EPISODE_KEY, "end_ts", "open_seq", "start_mileage"
    )
    return with_endings(episodes, records, rules, as_of).withColumn(
        "event_name", alarm_name("alarm_no")
    )
