"""Sequential pattern mining over the alarms in each run.

Sequences are extended one alarm at a time, as in PrefixSpan (Pei et al., 2001): only the earliest
timestamp at which a run completes a prefix is tracked. Runs are never collected into a single row,
since the run of a shared VIN can last for weeks. A join looks up the next starts after a timestamp.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_bit, all_alarms
from fleet_alarms.model import ALARMS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.endings import with_runs
from fleet_alarms.operators.episodes import EPISODE_KEY, episodes_from_telemetry
from fleet_alarms.operators.merges import MIN
from fleet_alarms.operators.slices import with_running_aggregates
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize


def mine_sequences(
    episodes: DataFrame,
    support_divisor: int = 100,
    min_runs: int = 2,
    max_steps: int = 5,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the frequent sequences of 2 to `max_steps` distinct alarms, with steps ordered by start time.

    A sequence is frequent if it occurs in at least `min_runs` runs and has support >= 1 / `support_divisor`.
    """
    if max_steps < 2:
        raise ValueError("a sequence has at least two steps")
    next_start_index = materialize(_build_next_start_index(episodes, rules))
    matches = next_start_index.filter("is_outset").select(
        "vin", "ts", F.array().cast("array<int>").alias("steps")
    )
    n_total = matches.count()
    is_frequent = (F.col("n_runs") >= min_runs) & (
        F.col("n_runs") * support_divisor >= n_total
    )

    frequent_by_length = []
    for _ in range(max_steps):
        matches = materialize(_extend_sequences(matches, next_start_index))
        frequent = (
            matches.groupBy("steps")
            .agg(F.count("*").alias("n_runs"))
            .filter(is_frequent)
        )
        frequent_by_length.append(frequent)
        # Safe to broadcast: the number of sequences is bounded by the alarm list, not by data volume.
        matches = matches.join(F.broadcast(frequent), "steps", "left_semi")

    return reduce(DataFrame.unionByName, frequent_by_length[1:]).select(
        F.array_join(
            F.transform("steps", lambda alarm_no: all_alarms()[alarm_no]), ">"
        ).alias("alarms"),
        F.size("steps").alias("n_steps"),
        "n_runs",
        (F.col("n_runs") / n_total).alias("support"),
    )


def _build_next_start_index(episodes: DataFrame, rules: TrackingRules) -> DataFrame:
    """Map each episode start (`vin`, `ts`) to `next_starts`, the next start time of every alarm in the same run.

    A sentinel row, flagged `is_outset`, is added just before each run.
    """
    run_key = ["vin", "run_start_ts"]
    run_episodes = with_runs(
        materialize(episodes.select(*EPISODE_KEY, "end_ts")), rules
    )
    start_event = F.struct(
        F.col("start_ts").alias("ts"), alarm_bit("alarm_no").alias("starting")
    )
    sentinel = F.expr("struct(run_start_ts - 1 AS ts, 0 AS starting)")
    start_events = (
        run_episodes.select(*run_key, F.inline(F.array(start_event, sentinel)))
        .groupBy(*run_key, "ts")
        .agg(F.bit_or("starting").alias("starting"))
    )
    next_start_aggs = {
        name: (MIN, F.expr(f"if(getbit(starting, {i}) = 1, ts, NULL)"))
        for i, name in enumerate(ALARMS)
    }
    index = with_running_aggregates(
        start_events, run_key, ["ts"], after=next_start_aggs
    )
    return index.select(
        "vin",
        "ts",
        (F.col("starting") == 0).alias("is_outset"),
        F.array(*ALARMS).alias("next_starts"),
    )


def _extend_sequences(matches: DataFrame, next_start_index: DataFrame) -> DataFrame:
    """Extend each prefix (`steps`, completed at `ts`) with every other alarm that starts later in the same run."""
    return (
        matches.join(next_start_index, ["vin", "ts"])
        .select("vin", "steps", F.posexplode("next_starts").alias("alarm_no", "ts"))
        .filter(F.col("ts").isNotNull() & ~F.array_contains("steps", F.col("alarm_no")))
        .select("vin", "ts", F.array_append("steps", F.col("alarm_no")).alias("steps"))
    )


def frequent_alarm_sequences(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Mine the sequences of distinct alarms that frequently occur within a run."""
    return mine_sequences(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules), rules=rules
    )
