"""Alarm cascades: episodes that start while another episode is active."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import all_alarms
from fleet_alarms.functions.times import period_no
from fleet_alarms.model import ALARMS, DAY_MS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.graphs import tree_roots
from fleet_alarms.operators.neighbours import with_earlier_episodes
from fleet_alarms.sources.tables import read_telemetry


def _encode_node_id(start_ts: Column, alarm_no: Column) -> Column:
    """Encode an episode as a numeric ID that is unique within its vehicle."""
    return start_ts * len(ALARMS) + alarm_no


def _decode_alarm_name(node_col: str) -> Column:
    return all_alarms()[(F.col(node_col) % len(ALARMS)).cast("int")]


def _decode_start_ts(node_col: str) -> Column:
    return F.expr(f"{node_col} DIV {len(ALARMS)}")


def trace_cascades(
    episodes: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each episode's parent, root and depth in its cascade tree.

    The parent is the most recently started episode that was still active, including its trailing gap,
    when this one began. Ties are broken by alarm name in ascending order.
    """
    parent_candidates = F.transform(
        F.array_compact("earlier"),
        lambda candidate: F.struct(
            -candidate.start_ts,
            all_alarms()[candidate.alarm_no],
            _encode_node_id(candidate.start_ts, candidate.alarm_no).alias("node"),
        ),
    )
    node_id = _encode_node_id(F.col("start_ts"), F.col("alarm_no"))
    nodes = with_earlier_episodes(episodes, rules.gap_ms).select(
        "vin",
        node_id.alias("node"),
        F.coalesce(F.array_min(parent_candidates)["node"], node_id).alias("parent"),
    )
    return tree_roots(
        nodes, stretch=period_no(_decode_start_ts("node"), DAY_MS)
    ).select(
        "vin",
        _decode_alarm_name("node").alias("event_name"),
        _decode_start_ts("node").alias("start_ts"),
        F.when(F.col("depth") > 0, _decode_alarm_name("parent")).alias("parent_alarm"),
        _decode_alarm_name("root").alias("root_alarm"),
        _decode_start_ts("root").alias("root_start_ts"),
        "depth",
    )


def alarm_cascade_roots(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Trace each episode to the root of its cascade, following the alarms that were active when it began."""
    return trace_cascades(
        episodes_from_telemetry(read_telemetry(spark, data_dir), rules), rules
    )
