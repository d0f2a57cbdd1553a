"""Incidents: periods of continuous alarm activity on a vehicle, across all alarm types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name, alarm_number, mask_as_text
from fleet_alarms.model import ALARMS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.chains import as_spans, chain_spans
from fleet_alarms.operators.merges import BIT_OR, MIN, SUM
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.sources.tables import read_catalog, read_telemetry
from fleet_alarms.sources.workspace import materialize

_ALARMS_PER_STEP = 7


def build_incidents(
    records: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize records into incidents, each with its time range, `n_records`, `alarm_mask` and `first_alarm`."""
    lowest_alarm_no = F.expr("bit_count((alarm_mask & -alarm_mask) - 1)").alias(
        "alarm_no"
    )
    spans = as_spans(records).withColumns(
        {"n_records": F.lit(1), "first": F.struct("ts", lowest_alarm_no)}
    )
    incidents = chain_spans(
        spans,
        ["vin"],
        rules.gap_ms,
        {"n_records": SUM, "alarm_mask": BIT_OR, "first": MIN},
    )
    return incidents.withColumn("first_alarm", alarm_name("first.alarm_no")).drop(
        "first"
    )


def alarm_incidents(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each vehicle's concurrent alarms into incidents, with the first alarm and the maximum severity."""
    catalog_entry = F.struct(
        alarm_number(F.col("event_name")).alias("alarm_no"), "severity"
    )
    severities = (
        read_catalog(spark, data_dir).agg(F.collect_list(catalog_entry)).scalar()
    )
    active_entries = F.filter(
        "severities", lambda entry: F.getbit("alarm_mask", entry.alarm_no) == 1
    )
    incidents = build_incidents(
        extract_alarms(read_telemetry(spark, data_dir), rules), rules
    )
    return incidents.withColumn("severities", severities).select(
        "vin",
        "start_ts",
        "end_ts",
        "n_records",
        F.bit_count("alarm_mask").alias("n_alarms"),
        "first_alarm",
        F.array_max(active_entries["severity"]).alias("max_severity"),
    )


def mine_alarm_sets(
    incidents: DataFrame, support_divisor: int = 200, min_incidents: int = 2
) -> DataFrame:
    """Return the alarm sets contained in at least `min_incidents` incidents, with support >= 1 / `support_divisor`.

    The alarm list is fixed, so no candidate generation is needed. Incidents are counted per bitmask,
    and each count is propagated to all subsets of its mask, a few bits per step. The output of each
    step is bounded by the number of possible masks, regardless of the number of incidents.
    """
    counts = incidents.groupBy("alarm_mask").agg(F.count("*").alias("n_incidents"))
    for bit_offset in range(0, len(ALARMS), _ALARMS_PER_STEP):
        excluded_mask = F.explode(
            F.expr(
                f"sequence(0, {(2**_ALARMS_PER_STEP - 1) << bit_offset}, {1 << bit_offset})"
            )
        )
        counts = (
            counts.withColumn("left_out", excluded_mask)
            .filter("alarm_mask & left_out = left_out")
            .groupBy(F.expr("alarm_mask - left_out AS alarm_mask"))
            .agg(F.sum("n_incidents").alias("n_incidents"))
        )
    counts = materialize(counts)
    n_incidents = F.col("n_incidents")
    n_total = counts.agg(F.max(n_incidents)).scalar()
    frequent = counts.filter("alarm_mask <> 0").filter(
        (n_incidents >= min_incidents) & (n_incidents * support_divisor >= n_total)
    )
    return frequent.select(
        mask_as_text("alarm_mask", sorted(ALARMS)).alias("alarms"),
        F.bit_count("alarm_mask").alias("set_size"),
        n_incidents,
        (n_incidents / n_total).alias("support"),
    )


def frequent_alarm_sets(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Mine fault signatures: frequent itemsets of alarms that co-occur within an incident."""
    return mine_alarm_sets(
        build_incidents(extract_alarms(read_telemetry(spark, data_dir), rules), rules)
    )
