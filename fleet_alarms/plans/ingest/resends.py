"""Deduplication of records that a vehicle sent more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.model import ALARMS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.records import (
    PACKED_FLAGS,
    pack_flags,
    unpack_flags,
    valid_records,
)
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import new_folder


def deduplicate_resends(
    telemetry: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the first valid record received per (`vin`, `ts`), adding `n_copies` and a `conflicting` flag.

    Uses an aggregation rather than a window so that duplicates from a frozen clock are combined before
    the shuffle. Duplicates conflict if and only if their minimum and maximum payloads differ.
    """
    payload = F.struct("veh_odo", *PACKED_FLAGS)
    # Pack the flags first, because this aggregation sorts its rows on both sides of the shuffle.
    readings = (
        pack_flags(valid_records(telemetry, rules))
        .groupBy("ts", "vin")
        .agg(
            F.min(F.struct("seq", "received_ts", "veh_odo", *PACKED_FLAGS)).alias(
                "first"
            ),
            F.count("*").alias("n_copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
    )
    deduplicated = unpack_flags(readings.select("*", "first.*"))
    return deduplicated.select(
        "vin", "ts", "seq", "received_ts", "veh_odo", *ALARMS, "n_copies", "conflicting"
    )


def telemetry_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write deduplicated telemetry, flagging readings with conflicting duplicates."""
    deduplicated = overwrite_table(
        deduplicate_resends(read_telemetry(spark, data_dir), rules),
        output_dir or new_folder(spark, "deduplicated"),
    )
    return deduplicated.drop(*ALARMS)
