"""Sessionize telemetry into trips: periods during which a vehicle is reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.validity import is_valid_odometer
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.chains import as_spans, chain_spans, chain_cells
from fleet_alarms.operators.merges import BIT_OR, MAX, MIN, SUM
from fleet_alarms.operators.records import valid_records
from fleet_alarms.sources.tables import read_telemetry


def reporting_sessions(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each vehicle's telemetry into trips by idle timeout, and summarize each trip's alarm activity.

    Records within `gap_ms` are first merged into continuous segments. A trip's dropouts are the gaps between them.
    """
    reading = F.when(is_valid_odometer(), F.struct("ts", "seq", "veh_odo"))
    spans = as_spans(valid_records(read_telemetry(spark, data_dir), rules)).withColumns(
        {
            "n_rows": F.lit(1),
            "n_alarm_rows": (F.col("alarm_mask") != 0).cast("int"),
            "first": reading,
            "last": reading,
        }
    )
    measures = {
        "n_rows": SUM,
        "n_alarm_rows": SUM,
        "alarm_mask": BIT_OR,
        "first": MIN,
        "last": MAX,
    }
    segments = chain_spans(spans, ["vin"], rules.gap_ms, measures).withColumn(
        "n_stretches", F.lit(1)
    )
    return chain_cells(
        segments, ["vin"], rules.idle_ms, {**measures, "n_stretches": SUM}
    ).selectExpr(
        "vin",
        "start_ts",
        "end_ts",
        "n_rows",
        "n_alarm_rows",
        "bit_count(alarm_mask) AS n_alarms",
        "n_stretches - 1 AS n_dropouts",
        "first.veh_odo AS start_mileage",
        "last.veh_odo AS end_mileage",
    )
