"""Episode tracking for inputs other than typed telemetry, using pluggable pipeline stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.evaluation import prevent_inlining
from fleet_alarms.functions.parse import parse_finite, parse_instant, parse_int
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import build_episodes
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.stages import PipelineStages
from fleet_alarms.sources.tables import read_lines, read_readings

HOT_PACK_CELSIUS = 55
LOW_CHARGE_PERCENT = 15


def feed_updates(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Run the decode, extract and track stages on the raw feed as one batch and return the change log."""
    return PipelineStages.under(rules)(read_lines(spark, data_dir)).drop("open_seq")


def decode_readings(readings: DataFrame) -> DataFrame:
    """Decode the diagnostic export. Unparseable values become null, since a 0 would trigger false alarms."""
    parsed = F.struct(
        F.unix_millis(parse_instant(F.col("sampled_at"))).alias("ts"),
        parse_finite(F.col("odometer_km")).alias("veh_odo"),
        parse_finite(F.col("pack_temp")).alias("pack_temp"),
        parse_int(F.col("soc_pct")).alias("soc_pct"),
    )
    return readings.withColumn("typed", prevent_inlining(parsed)).selectExpr(
        "reading_id AS seq", "vin", "typed.*"
    )


def extract_threshold_alarms(
    readings: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Extract alarms for high pack temperature and low state of charge, deduplicating overlapping exports."""
    flags = {
        "alm_common_temp_high": F.col("pack_temp") >= HOT_PACK_CELSIUS,
        "alm_common_soc_low": F.col("soc_pct").between(0, LOW_CHARGE_PERCENT),
    }
    records = extract_alarms(
        readings.withColumns({name: flag.cast("int") for name, flag in flags.items()}),
        rules,
    )
    return records.dropDuplicates(["seq", "vin"])


def threshold_alarm_episodes(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Build alarm episodes from thresholds on diagnostic readings instead of telemetry flags."""
    extract = partial(extract_threshold_alarms, rules=rules)
    stages = PipelineStages(
        decode_readings, extract, partial(build_episodes, rules=rules)
    )
    return stages(read_readings(spark, data_dir)).select(
        "vin", "event_name", "start_ts", "end_ts", "n_hits"
    )
