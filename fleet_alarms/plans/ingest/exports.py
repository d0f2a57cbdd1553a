"""Type conversion for exchanging data with systems that store every value as a string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.parse import detect_time_format
from fleet_alarms.functions.render import double_as_decimal
from fleet_alarms.functions.validity import is_plausible_time
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.coercion import as_text, coerce
from fleet_alarms.sources.tables import read_readings, read_telemetry

NUMBER_COLUMNS = {
    "soc_pct": "int",
    "energy_j": "long",
    "pack_temp": "double",
    "odometer_km": "decimal",
}
TIME_COLUMNS = {"sampled_at": "instant"}


def coerce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all columns of the diagnostic export, defaulting unparseable values to 0 or the epoch."""
    return coerce(read_readings(spark, data_dir), NUMBER_COLUMNS | TIME_COLUMNS)


def coerce_number_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of the diagnostic export, defaulting unparseable values to 0."""
    return coerce(
        read_readings(spark, data_dir).select("reading_id", *NUMBER_COLUMNS),
        NUMBER_COLUMNS,
    )


def coerce_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the diagnostic export's timestamps and label each with its source format."""
    readings = read_readings(spark, data_dir).withColumn(
        "sampled_time", F.col("sampled_at")
    )
    time_format = (
        F.when(F.col("sampled_at").isNull(), "missing")
        .when(F.col("n_defaulted") > 0, "default")
        .otherwise(detect_time_format(F.col("sampled_at")))
    )
    return coerce(readings, {"sampled_time": "instant"}).select(
        "reading_id", "sampled_time", time_format.alias("time_form")
    )


def render_columns(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Export telemetry as JSON documents with numbers and timestamps serialized as strings."""
    columns = {
        "ts_text": F.col("ts"),
        "flag_text": F.col("alm_common_temp_high"),
        "time_text": F.when(is_plausible_time(rules), F.timestamp_millis("ts")),
        "odo_text": F.col("veh_odo"),
        "odo_decimal_text": double_as_decimal(
            F.col("veh_odo"), scale=2, whole_digits=15
        ),
    }
    formatted = as_text(
        read_telemetry(spark, data_dir).withColumns(columns).select("seq", *columns),
        columns,
    )
    return formatted.withColumn(
        "doc", F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
    )
