"""Decoding of the raw text feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.operators.decode import KNOWN_FIELDS, decode_lines, with_json_object
from fleet_alarms.sources.tables import read_lines


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw line into typed columns, preserving malformed lines in `corrupt_record`."""
    return decode_lines(read_lines(spark, data_dir)).select(
        "seq", *KNOWN_FIELDS, "corrupt_record"
    )


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's top-level fields to detect schema drift, such as new or misspelt fields."""
    parsed = with_json_object(read_lines(spark, data_dir), "MAP<STRING, STRING>")
    return (
        parsed.select(
            F.explode(F.array_distinct(F.map_keys("object"))).alias("field_name"),
            "received_ts",
        )
        .groupBy("field_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("received_ts").alias("first_received_ts"),
            F.max("received_ts").alias("last_received_ts"),
        )
        .withColumn("is_known", F.col("field_name").isin(*KNOWN_FIELDS))
    )
