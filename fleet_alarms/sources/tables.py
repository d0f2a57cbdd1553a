"""Input table readers and their explicit schemas.

An explicit schema avoids a schema inference job and lets files from older units, which lack
most flag columns, be read together with newer ones: missing columns are read as null.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleet_alarms.model import ALARMS

FLAG_COLUMNS = ", ".join(f"{name} INT" for name in ALARMS)

SCHEMAS = {
    "telemetry": f"seq BIGINT, received_ts BIGINT, vin STRING, ts BIGINT, veh_odo DOUBLE, {FLAG_COLUMNS}",
    "telemetry_lines": "seq BIGINT, received_ts BIGINT, raw_line STRING",
    "obd_readings": (
        "reading_id BIGINT, vin STRING, sampled_at STRING, odometer_km STRING, pack_temp STRING, "
        "soc_pct STRING, energy_j STRING"
    ),
    "archived_bundles": (
        "bundle_seq BIGINT, vin STRING, updates ARRAY<STRUCT<event_name: STRING, start_ts: BIGINT, "
        "end_ts: BIGINT, status: INT, event_type: INT, start_mileage: DOUBLE>>"
    ),
    "saved_episodes": "vin STRING, event_name STRING, start_ts BIGINT, end_ts BIGINT, start_mileage DOUBLE",
    "vehicles": "vin STRING, model_name STRING, battery_lot STRING, built_on DATE",
    "repair_visits": "visit_id BIGINT, vin STRING, visit_ts BIGINT, subsystem STRING",
    "alarm_catalog": "event_name STRING, subsystem STRING, severity INT, meaning STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, unvalidated telemetry records."""
    return read_table(spark, data_dir, "telemetry")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog entries for known alarms, with a broadcast hint.

    Names are unique in the catalog, so the filter bounds the broadcast to one row per alarm.
    """
    return F.broadcast(
        read_table(spark, data_dir, "alarm_catalog").where(
            F.col("event_name").isin(*ALARMS)
        )
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, repartitioning if needed for parallel decoding."""
    return spread(read_table(spark, data_dir, "telemetry_lines"), "seq")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the diagnostic export, repartitioning if needed for parallel parsing."""
    return spread(read_table(spark, data_dir, "obd_readings"))


def read_line_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read every text file under `archive_dir`, plain or compressed, as rows of `raw_line`."""
    return spread(
        spark.read.option("recursiveFileLookup", "true")
        .text(archive_dir)
        .toDF("raw_line")
    )


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan if it has too few partitions to use half of the cores.

    Well-compressed rows cost far more to decode or write than their size suggests. Production-scale
    inputs have enough splits and are not shuffled. Hash partitioning on a unique column avoids the
    sort that round-robin repartitioning requires.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *columns)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which has a known size and needs no Python worker."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
