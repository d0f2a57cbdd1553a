"""Builders for small, row-by-row test inputs. All VINs and readings are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleet_alarms.model import ALARMS
from fleet_alarms.sources.tables import SCHEMAS, to_struct_type

# 2025-03-10T00:00Z. Test timestamps are offsets from this base time.
T0 = 1_741_564_800_000

A, B, C = ALARMS[:3]


def make_record(
    offset: int,
    *alarms: str,
    vin: str | None = "V1",
    odo: float | None = 100.0,
    **columns: object,
) -> dict:
    """Build a record with event and arrival time `offset` ms after `T0` and only the given alarm flags set."""
    flags = {name: int(name in alarms) for name in ALARMS}
    return {
        "received_ts": T0 + offset,
        "vin": vin,
        "ts": T0 + offset,
        "veh_odo": odo,
        **flags,
        **columns,
    }


def numbered(rows: Iterable[Mapping], first_seq: int = 0) -> list[dict]:
    """Assign each row a `seq` in input order, keeping any existing value."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows, first_seq)]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Requires an active SparkSession to parse the schema."""
    return pa.Table.from_pylist(
        numbered(rows), to_arrow_schema(to_struct_type(SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_telemetry_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build a `telemetry` DataFrame from records in arrival order."""
    return make_input_df(spark, "telemetry", records)


def make_lines_df(spark: SparkSession, *raw_lines: str) -> DataFrame:
    """Build a `telemetry_lines` DataFrame from raw lines in arrival order."""
    return make_input_df(
        spark,
        "telemetry_lines",
        ({"received_ts": T0, "raw_line": line} for line in raw_lines),
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
