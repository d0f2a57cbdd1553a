"""Convert the string columns of a text export to typed columns and back, in both batch and streaming."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, TimestampType

from fleet_alarms.functions import parse, render
from fleet_alarms.functions.evaluation import prevent_inlining

# Maps each target type to its parser and the default value for unparseable text.
_COERCIONS = {
    "int": (parse.parse_int, "0"),
    "long": (parse.parse_long, "0L"),
    "double": (parse.parse_double, "0D"),
    "decimal": (parse.parse_decimal, "0BD"),
    "instant": (parse.parse_instant, "timestamp_millis(0)"),
}


def coerce(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert string columns to `int`, `long`, `double`, `decimal` or `instant`.

    Unparseable values default to 0 or the epoch, and an added `n_defaulted` column counts them
    per row. Nulls are preserved.
    """
    if unknown := set(types.values()) - set(_COERCIONS):
        raise ValueError(
            f"cannot coerce to {sorted(unknown)}; the types are {sorted(_COERCIONS)}"
        )
    parsed_columns = []
    coerced_columns = {}
    n_defaulted = F.lit(0)
    for name, target_type in types.items():
        parser, default = _COERCIONS[target_type]
        parsed_columns.append(parser(F.col(name)).alias(name))
        parsed_value = F.col("readings")[name]
        parse_failed = F.col(name).isNotNull() & parsed_value.isNull()
        coerced_columns[name] = F.when(parse_failed, F.expr(default)).otherwise(
            parsed_value
        )
        n_defaulted += parse_failed.cast("int")
    parsed_df = df.withColumn("readings", prevent_inlining(F.struct(*parsed_columns)))
    return parsed_df.withColumns({**coerced_columns, "n_defaulted": n_defaulted}).drop(
        "readings"
    )


def as_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Format columns as strings that `coerce` can parse back. Timestamps are formatted in UTC."""
    return df.withColumns(
        {name: _format_value(F.col(name), df.schema[name].dataType) for name in columns}
    )


def _format_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return render.instant_text(F.unix_millis(value))
    if isinstance(data_type, DoubleType):
        return render.double_text(value)
    return value.cast("string")
