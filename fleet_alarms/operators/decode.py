"""The decode stage: parse raw JSON lines into typed telemetry, in both batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.functions.evaluation import prevent_inlining
from fleet_alarms.functions.json_text import (
    finite_number,
    flag_value,
    parse_line,
    extract_object,
    vin_text,
    whole_number,
)
from fleet_alarms.model import ALARMS

KNOWN_FIELDS = ("vin", "ts", "veh_odo", *ALARMS)

# Any flag that parses as 1 has a `1`, or the `t` of `true`, between its name and the next comma.
_ALARM_PREFILTER_PATTERN = r"""alm_common_\w*+['"][^,1t]*+[1t]"""


def with_json_object(lines: DataFrame, object_type: str) -> DataFrame:
    """Add `object`: `raw_line` parsed as a struct or map, or null if the line is not exactly one JSON object."""
    line = F.col("raw_line")
    return (
        lines.withColumn("parsed", prevent_inlining(parse_line(line, object_type)))
        .withColumn("object", prevent_inlining(extract_object(F.col("parsed"), line)))
        .drop("parsed")
    )


def last_field(name: str) -> Column:
    """Return the string value of the last field with this exact name in an `object` parsed as a map."""
    return F.try_element_at(
        F.filter(F.map_entries("object"), lambda field: field.key == name), F.lit(-1)
    ).value


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the typed `KNOWN_FIELDS` of each `raw_line`, and `corrupt_record` for lines that are not JSON objects.

    Fields are parsed as strings and cast individually, so numbers may be quoted and a malformed field
    does not affect the others. `ts` and flags are truncated to integers, and flags may be booleans.
    """
    string_schema = "STRUCT<{}>".format(
        ", ".join(f"{name}: STRING" for name in KNOWN_FIELDS)
    )
    # Parse the flags in one loop; 19 copies of the expression would exceed the JVM's method size limit for compilation.
    flags = F.transform(
        F.expr("array({})".format(", ".join(f"object.{name}" for name in ALARMS))),
        flag_value,
    )
    typed = F.struct(
        vin_text(F.col("object.vin"), F.col("raw_line")).alias("vin"),
        whole_number(F.col("object.ts")).alias("ts"),
        finite_number(F.col("object.veh_odo")).alias("veh_odo"),
        flags.alias("flags"),
        F.col("object").isNull().alias("is_corrupt"),
    )
    return (
        with_json_object(lines, string_schema)
        .withColumn("typed", prevent_inlining(typed))
        .selectExpr(
            "* EXCEPT (object, typed)",
            "typed.vin",
            "typed.ts",
            "typed.veh_odo",
            *(f"typed.flags[{i}] AS {name}" for i, name in enumerate(ALARMS)),
            "if(typed.is_corrupt, raw_line, NULL) AS corrupt_record",
        )
    )


def decode_alarm_lines(lines: DataFrame) -> DataFrame:
    """Like `decode_lines`, but first filter out most lines that have no active flag.

    Four in five lines have none, and a regex on the raw text rejects them much faster than parsing.
    Escape sequences could hide a flag, so lines containing a backslash are always parsed.
    """
    line = F.col("raw_line")
    return decode_lines(
        lines.filter(line.rlike(_ALARM_PREFILTER_PATTERN) | line.contains("\\"))
    )


def decode_any_alarms(lines: DataFrame, prefix: str = "alm_") -> DataFrame:
    """Add `vin`, `ts`, `veh_odo` and `alarms`, a map of all fields that start with `prefix` and parse as 1."""
    names = F.map_keys("object")

    def is_active_alarm(field: Column, index: Column) -> Column:
        is_last_occurrence = ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), field.key
        )
        return (
            field.key.startswith(prefix)
            & flag_value(field.value).eqNullSafe(1)
            & is_last_occurrence
        )

    typed = F.struct(
        last_field("vin").alias("vin"),
        F.transform(F.array(last_field("ts")), whole_number)[0].alias("ts"),
        F.transform(F.array(last_field("veh_odo")), finite_number)[0].alias("veh_odo"),
        F.filter(F.map_entries("object"), is_active_alarm).key.alias("hits"),
    )
    return (
        with_json_object(lines, "MAP<STRING, STRING>")
        .withColumn("typed", prevent_inlining(typed))
        .select(
            *lines.columns,
            vin_text(F.col("typed.vin"), F.col("raw_line")).alias("vin"),
            "typed.ts",
            "typed.veh_odo",
            F.map_from_arrays(
                "typed.hits", F.array_repeat(F.lit(1), F.size("typed.hits"))
            ).alias("alarms"),
        )
    )
