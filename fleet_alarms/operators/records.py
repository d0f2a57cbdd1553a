"""The extract stage: convert typed telemetry to valid records, alarm records and hits.

All transformations are row-wise and work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import (
    all_alarm_numbers,
    flag_mask,
    has_alarm,
    mask_as_map,
    mask_of_map,
)
from fleet_alarms.functions.evaluation import prevent_inlining
from fleet_alarms.functions.validity import is_plausible_time
from fleet_alarms.model import ALARMS, DEFAULT_RULES, TrackingRules

PACKED_FLAGS = ("flag_bits", "flag_codes")


def filter_has_vin(telemetry: DataFrame) -> DataFrame:
    """Keep the records with a non-null `vin`. An empty string is accepted."""
    return telemetry.filter(F.col("vin").isNotNull())


def filter_plausible_time(
    telemetry: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the records with a plausible timestamp."""
    return telemetry.filter(is_plausible_time(rules))


def valid_records(
    telemetry: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the records with a `vin` and a plausible timestamp, and add the `alarm_mask` of the tracked alarms."""
    valid_df = filter_plausible_time(filter_has_vin(telemetry), rules)
    ignored_alarms = set(valid_df.columns) & set(ALARMS) - set(rules.alarms)
    return with_alarm_mask(
        valid_df.withColumns({name: F.lit(None).cast("int") for name in ignored_alarms})
    )


def with_alarm_mask(records: DataFrame) -> DataFrame:
    """Add `alarm_mask` if it is missing, derived from the `alarms` map if present and otherwise from the flags.

    Only a flag equal to 1 is active. Nulls, other codes and missing flag columns are inactive.
    """
    columns = records.columns
    if "alarm_mask" in columns:
        return records
    return records.withColumn(
        "alarm_mask",
        mask_of_map("alarms") if "alarms" in columns else flag_mask(columns),
    )


def with_active_alarms(records: DataFrame) -> DataFrame:
    """Replace the flag columns with `alarm_mask` and `alarms`, a map from each active alarm to 1.

    The two are equivalent; Spark prunes whichever one downstream stages do not read.
    """
    return (
        with_alarm_mask(records)
        .drop(*ALARMS)
        .withColumn("alarms", mask_as_map("alarm_mask"))
    )


def pack_flags(records: DataFrame) -> DataFrame:
    """Losslessly pack the flag columns into two columns that take far less space in a sort or shuffle.

    `flag_bits` holds the bitmasks of the flags equal to 1 and to 0. `flag_codes` lists all flags if any has
    another code, and is null otherwise. Two records have the same flags if and only if both columns match.
    """
    bits = F.shiftleft(flag_mask(value=0).cast("long"), len(ALARMS)).bitwiseOR(
        flag_mask()
    )
    has_other_code = (F.least(*ALARMS) < 0) | (F.greatest(*ALARMS) > 1)
    packed_cols = {
        "flag_bits": bits,
        "flag_codes": F.when(has_other_code, F.array(*ALARMS)),
    }
    return records.withColumns(packed_cols).drop(*ALARMS)


def unpack_flags(records: DataFrame) -> DataFrame:
    """Restore the flag columns packed by `pack_flags`. They become the last columns."""
    flag_cols = {
        name: F.expr(
            f"""CASE WHEN getbit(flag_bits, {len(ALARMS) + alarm_no}) = 1 THEN 0 WHEN getbit(flag_bits, {alarm_no}) = 1 THEN 1
                     ELSE flag_codes[{alarm_no}] END"""
        )
        for alarm_no, name in enumerate(ALARMS)
    }
    return records.withColumns(flag_cols).drop(*PACKED_FLAGS)


def filter_has_alarm(telemetry: DataFrame) -> DataFrame:
    """Keep the records with an active alarm, and add their `alarm_mask`."""
    # Prevent predicate pushdown: the filter would reference all 19 flags without skipping any row groups, and
    # over a source that renames its columns, as streams do, Spark would infer 2 ** 19 constraints from it.
    masked_df = with_alarm_mask(telemetry).withColumn(
        "alarm_mask", prevent_inlining(F.col("alarm_mask"))
    )
    return masked_df.filter(F.col("alarm_mask") != 0)


def extract_alarms(
    telemetry: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid records with at least one active alarm, in the schema of `with_active_alarms`."""
    return with_active_alarms(filter_has_alarm(valid_records(telemetry, rules)))


def explode_mask(
    df: DataFrame, mask_col: str = "alarm_mask", alarm_no_col: str = "alarm_no"
) -> DataFrame:
    """Explode each row into one row per alarm set in its bitmask, adding that alarm's number."""
    return df.withColumn(alarm_no_col, F.explode(all_alarm_numbers())).filter(
        has_alarm(mask_col, alarm_no_col)
    )


def explode_hits(records: DataFrame) -> DataFrame:
    """Return one row per record and active alarm, identified by `alarm_no`."""
    return explode_mask(with_alarm_mask(records).drop("alarms")).drop("alarm_mask")
