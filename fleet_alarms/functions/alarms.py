"""Encode sets of alarms as bitmasks.

Bit `n` of a mask represents `ALARMS[n]`. A single integer is shuffled instead of 19 flag
columns or a map of names, and sets are merged with `bit_or`. The per-alarm expressions are
generated as SQL strings, so these functions take column names.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_alarms.model import ALARMS


def all_alarms() -> Column:
    """Return an array of all alarm names, indexed by `alarm_no`."""
    return F.expr("array({})".format(", ".join(f"'{name}'" for name in ALARMS)))


def all_alarm_numbers() -> Column:
    """Return an array of all `alarm_no` values."""
    return F.expr(f"sequence(0, {len(ALARMS) - 1})")


def alarm_name(alarm_no_col: str) -> Column:
    """Look up an alarm's name by number."""
    return all_alarms()[F.col(alarm_no_col)]


def alarm_number(event_name: Column) -> Column:
    """Look up an alarm's number by name, returning null if the name is not in `ALARMS`."""
    return (F.nullif(F.array_position(all_alarms(), event_name), F.lit(0)) - 1).cast(
        "int"
    )


def alarm_bit(alarm_no_col: str) -> Column:
    """Return a bitmask with only the given alarm's bit set."""
    return F.expr(f"shiftleft(1, {alarm_no_col})")


def has_alarm(mask_col: str, alarm_no_col: str) -> Column:
    """Check whether the given alarm's bit is set in the mask."""
    return F.expr(f"getbit({mask_col}, {alarm_no_col}) = 1")


def flag_mask(columns: Collection[str] = ALARMS, value: int | None = 1) -> Column:
    """Build a bitmask of the flags in `columns` that equal `value`, or are null if `value` is None."""
    predicate = "IS NULL" if value is None else f"= {value}"
    bit_exprs = [
        f"if({name} {predicate}, {1 << i}, 0)"
        for i, name in enumerate(ALARMS)
        if name in columns
    ]
    return F.expr(" | ".join(bit_exprs) or "0")


def mask_of_map(alarms_col: str) -> Column:
    """Build a bitmask of the map keys whose value is 1. An unknown active alarm fails the job."""
    bit_exprs = [
        f"if({alarms_col}['{name}'] = 1, {1 << i}, 0)" for i, name in enumerate(ALARMS)
    ]
    unknown_alarm = F.get(F.array_except(active_names(alarms_col), all_alarms()), 0)
    error_message = F.format_string(
        "unknown alarm %s; only the live tracker follows alarms of any name",
        unknown_alarm,
    )
    return F.when(unknown_alarm.isNull(), F.expr(" | ".join(bit_exprs))).otherwise(
        F.raise_error(error_message)
    )


def active_names(alarms_col: str) -> Column:
    """Return the alarm names whose value in the map is 1."""
    return F.map_keys(F.map_filter(alarms_col, lambda _, value: value == 1))


def mask_as_map(mask_col: str) -> Column:
    """Convert a bitmask to a map from each active alarm's name to 1."""
    names = F.filter(all_alarms(), lambda _, i: F.getbit(mask_col, i) == 1)
    return F.map_from_arrays(names, F.array_repeat(F.lit(1), F.bit_count(mask_col)))


def mask_as_text(mask_col: str, order: Sequence[str] = ALARMS) -> Column:
    """Format a bitmask as comma-separated alarm names in the given order."""
    names_sql = ", ".join(
        f"if(getbit({mask_col}, {ALARMS.index(name)}) = 1, '{name}', NULL)"
        for name in order
    )
    return F.expr(f"concat_ws(',', {names_sql})")
