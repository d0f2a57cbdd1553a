"""Format typed values as strings that round-trip to the same value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_alarms.model import SECOND_MS

# Decimals with up to this many significant digits round-trip through a double without loss.
_EXACT_DIGITS = 15


def double_text(value: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as `12.0`, `4.25E8` or `NaN`.

    Java before version 19 prints some large and small doubles with extra digits, e.g. 2.0E23 as
    1.9999999999999998E23. Long results in scientific notation are therefore retried with fewer digits.
    """
    text = value.cast("string")
    candidates = [
        _rounded_if_exact(value, digits)
        for digits in (_EXACT_DIGITS, _EXACT_DIGITS + 1, _EXACT_DIGITS + 2)
    ]
    is_long_scientific = (F.length(text) > _EXACT_DIGITS) & text.contains("E")
    return F.when(is_long_scientific, F.coalesce(*candidates, text)).otherwise(text)


def _rounded_if_exact(value: Column, digits: int) -> Column:
    padded = F.format_string(f"%.{digits - 1}E", value)
    text = F.regexp_replace(padded, r"(\.\d+?)0*E\+?(-?)0*(\d+)", "$1E$2$3")
    return F.when(text.cast("double") == value, text)


def double_as_decimal(value: Column, scale: int, whole_digits: int) -> Column:
    """Cast a double's shortest representation to a decimal, rounded half up to `scale` places.

    Returns null for NaN, infinities and magnitudes of `10 ** whole_digits` or more.
    """
    in_range = F.abs(value) < float(10**whole_digits)
    return F.when(in_range, double_text(value).try_cast(f"decimal(38,{scale})"))


def instant_text(ts: Column) -> Column:
    """Format epoch milliseconds in UTC, e.g. `2025-03-04T10:54:01.000Z`, regardless of the session time zone."""
    millis = F.pmod(ts, F.lit(SECOND_MS))
    truncated_ts = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL 1 MILLISECOND"
    ) * (ts - millis)
    iso_datetime = F.replace(truncated_ts.cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(
        iso_datetime, F.lit("."), F.lpad(millis.cast("string"), 3, "0"), F.lit("Z")
    )
