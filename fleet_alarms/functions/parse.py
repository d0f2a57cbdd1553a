"""Strict parsers for numeric and timestamp strings. Each returns null for invalid input.

Spark's casts are more lenient than these formats (they trim whitespace, accept `inf`, and give a
time-only string today's date), and a failing cast is slow. Every cast is therefore guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_alarms.functions.render import double_as_decimal

DECIMAL_NUMBER = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"

_INTEGER = r"[+-]?\d+"
_DOUBLE = rf"\s*({DECIMAL_NUMBER}[dDfF]?|[+-]?(NaN|Infinity))\s*"

# Supported timestamp formats: ISO-8601, `yyyy-MM-dd HH:mm:ss` and `yyyy-MM-dd HH:mm:ss SSS`.
_DATE = r"\d{4}-\d{2}-\d{2}"
_CLOCK = r"\d{2}:\d{2}:\d{2}"
_ZONE = r"(Z|[+-]\d{2}:\d{2})"
_TIME_FORMATS = {
    "iso": rf"{_DATE}(T{_CLOCK}(\.\d{{1,9}})?{_ZONE}?)?",
    "seconds": rf"{_DATE} {_CLOCK}",
    "millis": rf"{_DATE} {_CLOCK} \d{{3}}",
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.when(matches(text, _INTEGER), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return F.when(matches(text, _INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a double, allowing an exponent, a `d` or `f` suffix, `NaN`, `Infinity` and surrounding whitespace."""
    return F.when(matches(text, _DOUBLE), text.try_cast("double"))


def parse_finite(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and surrounding whitespace."""
    value = text.try_cast("double")
    return F.when(
        matches(text, rf"\s*{DECIMAL_NUMBER}\s*") & (F.abs(value) < float("inf")), value
    )


def parse_decimal(text: Column) -> Column:
    """Parse a `decimal(38,18)` via a double. Digits beyond double precision are lost."""
    return double_as_decimal(parse_double(text), scale=18, whole_digits=20)


def detect_time_format(text: Column) -> Column:
    """Return the format name of a timestamp string: `iso`, `seconds` or `millis`."""
    return F.coalesce(
        *(
            F.when(matches(text, pattern), name)
            for name, pattern in _TIME_FORMATS.items()
        )
    )


def parse_instant(text: Column) -> Column:
    """Parse a valid timestamp in a supported format, floored to milliseconds. The time zone defaults to UTC."""
    with_time = F.regexp_replace(text, rf"^({_DATE})$", "$1T00:00:00")
    with_fraction = F.regexp_replace(with_time, r" (\d{3})$", ".$1")
    with_zone = F.concat(
        with_fraction, F.when(text.rlike(f"{_ZONE}$"), "").otherwise("Z")
    )
    instant = F.timestamp_millis(F.unix_millis(with_zone.try_cast("timestamp_ltz")))
    return F.when(matches(text, "|".join(_TIME_FORMATS.values())), instant)
