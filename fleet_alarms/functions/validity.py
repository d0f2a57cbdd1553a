"""Validity checks for timestamps and odometer readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_alarms.model import DEFAULT_RULES, HOUR_MS, MAX_ODOMETER_KM, TrackingRules

MAX_SPEED_KMH = 250
ODOMETER_TOLERANCE_KM = 1


def is_plausible_time(
    rules: TrackingRules = DEFAULT_RULES, ts: Column | None = None
) -> Column:
    """Check whether a timestamp (the `ts` column by default) is strictly within the valid range."""
    ts = F.col("ts") if ts is None else ts
    return (ts > rules.earliest_ts) & (ts < rules.latest_ts)


def is_within_clock_skew(max_skew_ms: int) -> Column:
    """Check whether `ts` and `received_ts` differ by less than `max_skew_ms` in either direction."""
    ts = F.col("ts")
    received_ts = F.col("received_ts")
    return (ts > received_ts - max_skew_ms) & (ts < received_ts + max_skew_ms)


def is_valid_odometer(odometer_col: str = "veh_odo") -> Column:
    """Check whether an odometer value is a real reading rather than a placeholder or NaN."""
    return (F.col(odometer_col) > 0) & (F.col(odometer_col) < MAX_ODOMETER_KM)


def max_odometer_increase_km(elapsed_ms: Column) -> Column:
    """Return the maximum plausible odometer increase over the elapsed time."""
    return ODOMETER_TOLERANCE_KM + MAX_SPEED_KMH * elapsed_ms / HOUR_MS
