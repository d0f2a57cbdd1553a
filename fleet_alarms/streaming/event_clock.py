"""Clock skew tolerance and event-time watermarks for vehicle telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.functions.validity import is_within_clock_skew
from fleet_alarms.model import MINUTE_MS

# Event-time jobs only process records whose `ts` differs from `received_ts` by less than this.
MAX_SKEW_MS = 5 * MINUTE_MS


def format_interval(ms: int) -> str:
    """Format a duration in milliseconds as an interval string for watermarks and windows."""
    return f"{ms} milliseconds"


def with_event_time_watermark(
    records: DataFrame, max_skew_ms: int = MAX_SKEW_MS
) -> DataFrame:
    """Filter to records within the allowed clock skew and add a watermarked `event_time` column.

    One record may lead the receiver's clock by `max_skew_ms` and a later one lag by as much, so the
    watermark delay is twice the skew to ensure none are dropped as late. The filter also prevents
    a single far-future timestamp from evicting all state.
    """
    events = records.filter(is_within_clock_skew(max_skew_ms)).withColumn(
        "event_time", F.timestamp_millis("ts")
    )
    return events.withWatermark("event_time", format_interval(2 * max_skew_ms))
