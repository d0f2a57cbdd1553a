"""Calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_alarms.model import DAY_MS


def period_no(ts: Column | str, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and `ts`."""
    return F.floor((F.col(ts) if isinstance(ts, str) else ts) / period_ms)


def period_start(ts: Column | str, period_ms: int) -> Column:
    """Return the start of the period containing `ts`."""
    return period_no(ts, period_ms) * period_ms


def periods_between(
    first_ts: Column | str, last_ts: Column | str, period_ms: int
) -> Column:
    """Return an array of the period numbers covering `first_ts` through `last_ts`, inclusive."""
    return F.sequence(period_no(first_ts, period_ms), period_no(last_ts, period_ms))


def date_of_day(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_of_day(period_no(ts, DAY_MS))
