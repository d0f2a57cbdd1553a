"""Domain terms, constants and tracking rules shared by all jobs.

A *record* is one telemetry row, and a *hit* is one of its alarm flags that equals 1. An
*episode* is a session of hits for one alarm on one vehicle, with consecutive hits at most a *gap*
apart. A *run* is a session of all of a vehicle's hits, ending once it has had none for the *idle time*.
All times are epoch milliseconds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The alarm flags of the telemetry feed, in column order. An alarm's position is its `alarm_no`.
ALARMS = (
    "alm_common_temp_diff",
    "alm_common_temp_high",
    "alm_common_esd_high",
    "alm_common_esd_low",
    "alm_common_soc_low",
    "alm_common_sc_high",
    "alm_common_sc_low",
    "alm_common_soc_high",
    "alm_common_soc_hop",
    "alm_common_esd_unmatch",
    "alm_common_sc_consistency",
    "alm_common_insulation",
    "alm_common_dcdc_temp",
    "alm_common_brk",
    "alm_common_dcdc_st",
    "alm_common_dmc_temp",
    "alm_common_hvil_st",
    "alm_common_dm_temp",
    "alm_common_esd_charge_over",
)

# Episode update status codes, and the event type set on every update.
CLOSED = 0
OPEN = 1
TIMED_OUT = 2
EVENT_TYPE = 1

# Default exclusive bounds for a valid vehicle timestamp (years 2000 and 2286).
EARLIEST_TS = 956_678_797_000
LATEST_TS = 10_000_000_000_000

# Start of the year 9999, the upper bound for timestamps that can be formatted as dates.
END_OF_CALENDAR = 253_370_764_800_000

# An odometer reading is valid only if it is strictly between 0 and this value.
MAX_ODOMETER_KM = 10_000_000


@dataclass(frozen=True)
class TrackingRules:
    """Configuration for filtering hits and ending episodes.

    Attributes:
        gap_ms: Maximum gap between consecutive hits of one episode (inclusive).
        idle_ms: Maximum time without any hit before a vehicle's open episodes time out.
        alarms: The alarm flags to track, a subset of `ALARMS`.
        earliest_ts: Exclusive lower bound for a valid record timestamp.
        latest_ts: Exclusive upper bound for a valid record timestamp.
    """

    gap_ms: int = 15 * SECOND_MS
    idle_ms: int = 15 * MINUTE_MS
    alarms: Sequence[str] = ALARMS
    earliest_ts: int = EARLIEST_TS
    latest_ts: int = LATEST_TS

    def __post_init__(self) -> None:
        if not 0 < self.gap_ms <= self.idle_ms:
            raise ValueError(
                f"need 0 < gap_ms <= idle_ms, got {self.gap_ms} and {self.idle_ms}"
            )
        if unknown := sorted(set(self.alarms) - set(ALARMS)):
            raise ValueError(
                f"no such flags: {unknown}; only the live tracker follows alarms of any name"
            )
        if not 0 <= self.earliest_ts < self.latest_ts <= END_OF_CALENDAR:
            raise ValueError(f"need 0 <= earliest_ts < latest_ts <= {END_OF_CALENDAR}")


DEFAULT_RULES = TrackingRules()
PRODUCTION_RULES = TrackingRules(gap_ms=30 * SECOND_MS)

# Default cutoff between historical and new data: 2025-03-17T00:00Z.
DEFAULT_CUTOFF_TS = 1_742_169_600_000
