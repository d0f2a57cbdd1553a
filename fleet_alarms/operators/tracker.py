"""State transitions of the live tracker. A vehicle's alarm records are processed in arrival order, and each one

1. times out all open episodes, if it arrived more than the idle timeout after the previous record;
2. closes the episodes whose last hit is more than the gap before its `ts`;
3. extends the open episode of each of its active alarms, even backwards in time, or else opens one.

The rule is independent of the names and number of alarms. An open episode is represented by a placeholder record: its
last hit, with the receive time of the vehicle's last alarm record and the start time and mileage of its first hit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.model import CLOSED, DEFAULT_RULES, OPEN, TIMED_OUT, TrackingRules
from fleet_alarms.operators.arrivals import ArrivalRule, Slice, State, apply_rule
from fleet_alarms.operators.updates import build_change_log

# An idle timeout ends every episode, so it is modelled as a record with the maximum timestamp.
_MAX_TS = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TrackerRule(ArrivalRule):
    """Tracks episodes. An `announced` episode opened before its slice; an open one may continue after it."""

    rules: TrackingRules = DEFAULT_RULES

    output_schema = (
        "vin STRING, event_name STRING, start_ts BIGINT, start_mileage DOUBLE, open_seq BIGINT, announced BOOLEAN, "
        "end_ts BIGINT, status INT, trigger_ts BIGINT, trigger_seq BIGINT"
    )
    remembered = ("start_ts", "open_seq")

    def summarize(self, records: Slice) -> list[dict]:
        """Summarize each vehicle's arrival times, maximum closing time (`reach`) and episodes left open (`tails`).

        An episode opened by its alarm's first hit continues a carried-over one whose deadline is at least its `head`.
        """
        hits = records.hits
        closing_ts = self._closing_times(records)
        first_hits, last_hits, stop_idx = self._episodes(records, closing_ts)
        first_hits, last_hits, stop_idx = (
            indices[hits.is_last[last_hits]]
            for indices in (first_hits, last_hits, stop_idx)
        )
        vehicle_starts = np.flatnonzero(records.new_vehicle)
        closing_ts[vehicle_starts] = records.ts[vehicle_starts]

        open_idx = hits.places[first_hits]
        prefix_starts = vehicle_starts[np.cumsum(records.new_vehicle)[open_idx] - 1]
        prefix_maxima = _range_maxima(closing_ts, prefix_starts, open_idx + 1)
        last_episodes = pa.table(
            {
                "ts": records.ts[hits.places[last_hits]],
                "start_ts": records.ts[open_idx],
                "open_seq": records.records["seq"].take(open_idx),
                "veh_odo": records.records["veh_odo"].take(open_idx),
                "head": np.where(hits.is_first[first_hits], prefix_maxima, _MAX_TS),
            }
        )
        open_mask = np.r_[records.new_vehicle, True][stop_idx]
        open_episodes = (
            episode if is_open else None
            for episode, is_open in zip(last_episodes.to_pylist(), open_mask)
        )
        received_ts = records.records["received_ts"].to_numpy()
        vehicle_ends = np.r_[vehicle_starts[1:], len(records.ts)]
        columns = (
            received_ts[vehicle_starts],
            received_ts[vehicle_ends - 1],
            _range_maxima(closing_ts, vehicle_starts, vehicle_ends),
        )
        rows = zip(
            *(column.tolist() for column in columns),
            records.by_vehicle_and_name(open_episodes),
            strict=True
        )
        return [
            dict(zip(("first_received", "last_received", "reach", "tails"), row))
            for row in rows
        ]

    def advance(self, state: State, summary: dict) -> State:
        """Apply a summary to the state and return the episodes that are open afterwards."""
        if state and summary["first_received"] > self.expiry(state):
            state = {}
        deadlines = {
            name: episode["ts"] + self.rules.gap_ms for name, episode in state.items()
        }
        open_episodes = {
            name: state[name]
            for name, deadline in deadlines.items()
            if summary["reach"] <= deadline
        }
        for name, last_episode in summary["tails"].items():
            open_episodes.pop(name, None)
            if last_episode:
                continues_episode = last_episode.pop("head") <= deadlines.get(
                    name, -_MAX_TS
                )
                open_episodes[name] = (
                    {**state[name], "ts": last_episode["ts"]}
                    if continues_episode
                    else last_episode
                )
        return {
            name: {**episode, "received_ts": summary["last_received"]}
            for name, episode in open_episodes.items()
        }

    def replay(self, records: Slice) -> dict:
        """Return every episode overlapping the slice. Unless closed, its `trigger_ts` is when the idle timeout expires."""
        closing_ts = self._closing_times(records)
        first_hits, last_hits, stop_idx = self._episodes(records, closing_ts)
        first_records = records.records.drop_columns("alarms").take(
            records.hits.places[first_hits]
        )
        open_mask = np.r_[records.new_vehicle, True][stop_idx]
        status = np.select(
            [open_mask, closing_ts[stop_idx] == _MAX_TS], [OPEN, TIMED_OUT], CLOSED
        )
        expiry_ts = (
            records.records["received_ts"].to_numpy()[stop_idx - 1] + self.rules.idle_ms
        )
        return {
            "vin": first_records["vin"],
            "event_name": records.hits.names.take(first_hits),
            "start_ts": pc.coalesce(first_records["start_ts"], first_records["ts"]),
            "start_mileage": first_records["veh_odo"],
            "open_seq": pc.coalesce(first_records["open_seq"], first_records["seq"]),
            "announced": first_records["seq"].is_null(),
            "end_ts": records.ts[records.hits.places[last_hits]],
            "status": status,
            "trigger_ts": np.where(status == CLOSED, closing_ts[stop_idx], expiry_ts),
            "trigger_seq": records.records["seq"].take(
                pa.array(stop_idx, mask=status != CLOSED)
            ),
        }

    def expiry(self, state: State) -> int:
        """Return the time at which the vehicle's idle timeout expires."""
        return next(iter(state.values()))["received_ts"] + self.rules.idle_ms

    def _closing_times(self, records: Slice) -> np.ndarray:
        """Return each record's timestamp to compare with episode deadlines, plus a sentinel that ends all episodes."""
        follows_timeout = np.r_[
            False,
            np.diff(records.records["received_ts"].to_numpy()) > self.rules.idle_ms,
        ]
        event_ts = np.where(records.is_stand_in, -_MAX_TS, records.ts)
        return np.r_[
            np.where(records.new_vehicle | follows_timeout, _MAX_TS, event_ts), _MAX_TS
        ]

    def _episodes(
        self, records: Slice, closing_ts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of each episode's first hit, its last hit and the record that ends it.

        A hit is the last of its episode if a record exceeds its deadline at or before the alarm's next hit.
        """
        hits = records.hits
        stop_idx = _find_next_greater(closing_ts, records.ts + self.rules.gap_ms)[
            hits.places
        ]
        last_hits = np.flatnonzero(
            hits.is_last | (stop_idx <= np.roll(hits.places, -1))
        )
        return np.r_[0, last_hits[:-1] + 1], last_hits, stop_idx[last_hits]


def track_arrivals(
    records: DataFrame,
    rules: TrackingRules = DEFAULT_RULES,
    clock: Column | None = None,
) -> DataFrame:
    """Tracking stage: build the change log by replaying a table of alarm records in arrival order.

    If `clock`, the receiver's final time, is given, vehicles that are idle by then time out.
    """
    has_expired = F.lit(False) if clock is None else clock > F.col("trigger_ts")
    return build_tracker_updates(apply_rule(records, TrackerRule(rules)), has_expired)


def build_tracker_updates(episodes: DataFrame, has_expired: Column) -> DataFrame:
    """Build the change log of tracked episodes, marking `released` ones as timed out if they have expired."""
    status = F.when(F.col("released") & has_expired, TIMED_OUT).otherwise(
        F.col("status")
    )
    return build_change_log(episodes.withColumn("status", status), F.col("announced"))


def _find_next_greater(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each threshold, find the first later index with a greater value. The last value must exceed all thresholds."""
    indices = np.arange(1, len(values))
    sparse_table = [values]
    # Level `n` holds the maximum of the `2 ** n` values starting at each index.
    while (sparse_table[-1][1:] <= thresholds).any():
        shifted_idx = np.minimum(
            np.arange(len(values)) + (1 << len(sparse_table) - 1), len(values) - 1
        )
        sparse_table.append(np.maximum(sparse_table[-1], sparse_table[-1][shifted_idx]))
    for level in reversed(range(len(sparse_table) - 1)):
        indices += (sparse_table[level][indices] <= thresholds) * (1 << level)
    return indices


def _range_maxima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the maximum of each range `[start, end)`. Ranges must be non-empty and exclude the last value."""
    order = np.argsort(starts, kind="stable")
    maxima = np.empty_like(values, shape=len(starts))
    maxima[order] = np.maximum.reduceat(
        values, np.column_stack([starts, ends])[order].ravel()
    )[::2]
    return maxima
