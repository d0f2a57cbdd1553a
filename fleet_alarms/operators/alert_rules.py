"""Rules that decide whether a hit raises an alert, based on earlier hits for the same vehicle and alarm."""

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np

from fleet_alarms.operators.arrivals import ArrivalRule, Slice, State


@dataclass(frozen=True)
class OpeningRule(ArrivalRule):
    """Alert on the first hit, and on any hit whose timestamp is more than `gap_ms` after the previous arrival's."""

    gap_ms: int

    output_schema = "seq BIGINT, event_name STRING, vin STRING, start_ts BIGINT, start_mileage DOUBLE"

    def summarize(self, records: Slice) -> list[dict]:
        """Return the timestamp of the last hit to arrive for each vehicle and alarm."""
        last_ts = records.ts[records.hits.places[records.hits.is_last]]
        return records.by_vehicle_and_name({"ts": ts} for ts in last_ts.tolist())

    def advance(self, state: State, summary: dict) -> State:
        """Upsert each alarm's last hit into the state."""
        return state | summary

    def replay(self, records: Slice) -> dict:
        """Return the hits that open an episode."""
        hits = records.hits
        is_first_or_after_gap = hits.is_first | (
            np.diff(records.ts[hits.places], prepend=0) > self.gap_ms
        )
        is_opening = is_first_or_after_gap & ~records.is_stand_in[hits.places]
        opening_rows = records.records.take(hits.places[is_opening])
        return {
            "seq": opening_rows["seq"],
            "event_name": hits.names.filter(is_opening),
            "vin": opening_rows["vin"],
            "start_ts": opening_rows["ts"],
            "start_mileage": opening_rows["veh_odo"],
        }


@dataclass(frozen=True)
class LongEpisodeRule(ArrivalRule):
    """Alert on the hit at which an episode's duration reaches `long_ms`.

    Only *in-order* hits (newer than all previous hits) count, so late and duplicate hits are ignored. The state row
    represents the latest episode by its last hit; its `n_hits` is only accurate until the episode has alerted.
    """

    gap_ms: int
    long_ms: int

    output_schema = "vin STRING, event_name STRING, start_ts BIGINT, alert_ts BIGINT, alert_seq BIGINT, n_hits BIGINT"
    remembered = ("start_ts", "n_hits")

    def summarize(self, records: Slice) -> list[dict]:
        """Return the start of each alarm's last episode and the hit timestamps in its final `long_ms`."""
        hit_indices, ts, start_indices = self._fresh_hits(records)
        last_episodes = []
        for last_index in np.flatnonzero(
            np.r_[records.hits.is_first[hit_indices][1:], True]
        ):
            timestamps = ts[start_indices[last_index] : last_index + 1]
            last_episodes.append(
                (
                    int(timestamps[0]),
                    timestamps[timestamps >= timestamps[-1] - self.long_ms].tolist(),
                )
            )
        return records.by_vehicle_and_name(last_episodes)

    def advance(self, state: State, summary: dict) -> State:
        """Replace each alarm's stored episode, or extend it if the summarized episode starts within the gap."""
        state = dict(state)
        for name, (start_ts, timestamps) in summary.items():
            previous = state.get(name)
            if previous is None or start_ts > previous["ts"] + self.gap_ms:
                state[name] = {
                    "ts": timestamps[-1],
                    "start_ts": start_ts,
                    "n_hits": len(timestamps),
                }
            elif timestamps[-1] > previous["ts"]:
                n_new_hits = len(timestamps) - bisect_right(timestamps, previous["ts"])
                state[name] = {
                    **previous,
                    "ts": timestamps[-1],
                    "n_hits": previous["n_hits"] + n_new_hits,
                }
        return state

    def replay(self, records: Slice) -> dict:
        """Return the hits at which an episode first reaches `long_ms`."""
        hit_indices, ts, start_indices = self._fresh_hits(records)
        rows = records.records.take(records.hits.places[hit_indices])
        start_ts = rows["start_ts"].fill_null(rows["ts"]).to_numpy()[start_indices]
        n_hits = (
            rows["n_hits"].fill_null(1).to_numpy()[start_indices]
            + np.arange(len(ts))
            - start_indices
        )
        is_long = ts >= start_ts + self.long_ms
        is_alert = is_long & ~np.roll(is_long, 1) & (start_indices < np.arange(len(ts)))
        return {
            "vin": rows["vin"].filter(is_alert),
            "event_name": records.hits.names.take(hit_indices[is_alert]),
            "start_ts": start_ts[is_alert],
            "alert_ts": ts[is_alert],
            "alert_seq": rows["seq"].filter(is_alert),
            "n_hits": n_hits[is_alert],
        }

    def _fresh_hits(self, records: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the in-order hits' indices and timestamps, and the index among them of each one's episode start."""
        hits = records.hits
        ts = records.ts[hits.places]
        # Offset the ranks for each (vehicle, alarm) group so that a single running maximum covers all groups.
        ranks = (
            np.cumsum(hits.is_first) * len(ts) + np.unique(ts, return_inverse=True)[1]
        )
        hit_indices = np.flatnonzero(np.diff(np.maximum.accumulate(ranks), prepend=-1))
        is_opening = hits.is_first[hit_indices] | (
            np.diff(ts[hit_indices], prepend=0) > self.gap_ms
        )
        return (
            hit_indices,
            ts[hit_indices],
            np.flatnonzero(is_opening)[np.cumsum(is_opening) - 1],
        )
