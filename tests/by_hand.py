"""Pure-Python reference implementation of the tracker, used to validate the distributed versions."""

from collections.abc import Iterable, Mapping

from fleet_alarms.model import (
    CLOSED,
    DEFAULT_RULES,
    EARLIEST_TS,
    LATEST_TS,
    OPEN,
    TIMED_OUT,
    TrackingRules,
)

UPDATE_COLUMNS = (
    "vin",
    "event_name",
    "start_ts",
    "end_ts",
    "status",
    "open_seq",
    "trigger_seq",
)


def track(
    records: Iterable[Mapping],
    rules: TrackingRules = DEFAULT_RULES,
    clock: int | None = None,
) -> list[tuple]:
    """Return `UPDATE_COLUMNS` tuples for records in input order. With a `clock`, idle vehicles time out at the end."""
    updates, open_episodes, last_received = [], {}, {}

    def close_episodes(
        vin: str,
        status: int,
        trigger_seq: int | None = None,
        before_ts: float = float("inf"),
    ) -> None:
        for name, (start_ts, end_ts, open_seq) in list(open_episodes[vin].items()):
            if end_ts < before_ts:
                updates.append(
                    (vin, name, start_ts, end_ts, status, open_seq, trigger_seq)
                )
                del open_episodes[vin][name]

    for row in records:
        vin, ts, seq = row["vin"], row["ts"], row["seq"]
        alarms = [
            name for name, flag in row.items() if name.startswith("alm_") and flag == 1
        ]
        if vin is None or not EARLIEST_TS < (ts or 0) < LATEST_TS or not alarms:
            continue
        episodes = open_episodes.setdefault(vin, {})
        if (
            vin in last_received
            and row["received_ts"] - last_received[vin] > rules.idle_ms
        ):
            close_episodes(vin, TIMED_OUT)
        close_episodes(vin, CLOSED, seq, before_ts=ts - rules.gap_ms)
        for name in alarms:
            if name not in episodes:
                updates.append((vin, name, ts, ts, OPEN, seq, seq))
            start_ts, _, open_seq = episodes.get(name, (ts, ts, seq))
            episodes[name] = (start_ts, ts, open_seq)
        last_received[vin] = row["received_ts"]

    for vin, received_ts in last_received.items():
        if clock is not None and clock - received_ts > rules.idle_ms:
            close_episodes(vin, TIMED_OUT)
    return updates
