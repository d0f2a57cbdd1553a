"""Generate a small random fleet dataset rich in edge cases. All data, including the malformed text, is synthetic.

Time steps and delays are sampled at and around the thresholds that the jobs check. The data includes a
skewed VIN that is shared by several units and holds a third of the rows, a frozen clock, a stuck alarm
flag, a receiver clock that sometimes jumps backwards, and IDs that need all 64 bits.
"""

import json
import math
from datetime import UTC, datetime
from pathlib import Path
from random import Random

from fleet_alarms.model import (
    ALARMS,
    DAY_MS,
    DEFAULT_CUTOFF_TS,
    EARLIEST_TS,
    HOUR_MS,
    LATEST_TS,
    WEEK_MS,
)
from tests.builders import write_tables

SHARED_VIN = "SHARED"
VINS = (SHARED_VIN, "V1", "v1", "V1 ", "", "V2", "V3", "Vé4", "FROZEN", "STUCK")

_COMMON_ALARMS = (*ALARMS[:3], "alm_common_insulation", "alm_common_brk", ALARMS[-1])
_SHORT_STEPS = (0, 1, 5_000, 5_000, 5_000, 5_000, 5_000, 10_000, 14_999, 15_000, 15_001)
_LONG_STEPS = (
    30_000,
    60_000,
    60_001,
    300_000,
    885_000,
    900_000,
    900_001,
    HOUR_MS,
    DAY_MS,
)
_DELAYS = (0,) * 40 + (
    1,
    5_000,
    20_000,
    20_000,
    299_999,
    300_000,
    -299_999,
    -300_000,
    DAY_MS,
)
_EDGE_CASE_ODOMETERS = (None, None, 0.0, -999.0, 1e7, math.nan, math.inf, 0.0005)
_EDGE_CASE_FLAGS = (None, 2, -1)
_LOTS = ("L1", "L2", None)
_EDGE_CASE_TIMESTAMPS = (None, 0, -999, EARLIEST_TS, EARLIEST_TS + 1, LATEST_TS)


def write(output_dir: Path, seed: int) -> str:
    """Generate all input tables and write them to the output directory."""
    rng = Random(seed)
    records = generate_telemetry(rng)
    return write_tables(
        output_dir,
        telemetry=rng.sample(records, len(records)),
        telemetry_lines=[
            {**row, "raw_line": _generate_raw_line(rng, row)} for row in records
        ],
        obd_readings=_generate_readings(rng, records[:600]),
        archived_bundles=_generate_bundles(rng),
        saved_episodes=_generate_saved_episodes(rng, records),
        vehicles=[
            {
                "vin": vin,
                "model_name": rng.choice(["M1", "M2", None]),
                "battery_lot": rng.choice(_LOTS),
            }
            for vin in (*VINS[1:-1], "NEVER-SEEN")
        ],
        repair_visits=_generate_visits(rng, records),
        alarm_catalog=[
            {
                "event_name": name,
                "subsystem": ("battery", "drive")[i % 2],
                "severity": 1 + i % 3,
                "meaning": name,
            }
            for i, name in enumerate((*ALARMS[1:], "alm_vendor_tyre"))
        ],
    )


def generate_telemetry(rng: Random) -> list[dict]:
    """Generate the fleet's telemetry records in arrival order."""
    start_ts = DEFAULT_CUTOFF_TS - 400_000
    rows = [
        row
        for unit in range(5)
        for row in _generate_unit_records(
            rng, SHARED_VIN, start_ts, 200, 1000 + 3 * unit, 0.004
        )
    ]
    rows += [
        row
        for vin in VINS[1:8]
        for row in _generate_unit_records(rng, vin, start_ts - DAY_MS, 220, 9_950, 0.08)
    ]
    rows += [
        {**row, "ts": start_ts}
        for row in _generate_unit_records(rng, "FROZEN", start_ts, 300, 500, 0)
    ]
    for i, row in enumerate(
        _generate_unit_records(rng, "STUCK", start_ts, 160, 700, 0)
    ):
        ts = start_ts + i // 2 * HOUR_MS
        stuck_flag = 0 if i in (3, 80) else rng.choice([1] * 9 + [None])
        rows.append({**row, "ts": ts, "received_ts": ts, ALARMS[5]: stuck_flag})

    rows.sort(key=lambda row: row["received_ts"])
    for arrival_index, row in enumerate(rows):
        row["seq"] = (arrival_index - 1000) * 2**51 + arrival_index
        row["received_ts"] -= 2 * HOUR_MS * (rng.random() < 0.005)
        row["vin"] = None if rng.random() < 0.01 else row["vin"]
        row["ts"] = (
            rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.02 else row["ts"]
        )
    return rows


def _generate_unit_records(
    rng: Random,
    vin: str,
    ts: int,
    n_records: int,
    odometer: float,
    gap_probability: float,
) -> list[dict]:
    rows, active_alarms = [], set()
    for _ in range(n_records):
        ts += rng.choice(
            _LONG_STEPS if rng.random() < gap_probability else _SHORT_STEPS
        )
        ts -= ts % 5_000 * (rng.random() < 0.3)
        odometer += rng.choice((0, 0, 0, 0.25, 0.25, 0.5, 1, 2.25, -2.25, -0.25))
        active_alarms ^= {
            name
            for name in _COMMON_ALARMS
            if rng.random() < (0.2 if name in active_alarms else 0.05)
        }
        flags = {
            name: (
                rng.choice(_EDGE_CASE_FLAGS)
                if rng.random() < 0.04
                else int(name in active_alarms)
            )
            for name in ALARMS
        }
        if vin == "V3":
            flags = {name: flags[name] for name in ALARMS[:3]}
        veh_odo = (
            rng.choice(_EDGE_CASE_ODOMETERS)
            if rng.random() < 0.1 or vin == "v1"
            else float(odometer)
        )
        rows.append(
            {
                "vin": vin,
                "ts": ts,
                "received_ts": ts + rng.choice(_DELAYS),
                "veh_odo": veh_odo,
                **flags,
            }
        )
    return rows


def _generate_raw_line(rng: Random, row: dict) -> str:
    odometer = row["veh_odo"]
    flag_encodings = {1: (1, 1, "1", True, 1.0, 1.5), 0: (0, 0, "0", False, 0.0, "n/a")}
    fields = [
        ("vin", row["vin"]),
        ("ts", rng.choice((row["ts"], row["ts"], str(row["ts"])))),
        ("veh_odo", odometer if odometer is None or math.isfinite(odometer) else "--"),
        ("relay", {"vin": "OTHER", ALARMS[4]: 1}),
        *(
            (name, rng.choice(flag_encodings.get(row.get(name), [row.get(name)])))
            for name in _COMMON_ALARMS
        ),
    ]
    line = json.dumps(dict(rng.sample(fields, len(fields))))
    line = line.replace('"', "'") if rng.random() < 0.5 else line
    malformed_lines = (
        line[: len(line) // 2],
        line + line,
        "",
        "null",
        f"[{line}]",
        f" {line}\t",
        line.replace("vin", "VIN"),
    )
    return rng.choice(malformed_lines) if rng.random() < 0.05 else line


def _generate_readings(rng: Random, records: list[dict]) -> list[dict]:
    timestamp_formats = (
        "%Y-%m-%dT%H:%M:%S.%fZ",
        "%Y-%m-%dT%H:%M:%S-03:30",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M:%S 250",
    )
    edge_case_formats = (
        "%Y-%m-%d",
        "%H:%M:%S",
        "%Y-02-30 %H:%M:%S",
        "%Y-%m-%d %H:%M:%S.250",
        "",
    )
    edge_case_numbers = (
        None,
        "",
        " 12 ",
        "+7",
        "1e3",
        "60d",
        "NaN",
        "-Infinity",
        "1,5",
        "9007199254740993",
        "1e400",
    )

    def sample_number(*typical_values: str) -> str | None:
        return rng.choice(edge_case_numbers if rng.random() < 0.3 else typical_values)

    readings = [
        {
            "reading_id": reading_id,
            "vin": row["vin"],
            "sampled_at": datetime.fromtimestamp(
                row["received_ts"] / 1000, UTC
            ).strftime(
                rng.choice(
                    edge_case_formats if rng.random() < 0.1 else timestamp_formats
                )
            ),
            "odometer_km": sample_number("1234.5"),
            "pack_temp": sample_number("54.9", "55", "61.5"),
            "soc_pct": sample_number("-1", "0", "15", "16"),
            "energy_j": sample_number("9865152000"),
        }
        for reading_id, row in enumerate(records)
    ]
    return readings + rng.sample(readings, 50)


def _generate_bundles(rng: Random) -> list[dict]:
    def generate_update() -> dict | None:
        start_ts = rng.choice(
            (
                None,
                -999,
                *(DEFAULT_CUTOFF_TS + offset_ms for offset_ms in (-WEEK_MS, *range(9))),
            )
        )
        fields = {
            "event_name": rng.choice((None, *ALARMS[:3])),
            "start_ts": start_ts,
            "end_ts": rng.choice((None, -999, start_ts, DEFAULT_CUTOFF_TS + 5)),
            "status": rng.choice((None, -999, 0, 0, 1, 1, 2)),
            "event_type": 1,
            "start_mileage": rng.choice((None, -999.0, 12.5)),
        }
        return fields if rng.random() < 0.95 else None

    bundles = [
        {
            "bundle_seq": 7 * i,
            "vin": rng.choice(VINS[:3]),
            "updates": [generate_update() for _ in range(i % 4)] if i % 9 else None,
        }
        for i in range(400)
    ]
    return bundles + rng.sample(bundles, 40)


def _generate_saved_episodes(rng: Random, records: list[dict]) -> list[dict]:
    episodes = {}
    for row in rng.sample(records, 25):
        if row["vin"] is not None and row["ts"] is not None:
            name = rng.choice(_COMMON_ALARMS)
            end_ts = row["ts"] + rng.choice((0, 0, 1, -15_000, -15_001))
            start_ts = end_ts + rng.choice((-60_000, 5_000))
            episodes[row["vin"], name] = {
                "start_ts": start_ts,
                "end_ts": end_ts,
                "start_mileage": rng.choice((None, 1.5)),
            }
    return [
        {"vin": vin, "event_name": name, **episode}
        for (vin, name), episode in episodes.items()
    ]


def _generate_visits(rng: Random, records: list[dict]) -> list[dict]:
    visits = [
        {
            "vin": row["vin"],
            "visit_ts": row["ts"] and row["ts"] + rng.choice((0, 0, WEEK_MS, -WEEK_MS)),
            "subsystem": rng.choice(("battery", "battery", "drive", "brakes", None)),
        }
        for row in rng.sample(records, 80)
    ]
    return [
        {"visit_id": 3 * i, **visit} for i, visit in enumerate(visits + visits[:10])
    ]
