"""Tests for raw-line jobs with no SQL equivalent, checked against references built on Python's JSON parser."""

import json
import re
from contextlib import suppress
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from fleet_alarms import jobs
from fleet_alarms.model import ALARMS, EARLIEST_TS, LATEST_TS, PRODUCTION_RULES
from tests import by_hand
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(
    params=[
        "rough_dir",
        "sample_dir",
        pytest.param("large_sample_dir", marks=pytest.mark.slow),
    ]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_feed_lines(data_dir: str) -> list[dict]:
    return (
        pq.read_table(f"{data_dir}/telemetry_lines.parquet").sort_by("seq").to_pylist()
    )


def parse_line(line: str) -> dict | None:
    """Parse a line as a single JSON object, keeping numbers as strings. Return None on failure."""

    def to_double_quoted(literal: re.Match) -> str:
        escapes = {'"': '\\"', "\\'": "'"}
        return (
            '"'
            + re.sub(
                r'\\.|"',
                lambda match: escapes.get(match[0], match[0]),
                literal[0][1:-1],
            )
            + '"'
        )

    normalized = re.sub(
        r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'""", to_double_quoted, line
    )
    with suppress(ValueError):
        if isinstance(
            fields := json.loads(normalized, parse_int=str, parse_float=str), dict
        ):
            return fields
    return None


def number(value: object, target_type: type = int) -> int | float | None:
    with suppress(InvalidOperation):
        if isinstance(value, str) and Decimal(value).is_finite():
            return target_type(Decimal(value))
    return None


def coerce_fields(fields: dict) -> dict:
    flags = {
        name: value is True or number(value)
        for name, value in fields.items()
        if name.startswith("alm_")
    }
    return {"vin": fields.get("vin"), "ts": number(fields.get("ts")), **flags}


def is_in_range(ts: int) -> bool:
    return EARLIEST_TS < ts < LATEST_TS


def repair_line(line: str) -> tuple | None:
    """Return the applied repair labels and recovered values, or None if the line is unrecoverable."""
    candidates = [([], line)]
    if parse_line(line) is None:
        candidates = [
            (["spliced"], line[i:]) for i, char in enumerate(line) if char == "{"
        ]
        candidates += [
            (["cut"], line[:i] + "}") for i, char in enumerate(line) if char == ","
        ][::-1]
    labels, fields = next(
        (
            (fixes, parsed)
            for fixes, text in candidates
            if (parsed := parse_line(text)) is not None
        ),
        ([], {}),
    )
    record = coerce_fields(fields)
    vin, ts = record["vin"], record["ts"] or 0
    if vin is None:
        vin = fields.get("VIN")
        labels = [*labels, "renamed"]
    if not is_in_range(ts):
        ts, labels = (
            (ts * 1000, [*labels, "seconds"])
            if is_in_range(ts * 1000)
            else (ts // 1000, [*labels, "micros"])
        )
    if vin is None or not is_in_range(ts):
        return None
    n_alarms = sum(record.get(name) == 1 for name in ALARMS)
    return ",".join(labels), vin, ts, number(fields.get("veh_odo"), float), n_alarms


def test_quarantine_recovery_matches_reference(spark, data_dir):
    outcomes = {
        row["seq"]: repair_line(row["raw_line"]) or (None,) * 5
        for row in read_feed_lines(data_dir)
    }
    expected = [
        (seq, outcome[0] is not None, *outcome)
        for seq, outcome in outcomes.items()
        if outcome[0] != ""
    ]
    assert_same_rows(jobs.quarantine_recovery(spark, data_dir).collect(), expected)


def test_vendor_alarm_tracking_matches_reference(spark, data_dir):
    records = [
        row | coerce_fields(parse_line(row["raw_line"]) or {})
        for row in read_feed_lines(data_dir)
    ]
    expected = by_hand.track(
        records, PRODUCTION_RULES, clock=max(row["received_ts"] for row in records)
    )
    assert_same_rows(
        collect_sorted_rows(
            jobs.vendor_alarm_tracking(spark, data_dir), *by_hand.UPDATE_COLUMNS
        ),
        expected,
    )
