"""Example-based tests for episode open, close and timeout updates."""

import inspect

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleet_alarms import jobs
from fleet_alarms.model import ALARMS, CLOSED, OPEN, TIMED_OUT, TrackingRules
from fleet_alarms.operators.endings import ended_episodes, with_status
from fleet_alarms.operators.episodes import build_episodes, episodes_from_telemetry
from fleet_alarms.operators.numbering import build_arrival_episodes
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.stages import PipelineStages
from fleet_alarms.operators.tracker import track_arrivals
from fleet_alarms.operators.updates import build_updates, bundle_updates
from fleet_alarms.sources.tables import read_telemetry
from tests import by_hand
from tests.builders import T0, A, B, C, make_lines_df, make_record, make_telemetry_df
from tests.compare import assert_same_rows, collect_sorted_rows

# Demo feed: one vehicle, one record every five seconds, and three flag patterns that repeat every twelve records.
DEMO_PATTERNS = {A: "011000100010", B: "111110010001", C: "101101001101"}

# Expected demo bundles by record index. Each update is (alarm, first record index, last record index, status).
DEMO_BUNDLES = {
    0: [(B, 0, 0, OPEN), (C, 0, 0, OPEN)],
    1: [(A, 1, 1, OPEN)],
    6: [(A, 1, 2, CLOSED), (A, 6, 6, OPEN)],
    10: [(A, 6, 6, CLOSED), (A, 10, 10, OPEN)],
    11: [(B, 0, 7, CLOSED), (B, 11, 11, OPEN)],
    18: [(A, 10, 14, CLOSED), (A, 18, 18, OPEN)],
    22: [(A, 18, 18, CLOSED), (A, 22, 22, OPEN)],
    23: [(B, 11, 19, CLOSED), (B, 23, 23, OPEN)],
    30: [(A, 22, 26, CLOSED), (A, 30, 30, OPEN)],
    34: [(A, 30, 30, CLOSED), (A, 34, 34, OPEN)],
    35: [(B, 23, 31, CLOSED), (B, 35, 35, OPEN)],
    42: [(A, 34, 38, CLOSED), (A, 42, 42, OPEN)],
    46: [(A, 42, 42, CLOSED), (A, 46, 46, OPEN)],
    47: [(B, 35, 43, CLOSED), (B, 47, 47, OPEN)],
}


@pytest.mark.parametrize("track", [build_updates, track_arrivals])
def test_demo_feed_produces_expected_bundles(spark, track):
    def make_line(seq: int) -> str:
        flags = {
            name: int(pattern[seq % 12]) for name, pattern in DEMO_PATTERNS.items()
        }
        return str({"vin": "V1", "ts": T0 + 5000 * seq, "veh_odo": seq, **flags})

    bundles = bundle_updates(
        PipelineStages(track=track)(make_lines_df(spark, *map(make_line, range(48))))
    ).collect()

    assert DEMO_BUNDLES == {
        bundle.trigger_seq: [
            (u.event_name, (u.start_ts - T0) / 5000, (u.end_ts - T0) / 5000, u.status)
            for u in bundle.updates
        ]
        for bundle in bundles
    }
    for update in (update for bundle in bundles for update in bundle.updates):
        assert (update.vin, update.event_type, update.start_mileage) == (
            "V1",
            1,
            (update.start_ts - T0) / 5000,
        )


# Input records and their expected updates as (alarm, start, end, status, trigger time).
EXAMPLES = {
    "a step of exactly the gap extends": (
        [make_record(0, A), make_record(15_000, A), make_record(30_001, A)],
        [
            (A, 0, 0, OPEN, 0),
            (A, 0, 15_000, CLOSED, 30_001),
            (A, 30_001, 30_001, OPEN, 30_001),
        ],
    ),
    "another alarm closes, once": (
        [make_record(0, A), make_record(16_000, B), make_record(20_000, B)],
        [
            (A, 0, 0, OPEN, 0),
            (A, 0, 0, CLOSED, 16_000),
            (B, 16_000, 16_000, OPEN, 16_000),
        ],
    ),
    "only open episodes time out": (
        [make_record(0, A), make_record(16_000, B), make_record(916_001, C, vin="V2")],
        [
            (A, 0, 0, OPEN, 0),
            (A, 0, 0, CLOSED, 16_000),
            (B, 16_000, 16_000, OPEN, 16_000),
            (B, 16_000, 16_000, TIMED_OUT, 916_000),
            (C, 916_001, 916_001, OPEN, 916_001),
        ],
    ),
    "a silence of exactly the idle time still closes": (
        [make_record(0, A), make_record(900_000, A)],
        [
            (A, 0, 0, OPEN, 0),
            (A, 0, 0, CLOSED, 900_000),
            (A, 900_000, 900_000, OPEN, 900_000),
        ],
    ),
    "alarm-free records end nothing": (
        [
            make_record(0, A),
            make_record(5_000),
            make_record(10_000, A),
            make_record(2_000_000),
        ],
        [(A, 0, 0, OPEN, 0)],
    ),
    "vehicles do not close each other's episodes": (
        [make_record(0, A), make_record(20_000, A, vin="v1")],
        [(A, 0, 0, OPEN, 0), (A, 20_000, 20_000, OPEN, 20_000)],
    ),
}


@pytest.mark.parametrize(("records", "expected"), EXAMPLES.values(), ids=EXAMPLES)
def test_records_produce_expected_updates(spark, records, expected):
    updates = build_updates(
        extract_alarms(make_telemetry_df(spark, *records))
    ).collect()
    actual = [
        (u.event_name, u.start_ts - T0, u.end_ts - T0, u.status, u.trigger_ts - T0)
        for u in updates
    ]
    assert_same_rows(actual, expected)


def test_one_record_can_open_every_alarm(spark):
    (bundle,) = bundle_updates(
        build_updates(extract_alarms(make_telemetry_df(spark, make_record(0, *ALARMS))))
    ).collect()
    assert tuple(update.event_name for update in bundle.updates) == ALARMS


def test_late_hit_is_sorted_by_event_time_but_overwrites_end_in_arrival_order(spark):
    alarms_df = extract_alarms(
        make_telemetry_df(
            spark, make_record(10_000, A), make_record(0, A), make_record(16_000, A)
        )
    )
    assert collect_sorted_rows(
        build_episodes(alarms_df), "start_ts", "duration_ms"
    ) == [(T0, 16_000)]
    arrival_episodes_df = build_arrival_episodes(alarms_df)
    assert collect_sorted_rows(arrival_episodes_df, "start_ts", "duration_ms") == [
        (T0 + 10_000, -10_000),
        (T0 + 16_000, 0),
    ]


def test_start_mileage_uses_first_arrival_or_minimum_without_seq(spark):
    telemetry_df = make_telemetry_df(
        spark,
        *(make_record(0, A, odo=odo) for odo in (None, 9.0, 7.0)),
        make_record(1, A, odo=1.0),
    )
    assert collect_sorted_rows(
        episodes_from_telemetry(telemetry_df), "start_mileage"
    ) == [(None,)]
    assert collect_sorted_rows(
        episodes_from_telemetry(telemetry_df.drop("seq")), "start_mileage"
    ) == [(7.0,)]


def test_extract_alarms_builds_map_and_treats_missing_flags_as_inactive(spark):
    partial_schema_df = make_telemetry_df(
        spark, {**make_record(0, A, C), B: 2}, make_record(1, ALARMS[5])
    ).drop(*ALARMS[3:])
    assert [row.alarms for row in extract_alarms(partial_schema_df).collect()] == [
        {A: 1, C: 1}
    ]


def test_custom_extract_stage_only_needs_to_add_alarms_map(spark):
    stages = PipelineStages(
        decode=lambda df: df,
        extract=lambda df: df.filter("veh_odo > 150").withColumn(
            "alarms", F.create_map(F.lit(C), F.lit(1))
        ),
    )
    updates_df = stages(
        make_telemetry_df(spark, make_record(0, A), make_record(1, odo=200.0))
    )
    assert collect_sorted_rows(updates_df, "event_name", "start_ts") == [(C, T0 + 1)]


@pytest.mark.parametrize(
    "rules",
    [TrackingRules(1, 1), TrackingRules(5_000, 30_000), TrackingRules(60_000, 60_000)],
)
def test_custom_rules_match_reference_implementation(spark, rough_dir, rules):
    alarms_df = extract_alarms(read_telemetry(spark, rough_dir))
    sorted_records = [
        {**row.asDict(), **row.alarms, "received_ts": row.ts}
        for row in alarms_df.orderBy("ts", "seq").collect()
    ]
    expected = by_hand.track(sorted_records, rules, clock=sorted_records[-1]["ts"])

    assert_same_rows(
        collect_sorted_rows(build_updates(alarms_df, rules), *by_hand.UPDATE_COLUMNS),
        expected,
    )
    status_columns = ("vin", "event_name", "start_ts", "status")
    episodes_df = with_status(build_episodes(alarms_df, rules), rules)
    assert collect_sorted_rows(episodes_df, *status_columns) == collect_sorted_rows(
        ended_episodes(alarms_df, rules), *status_columns
    )


def test_timeouts_can_be_evaluated_as_of_a_later_time(spark):
    alarms_df = extract_alarms(make_telemetry_df(spark, make_record(0, A)))
    assert collect_sorted_rows(
        build_updates(alarms_df, as_of=F.lit(T0 + 900_000)), "status"
    ) == [(OPEN,)]
    assert collect_sorted_rows(
        build_updates(alarms_df, as_of=F.lit(T0 + 900_001)), "status"
    ) == [(OPEN,), (TIMED_OUT,)]


@pytest.mark.parametrize(("gap_ms", "idle_ms"), [(0, 10), (11, 10)])
def test_invalid_rules_are_rejected(gap_ms, idle_ms):
    with pytest.raises(ValueError, match="gap_ms"):
        TrackingRules(gap_ms, idle_ms)


def test_unknown_alarm_is_tracked_in_arrival_order_and_rejected_elsewhere(spark):
    alarms_df = make_telemetry_df(spark, make_record(0)).withColumn(
        "alarms", F.create_map(F.lit("alm_tyre"), F.lit(1))
    )
    assert collect_sorted_rows(track_arrivals(alarms_df), "event_name") == [
        ("alm_tyre",)
    ]
    with pytest.raises(SparkRuntimeException, match="unknown alarm alm_tyre"):
        build_episodes(alarms_df).collect()
    with pytest.raises(ValueError, match="alm_tyre"):
        TrackingRules(alarms=["alm_tyre"])


def test_every_job_that_evaluates_records_accepts_rules():
    jobs_without_rules = {
        name
        for name in jobs.__all__
        if "rules" not in inspect.signature(getattr(jobs, name)).parameters
    }
    non_telemetry_jobs = {
        name
        for name in jobs.__all__
        if name.endswith("_columns") or name.startswith("archive_")
    }
    assert jobs_without_rules - non_telemetry_jobs == {
        "active_alarms",
        "decode_telemetry",
        "feed_field_census",
        "require_vehicle",
    }
