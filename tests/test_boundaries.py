"""Hand-computed boundary cases with rows on both sides of each job threshold. None of them relies on SQL.

All input lines, including the malformed ones, are synthetic.
"""

from datetime import date

import pytest

from fleet_alarms import jobs
from fleet_alarms.model import CLOSED, DAY_MS, HOUR_MS, OPEN, TIMED_OUT, TrackingRules
from tests.builders import T0, A, B, C, make_record, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows

CATALOG = [
    {"event_name": A, "subsystem": "battery", "severity": 1},
    {"event_name": B, "subsystem": "battery", "severity": 3},
]


@pytest.fixture
def expect(spark, tmp_path):
    """Assert that selected columns of a job's output match the expected rows, with `_ts` values relative to `T0`."""

    def assert_job_output(
        job,
        records,
        columns: str,
        expected: list[tuple],
        options: dict | None = None,
        **tables,
    ) -> None:
        result_df = job(
            spark, write_tables(tmp_path, telemetry=records, **tables), **options or {}
        )
        select_exprs = (
            f"{name} - {T0}" if name.endswith("_ts") else name
            for name in columns.split()
        )
        assert_same_rows(result_df.selectExpr(*select_exprs).collect(), expected)

    return assert_job_output


def hits(alarm: str, *offsets_ms: int, vin: str = "V1") -> list[dict]:
    return [make_record(offset_ms, alarm, vin=vin) for offset_ms in offsets_ms]


def feed(*raw_lines: str) -> list[dict]:
    return [{"received_ts": T0, "raw_line": line} for line in raw_lines]


def test_rollover_requires_interval_above_gap_and_within_idle_timeout(expect):
    records = hits(A, 0, 15_000, 30_001, 930_001, 1_830_002)
    expect(
        jobs.episode_rollovers,
        records,
        "end_ts quiet_ms",
        [(15_000, 15_001), (30_001, 900_000)],
    )


def test_cross_alarm_close_is_emitted_once_after_gap(expect):
    records = hits(A, 0) + hits(B, 15_000, 15_001, 15_002) + hits(C, 915_003)
    expect(
        jobs.cross_alarm_closes,
        records,
        "event_name trigger_ts closing_alarms",
        [(A, 15_001, B)],
    )


def test_latest_episodes_cover_all_statuses(expect):
    records = (
        hits(A, -15_001)
        + hits(B, -15_000)
        + hits(C, 0)
        + hits(A, -1, vin="V2")
        + hits(A, 0, 900_000, vin="V3")
    )
    expected = [
        ("V1", -15_001, CLOSED),
        ("V1", -15_000, OPEN),
        ("V1", 0, OPEN),
        ("V2", -1, TIMED_OUT),
    ]
    expect(
        jobs.latest_episodes,
        records,
        "vin start_ts status",
        [*expected, ("V3", 900_000, OPEN)],
    )


def test_only_records_that_open_or_close_episodes_emit_updates(expect):
    records = [
        make_record(0, A, B),
        make_record(15_000, A),
        make_record(15_001, A),
        make_record(30_002, A),
    ]
    expect(
        jobs.emitting_records,
        records,
        "seq n_opens n_closes",
        [(0, 2, 0), (2, 0, 1), (3, 1, 1)],
    )


def test_snapshot_includes_hits_up_to_snapshot_time(expect):
    records = (
        hits(A, -15_001)
        + hits(B, -15_000)
        + hits(C, 0, 1)
        + hits(A, -900_000, vin="V2")
    )
    expected = [(0, "V1", -15_000, 1), (0, "V1", 0, 1), (0, "V2", -900_000, 1)]
    records += hits(A, -900_001, vin="V3")
    expect(
        jobs.open_episode_snapshots, records, "snapshot_ts vin end_ts n_hits", expected
    )


def test_alarm_thresholds_are_inclusive(expect):
    values = [
        ("00", "55", "15"),
        ("15", "55.0", "0"),
        ("30", "54.99", "16"),
        ("31", " 60 ", "-1"),
    ]
    readings = [
        {
            "reading_id": i,
            "vin": "V1",
            "sampled_at": f"2025-03-10 00:00:{second}",
            "pack_temp": temp,
            "soc_pct": soc,
        }
        for i, (second, temp, soc) in enumerate(values)
    ]
    expected = [(B, 0, 2), (B, 31_000, 1), ("alm_common_soc_low", 0, 2)]
    expect(
        jobs.threshold_alarm_episodes,
        [],
        "event_name start_ts n_hits",
        expected,
        obd_readings=readings * 2,
    )


def test_stuck_flag_requires_fifty_rows_spanning_more_than_one_day(expect):
    stuck = hits(A, *range(49), DAY_MS + 1) + [
        make_record(99, **{A: None}),
        make_record(DAY_MS + 1),
    ]
    too_short = hits(A, *range(49), DAY_MS, vin="V2")
    too_few = hits(A, *range(48), 2 * DAY_MS, vin="V3")
    expect(
        jobs.stuck_flags,
        stuck + too_short + too_few,
        "vin n_rows cleared_ts",
        [("V1", 50, DAY_MS + 1)],
    )


def test_zero_flag_clears_alarm_between_episode_end_and_next_start(expect):
    records = hits(A, 0, 100_000, 200_000, 300_000) + [
        make_record(offset_ms) for offset_ms in (0, 15_000, 115_001, 300_000)
    ]
    expected = [
        (15_000, "cleared"),
        (115_001, "cleared_late"),
        (None, "refired"),
        (None, "unknown"),
    ]
    expect(jobs.episode_clear_times, records, "clear_ts outcome", expected)


def test_start_mileage_is_imputed_in_event_time_and_arrival_order(expect):
    records = [
        make_record(0, A, odo=0.0),
        make_record(0, odo=5.0),
        make_record(0, B, odo=1e7),
        make_record(0, C, odo=0.5),
    ]
    expected = [(5.0, "later"), (5.0, "earlier"), (0.5, "own"), (None, "none")]
    expect(
        jobs.start_mileage_repair,
        [*records, make_record(0, A, vin="V2", odo=None)],
        "start_mileage origin",
        expected,
    )


def test_alert_suppression_window_end_is_inclusive(expect):
    records = hits(A, 0, 100_000, 900_000, 920_000, 1_820_001) + hits(B, 50_000)
    expected = [(0, 1, 2), (920_000, 2, 0), (1_820_001, 3, 0), (50_000, 1, 0)]
    expect(jobs.alert_throttling, records, "start_ts notice_no n_suppressed", expected)


def test_archive_audit_counts_each_defect_type(expect):
    end_states = [(TIMED_OUT, 5), (CLOSED, 5), (CLOSED, 4), (TIMED_OUT, None)]
    updates = [
        {"event_name": A, "start_ts": 5, "end_ts": end_ts, "status": status}
        for status, end_ts in end_states
    ]
    updates += [{"event_name": B, "start_ts": 5, "end_ts": 5, "status": OPEN}] * 2
    defects = [
        "no_open",
        "repeated_close",
        "timeout_after_close",
        "changed_end",
        "negative_duration",
    ]
    expected = [(A, defect, 1) for defect in defects] + [(B, "repeated_open", 1)]
    bundles = [{"bundle_seq": 1, "vin": "V1", "updates": updates}] * 2
    expect(
        jobs.archive_audit,
        [],
        "event_name defect n_cases",
        expected,
        archived_bundles=bundles,
    )


def test_duplicates_conflict_only_when_values_differ(expect):
    nan = float("nan")
    records = [
        make_record(0, odo=nan),
        make_record(0, odo=nan, received_ts=0),
        make_record(1),
        make_record(1, **{A: None}),
        make_record(2),
    ]
    expect(
        jobs.telemetry_dedup,
        records,
        "seq n_copies conflicting",
        [(0, 2, False), (2, 2, True), (4, 1, False)],
    )


@pytest.mark.parametrize(
    ("n_incidents", "rare"), [(400, [(B, 2), (f"{A},{B}", 2)]), (401, [])]
)
def test_frequent_itemset_requires_half_percent_support(expect, n_incidents, rare):
    records = hits(A, *range(0, n_incidents * 30_001, 30_001)) + hits(B, 15_000, 45_001)
    expect(
        jobs.frequent_alarm_sets,
        records,
        "alarms n_incidents",
        [(A, n_incidents), *rare],
    )


def test_sequence_requires_increasing_start_times_within_one_session(expect):
    start_offsets = {A: 0, B: 0, C: 900_000, "alm_common_brk": 1_800_001}
    records = [
        make_record(offset_ms, alarm, vin=vin)
        for vin in ("V1", "V2")
        for alarm, offset_ms in start_offsets.items()
    ]
    expect(
        jobs.frequent_alarm_sequences,
        records,
        "alarms support",
        [(f"{A}>{C}", 0.5), (f"{B}>{C}", 0.5)],
    )


def test_episode_ending_at_midnight_counts_as_active_next_day(expect):
    expected = [(date(2025, 3, 9), 2, 2, 9_999), (date(2025, 3, 10), 1, 0, 0)]
    records = hits(A, -5_000, 0) + hits(A, -5_000, -1, vin="V2")
    expect(
        jobs.daily_alarm_summary,
        records,
        "alarm_day n_active n_started alarm_ms",
        expected,
    )


def test_episode_stays_active_until_gap_expires(expect):
    records = hits(A, -15_001) + hits(B, -15_000) + hits(C, 0)
    expect(
        jobs.fleet_alarm_concurrency,
        records,
        "hour_ts peak_active peak_ts",
        [(-HOUR_MS, 2, -15_000), (0, 2, 0)],
    )


def test_sessions_split_after_idle_timeout_and_count_dropouts(expect):
    records = [
        make_record(offset_ms) for offset_ms in (0, 15_000, 30_001, 930_001, 1_830_002)
    ]
    expect(
        jobs.reporting_sessions,
        records,
        "start_ts n_rows n_dropouts",
        [(0, 4, 2), (1_830_002, 1, 0)],
    )


def test_duration_ties_rank_earlier_episode_first(expect):
    records = (
        hits(A, 5, 6)
        + hits(A, 4, 5, vin="V2")
        + hits(A, 4, 5, vin="V0")
        + hits(A, 7, 9, vin="V3")
    )
    expect(
        jobs.longest_episodes,
        records,
        "place vin",
        [(1, "V3"), (2, "V2"), (3, "V0")],
        {"places": 3},
    )


def test_burst_window_end_is_inclusive(expect):
    records = hits(A, 0, 100_000, 300_000) + hits(B, 0, 100_000, 300_001)
    expect(jobs.chattering_alarms, records, "event_name peak_episodes", [(A, 3)])


def test_scorecard_does_not_double_count_overlapping_episodes(expect):
    records = hits(A, 0, 10_000) + hits(B, 5_000, 12_000) + [make_record(0, vin="V2")]
    expect(
        jobs.vehicle_alarm_scorecard,
        records,
        "vin alarm_ms top_alarm",
        [("V1", 12_000, A), ("V2", 0, None)],
    )


def test_mileage_band_lower_bound_is_inclusive(expect):
    records = [
        make_record(0, A, odo=9_999.9),
        make_record(20_000, A, odo=10_000.0),
        make_record(30_000, odo=19_999.0),
    ]
    expect(
        jobs.mileage_band_alarms,
        records,
        "band_km per_1000_rows",
        [(0, 1000.0), (10_000, 500.0)],
    )


def test_distance_excludes_implausible_odometer_deltas(expect):
    records = [
        make_record(0, A, odo=1.0),
        make_record(HOUR_MS, odo=252.0),
        make_record(2 * HOUR_MS, odo=503.5),
    ]
    expect(
        jobs.model_alarm_rates,
        records,
        "model_name distance_km n_episodes",
        [("unknown", 251.0, 1)],
    )


def test_sustained_battery_alarm_requires_at_least_one_minute(expect):
    offsets_ms = range(0, 60_000, 15_000)
    records = hits(A, *offsets_ms, 60_000) + hits(A, *offsets_ms, 59_999, vin="V2")
    tables = {
        "vehicles": [{"vin": vin, "battery_lot": vin} for vin in ("V1", "V2", "V3")],
        "alarm_catalog": CATALOG,
    }
    expect(
        jobs.battery_lot_outliers,
        records,
        "battery_lot z_score",
        [("V1", 1.0), ("V2", -1.0)],
        **tables,
    )


def test_surge_requires_five_vehicles_and_more_than_twice_baseline_share(expect):
    def make_daily_records(day_offset: int, n_vins: dict[str, int]) -> list[dict]:
        alarms_per_vehicle = (
            [alarm for alarm, count in n_vins.items() if i < count] for i in range(10)
        )
        return [
            make_record(day_offset * DAY_MS, *alarms, vin=str(i))
            for i, alarms in enumerate(alarms_per_vehicle)
        ]

    expected = [
        (A, 3, None, False),
        (B, 2, None, False),
        (A, 6, 0.3, False),
        (B, 5, 0.2, True),
        (C, 4, 0.0, False),
    ]
    records = make_daily_records(0, {A: 3, B: 2}) + make_daily_records(
        7, {A: 6, B: 5, C: 4}
    )
    expect(
        jobs.alarm_surges,
        records,
        "event_name n_vins baseline_share is_surge",
        expected,
    )


def test_percentiles_use_nearest_rank_method(expect):
    records = hits(A, 0, 1) + hits(A, 0, 2, vin="V2") + hits(B, 0, 3)
    expected = [("alarm", 1, 2), ("alarm", 3, 3), ("subsystem", 2, 3), ("fleet", 2, 3)]
    expect(
        jobs.subsystem_rollup,
        records,
        "grain p50_ms p95_ms",
        expected,
        alarm_catalog=CATALOG,
    )


def test_repair_visit_matches_episodes_started_strictly_before_it(expect):
    records = hits(A, 0, 99_999, 105_000) + hits(B, 100_000, 300_000) + hits(C, 0)
    visit_offsets = {7: 100_000, 5: 100_000, 9: 200_000}
    visits = [
        {
            "visit_id": visit_id,
            "vin": "V1",
            "visit_ts": T0 + offset_ms,
            "subsystem": "battery",
        }
        for visit_id, offset_ms in visit_offsets.items()
    ]
    expected = [
        (1, 105_000, 2, 1, 5, 100_000),
        (2, 100_000, 1, 3, 9, 100_000),
        (3, 300_000, 1, 3, None, None),
    ]
    columns = "case_no last_hit_ts n_episodes max_severity visit_id wait_ms"
    expect(
        jobs.service_cases,
        records,
        columns,
        expected,
        alarm_catalog=CATALOG,
        repair_visits=visits,
    )


def test_clock_offset_requires_ten_rows_large_median_and_75_percent_agreement(
    spark, expect, tmp_path
):
    skews_by_vin = {
        "off": [5_001] * 8 + [4_001] + [0] * 3,
        "unsteady": [5_001] * 8 + [4_000] + [0] * 3,
        "small": [-5_000] * 10,
        "few": [HOUR_MS] * 9,
        "healthy": [-HOUR_MS] * 10,
    }
    records = [
        make_record(skew_ms, vin=vin, received_ts=T0)
        for vin, skews in skews_by_vin.items()
        for skew_ms in skews
    ]
    records = [{**row, A: int(row["vin"] != "healthy")} for row in records]
    expected = [
        ("off", -5_001, 5_001),
        ("unsteady", 0, 0),
        ("small", -5_000, 0),
        ("few", HOUR_MS, 0),
    ]
    offsets_dir = str(tmp_path / "offsets")
    expect(
        jobs.clock_offset_repair,
        records,
        "vin start_ts offset_ms",
        expected,
        {"output_dir": offsets_dir},
    )
    assert collect_sorted_rows(spark.read.parquet(offsets_dir), "vin", "offset_ms") == [
        ("healthy", -HOUR_MS),
        ("off", 5_001),
    ]


def test_live_replay_drift_reports_each_kind(expect):
    def make_late_record(offset_ms: int, received_offset_ms: int, vin: str) -> dict:
        return make_record(offset_ms, A, vin=vin, received_ts=T0 + received_offset_ms)

    records = [
        *hits(A, 0, 10_000, vin="end"),
        make_late_record(5_000, 11_000, "end"),
        *hits(A, 5_000, vin="start"),
    ]
    records += [
        make_late_record(0, 6_000, "start"),
        *hits(A, 0, vin="status"),
        make_late_record(20_000, 900_001, "status"),
    ]
    expected = [
        ("end", "open", "same", 1),
        ("end", "end", "end_differs", 1),
        ("last", "open", "same", 1),
    ]
    expected += [
        ("start", phase, kind, 1)
        for phase in ("open", "end")
        for kind in ("live_only", "replay_only")
    ]
    expected += [
        ("status", "open", "same", 2),
        ("status", "end", "status_differs", 1),
        ("status", "end", "same", 1),
    ]
    expect(
        jobs.live_replay_drift,
        records + hits(A, DAY_MS, vin="last"),
        "vin phase kind n_updates",
        expected,
    )


def test_idle_feed_times_out_all_episodes_using_arrival_time(expect):
    records = [
        make_record(10_000, A),
        make_record(0, A),
        make_record(9_999, A, vin="V2"),
        make_record(910_000, vin=None),
    ]
    expected = [(1, 10_000, 910_000, True), (2, 9_999, 909_999, False)]
    expect(
        jobs.quiet_feed_timeouts, records, "open_seq end_ts due_ts after_feed", expected
    )


def test_vendor_alarms_are_tracked_with_production_gap(expect):
    payloads = [
        (0, '"alm_x":true,"ALM_Y":1,"alm_z":1,"alm_z":0'),
        (30_000, '"alm_x":"1.5"'),
        (60_001, '"alm_é":1'),
    ]
    lines = feed(
        *(
            f'{{"vin":"V1","ts":{T0 + offset_ms},"n":{{"alm_n":1}},{flags}}}'
            for offset_ms, flags in payloads
        )
    )
    expected = [
        ("alm_x", 0, OPEN, 0),
        ("alm_x", 30_000, CLOSED, 2),
        ("alm_é", 60_001, OPEN, 2),
    ]
    expect(
        jobs.vendor_alarm_tracking,
        [],
        "event_name end_ts status trigger_seq",
        expected,
        telemetry_lines=lines,
    )


def test_quarantine_recovery_applies_repairs_in_order(spark, expect, tmp_path):
    valid_line = f'{{"vin":"a","ts":{T0},"{A}":1}}'
    expected_by_line = {
        '{"vin":"x","n":{"' + valid_line: ("spliced", "a", 1),
        valid_line + valid_line.replace('"a"', '"b"') + " ": ("spliced", "b", 1),
        valid_line[:-1] + ',"n":{"b":1,"c":"x,y': ("cut", "a", 1),
        valid_line[:-1]: ("cut", "a", 0),
        f"{{'VIN':'c','vin':null,'ts':'{T0 // 1000}.9',": (
            "cut,renamed,seconds",
            "c",
            0,
        ),
        f'{{"VIN":"c","vin":"d","ts":{T0}999}}': ("micros", "d", 0),
        valid_line[:-1] + ',"n":{"b":1}': (None, None, None),
        '{"vin":"a","ts":956678797}': (None, None, None),
        '{"vin":"a","ts":9223372036854775807}': (None, None, None),
        "": (None, None, None),
    }
    expected = [
        (seq, bool(row[0]), *row, row[0] and T0)
        for seq, row in enumerate(expected_by_line.values())
    ]
    columns = "seq recovered mends vin n_alarms ts"
    options = {"output_dir": str(tmp_path / "out")}
    for _ in range(2):
        expect(
            jobs.quarantine_recovery,
            [],
            columns,
            expected,
            options,
            telemetry_lines=feed(*expected_by_line, valid_line),
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "raw_line"
    ) == sorted(zip(list(expected_by_line)[6:]))


def test_gap_alarm_list_and_time_bounds_apply_to_all_published_reports(expect):
    records = (
        hits(A, -1, 0, 30_000, 60_001, 500_000)
        + hits(B, 0, 90_001, 120_002)
        + hits(C, 100_000)
    )
    rules = TrackingRules(
        30_000, alarms=[A, B], earliest_ts=T0 - 1, latest_ts=T0 + 500_000
    )
    columns = "event_name n_episodes alarm_ms longest_ms n_days median_quiet_ms n_incidents_led n_roots"
    expected = [(A, 2, 30_000, 30_000, 1, 30_001, 2, 2), (B, 3, 0, 0, 1, 30_001, 1, 2)]
    expect(jobs.production_report_run, records, columns, expected, {"rules": rules})
