"""Check jobs with no SQL equivalent against brute-force results or their stated error bounds."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from fleet_alarms import jobs
from fleet_alarms.model import HOUR_MS
from fleet_alarms.plans.quality.shared_vins import find_tracks
from fleet_alarms.plans.reliability.weibull import fit_weibull
from fleet_alarms.sources.tables import read_telemetry, create_local_df
from tests.builders import make_record, write_tables
from tests.compare import query_rows, assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["rough_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantiles(estimates: dict[float, int], values: list[int]) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert np.mean(np.less(values, estimate)) <= quantile + 0.005
        assert np.mean(np.less_equal(values, estimate)) >= quantile - 0.005


def test_approx_duration_quantiles_are_within_tolerance(spark, data_dir):
    groups = query_rows(
        """SELECT coalesce(model_name, 'unknown'), event_name, list(duration_ms)
           FROM episodes LEFT JOIN vehicles USING (vin) GROUP BY 1, 2""",
        data_dir,
    )
    actual = collect_sorted_rows(jobs.approx_duration_quantiles(spark, data_dir))
    for (*key, n, p50, p90, p99), (*expected_key, durations) in zip(
        actual, sorted(groups), strict=True
    ):
        assert (key, n) == (expected_key, len(durations))
        assert_near_quantiles({0.5: p50, 0.9: p90, 0.99: p99}, durations)


def test_approx_arrival_delay_quantiles_are_within_tolerance(spark, data_dir):
    hourly_delays = query_rows(
        "SELECT received_ts // 3600000 * 3600000, list(received_ts - ts) FROM valid_rows GROUP BY 1",
        data_dir,
    )
    actual = collect_sorted_rows(jobs.approx_arrival_delay(spark, data_dir))
    for (*exact_values, p50, p95, p99), (hour_ts, delays) in zip(
        actual, sorted(hourly_delays), strict=True
    ):
        assert exact_values == [hour_ts, len(delays), max(delays)]
        assert_near_quantiles({0.5: p50, 0.95: p95, 0.99: p99}, delays)


def test_approx_affected_vehicle_counts_are_within_tolerance(spark, data_dir):
    daily_vins = sorted(
        query_rows(
            "SELECT epoch_ms(ts)::DATE, event_name, list(vin) FROM hits GROUP BY 1, 2",
            data_dir,
        )
    )
    for row, (day, name, vins) in zip(
        collect_sorted_rows(jobs.approx_affected_vehicles(spark, data_dir)),
        daily_vins,
        strict=True,
    ):
        trailing_week_vins = {
            vin
            for d, n, other_vins in daily_vins
            if n == name and 0 <= (day - d).days <= 6
            for vin in other_vins
        }
        assert row[:3] == (day, name, len(vins))
        assert row[3:] == pytest.approx(
            (len(set(vins)), len(trailing_week_vins)), rel=0.05
        )


def test_approx_noisiest_sources_finds_heavy_hitters_within_tolerance(
    spark, large_sample_dir
):
    sources = query_rows(
        "SELECT vin, event_name, count(*) FROM hits GROUP BY 1, 2", large_sample_dir
    )
    exact_counts = {(vin, name): n for vin, name, n in sources}
    total_hits = sum(exact_counts.values())
    actual = jobs.approx_noisiest_sources(spark, large_sample_dir).collect()
    assert {
        source for source, n in exact_counts.items() if n >= 0.002 * total_hits
    } <= {row[:2] for row in actual}
    for row in actual:
        assert row.total_hits == total_hits
        assert (
            exact_counts[row[:2]]
            >= 0.001 * total_hits
            >= abs(exact_counts[row[:2]] - row.est_hits)
        )


def test_root_cause_rank_is_a_fixed_point(spark, data_dir):
    edges = query_rows(
        """SELECT b.event_name, a.event_name, count(DISTINCT (b.vin, b.start_ts)) FROM episodes a JOIN episodes b
           ON a.vin = b.vin AND a.event_name <> b.event_name AND b.start_ts - a.start_ts BETWEEN 1 AND 60000
           GROUP BY 1, 2""",
        data_dir,
    )
    ranks = jobs.alarm_root_cause_rank(spark, data_dir).collect()
    scores = {row.event_name: row.score for row in ranks}
    out_weights = {
        name: sum(weight for effect, _, weight in edges if effect == name)
        for name in scores
    }
    dangling_mass = sum(
        score for name, score in scores.items() if not out_weights[name]
    )

    assert set(scores) == {
        name for (name,) in query_rows("SELECT DISTINCT event_name FROM hits", data_dir)
    }
    for name, in_weight, score in ranks:
        in_edges = [
            (effect, weight) for effect, cause, weight in edges if cause == name
        ]
        incoming_mass = sum(
            scores[effect] * weight / out_weights[effect] for effect, weight in in_edges
        )
        assert in_weight == sum(weight for _, weight in in_edges)
        assert score == pytest.approx(
            0.85 * incoming_mass + (0.15 + 0.85 * dangling_mass) / len(scores),
            rel=1e-12,
        )


def test_learned_gaps_minimize_within_class_variance(spark, data_dir):
    intervals_by_alarm = defaultdict(list)
    for name, timestamps in query_rows(
        "SELECT event_name, list(DISTINCT ts) FROM hits GROUP BY vin, event_name",
        data_dir,
    ):
        intervals_by_alarm[name] += [
            b - a for a, b in pairwise(sorted(timestamps)) if b - a <= 900_000
        ]
    actual = jobs.learned_episode_gaps(spark, data_dir).collect()

    assert {row.event_name: row.n_steps for row in actual} == {
        name: len(intervals)
        for name, intervals in intervals_by_alarm.items()
        if intervals
    }
    for row in actual:
        intervals = np.array(intervals_by_alarm[row.event_name])
        costs = {
            gap: sum(
                np.log(group).var() * len(group)
                for group in (intervals[intervals <= gap], intervals[intervals > gap])
            )
            for gap in np.unique(intervals)[:-1]
        }
        if costs:
            assert costs[row.gap_ms] == pytest.approx(min(costs.values()))
            assert row.n_within == (intervals <= row.gap_ms).sum()
        else:
            assert row.gap_ms is row.n_within is None


def weibull_by_bisection(
    hours: np.ndarray, observed: np.ndarray
) -> tuple[float, float]:
    scaled, low, high = hours / hours.max(), 1e-3, 1e9
    for _ in range(200):
        shape = math.sqrt(low * high)
        powers = scaled**shape
        gradient = (
            1 / shape
            + np.log(scaled[observed]).mean()
            - (powers * np.log(scaled)).sum() / powers.sum()
        )
        low, high = (shape, high) if gradient > 0 else (low, shape)
    return shape, hours.max() * (powers.sum() / observed.sum()) ** (1 / shape)


def test_weibull_fit_matches_bisection(spark, data_dir):
    expected = []
    for name, waits_ms, flags in query_rows(
        "SELECT event_name, list(wait_ms), list(returned) FROM waits GROUP BY 1",
        data_dir,
    ):
        hours = np.array(waits_ms) / HOUR_MS
        observed = np.array(flags)
        weibull_params = (
            weibull_by_bisection(hours, observed)
            if len(set(hours[observed])) >= 10
            else (None, None)
        )
        expected.append((name, observed.sum(), (~observed).sum(), *weibull_params))
    assert_same_rows(
        collect_sorted_rows(jobs.recurrence_weibull_fit(spark, data_dir)),
        expected,
        rel_tol=1e-8,
    )


def test_weibull_fit_handles_nearly_equal_waits_with_short_censored_waits(spark):
    waits_ms = np.array([*range(HOUR_MS, HOUR_MS + 2_000, 100), 1, 5, 1_000])
    observed = waits_ms >= HOUR_MS
    rows = [(0, wait_ms, wait_ms >= HOUR_MS) for wait_ms in waits_ms]
    waits_df = create_local_df(
        spark, rows, "alarm_no INT, wait_ms BIGINT, returned BOOLEAN"
    )
    (fit,) = collect_sorted_rows(fit_weibull(waits_df), "shape", "scale_hours")
    assert fit == pytest.approx(weibull_by_bisection(waits_ms / HOUR_MS, observed))


def brute_force_tracks(data_dir: str) -> list[tuple]:
    rows = query_rows(
        "SELECT seq, vin, ts, veh_odo, len(alarms) > 0 FROM usable_rows", data_dir
    )
    edges_sql = """SELECT a.seq, b.seq FROM usable_rows a JOIN usable_rows b
               ON a.vin = b.vin AND a.seq < b.seq
               WHERE abs(a.ts - b.ts) <= 60000 AND abs(a.veh_odo - b.veh_odo) <= 2.25"""
    track_by_seq = {row[0]: [row] for row in rows}
    for src, dst in query_rows(edges_sql, data_dir):
        if track_by_seq[src] is not track_by_seq[dst]:
            track_by_seq[src] += track_by_seq[dst]
            track_by_seq.update(
                {row[0]: track_by_seq[src] for row in track_by_seq[dst]}
            )
    tracks = {
        id(track): list(zip(*track, strict=True)) for track in track_by_seq.values()
    }
    return [
        (
            min(seqs),
            vins[0],
            min(timestamps),
            max(timestamps),
            min(odos),
            max(odos),
            len(seqs),
            sum(alarm_flags),
        )
        for seqs, vins, timestamps, odos, alarm_flags in tracks.values()
    ]


def test_shared_vin_tracks_match_brute_force(spark, data_dir):
    assert_same_rows(
        collect_sorted_rows(jobs.shared_vin_tracks(spark, data_dir)),
        brute_force_tracks(data_dir),
    )


def test_tracks_connect_sparse_readings_across_diagonal_grid_cells(spark, tmp_path):
    rng = Random(8)
    sparse_records = [
        make_record(10_000 * rng.randrange(300), odo=0.25 * rng.randint(1, 300))
        for _ in range(1_500)
    ]
    data_dir = write_tables(tmp_path, telemetry=sparse_records)
    assert_same_rows(
        collect_sorted_rows(find_tracks(read_telemetry(spark, data_dir))),
        brute_force_tracks(data_dir),
    )
