"""Tests that arrival-order rules match sequential reference implementations for any input partitioning."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleet_alarms.model import OPEN, TrackingRules
from fleet_alarms.operators.alert_rules import LongEpisodeRule, OpeningRule
from fleet_alarms.operators.arrivals import ArrivalRule, Slice, with_state_rows
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.tracker import TrackerRule, track_arrivals
from tests import by_hand, rough_fleet
from tests.builders import T0, numbered, make_input_df
from tests.compare import assert_same_rows, collect_sorted_rows

RULES = TrackingRules(gap_ms=3, idle_ms=5)

RECORD_SCHEMA = pa.schema(
    {
        "vin": pa.string(),
        **dict.fromkeys(["seq", "received_ts", "ts"], pa.int64()),
        "veh_odo": pa.float64(),
        "alarms": pa.list_(pa.string()),
    }
)

RECORDS = st.lists(
    st.fixed_dictionaries(
        {
            "vin": st.sampled_from("aaab"),
            "ts": st.integers(T0, T0 + 12),
            "received_ts": st.sampled_from([3, 3, 3, 3, 0, 5, 6, 9]),
            "alarms": st.lists(
                st.sampled_from(["alm_x", "alm_y", "alm_z"]), min_size=1, unique=True
            ),
            "begins_slice": st.sampled_from([True, False, False]),
        }
    ),
    min_size=1,
    max_size=25,
).map(numbered)

property_test_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def apply_in_slices(rule: ArrivalRule, records: list[dict]) -> list[dict]:
    slices, states, output = [[]], {}, []
    for row in records:
        if row["begins_slice"]:
            slices.append([])
        slices[-1].append(row)
    for rows in filter(None, slices):
        sorted_table = pa.Table.from_pylist(rows, RECORD_SCHEMA).sort_by("vin")
        initial_states = {
            vin: states.get(vin, {}) for vin in sorted_table["vin"].to_pylist()
        }
        output += pa.table(
            rule.replay(with_state_rows(rule, initial_states, [sorted_table]))
        ).to_pylist()
        for vin, summary in zip(
            initial_states, rule.summarize(Slice(sorted_table)), strict=True
        ):
            states[vin] = rule.advance(initial_states[vin], summary)
    return output


@property_test_settings
@given(RECORDS)
def test_episodes_are_independent_of_slice_boundaries(records):
    updates = []
    for episode in apply_in_slices(TrackerRule(RULES), records):
        episode_key = (episode["vin"], episode["event_name"], episode["start_ts"])
        if not episode["announced"]:
            updates.append(
                (
                    *episode_key,
                    episode["start_ts"],
                    OPEN,
                    episode["open_seq"],
                    episode["open_seq"],
                )
            )
        if episode["status"] != OPEN:
            updates.append(
                (
                    *episode_key,
                    episode["end_ts"],
                    episode["status"],
                    episode["open_seq"],
                    episode["trigger_seq"],
                )
            )
    assert_same_rows(
        updates,
        by_hand.track(
            [row | dict.fromkeys(row["alarms"], 1) for row in records], RULES
        ),
    )


@property_test_settings
@given(RECORDS)
def test_opening_hits_are_independent_of_slice_boundaries(records):
    expected, previous_ts = [], {}
    for row in records:
        for event_name in row["alarms"]:
            if row["ts"] > previous_ts.get((row["vin"], event_name), 0) + 3:
                expected.append((row["seq"], event_name))
            previous_ts[row["vin"], event_name] = row["ts"]
    assert_same_rows(
        [
            (hit["seq"], hit["event_name"])
            for hit in apply_in_slices(OpeningRule(3), records)
        ],
        expected,
    )


@property_test_settings
@given(RECORDS)
def test_long_episode_alerts_are_independent_of_slice_boundaries(records):
    records = [row | {"ts": row["ts"] // 2 + row["seq"]} for row in records]
    expected, episodes = [], {}
    for row in records:
        for event_name in row["alarms"]:
            timestamps = episodes.get((row["vin"], event_name), [0])
            if row["ts"] > timestamps[-1] + 3:
                episodes[row["vin"], event_name] = [row["ts"]]
            elif row["ts"] > timestamps[-1]:
                timestamps.append(row["ts"])
                if timestamps[-2] < timestamps[0] + 5 <= timestamps[-1]:
                    expected.append(
                        (
                            row["vin"],
                            event_name,
                            timestamps[0],
                            row["ts"],
                            row["seq"],
                            len(timestamps),
                        )
                    )
    assert_same_rows(
        [alert.values() for alert in apply_in_slices(LongEpisodeRule(3, 5), records)],
        expected,
    )


@pytest.mark.parametrize(
    ("gap_ms", "idle_ms"), [(15_000, 900_000), (300_000, 300_000), (10**9, 10**9)]
)
def test_single_vin_spanning_all_partitions_matches_reference(spark, gap_ms, idle_ms):
    rules = TrackingRules(gap_ms, idle_ms)
    records = [
        {**row, "vin": "SHARED"} for row in rough_fleet.generate_telemetry(Random(2))
    ]
    updates_df = track_arrivals(
        extract_alarms(make_input_df(spark, "telemetry", records)), rules
    )
    assert_same_rows(
        collect_sorted_rows(updates_df, *by_hand.UPDATE_COLUMNS),
        by_hand.track(records, rules),
    )
