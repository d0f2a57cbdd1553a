"""Tests for joining faults with the heat alarms emitted from the state store."""

from functools import partial

from fleet_alarms.model import END_OF_CALENDAR
from fleet_alarms.sources.replay import Replay
from fleet_alarms.streaming.alerts import start_thermal_escalation
from fleet_alarms.streaming.clocks import ManualClock
from tests.builders import T0, make_record, make_telemetry_df
from tests.compare import collect_sorted_rows

HEAT = "alm_common_temp_high"
FAULT = "alm_common_insulation"


def test_heat_alarms_emitted_in_no_data_batch_are_not_broadcast(spark, tmp_path):
    records = (
        make_record(0, HEAT, FAULT),
        make_record(25_000, HEAT),
        make_record(50_000, HEAT, FAULT),
        make_record(75_000, FAULT),
    )
    matches, plans = [], []

    def capture_plan_and_matches(batch_df, _):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        matches.extend(
            collect_sorted_rows(
                batch_df, "seq", "n_heat_rows", "first_heat_ts", "last_heat_ts"
            )
        )

    clock = ManualClock(spark)
    with Replay(
        make_telemetry_df(spark, *records), "received_ts", n_batches=1
    ) as replay:
        query = start_thermal_escalation(
            replay.stream(),
            capture_plan_and_matches,
            str(tmp_path),
            ticks=clock.ticks(),
        )
        replay.play(query, then=partial(clock.set, END_OF_CALENDAR))
    assert matches == [(2, 2, T0, T0 + 25_000), (3, 2, T0 + 25_000, T0 + 50_000)]
    assert not any("BroadcastExchange" in plan for plan in plans)
