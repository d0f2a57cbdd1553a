"""Tests for the aggregation state kept by the silent-vehicle warning query."""

import re

from fleet_alarms.sources.replay import Replay
from fleet_alarms.sources.stored import drain_batch
from fleet_alarms.streaming.alerts import start_silence_warnings
from tests.builders import A, make_record, make_telemetry_df


def test_sessions_aggregate_bitmasks_instead_of_flag_columns(spark, tmp_path, capsys):
    with Replay(make_telemetry_df(spark, make_record(0, A)), "seq") as replay:
        query = start_silence_warnings(
            replay.stream(), lambda df, _: drain_batch(df), str(tmp_path)
        )
        replay.play(query, then=query.explain)
    aggregates = re.findall(r"functions=\[partial_max.*", capsys.readouterr().out)
    assert aggregates
    assert not any(A in aggregate for aggregate in aggregates)
