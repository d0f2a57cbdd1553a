"""Tests for the packed alarm flag representation used in sorts and shuffles."""

from itertools import product

from fleet_alarms.model import ALARMS
from fleet_alarms.operators.records import pack_flags, unpack_flags
from fleet_alarms.sources.replay import Replay
from fleet_alarms.sources.stored import drain_batch
from fleet_alarms.streaming.ingest import start_resend_filter
from tests.builders import A, make_record, make_telemetry_df
from tests.compare import assert_same_rows, plan_of, collect_sorted_rows


def test_pack_unpack_round_trip_is_lossless(spark):
    codes = [0, 1, None, 2, -1, 2**31 - 1]
    mixed = [
        make_record(0, **{A: first, ALARMS[-1]: last})
        for first, last in product(codes, repeat=2)
    ]
    records = make_telemetry_df(
        spark,
        *mixed,
        *(make_record(0, **dict.fromkeys(ALARMS, code)) for code in codes),
    )
    restored = unpack_flags(pack_flags(records))
    assert restored.dtypes == records.dtypes
    assert_same_rows(collect_sorted_rows(restored), collect_sorted_rows(records))


def test_resend_filter_sorts_packed_flags(spark, tmp_path):
    plans = []

    def capture_plan(batch_df, _):
        plans.append(plan_of(batch_df))
        drain_batch(batch_df)

    with Replay(make_telemetry_df(spark, make_record(0, A)), "seq") as replay:
        replay.play(start_resend_filter(replay.stream(), capture_plan, str(tmp_path)))
    assert ".flag_bits" in plans[0]
    assert f".{A}" not in plans[0]
