"""Tests for computing alarm clear times without buffering records in memory."""

import re

from fleet_alarms import jobs
from fleet_alarms.streaming.control import session_settings
from tests.builders import T0, A, B, make_record, write_tables
from tests.compare import plan_of, collect_sorted_rows


def test_plan_avoids_grouping_by_timestamp_and_sort_merge_join(spark, rough_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(jobs.episode_clear_times(spark, rough_dir))
    assert not re.search(r"Keys \[\d+\]: .*\bts#", plan)
    assert "SortMergeJoin" not in plan


def test_alarm_clears_only_at_strictly_later_timestamp(spark, tmp_path):
    same_ts_records = [make_record(1_000, A, B), *[make_record(1_000)] * 100]
    data_dir = write_tables(
        tmp_path,
        telemetry=[
            *same_ts_records,
            make_record(2_000, **{B: None}),
            make_record(200_000),
        ],
    )
    clear_times = collect_sorted_rows(
        jobs.episode_clear_times(spark, data_dir), "event_name", "clear_ts", "outcome"
    )
    assert clear_times == [
        (A, T0 + 2_000, "cleared"),
        (B, T0 + 200_000, "cleared_late"),
    ]
