"""Physical plan tests for predicate pushdown, column pruning, shuffle counts and unwanted operators."""

import re

import pytest

from fleet_alarms import jobs
from fleet_alarms.operators.decode import decode_lines
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.sources.tables import read_lines
from tests.compare import plan_of, capture_physical_plans


def test_episodes_use_two_shuffles_and_no_python_udfs(spark, small_sample_dir):
    plan = plan_of(jobs.alarm_episodes(spark, small_sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert not re.search("Python|Pandas|Arrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_sample_dir):
    plan = plan_of(jobs.episode_durations(spark, small_sample_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(vin\).*GreaterThan\(ts,\d+\), LessThan\(ts,\d+\)",
        plan,
    )
    assert not re.search(r"ReadSchema: .*(veh_odo|seq|received_ts)", plan)


def test_filters_do_not_duplicate_json_parsing(spark, small_sample_dir):
    plan = plan_of(extract_alarms(decode_lines(read_lines(spark, small_sample_dir))))
    # Every line is parsed once; the second parse runs only when the VIN is a JSON array or object.
    assert re.findall(r"from_json\(StructField\((\w+)", plan) == ["values", "vin"]


@pytest.mark.parametrize(
    "job",
    [
        "episode_updates",
        "episode_lead_up",
        "alarm_overlaps",
        "alarm_followers",
        "fleet_alarm_concurrency",
    ],
)
def test_time_range_queries_avoid_joins(spark, small_sample_dir, job):
    assert not re.search(
        "Join|Cartesian",
        capture_physical_plans(getattr(jobs, job), spark, small_sample_dir),
    )


def test_top_ten_limit_is_applied_before_shuffle(spark, small_sample_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(jobs.longest_episodes(spark, small_sample_dir)),
    )
