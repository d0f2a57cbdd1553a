"""Tests that resend deduplication packs flags for sorting and preserves their original values."""

from itertools import product

from fleet_alarms.model import ALARMS
from fleet_alarms.plans.ingest.resends import deduplicate_resends
from fleet_alarms.sources.tables import read_telemetry
from tests.builders import T0, A, make_record, make_telemetry_df
from tests.compare import plan_of, collect_sorted_rows


def test_sorts_exclude_unpacked_flag_columns(spark, rough_dir):
    plan_nodes = plan_of(deduplicate_resends(read_telemetry(spark, rough_dir))).split(
        "\n\n"
    )
    sort_nodes = [node for node in plan_nodes if ") Sort\n" in node]
    assert sort_nodes
    assert not any(A in node for node in sort_nodes)


def test_deduplication_keeps_first_record_and_marks_flag_conflicts(spark):
    pairs = list(product([0, 1, None, 2, -1], repeat=2))
    records = [
        make_record(offset, **{ALARMS[-1]: code})
        for offset, pair in enumerate(pairs)
        for code in pair
    ]
    actual = collect_sorted_rows(
        deduplicate_resends(make_telemetry_df(spark, *records)),
        "ts",
        ALARMS[-1],
        "conflicting",
    )
    assert sorted(actual) == [
        (T0 + offset, first, first != second)
        for offset, (first, second) in enumerate(pairs)
    ]
