"""Test how much data Python workers hold in memory when a rule is applied in arrival order."""

from fleet_alarms.operators import arrivals
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.tracker import TrackerRule
from tests.builders import A, make_record, make_telemetry_df


def test_released_states_are_replayed_in_batches(spark):
    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))

    class BatchSizeCheckingRule(TrackerRule):
        def replay(self, records):
            if len(records.ts) > batch_size:
                raise MemoryError(f"{len(records.ts)} rows at once")
            return super().replay(records)

    telemetry_df = make_telemetry_df(
        spark, *(make_record(0, A, vin=f"V{i}") for i in range(20 * batch_size))
    )
    result_df = arrivals.apply_rule(
        extract_alarms(telemetry_df), BatchSizeCheckingRule()
    )
    assert result_df.filter("released").count() == 20 * batch_size


def test_packed_records_bypass_state_propagation(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    input_dfs = []
    original_map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, *args: input_dfs.append(df) or original_map_in_arrow(df, *args),
    )
    arrivals.apply_rule(
        extract_alarms(make_telemetry_df(spark, make_record(0, A))), TrackerRule()
    )
    assert [row.vin for row in input_dfs[-1].collect()] == ["V1"]
