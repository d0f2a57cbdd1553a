"""Tests for splitting a table into micro-batches for replay."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleet_alarms import jobs
from fleet_alarms.sources.replay import Replay
from fleet_alarms.streaming.control import start_foreach_batch
from tests.compare import collect_sorted_rows

REPLAYING_JOBS = [
    "approx_noisiest_sources",
    "stream_resend_filter",
    "stream_silent_vehicles",
    "episode_table_upsert",
    "stream_alarm_windows",
    "stream_finished_episodes",
    "stream_long_episode_alerts",
    "stream_open_alerts",
    "stream_thermal_escalation",
    "stream_vehicle_status",
    "quiet_feed_timeouts",
    "resumable_tracking",
    "stream_event_time_tracking",
]


@pytest.mark.parametrize("name", REPLAYING_JOBS)
def test_job_splits_input_without_partitioned_write(
    spark, rough_dir, monkeypatch, name
):
    def fail_on_partition_by(*_):
        raise AssertionError("a partitioned write sorts all rows of a task")

    def abort_with_batch_count(replay):
        raise InterruptedError(f"{replay.n_waiting} batches")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", fail_on_partition_by)
    monkeypatch.setattr(Replay, "stream", abort_with_batch_count)
    with pytest.raises(InterruptedError, match="^3 batches"):
        getattr(jobs, name)(spark, rough_dir)


@pytest.mark.parametrize(
    ("value", "sizes"),
    [
        ("7", [9]),
        ("least(id, 3)", [3, 6]),
        ("bigint(NULL)", [9]),
        ("if(id < 6, id, NULL)", [5, 2, 2]),
    ],
)
def test_ties_and_nulls_cause_no_dropped_rows_or_empty_batches(
    spark, tmp_path, value, sizes
):
    batch_sizes = []
    with Replay(
        spark.range(9).selectExpr(f"{value} AS turn"), "turn", n_batches=3
    ) as replay:
        assert replay.n_waiting == len(sizes)
        replay.play(
            start_foreach_batch(
                replay.stream(),
                lambda df, _: batch_sizes.append(df.count()),
                str(tmp_path),
            )
        )
    assert batch_sizes == sizes


def test_large_batch_is_split_into_files_for_parallel_reads(spark, tmp_path):
    row_counts = []

    def count_by_file(batch_df, _):
        row_counts.extend(
            collect_sorted_rows(batch_df.groupBy("file").count(), "count")
        )

    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(600_000 * cores, numPartitions=cores).filter("id < 600000")
    with Replay(skewed_df, "id", n_batches=1) as replay:
        files = replay.stream().select(F.input_file_name().alias("file"))
        replay.play(start_foreach_batch(files, count_by_file, str(tmp_path)))
    assert row_counts == [(100_000,), (250_000,), (250_000,)]
