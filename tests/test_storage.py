"""Tests that table writes and loads are atomic, idempotent and preserve unrelated files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleet_alarms import jobs
from fleet_alarms.model import DAY_MS, TrackingRules
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.plain_sql import load_job_sql
from fleet_alarms.plans.loads.archive import load_bundles
from fleet_alarms.plans.loads.backfill import backfill_episodes
from fleet_alarms.plans.loads.incremental import load_until
from fleet_alarms.sources.episode_table import EpisodeTable
from fleet_alarms.sources.stored import BatchLog, KeyedTable, VersionedTable
from fleet_alarms.sources.tables import read_table, create_local_df
from fleet_alarms.sources.workspace import (
    discarding_intermediates,
    materialize,
    shared_folder,
)
from tests.builders import T0, A, B, make_record, make_telemetry_df, write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows

SCHEMA = "part INT, value STRING"


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA, partition_by="part")
    assert log.read().collect() == []
    for batch_id, rows in [
        (0, []),
        (1, [(1, "first")]),
        (1, [(1, "again")]),
        (2, [(2, "second")]),
    ]:
        log.append(create_local_df(spark, rows, SCHEMA), batch_id)
    assert collect_sorted_rows(log.read()) == [(1, "first"), (2, "second")]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "part", "value"
    ) == collect_sorted_rows(log.read())
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batch_id=1",
        "batch_id=2",
    ]
    assert log.next_batch_id() == 3


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    table.replace(
        create_local_df(spark, [(1, "kept"), (2, "old"), (3, "gone")], SCHEMA)
    )
    table.replace(
        create_local_df(spark, [(2, "new")], SCHEMA),
        partitions=[2, 3],
        version=7,
        notes={"mark": 5},
    )

    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    assert collect_sorted_rows(reopened.read()) == [(1, "kept"), (2, "new")]
    assert (reopened.version, reopened.notes) == (7, {"mark": 5})
    with pytest.raises(ValueError, match="version 7"):
        reopened.replace(reopened.read(), version=7)
    with pytest.raises(ValueError, match="outside"):
        reopened.replace(reopened.read(), partitions=[1])


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key="part", max_layers=2)
    expected = {}
    for version, updates in enumerate(
        [{1: "a", 2: "a"}, {2: None}, {3: "c"}, {1: "d"}]
    ):
        table.upsert(create_local_df(spark, updates.items(), SCHEMA), version)
        table.upsert(create_local_df(spark, [(1, "repeated")], SCHEMA), version)
        expected |= updates
        assert dict(table.read().collect()) == expected


def test_failed_write_is_rolled_back(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_local_df(spark, [(1, "kept")], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn(
                "value", F.raise_error("made to fail").cast("string")
            )
        )
    assert collect_sorted_rows(table.read()) == [(1, "kept")]
    assert [path.name for path in tmp_path.iterdir()] == ["version=0"]


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        create_local_df(spark, [(1, "x")], SCHEMA)
    )
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for _ in range(4):
        table.replace(table.read())
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "version=0",
        "version=3",
        "version=4",
    ]


def test_cleanup_removes_only_intermediates_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    with discarding_intermediates():
        materialize(spark.range(5))
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir_config():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_late_hit_merges_episodes_without_rewriting_other_partitions(spark, tmp_path):
    table = EpisodeTable(spark, str(tmp_path))
    on_time_records = [
        make_record(-5 * DAY_MS, B),
        make_record(-10_000, A, odo=1.0),
        make_record(20_000, A, odo=2.0),
    ]
    telemetry_df = make_telemetry_df(
        spark, *on_time_records, make_record(5_000, A, received_ts=T0 + DAY_MS)
    )
    load_until(table, telemetry_df, T0 + DAY_MS)

    changes_df = load_until(table, telemetry_df, T0 + 2 * DAY_MS)

    assert collect_sorted_rows(changes_df, "start_ts", "change_kind") == [
        (T0 - 10_000, "update"),
        (T0 + 20_000, "delete"),
    ]
    assert collect_sorted_rows(changes_df, "new_n_hits") == [(3,), (None,)]
    assert collect_sorted_rows(
        table.read(), "event_name", "n_hits", "start_mileage"
    ) == [(A, 3, 1.0), (B, 1, 100.0)]
    assert [
        path.name for path in tmp_path.glob(f"version={T0 + 2 * DAY_MS}/start_day=*")
    ] == ["start_day=2025-03-09"]
    assert (
        load_until(
            EpisodeTable(spark, str(tmp_path)), telemetry_df, T0 + 2 * DAY_MS
        ).collect()
        == []
    )


def test_merge_prunes_unrelated_partitions_and_skips_rewrites_for_other_vehicles(
    spark, tmp_path
):
    table = EpisodeTable(spark, str(tmp_path))
    cross_midnight_records = [
        make_record(offset_ms, A, vin="V2") for offset_ms in (-5_000, 5_000)
    ]
    table.merge(
        extract_alarms(
            make_telemetry_df(
                spark,
                make_record(-3 * DAY_MS, A),
                *cross_midnight_records,
                make_record(DAY_MS, A),
            )
        ),
        0,
    )
    # Corrupt these files so that the merge fails if it reads either of them.
    for day in ("2025-03-07", "2025-03-11"):
        (file,) = tmp_path.glob(f"version=0/start_day={day}/*.parquet")
        file.write_text("unreadable")
    assert table.merge(
        extract_alarms(make_telemetry_df(spark, make_record(60_000, A))), 1
    ) == [date(2025, 3, 10)]


def test_merge_extends_multi_day_episode(spark, tmp_path):
    rules = TrackingRules(DAY_MS // 4, DAY_MS)
    table = EpisodeTable(spark, str(tmp_path), rules)
    table.merge(
        extract_alarms(
            make_telemetry_df(
                spark, *(make_record(i * DAY_MS // 4, A) for i in range(18))
            )
        ),
        0,
    )
    assert date(2025, 3, 10) in table.merge(
        extract_alarms(
            make_telemetry_df(spark, make_record(18 * DAY_MS // 4, A, seq=99))
        ),
        1,
    )
    assert collect_sorted_rows(table.read(), "start_ts", "n_hits") == [(T0, 19)]
    with pytest.raises(ValueError, match="gap"):
        EpisodeTable(spark, str(tmp_path))


def test_load_bundles_handles_overlapping_and_out_of_order_loads(
    spark, rough_dir, tmp_path
):
    bundles_df = read_table(spark, rough_dir, "archived_bundles")
    for predicate in ("bundle_seq > 1000", "bundle_seq < 2000", "bundle_seq = 7"):
        episodes_df = load_bundles(bundles_df.filter(predicate), str(tmp_path))
    assert_matches_sql(episodes_df, load_job_sql(jobs.archive_compaction), rough_dir)


def test_closed_episode_log_is_idempotent(spark, rough_dir, tmp_path):
    (tmp_path / "_notes.txt").write_text("not part of the table")
    for _ in range(3):
        jobs.closed_episode_log(spark, rough_dir, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)),
        load_job_sql(jobs.closed_episode_log),
        rough_dir,
    )
    assert (tmp_path / "_notes.txt").exists()


def test_weekly_estimate_merges_daily_summaries_across_loads(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first", telemetry=[make_record(0, A, vin=str(i)) for i in range(10)]
    )
    second_dir = write_tables(tmp_path / "second", telemetry=[make_record(DAY_MS, A)])
    for data_dir in (first_dir, second_dir, second_dir):
        estimates_df = jobs.approx_affected_vehicles(
            spark, data_dir, str(tmp_path / "summaries")
        )
    assert collect_sorted_rows(estimates_df, "n_hits", "vins_day", "vins_week") == [
        (1, 1, 11),
        (10, 10, 10),
    ]


def test_backfill_reads_nested_directories_and_overwrites_output(spark, tmp_path):
    def make_line(offset_ms: int, odo: str) -> str:
        return f"{{'vin':'V1','ts':{T0 + offset_ms},'veh_odo':{odo},'{A}':1}}\n"

    archive_dir = tmp_path / "archive"
    output_dir = str(tmp_path / "episodes")
    (archive_dir / "nested").mkdir(parents=True)
    # The truncated line is synthetic test data.
    (archive_dir / "a.txt").write_text(
        make_line(0, "null") + make_line(0, "7") + "{'vin':\n" + make_line(0, "7")
    )
    episodes_df = backfill_episodes(spark, str(archive_dir), output_dir)
    assert collect_sorted_rows(episodes_df, "start_day", "start_mileage") == [
        (date(2025, 3, 10), 7.0)
    ]

    (archive_dir / "nested" / "b.txt").write_text(make_line(-1, "5"))
    episodes_df = backfill_episodes(spark, str(archive_dir), output_dir)
    assert collect_sorted_rows(episodes_df, "start_day", "start_mileage") == [
        (date(2025, 3, 9), 5.0)
    ]
    assert spark.read.parquet(output_dir).count() == 1


def test_warm_start_resumes_from_previous_run_state(spark, tmp_path):
    saved_episodes = [
        {
            "vin": "V1",
            "event_name": A,
            "start_ts": T0 - 99_000,
            "end_ts": T0,
            "start_mileage": 1.0,
        }
    ]
    first_dir = write_tables(
        tmp_path / "first",
        saved_episodes=saved_episodes,
        telemetry=[make_record(-1, A), make_record(15_000, A)],
    )
    second_dir = write_tables(tmp_path / "second", telemetry=[make_record(30_000, A)])

    jobs.warm_start_tracking(spark, first_dir, str(tmp_path / "state"))
    episodes_df = jobs.warm_start_tracking(spark, second_dir, str(tmp_path / "state"))

    assert collect_sorted_rows(episodes_df) == [
        ("V1", A, T0 - 99_000, T0 + 30_000, 1.0, True, 1)
    ]
