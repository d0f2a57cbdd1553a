"""Tests that bundles are printed on the executors rather than on the driver."""

import json
import os

from fleet_alarms import jobs
from fleet_alarms.streaming import live
from tests.builders import T0, A, write_tables


def test_socket_job_prints_all_bundles_on_executors(
    spark, tmp_path, monkeypatch, capsys
):
    raw_lines = [str({"vin": f"V{i}", "ts": T0, A: 1}) for i in range(9)]
    data_dir = write_tables(
        tmp_path,
        telemetry_lines=[{"received_ts": T0, "raw_line": line} for line in raw_lines],
    )
    print_from_task = live.print_from_task

    def print_and_record(line):
        print_from_task(line)
        with open(tmp_path / f"{os.getpid()}.printed", "a") as log_file:
            print(line, file=log_file)

    monkeypatch.setattr(live, "print_from_task", print_and_record)
    assert jobs.socket_feed_tracking(spark, data_dir).count() == 9

    printed = [
        json.loads(line)
        for path in tmp_path.glob("*.printed")
        for line in path.read_text().splitlines()
    ]
    assert sorted(bundle["vin"] for bundle in printed) == [f"V{i}" for i in range(9)]
    assert not (tmp_path / f"{os.getpid()}.printed").exists()
    assert capsys.readouterr().out == ""
