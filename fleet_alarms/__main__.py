"""Command line: list the jobs, run one on a folder of tables, or run the live job."""

import argparse
import inspect
import signal
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleet_alarms import jobs
from fleet_alarms.streaming.live import LiveConfig, LiveJob


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, by default the process's arguments."""
    parser = argparse.ArgumentParser(
        prog="fleet_alarms", description="Alarm episodes from vehicle telemetry."
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="show the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job on a folder of input tables")
    run.add_argument(
        "job", choices=jobs.__all__, metavar="job", help="a name shown by `list`"
    )
    run.add_argument(
        "data_dir", help="the folder that holds telemetry.parquet and the other tables"
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder; else show its top",
    )
    run.set_defaults(command=_run_job)

    live = commands.add_parser(
        "live", help="run the live job until it gets SIGINT or SIGTERM"
    )
    live.add_argument("config", help="a TOML file with the job's settings")
    live.set_defaults(command=_run_live)

    arguments = parser.parse_args(argv)
    arguments.command(arguments)


def _session() -> SparkSession:
    return SparkSession.builder.appName("fleet_alarms").getOrCreate()


def _list_jobs(_: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name:28} {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    result = getattr(jobs, arguments.job)(_session(), arguments.data_dir)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)


def _run_live(arguments: argparse.Namespace) -> None:
    config = LiveConfig.from_file(arguments.config)
    job = LiveJob(_session(), config)
    stop_requested = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop_requested.set())
    job.run_until(stop_requested)


if __name__ == "__main__":
    main()
