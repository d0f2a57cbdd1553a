"""Output sinks for the live tracker's updates."""

import fcntl
import os
from collections.abc import Callable

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.operators.updates import (
    BUNDLE_SCHEMA,
    CLOSE_LOG_SCHEMA,
    build_updates,
    bundle_updates,
    build_close_log,
    unbundle_updates,
)
from fleet_alarms.sources.stored import BatchLog
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import new_folder


def print_from_task(line: str) -> None:
    """Print a line to the executor log. Workers share one pipe, so a file lock keeps long lines from interleaving."""
    lock_fd = os.open(SparkFiles.getRootDirectory(), os.O_RDONLY)
    try:
        fcntl.flock(lock_fd, fcntl.LOCK_EX)
        print(line, flush=True)
    finally:
        os.close(lock_fd)


class UpdateSink:
    """Appends each batch of updates to the `bundles` table, and episodes closed by a gap to `closed_episodes`.

    Args:
        echo: Callback, such as `print`, that receives each bundle as a JSON line. By default all bundles
            pass through the driver, so it is best suited to monitoring low-volume feeds.
        echo_in_tasks: Whether to call `echo` on the executors instead, which scales to any feed size.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        echo: Callable[[str], object] | None = None,
        echo_in_tasks: bool = False,
    ) -> None:
        self.bundles = BatchLog(spark, f"{output_dir}/bundles", BUNDLE_SCHEMA)
        self.closed_episodes = BatchLog(
            spark, f"{output_dir}/closed_episodes", CLOSE_LOG_SCHEMA
        )
        self._echo = echo
        self._echo_in_tasks = echo_in_tasks

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self.bundles.append(bundle_updates(updates), batch_id)
        if batch_id not in self.bundles:
            return
        bundles_df = self.bundles.read_batch(batch_id)
        self.closed_episodes.append(
            build_close_log(unbundle_updates(bundles_df)), batch_id
        )
        if echo := self._echo:
            json_df = bundles_df.select(F.to_json(F.struct("*")))
            if self._echo_in_tasks:
                json_df.foreach(pickle_by_value(lambda row: echo(row[0])))
            else:
                for (line,) in json_df.toLocalIterator():
                    echo(line)

    def updates(self) -> DataFrame:
        """Return all updates written so far, one per row."""
        return unbundle_updates(self.bundles.read())


def update_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the change log of stored telemetry to the live tracker's sink and read it back."""
    sink = UpdateSink(spark, output_dir or new_folder(spark, "updates"))
    sink(
        build_updates(extract_alarms(read_telemetry(spark, data_dir), rules), rules),
        batch_id=0,
    )
    return sink.updates().drop("open_seq")
