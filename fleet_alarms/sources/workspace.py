"""Scratch storage shared by all executors, so that jobs survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleet_alarms.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_materialized: ContextVar[list[DataFrame]] = ContextVar("materialized")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot coalesce at runtime.

    Uses the session config. If it is unset in local mode, defaults to one partition per core instead of 200.
    """
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session, whose executors share one disk, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fleet-alarms-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _materialized.get([]).append(checkpointed_df)
    return checkpointed_df


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared directory, for use in iterative joins.

    A checkpoint inherits its plan's size estimate, which every join squares; a table reports its actual size.
    """
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the checkpoint files that `materialize` wrote inside the block.

    A streaming query would otherwise leak checkpoint files on every micro-batch.
    """
    checkpointed_dfs: list[DataFrame] = []
    token = _materialized.set(checkpointed_dfs)
    try:
        yield
    finally:
        _materialized.reset(token)
        for df in checkpointed_dfs:
            parent, _, name = (
                df._jdf.logicalPlan().rdd().getCheckpointFile().get().rpartition("/")
            )
            Folder(df.sparkSession, parent).remove(name)
