"""Helpers for starting and stopping streaming queries."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.sources.replay import await_idle
from fleet_alarms.sources.workspace import PARTITIONS_SETTING, shuffle_partitions

BatchHandler = Callable[[DataFrame, int], object]

IMMEDIATE_TRIGGER = "0 seconds"

# Merge sessions within each partition first, so that a high-volume vehicle shuffles only a few rows.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Skip no-data micro-batches. For queries whose output comes only from new rows, they just evict state.
DATA_BATCHES_ONLY_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Store state on executor disks and checkpoint only the changelog, so batch cost scales with the keys in the batch.
# Values already set on the session take precedence.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Archive source files synchronously, so that a background cleaner thread cannot race with file listing.
_SYNC_SOURCE_CLEANUP_CONF = {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}

_POLL_SECONDS = 0.1
_SHORT_POLL_SECONDS = 0.005

# Status messages that a query reports while a batch is running.
_BATCH_RUNNING_STATUSES = ("Processing new data", "No new data but cleaning up state")

# A query copies the session config on startup. This lock stops it from picking up another query's overrides.
_query_start_lock = threading.RLock()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    interval: str = IMMEDIATE_TRIGGER,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler`, resuming from the checkpoint if one exists."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .trigger(processingTime=interval)
    )
    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _ROCKSDB_STATE_CONF.items()
    }
    settings |= {
        PARTITIONS_SETTING: str(shuffle_partitions(spark)),
        **_SYNC_SOURCE_CLEANUP_CONF,
    }
    with session_settings(
        spark, settings | (DATA_BATCHES_ONLY_CONF if mode == "update" else {})
    ):
        return writer.option("checkpointLocation", f"{checkpoint_dir}/query").start()


def await_fresh_batch(query: StreamingQuery) -> None:
    """Block until a query that never goes idle (e.g. one with wall-clock ticks) has processed its pending input."""
    requested_at = datetime.now(UTC)
    while not _has_fresh_batch(query, requested_at) and not query.awaitTermination(
        _POLL_SECONDS
    ):
        continue


def _has_fresh_batch(query: StreamingQuery, since: datetime) -> bool:
    # The first batch after a restart may be a retry of an earlier batch, which reads no new data.
    progress = query.lastProgress
    return (
        progress is not None
        and datetime.fromisoformat(progress.timestamp) > since
        and len(query.recentProgress) > 1
    )


def stop_gracefully(query: StreamingQuery) -> None:
    """Stop a query after it has processed its pending input.

    Waits until the query is idle or, if it never goes idle, until it completes a batch that started
    after this call. If the query has failed, its exception is raised.
    """
    requested_at = datetime.now(UTC)
    with ThreadPoolExecutor(1) as pool:
        idle_future = pool.submit(await_idle, query)
        try:
            while wait([idle_future], _POLL_SECONDS).not_done and not _has_fresh_batch(
                query, requested_at
            ):
                continue
            if idle_future.done():
                idle_future.result()
            # Stop between batches. If another batch starts anyway, it is interrupted and retried on restart.
            while query.isActive and query.status["message"] in _BATCH_RUNNING_STATUSES:
                time.sleep(_SHORT_POLL_SECONDS)
            if not query.isActive:
                query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries started inside the block retain the overrides."""
    with _query_start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
