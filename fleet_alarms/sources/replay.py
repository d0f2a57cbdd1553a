"""Replay a stored table through streaming queries, for backfills and for testing jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.sources.folders import Folder
from fleet_alarms.sources.stored import BatchLog
from fleet_alarms.sources.tables import spread
from fleet_alarms.sources.workspace import new_folder

# Session config key for the number of micro-batches in a replay. It does not affect results.
BATCHES_SETTING = "spark.fleetAlarms.replayBatches"

# A row group cannot be split across tasks, and without a cap it would hold millions of well-compressed records.
_ROWS_PER_FILE = 250_000


def await_idle(query: StreamingQuery) -> None:
    """Block until a query has processed all data currently available in its source."""
    # The first call may return based on a source poll that started before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


class Replay:
    """Replays all rows of a table as a stream of micro-batches ordered by one column.

    The table is split at quantiles of that column and staged without sorting. Each batch is then moved
    into the stream's source directory with an atomic rename, so it is picked up whole and read in
    parallel. Rows within a batch are unordered. Use this as a context manager to clean up the copied data.

    Args:
        n_batches: Target number of batches. Defaults to the value of `BATCHES_SETTING`, or three if unset.
        cut_after: Predicate for the rows that may end a batch. Defaults to any row.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: str,
        n_batches: int | None = None,
        cut_after: Column | None = None,
    ) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = Folder(self._spark, new_folder(self._spark, "replay"))
        Folder(self._spark, self._folder / "inbox").create()
        Folder(self._spark, self._folder / "staged").create()

        n_batches = n_batches or int(self._spark.conf.get(BATCHES_SETTING, "3"))
        predicates = _build_batch_predicates(df, F.col(order_by), n_batches, cut_after)
        self._stage(spread(df, order_by), predicates)
        self._waiting = list(range(len(predicates)))

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove("staged")
        self._folder.remove("inbox")

    @property
    def n_waiting(self) -> int:
        """The number of batches pending delivery."""
        return len(self._waiting)

    def stream(self) -> DataFrame:
        """Return the stream that receives the batches. A query on it can restart from its checkpoint."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder / "inbox")

    def deliver(self) -> bool:
        """Move the next batch into the source directory. Return False if no batch is pending."""
        if not self._waiting:
            return False
        batch_id = self._waiting.pop(0)
        self._folder.rename(f"staged/batch={batch_id}", f"inbox/{batch_id}")
        return True

    def play(
        self,
        *queries: StreamingQuery,
        n_batches: int | None = None,
        then: Callable[[], object] | None = None,
    ) -> None:
        """Deliver the next `n_batches` (default: all) one at a time, call `then`, and stop the queries.

        After each step, wait for each query to become idle, in the order given.
        """
        with ExitStack() as stack:
            for query in queries:
                stack.callback(query.stop)
            for step in [self.deliver] * len(self._waiting[:n_batches]) + (
                [then] if then else []
            ):
                step()
                for query in queries:
                    await_idle(query)

    def reach_and_step_back(self, column: str) -> tuple[int, int]:
        """Return a column's maximum value and maximum lateness. Call this before delivering any batch.

        Lateness is how far a value falls below the maximum of all earlier batches.
        """
        staged = self._spark.read.schema(self._schema).parquet(self._folder / "staged")
        batch_ranges = (
            staged.groupBy("batch").agg(F.min(column), F.max(column)).collect()
            if self._waiting
            else []
        )
        max_value = max_lateness = 0
        for _, batch_min, batch_max in sorted(batch_ranges):
            max_lateness = max(max_lateness, max_value - batch_min)
            max_value = max(max_value, batch_max)
        return max_value, max_lateness

    def _stage(self, df: DataFrame, predicates: list[Column]) -> None:
        """Write each batch separately, since one partitioned write would make every task sort all of its rows.

        The writes run concurrently because, when the input is sorted, each one uses only some of the cores.
        """
        with ThreadPoolExecutor() as pool:
            futures = []
            for batch_id, predicate in enumerate(predicates):
                writer = df.filter(predicate).write.option(
                    "maxRecordsPerFile", _ROWS_PER_FILE
                )
                write = inheritable_thread_target(self._spark)(writer.parquet)
                futures.append(
                    pool.submit(write, self._folder / f"staged/batch={batch_id}")
                )
            for write in futures:
                write.result()


def _build_batch_predicates(
    df: DataFrame, order_col: Column, n_batches: int, cut_after: Column | None
) -> list[Column]:
    """Build one filter predicate per batch. Every row is in exactly one batch, and no batch is empty."""
    boundary_candidates = (
        order_col if cut_after is None else F.when(cut_after, order_col)
    )
    probabilities = [i / n_batches for i in range(n_batches)]
    quantiles, max_value, n_rows = df.agg(
        F.percentile_approx(boundary_candidates, probabilities, 20 * n_batches),
        F.max(order_col),
        F.count("*"),
    ).first()
    boundaries = sorted(set((quantiles or [])[1:]) - {max_value})
    if not boundaries:
        return [F.lit(True)] if n_rows else []
    inner_predicates = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(boundaries)
    ]
    return [
        order_col.isNull() | (order_col <= boundaries[0]),
        *inner_predicates,
        order_col > boundaries[-1],
    ]


def replay_into_log(
    df: DataFrame,
    order_by: str,
    start_query: Callable[..., StreamingQuery],
    schema: str,
    then: Callable[[], object] | None = None,
) -> DataFrame:
    """Replay `df` through the query from `start_query(stream, sink, checkpoint_dir)` and return all appended rows."""
    work_dir = new_folder(df.sparkSession, "stream")
    output = BatchLog(df.sparkSession, f"{work_dir}/output", schema)
    with Replay(df, order_by) as replay:
        replay.play(
            start_query(replay.stream(), output.append, f"{work_dir}/checkpoint"),
            then=then,
        )
    return output.read()
