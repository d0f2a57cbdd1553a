"""Clocks that drive watermarks and timeouts in streaming queries.

A job's clock is the maximum `received_ts` across all rows, including invalid ones. *Ticks* are a stream
containing only that column, used to advance the clock while the source is idle.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.model import END_OF_CALENDAR
from fleet_alarms.sources.folders import Folder
from fleet_alarms.sources.workspace import new_folder
from fleet_alarms.streaming.event_clock import format_interval


def wall_clock_ticks(spark: SparkSession) -> DataFrame:
    """Return a stream that emits the current cluster time once per micro-batch."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_stream.select(F.unix_millis(F.current_timestamp()).alias("received_ts"))


class ManualClock:
    """A manually advanced clock for replaying historical data and signaling end of input."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self._folder = Folder(spark, path or new_folder(spark, "ticks"))
        self._folder.create()

    def ticks(self) -> DataFrame:
        """Return a stream of all timestamps passed to `set`."""
        return self._spark.readStream.text(self._folder.path).selectExpr(
            "bigint(value) AS received_ts"
        )

    def set(self, tick_ts: int) -> None:
        """Emit a tick to advance the clock to `tick_ts`."""
        with self._folder.draft() as temp_file:
            self._folder.write_text(temp_file, str(tick_ts))
            self._folder.rename(temp_file, uuid.uuid4().hex)


def build_watermark_stream(
    stream: DataFrame,
    delay_ms: int,
    ticks: DataFrame | None = None,
    keep_rows: bool = False,
) -> DataFrame:
    """Build an empty stream whose `event_time` watermark lags the job's clock by `delay_ms`.

    Use it as the left side of a union to apply the watermark to rows whose own timestamps must not advance it.
    If `keep_rows` is true, return `stream` itself with the watermarked column added.
    """
    rows = (
        stream.withColumn("is_feed_row", F.lit(True))
        if keep_rows
        else stream.select("received_ts")
    )
    clock_rows = (
        rows if ticks is None else ticks.unionByName(rows, allowMissingColumns=True)
    )
    clock_time = F.timestamp_millis(
        F.least(F.greatest("received_ts", F.lit(0)), F.lit(END_OF_CALENDAR))
    )
    watermarked = clock_rows.withColumn("event_time", clock_time).withWatermark(
        "event_time", format_interval(delay_ms)
    )
    if keep_rows:
        # observe() blocks predicate pushdown, so rows filtered out downstream still advance the watermark.
        observed = watermarked.observe("clock", F.count("*").alias("n_readings"))
        return observed.filter("is_feed_row").drop("is_feed_row")
    # Spark does not push filters on this column below the watermark, so every row updates it before being dropped.
    return watermarked.select("event_time").filter(F.unix_millis("event_time") < 0)


def split_rows_and_watermark(
    stream: DataFrame, delay_ms: int, ticks: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the stream's rows and its watermark stream (see `build_watermark_stream`) from a single scan.

    The watermark advances only in a query that reads the returned rows.
    """
    if "event_time" in map(str.lower, stream.columns):
        # Avoid overwriting the stream's existing `event_time` column.
        return stream, build_watermark_stream(stream, delay_ms, ticks)
    watermarked = build_watermark_stream(stream, delay_ms, ticks, keep_rows=True)
    return watermarked.drop("event_time"), watermarked.select("event_time").limit(0)
