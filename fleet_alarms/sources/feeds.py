"""Live feeds of raw lines.

The tracker reads *landed* lines: Parquet rows with a sequence number and an ingestion timestamp. A raw
text feed has neither, and a socket is not replayable, so a small *receiver* query first adds both
columns and writes the lines to a landing table. Landed lines are durable across restarts.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.sources.stored import BatchQueue
from fleet_alarms.sources.tables import SCHEMAS, create_local_df

# A line's `seq` holds its landing batch id in the high bits and its row index in this many low bits.
_ROW_INDEX_BITS = 32
# Maximum number of text files per micro-batch, which bounds the list of splits collected to the driver.
_MAX_FILES = 1_000


@dataclass(frozen=True)
class Feed:
    """A streaming source defined by its Spark format and options.

    The formats are `socket` with `host` and `port`, `text` with the `path` of a directory into which
    completed files are moved, and `parquet` with the `path` of lines that are already landed.
    """

    format: str
    options: Mapping[str, str | int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in ("socket", "text", "parquet"):
            raise ValueError(
                f"unknown feed format {self.format!r}; use socket, text or parquet"
            )

    @classmethod
    def socket(cls, host: str, port: int) -> Feed:
        """Create a feed that reads newline-delimited text from a TCP server."""
        return cls("socket", {"host": host, "port": port})

    @property
    def is_landed(self) -> bool:
        """Whether the lines already have `seq` and `received_ts` columns."""
        return self.format == "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a stream of landed lines or, for raw feeds, of `raw_line` and its input `split`.

        Splits sort in arrival order, and lines keep their arrival order within each split.
        """
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.is_landed:
            return (
                reader.schema(SCHEMAS["telemetry_lines"])
                .option("recursiveFileLookup", "true")
                .load()
            )
        if self.format == "socket":
            return (
                reader.option("numPartitions", 1)
                .load()
                .selectExpr("value AS raw_line", "0 AS split")
            )
        split_expr = "(unix_millis(_metadata.file_modification_time), _metadata.file_path, _metadata.file_block_start)"
        lines = reader.option("maxFilesPerTrigger", _MAX_FILES).load()
        return lines.selectExpr("value AS raw_line", f"{split_expr} AS split")


def get_landing_queue(spark: SparkSession, landing_dir: str) -> BatchQueue:
    """Return the landing table that a receiver writes to."""
    return BatchQueue(spark, landing_dir, SCHEMAS["telemetry_lines"])


def start_receiver(
    spark: SparkSession,
    feed: Feed,
    landing_queue: BatchQueue,
    checkpoint_dir: str,
    interval: str = "0 seconds",
) -> StreamingQuery:
    """Start a query that lands a feed's raw lines with an increasing `seq` and a wall-clock timestamp.

    If the system clock moves backward, `received_ts` holds its last value until the clock catches up.
    """
    base_id = received_ts = 0
    if feed.format == "socket":
        # A new connection cannot resume from the previous offsets, so it needs a fresh checkpoint.
        checkpoint_dir, base_id = (
            f"{checkpoint_dir}/{uuid.uuid4().hex}",
            landing_queue.next_batch_id(),
        )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        nonlocal received_ts
        sequenced = _assign_sequence_numbers(
            lines, first_seq=(base_id + batch_id) << _ROW_INDEX_BITS
        )
        received_ts = max(received_ts, time.time_ns() // 1_000_000)
        landing_queue.append(
            sequenced.withColumn("received_ts", F.lit(received_ts).cast("long")),
            base_id + batch_id,
        )

    writer = (
        feed.read(spark)
        .writeStream.foreachBatch(write_batch)
        .trigger(processingTime=interval)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def _assign_sequence_numbers(lines: DataFrame, first_seq: int) -> DataFrame:
    """Assign consecutive `seq` values to a micro-batch in split order, without shuffling it to one partition."""
    lines = lines.withColumn("row_id", F.monotonically_increasing_id())
    offsets, next_seq = [], first_seq
    for split, first_row_id, n_lines in sorted(
        lines.groupBy("split").agg(F.min("row_id"), F.count("*")).collect()
    ):
        offsets.append((split, next_seq - first_row_id))
        next_seq += n_lines
    if (next_seq - first_seq) >> _ROW_INDEX_BITS:
        raise OverflowError(
            f"a micro-batch of {next_seq - first_seq} lines is too large to number"
        )
    schema = lines.select("split", F.col("row_id").alias("offset")).schema
    with_offsets = lines.join(
        F.broadcast(create_local_df(lines.sparkSession, offsets, schema)), "split"
    )
    return with_offsets.withColumn("seq", F.col("row_id") + F.col("offset"))
