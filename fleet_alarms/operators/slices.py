"""Skew-resistant ordered window computations, for keys with any number of rows.

Some queries need every row's predecessors, so nothing can be pre-aggregated before the sort. Here
the rows are range-partitioned on key *and* sort order, which gives evenly sized *slices* regardless
of skew: a high-volume vehicle, a peak hour and a stuck timestamp are all split. A window runs over
each *chunk*, the rows of one key in one slice, and the contribution of the key's other chunks is merged
in afterwards. Only a key that spans a partition boundary has other chunks, so there are at most two such
corrections per slice, and they are broadcast.

Spark picks the range boundaries by sampling, so the sliced rows are materialized before being read twice.
Keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.operators.merges import Merge
from fleet_alarms.sources.workspace import materialize, shuffle_partitions

RunningMeasures = Mapping[str, tuple[Merge, Column]]


def partition_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into slices, adding a `slice_no` that is non-decreasing in key and sort order."""
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "slice_no", F.spark_partition_id()
    )


def _partition_for_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Partition by slice, as a window's own hash partitioning could put several chunks of a hot key in one task."""
    return partition_into_slices(df, keys, order_by).repartitionById(
        shuffle_partitions(df.sparkSession), "slice_no"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: RunningMeasures | None = None,
    after: RunningMeasures | None = None,
) -> DataFrame:
    """Add a running aggregate per measure over the key's preceding or following rows; null if there are none.

    Args:
        before: Maps each new column to the merge and the value to aggregate over the preceding rows.
        after: The same for the following rows.
    """
    chunk_keys = [*keys, "slice_no"]
    local_cols = {}
    correction_cols = []
    merged_cols = {}
    boundary_flags = []
    for measures, direction, boundary_flag in (
        (before, F.asc, "is_last"),
        (after, F.desc, "is_first"),
    ):
        if not measures:
            continue
        chunk_window = Window.partitionBy(*chunk_keys).orderBy(
            *map(direction, order_by)
        )
        cross_chunk_window = (
            Window.partitionBy(*keys)
            .orderBy(direction("slice_no"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        local_cols[boundary_flag] = F.lead("slice_no").over(chunk_window).isNull()
        boundary_flags.append(boundary_flag)
        for name, (merge, value) in measures.items():
            local_cols[name] = merge.over(value).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            chunk_total = F.when(F.col(boundary_flag), merge.pair(F.col(name), value))
            correction_cols.append(
                merge.over(chunk_total).over(cross_chunk_window).alias(name)
            )
            merged_cols[name] = merge.pair(F.col(name), F.col(f"correction.{name}"))

    chunks = materialize(
        _partition_for_window(df, keys, order_by).withColumns(local_cols)
    )
    key_window = Window.partitionBy(*keys)
    spans_slices = F.min("slice_no").over(key_window) < F.max("slice_no").over(
        key_window
    )
    corrections = chunks.filter(" OR ".join(boundary_flags)).select(
        *chunk_keys,
        F.when(
            spans_slices & F.col(boundary_flags[0]), F.struct(*correction_cols)
        ).alias("correction"),
    )
    return (
        _join_corrections(chunks, corrections, chunk_keys)
        .withColumns(merged_cols)
        .select(*df.columns, *merged_cols)
    )


def with_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap_ms: int,
    opener_cols: Sequence[str],
) -> DataFrame:
    """Sessionize rows, starting a new segment wherever `ts` exceeds the previous row's by more than `gap_ms`.

    Adds `opener`, a struct of the `opener_cols` of the segment's first row, and `place`, the row's
    1-based position in the segment.
    """
    chunk_keys = [*keys, "slice_no"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    continues_segment = F.col("ts") <= F.lag("ts").over(chunk_window) + gap_ms
    local_opener = F.when(F.col("continues"), None).otherwise(
        F.struct("rank", F.struct(*opener_cols).alias("row"))
    )
    chunks = materialize(
        _partition_for_window(df, keys, order_by)
        .withColumns(
            {"rank": F.count("*").over(running_window), "continues": continues_segment}
        )
        .withColumns(
            {
                "opener": F.last(local_opener, ignorenulls=True).over(running_window),
                "first_ts": F.first("ts").over(running_window),
                "is_last": F.lead("ts").over(chunk_window).isNull(),
            }
        )
    )

    # A chunk that continues the previous one inherits the latest global opener, ranked relative to its own first row.
    cross_chunk_window = Window.partitionBy(*keys).orderBy("slice_no")
    preceding_window = cross_chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    global_opener = F.when(
        F.col("continues") & (F.col("opener.rank") == 1), None
    ).otherwise(
        F.col("opener").withField("rank", F.col("opener.rank") + F.col("offset"))
    )
    inherited_opener = F.last(global_opener, ignorenulls=True).over(preceding_window)
    corrections = (
        chunks.filter("is_last")
        .withColumn(
            "continues",
            F.col("first_ts") <= F.lag("ts").over(cross_chunk_window) + gap_ms,
        )
        .withColumn("offset", F.zeroifnull(F.sum("rank").over(preceding_window)))
        .withColumn("inherited", F.when(F.col("continues"), inherited_opener))
        .select(
            *chunk_keys,
            F.col("inherited")
            .withField("rank", F.expr("inherited.rank - offset"))
            .alias("correction"),
        )
    )
    opener = F.coalesce(
        F.when(F.col("opener.rank") == 1, F.col("correction")), "opener"
    )
    return _join_corrections(chunks, corrections, chunk_keys).select(
        *df.columns,
        opener["row"].alias("opener"),
        (F.col("rank") - opener["rank"] + 1).alias("place"),
    )


def _join_corrections(
    chunks: DataFrame, corrections: DataFrame, chunk_keys: list[str]
) -> DataFrame:
    return chunks.join(
        F.broadcast(corrections.filter(F.col("correction").isNotNull())),
        chunk_keys,
        "left",
    )
