"""Aggregate the rows in a fixed-width time range around each probe row, without a range join.

A range join would pair each probe with each row in its range, which is quadratic for a high-volume
vehicle. Instead, time is split into buckets as wide as the range. Every range is then a suffix of one
bucket plus a prefix of the next, and both are running aggregates. Rows are pre-aggregated by
timestamp, so a bucket holds at most one row per millisecond of its width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.times import period_no
from fleet_alarms.operators.merges import Measures, merge_aggregates


def aggregate_range(
    probes: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    since: Column,
    width_ms: int,
    measures: Measures,
) -> DataFrame:
    """For each probe, aggregate the measures over rows with the same key and `since <= ts < since + width_ms`.

    Args:
        probes: Distinct rows with the key columns, at most a few per key and timestamp.
        df: The rows to aggregate, with the key columns, `ts` and one column per measure.
        since: The start of a probe's range, computed from its columns.

    Returns:
        The probes with one column per measure, which is null for an empty range.
    """
    per_timestamp = df.groupBy(*keys, F.col("ts").alias("at_ts")).agg(
        *merge_aggregates(measures)
    )
    bounds = probes.select(
        "*", F.posexplode(F.array(since, since + width_ms)).alias("bound", "at_ts")
    )
    timeline = bounds.unionByName(per_timestamp, allowMissingColumns=True)

    # A bound sorts before the row with the same timestamp, so the lower bound is inclusive and the upper exclusive.
    bucket_window = Window.partitionBy("block", *keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = bucket_window.orderBy(F.asc("at_ts"), F.asc_nulls_last("bound"))
    suffix_window = bucket_window.orderBy(F.desc("at_ts"), F.desc_nulls_first("bound"))
    is_lower_bound = F.col("bound") == 0
    partial_aggs = timeline.withColumn(
        "block", period_no("at_ts", width_ms)
    ).withColumns(
        {
            name: F.when(
                is_lower_bound, merge.over(name).over(suffix_window)
            ).otherwise(merge.over(name).over(prefix_window))
            for name, merge in measures.items()
        }
    )
    return (
        partial_aggs.filter(F.col("bound").isNotNull())
        .groupBy(*probes.columns)
        .agg(*merge_aggregates(measures))
    )
