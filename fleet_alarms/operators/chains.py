"""Sessionization for episodes, runs and trips: merge time spans at most a gap apart into chains (sessions).

Sorting a vehicle's records would put them all in one task, and the data is skewed: a VIN shared by
many units can account for a third of the table. Time is therefore first bucketed into *cells* as wide
as the gap. Spans that start in the same cell belong to the same chain regardless of order, so a plain
aggregation with a map-side combine reduces them to one row. Only those rows are sorted. Their count
per key is bounded by elapsed time (5,760 a day for a 15-second gap), however many records the key
has. The same bound applies to the resulting chains.

A span is a row with `start_ts <= end_ts`; an instant is a span where the two are equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.times import period_no
from fleet_alarms.operators.merges import MAX, MIN, Measures, merge_aggregates

_SPAN_BOUNDS = {"start_ts": MIN, "end_ts": MAX}


def as_spans(events: DataFrame) -> DataFrame:
    """Convert each row to a span that starts and ends at its `ts`."""
    return events.withColumns({"start_ts": F.col("ts"), "end_ts": F.col("ts")})


def with_cell(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Add `cell`, the index of the time bucket in which each span starts."""
    return spans.withColumn("cell", period_no("start_ts", gap_ms + 1))


def to_cells(
    spans: DataFrame, keys: Sequence[str], gap_ms: int, measures: Measures
) -> DataFrame:
    """Aggregate spans into one row per key and `cell`."""
    return (
        with_cell(spans, gap_ms)
        .groupBy("cell", *keys)
        .agg(*merge_aggregates({**_SPAN_BOUNDS, **measures}))
    )


def with_chain_start(
    cells: DataFrame, keys: Sequence[str], gap_ms: int | Column
) -> DataFrame:
    """Add `chain_start_ts`, the start of the chain that each cell belongs to."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_chain_start = F.when(
        F.col("start_ts") <= max_previous_end + gap_ms, None
    ).otherwise(F.col("start_ts"))
    latest_start = F.max("chain_start_ts").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cells.withColumn("chain_start_ts", new_chain_start).withColumn(
        "chain_start_ts", latest_start
    )


def chain_cells(
    cells: DataFrame, keys: Sequence[str], gap_ms: int | Column, measures: Measures
) -> DataFrame:
    """Merge cells or existing chains into chains. Use `chain_spans` for raw rows."""
    chains = with_chain_start(cells, keys, gap_ms).groupBy(*keys, "chain_start_ts")
    return chains.agg(*merge_aggregates({**_SPAN_BOUNDS, **measures})).drop(
        "chain_start_ts"
    )


def chain_spans(
    spans: DataFrame, keys: Sequence[str], gap_ms: int, measures: Measures | None = None
) -> DataFrame:
    """Sessionize spans into one row per key and maximal chain, with `start_ts`, `end_ts` and aggregated measures."""
    measures = measures or {}
    return chain_cells(to_cells(spans, keys, gap_ms, measures), keys, gap_ms, measures)
