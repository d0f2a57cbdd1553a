"""Distinguish the physical units that report under the same VIN.

Readings of a VIN are linked if they are close in both time and mileage, and a *track* is a connected
component of readings. Pairwise comparison would be quadratic for exactly the VINs of interest, so
readings are bucketed into a grid whose cell size matches the two thresholds: all readings in a cell
are linked, and only adjacent cells can be linked to each other. The graph's nodes are the cells.
Per-cell aggregates determine most edges; individual readings are fetched only for the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.times import period_no
from fleet_alarms.functions.validity import is_valid_odometer
from fleet_alarms.model import DEFAULT_RULES, MINUTE_MS, TrackingRules
from fleet_alarms.operators.graphs import grid_components
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.merges import MAX, MIN, SUM, merge_aggregates
from fleet_alarms.operators.records import valid_records
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize

_CELL_KEY = ["vin", "x", "y"]

_TRACK_MEASURES = {
    "first_seq": MIN,
    "start_ts": MIN,
    "end_ts": MAX,
    "min_odo": MIN,
    "max_odo": MAX,
    "n_rows": SUM,
    "n_alarm_rows": SUM,
}


def find_tracks(
    telemetry: DataFrame,
    link_ms: int = MINUTE_MS,
    link_km: float = 2.25,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per track, linking readings that are within `link_ms` and `link_km` of each other."""
    valid_readings = valid_records(telemetry, rules).filter(is_valid_odometer())
    readings = valid_readings.withColumns(
        {"x": period_no("ts", link_ms + 1), "y": F.floor(F.col("veh_odo") / link_km)}
    )
    cells = materialize(_build_grid_cells(readings))
    components = grid_components(_build_cell_edges(cells, readings, link_ms, link_km))
    return (
        cells.join(components, F.col("first_seq") == F.col("node"), "left")
        .groupBy("vin", F.coalesce("component", "first_seq"))
        .agg(*merge_aggregates(_TRACK_MEASURES))
        .select(
            "first_seq",
            "vin",
            "start_ts",
            "end_ts",
            "min_odo",
            "max_odo",
            "n_rows",
            "n_alarm_rows",
        )
    )


def _build_grid_cells(readings: DataFrame) -> DataFrame:
    """Aggregate readings by VIN and cell `x` (time), `y` (mileage), including the first and last mileage."""
    measures = {
        "first_seq": F.col("seq"),
        "start_ts": F.col("ts"),
        "end_ts": F.col("ts"),
        "min_odo": F.col("veh_odo"),
        "max_odo": F.col("veh_odo"),
        "n_rows": F.lit(1),
        "n_alarm_rows": (F.col("alarm_mask") != 0).cast("int"),
    }
    start_odo = F.min_by("veh_odo", "ts").alias("start_odo")
    end_odo = F.max_by("veh_odo", "ts").alias("end_odo")
    return (
        readings.withColumns(measures)
        .groupBy(*_CELL_KEY)
        .agg(*merge_aggregates(_TRACK_MEASURES), start_odo, end_odo)
    )


def _build_cell_edges(
    cells: DataFrame, readings: DataFrame, link_ms: int, link_km: float
) -> DataFrame:
    """Build edges from each cell to its linked neighbours, checking the cell at `y + 1` and the three at `x + 1`."""
    pairs = materialize(_find_candidate_cell_pairs(cells, link_ms, link_km))
    uncertain_pairs = pairs.filter(~F.col("is_certain"))
    cells_to_check = uncertain_pairs.selectExpr(
        "vin", "stack(2, x - 1, y - dy, node, x, y, neighbour) AS (x, y, cell)"
    ).distinct()
    cell_readings = materialize(_collect_cell_readings(readings, cells_to_check))
    confirmed_pairs = (
        uncertain_pairs.join(cell_readings.toDF("node", "a"), "node")
        .join(cell_readings.toDF("neighbour", "b"), "neighbour")
        .filter(_has_diagonal_link(link_ms, link_km))
    )
    edges = pairs.filter("is_certain").unionByName(confirmed_pairs.drop("a", "b"))
    return edges.selectExpr("node", "neighbour", "xxhash64(vin) AS grid", "x", "y")


def _find_candidate_cell_pairs(
    cells: DataFrame, link_ms: int, link_km: float
) -> DataFrame:
    """Find pairs of a `node` and its `neighbour` at `x`, `y` whose bounding boxes are within the link thresholds."""
    source_cell = F.struct(
        "first_seq", "end_ts", "end_odo", "min_odo", "max_odo"
    ).alias("a")
    target_cell = F.struct(
        "first_seq", "start_ts", "start_odo", "min_odo", "max_odo"
    ).alias("b")
    offsets = F.expr("inline(array((0, 1), (1, -1), (1, 0), (1, 1))) AS (dx, dy)")
    sources = cells.select(*_CELL_KEY, source_cell, offsets).withColumns(
        {"x": F.expr("x + dx"), "y": F.expr("y + dy")}
    )
    pairs = sources.join(cells.select(*_CELL_KEY, target_cell), _CELL_KEY)
    boxes_in_range = (F.expr("b.start_ts - a.end_ts") <= link_ms) & (
        F.expr("greatest(b.min_odo - a.max_odo, a.min_odo - b.max_odo)") <= link_km
    )
    # Cells that share a side are always in range in one dimension, so the bounding box check is exact. For
    # diagonal cells, a link between the last reading of one and the first of the other is sufficient.
    is_certain = F.expr("dx * dy = 0") | (
        F.expr("abs(b.start_odo - a.end_odo)") <= link_km
    )
    ids = F.col("a.first_seq").alias("node"), F.col("b.first_seq").alias("neighbour")
    return pairs.filter(boxes_in_range).select(
        *_CELL_KEY, "dy", *ids, is_certain.alias("is_certain")
    )


def _collect_cell_readings(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each given `cell` with a struct of its readings (`instants`), aggregated to at most one per millisecond."""
    return (
        skew_aware_join(readings, cells.hint("shuffle_hash"), _CELL_KEY, salt_by="seq")
        .groupBy("cell", "ts")
        .agg(F.min("veh_odo").alias("min_odo"), F.max("veh_odo").alias("max_odo"))
        .groupBy("cell")
        .agg(
            F.struct(
                F.collect_list(F.struct("ts", "min_odo", "max_odo")).alias("instants")
            ).alias("content")
        )
    )


def _has_diagonal_link(link_ms: int, link_km: float) -> Column:
    """Check whether any reading in cell `a` is linked to one in the later, diagonally adjacent cell `b`.

    A single sweep in time order tracks the nearest mileage seen so far in `b`, and tests each
    reading of `a` against it at the end of that reading's link window (`ts + link_ms`).
    """
    is_upward = F.col("dy") > 0

    def build_events(cell_col: str, offset_ms: int, use_max_odo: Column) -> Column:
        return F.transform(
            f"{cell_col}.instants",
            lambda reading: F.struct(
                (reading.ts + offset_ms).alias("ts"),
                F.lit(cell_col == "a").alias("is_test"),
                (
                    F.when(use_max_odo, reading.max_odo).otherwise(reading.min_odo)
                    * F.col("dy")
                ).alias("km"),
            ),
        )

    def update_state(acc: Column, event: Column) -> Column:
        return F.struct(
            F.when(event.is_test, acc.nearest)
            .otherwise(F.least(acc.nearest, event.km))
            .alias("nearest"),
            (acc.linked | (event.is_test & (acc.nearest - event.km <= link_km))).alias(
                "linked"
            ),
        )

    sorted_events = F.sort_array(
        F.concat(
            build_events("a", link_ms, is_upward), build_events("b", 0, ~is_upward)
        )
    )
    return F.aggregate(
        sorted_events,
        F.expr("struct(double('inf') AS nearest, false AS linked)"),
        update_state,
    ).linked


def shared_vin_tracks(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Split each VIN's readings into tracks to separate the physical units that share it."""
    return find_tracks(read_telemetry(spark, data_dir), rules=rules)
