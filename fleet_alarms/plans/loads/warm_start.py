"""Resume episode tracking from a stopped tracker's saved state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.chains import chain_cells, to_cells, with_cell
from fleet_alarms.operators.episodes import (
    ALARM_KEY,
    EPISODE_MEASURES,
    hit_spans,
    latest_per_alarm,
)
from fleet_alarms.operators.merges import MAX, merge_aggregates
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.sources.stored import VersionedTable
from fleet_alarms.sources.tables import SCHEMAS, read_table, read_telemetry
from fleet_alarms.sources.workspace import materialize, new_folder


def resume_episodes(
    saved: DataFrame, records: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Extend saved open episodes with alarm records, skipping hits that precede each episode's saved end.

    Hits are pre-aggregated by timestamp, and only those in the same time bucket (`cell`) as a saved end are compared
    with it row by row. Earlier buckets are dropped whole, so neither a busy vehicle nor a stuck clock creates a hot key.
    """
    key = ["vin", "event_name"]
    measures = {**EPISODE_MEASURES, "saved": MAX}
    saved_spans = saved.selectExpr(
        *key,
        "end_ts AS start_ts",
        "end_ts",
        "struct(start_ts, start_mileage, end_ts) AS saved",
    )
    saved_ends = with_cell(saved_spans, rules.gap_ms).select(
        *key, "cell", F.col("end_ts").alias("handled_ts")
    )
    is_new = F.col("handled_ts").isNull() | (F.col("end_ts") >= F.col("handled_ts"))

    hits_by_ts = (
        hit_spans(records)
        .groupBy("start_ts", "end_ts", *ALARM_KEY)
        .agg(*merge_aggregates(EPISODE_MEASURES))
    )
    hits = with_cell(hits_by_ts, rules.gap_ms).withColumn(
        "event_name", alarm_name("alarm_no")
    )
    spans = (
        hits.join(saved_ends, [*key, "cell"], "left")
        .filter(is_new)
        .unionByName(saved_spans, allowMissingColumns=True)
    )
    cells = (
        to_cells(spans, key, rules.gap_ms, measures)
        .withColumn("handled_ts", F.max("saved.end_ts").over(Window.partitionBy(*key)))
        .filter(is_new)
    )
    return chain_cells(cells, key, rules.gap_ms, measures).selectExpr(
        *key,
        "if(saved IS NULL, start_ts, saved.start_ts) AS start_ts",
        "end_ts",
        "if(saved IS NULL, first_hit.veh_odo, saved.start_mileage) AS start_mileage",
        "saved IS NOT NULL AS resumed",
        "coalesce(n_hits, 0) AS n_new_hits",
    )


def warm_start_tracking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Resume a stopped tracker's open episodes with new telemetry, and save the state for the next run.

    The state holds the latest episode per vehicle and alarm. It is restored from `output_dir`,
    or from the `saved_episodes` table if no state has been saved yet.
    """
    state = VersionedTable(
        spark,
        output_dir or new_folder(spark, "tracker-state"),
        SCHEMAS["saved_episodes"],
    )
    saved = (
        read_table(spark, data_dir, "saved_episodes")
        if state.version is None
        else state.read()
    )
    episodes = materialize(
        resume_episodes(
            saved, extract_alarms(read_telemetry(spark, data_dir), rules), rules
        )
    )
    state.replace(latest_per_alarm(episodes))
    return episodes
