"""Streaming episode tracking in event-time order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.functions.alarms import alarm_bit
from fleet_alarms.functions.validity import is_within_clock_skew
from fleet_alarms.model import ALARMS, DEFAULT_RULES, END_OF_CALENDAR, TrackingRules
from fleet_alarms.operators.episodes import (
    ALARM_KEY,
    EPISODE_MEASURES,
    chains_to_episodes,
    hit_spans,
)
from fleet_alarms.operators.merges import MAX, MIN, merge_aggregates
from fleet_alarms.operators.records import explode_hits, extract_alarms, valid_records
from fleet_alarms.operators.updates import UPDATE_SCHEMA
from fleet_alarms.sources.episode_table import EpisodeTable
from fleet_alarms.sources.replay import Replay, await_idle, replay_into_log
from fleet_alarms.sources.stored import BatchLog, BatchQueue
from fleet_alarms.sources.tables import SCHEMAS, read_telemetry
from fleet_alarms.sources.workspace import new_folder
from fleet_alarms.streaming.clocks import (
    ManualClock,
    split_rows_and_watermark,
    build_watermark_stream,
)
from fleet_alarms.streaming.control import (
    DATA_BATCHES_ONLY_CONF,
    LOCAL_SESSION_MERGE_CONF,
    BatchHandler,
    session_settings,
    start_foreach_batch,
)
from fleet_alarms.streaming.event_clock import (
    MAX_SKEW_MS,
    format_interval,
    with_event_time_watermark,
)
from fleet_alarms.streaming.live import track_live

FINISHED_SCHEMA = (
    "vin STRING, event_name STRING, start_ts BIGINT, end_ts BIGINT, duration_ms BIGINT, n_hits BIGINT, "
    "start_mileage DOUBLE"
)


def reorder_hits(
    telemetry: DataFrame, rules: TrackingRules, ticks: DataFrame | None = None
) -> DataFrame:
    """Buffer hits within the allowed clock skew until no record with an equal or earlier event time can arrive.

    Each output batch is therefore strictly later in event time than the previous one. Hits are deduplicated by
    vehicle, alarm and timestamp, keeping the first, since the duplicates would not change any episode.
    """
    records, watermark_stream = split_rows_and_watermark(telemetry, MAX_SKEW_MS, ticks)
    hits = explode_hits(
        extract_alarms(records, rules).filter(is_within_clock_skew(MAX_SKEW_MS))
    )
    events = hits.select(
        F.timestamp_millis("ts").alias("event_time"), *ALARM_KEY, "seq", "veh_odo"
    )
    return (
        watermark_stream.unionByName(events, allowMissingColumns=True)
        .groupBy("event_time", *ALARM_KEY)
        .agg(F.min_by("veh_odo", "seq").alias("veh_odo"))
        .select(*ALARM_KEY, F.unix_millis("event_time").alias("ts"), "veh_odo")
    )


def start_event_time_tracking(
    telemetry: DataFrame,
    sink: BatchHandler,
    rejected_sink: BatchHandler,
    checkpoint_dir: str,
    rules: TrackingRules = DEFAULT_RULES,
    ticks: DataFrame | None = None,
    tracker_ticks: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start the queries that write the same episode change log to `sink` as a batch replay would produce.

    Records outside the allowed clock skew go to `rejected_sink`.

    One query reorders the hits by event time. A second runs the live tracker, using each hit's `ts` as its arrival
    time. They are separate because a query has only one watermark and the two stages use different clocks.
    Stop the queries in the order returned.

    Args:
        tracker_ticks: Ticks for the tracker's clock. If provided, timeouts are emitted with the next hits or tick.
            This suits large batches, where an extra timeout-only batch would process most vehicles again.
    """
    ordered_hits = reorder_hits(telemetry, rules, ticks)
    hit_queue = BatchQueue(
        telemetry.sparkSession, f"{checkpoint_dir}/hits", ordered_hits.schema
    )
    records = hit_queue.read_stream(
        archive_dir=f"{checkpoint_dir}/tracked_hits"
    ).withColumns(
        {
            "seq": F.col("ts") * len(ALARMS) + F.col("alarm_no"),
            "received_ts": F.col("ts"),
            "alarm_mask": alarm_bit("alarm_no"),
        }
    )
    rejected_records = valid_records(telemetry, rules).filter(
        ~is_within_clock_skew(MAX_SKEW_MS)
    )
    updates = track_live(
        records, build_watermark_stream(records, 0, tracker_ticks), rules
    )
    source_queries = [
        start_foreach_batch(
            rejected_records, rejected_sink, f"{checkpoint_dir}/set_aside"
        ),
        start_foreach_batch(
            ordered_hits, hit_queue.append, f"{checkpoint_dir}/reorder"
        ),
    ]
    with session_settings(
        telemetry.sparkSession, {} if tracker_ticks is None else DATA_BATCHES_ONLY_CONF
    ):
        return [
            *source_queries,
            start_foreach_batch(
                updates, hit_queue.sweeping(sink), f"{checkpoint_dir}/tracker"
            ),
        ]


def stream_event_time_tracking(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Track episodes in the stream by event time, reordering records that arrive within the allowed lateness."""
    work_dir = new_folder(spark, "event-time")
    clock = ManualClock(spark)
    tracker_clock = ManualClock(spark)
    update_log = BatchLog(spark, f"{work_dir}/updates", UPDATE_SCHEMA)
    rejected_log = BatchLog(spark, f"{work_dir}/set_aside", SCHEMAS["telemetry"])
    with Replay(read_telemetry(spark, data_dir), "received_ts") as replay:
        queries = start_event_time_tracking(
            replay.stream(),
            update_log.append,
            rejected_log.append,
            f"{work_dir}/checkpoint",
            rules,
            clock.ticks(),
            tracker_clock.ticks(),
        )

        def end_input() -> None:
            clock.set(END_OF_CALENDAR)
            for query in queries:
                await_idle(query)
            # This tick flushes the timeouts already due without advancing the tracker's clock past the last hit.
            tracker_clock.set(0)

        replay.play(*queries, then=end_input)
    return update_log.read().select(
        "vin",
        "event_name",
        "start_ts",
        "end_ts",
        "status",
        "start_mileage",
        "trigger_ts",
    )


def start_finished_episodes(
    telemetry: DataFrame,
    sink: BatchHandler,
    checkpoint_dir: str,
    rules: TrackingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that writes each episode to `sink` and evicts it once the watermark passes its session gap."""
    hits = hit_spans(extract_alarms(telemetry, rules), "ts", "received_ts")
    sessions = (
        with_event_time_watermark(hits)
        .groupBy(
            *ALARM_KEY, F.session_window("event_time", format_interval(rules.gap_ms))
        )
        .agg(*merge_aggregates({"start_ts": MIN, "end_ts": MAX, **EPISODE_MEASURES}))
    )
    with session_settings(telemetry.sparkSession, LOCAL_SESSION_MERGE_CONF):
        return start_foreach_batch(
            chains_to_episodes(sessions.drop("session_window")), sink, checkpoint_dir
        )


def stream_finished_episodes(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Emit each episode exactly once, when no record within the allowed lateness can still change it."""
    start_query = partial(start_finished_episodes, rules=rules)
    return replay_into_log(
        read_telemetry(spark, data_dir), "received_ts", start_query, FINISHED_SCHEMA
    )


def start_episode_upsert(
    telemetry: DataFrame, table: EpisodeTable, checkpoint_dir: str
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the episode table, accepting arbitrarily late records."""
    return start_foreach_batch(
        extract_alarms(telemetry, table.rules).drop("alarms"),
        table.merge,
        checkpoint_dir,
    )


def episode_table_upsert(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Maintain an episode table with streaming upserts, extending and merging episodes as late records arrive."""
    work_dir = new_folder(spark, "episode-upsert")
    table = EpisodeTable(spark, f"{work_dir}/episodes", rules)
    with Replay(read_telemetry(spark, data_dir), "seq") as replay:
        replay.play(
            start_episode_upsert(replay.stream(), table, f"{work_dir}/checkpoint")
        )
    return table.read().drop("open_seq", "start_day")
