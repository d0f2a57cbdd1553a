"""Build the episode change log and group its updates into bundles for delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import all_alarms
from fleet_alarms.model import CLOSED, DEFAULT_RULES, EVENT_TYPE, OPEN, TrackingRules
from fleet_alarms.operators.endings import ended_episodes
from fleet_alarms.operators.episodes import with_duration

_UPDATE_FIELDS = {
    "vin": "STRING",
    "event_name": "STRING",
    "start_ts": "BIGINT",
    "end_ts": "BIGINT",
    "status": "INT",
    "event_type": "INT",
    "start_mileage": "DOUBLE",
    "duration_ms": "BIGINT",
    "open_seq": "BIGINT",
}
_UPDATE_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _UPDATE_FIELDS.items()
)

UPDATE_SCHEMA = f"{_UPDATE_FIELDS_DDL}, trigger_ts BIGINT, trigger_seq BIGINT"
BUNDLE_SCHEMA = f"vin STRING, trigger_ts BIGINT, trigger_seq BIGINT, updates ARRAY<STRUCT<{_UPDATE_FIELDS_DDL}>>"
CLOSE_LOG_SCHEMA = (
    "vin STRING, event_name STRING, start_ts BIGINT, end_ts BIGINT, duration_ms BIGINT"
)


def build_change_log(
    episodes: DataFrame, open_emitted: Column | None = None
) -> DataFrame:
    """Convert episodes and their end status to updates with the `UPDATE_SCHEMA`.

    Each episode emits one update with its state at opening, unless `open_emitted` is true,
    and another if it has ended. `trigger_ts` and `trigger_seq` identify what triggered each update.
    """
    open_update = F.expr(
        f"struct(start_ts AS end_ts, {OPEN} AS status, start_ts AS trigger_ts, open_seq AS trigger_seq)"
    )
    end_update = F.struct("end_ts", "status", "trigger_ts", "trigger_seq")
    changes = F.array(
        open_update if open_emitted is None else F.when(~open_emitted, open_update),
        F.when(F.col("status") != OPEN, end_update),
    )
    updates = (
        episodes.withColumn("change", F.explode(changes))
        .filter(F.col("change").isNotNull())
        .select(
            "vin",
            "event_name",
            "start_ts",
            F.lit(EVENT_TYPE).alias("event_type"),
            "start_mileage",
            "open_seq",
            "change.*",
        )
    )
    return with_duration(updates).select(*_UPDATE_FIELDS, "trigger_ts", "trigger_seq")


def build_updates(
    records: DataFrame,
    rules: TrackingRules = DEFAULT_RULES,
    as_of: Column | None = None,
) -> DataFrame:
    """Tracking stage: build the change log by replaying a table of alarm records in event-time order."""
    return build_change_log(ended_episodes(records, rules, as_of))


def bundle_updates(updates: DataFrame) -> DataFrame:
    """Group the updates triggered by the same record or timeout into one row with the `BUNDLE_SCHEMA`.

    A trigger closes and opens each alarm at most once, which bounds the bundle size. Updates are sorted in `ALARMS`
    order, with unlisted alarms first by name, and a close comes before the open that follows it.
    """
    alarm_position = F.array_position(all_alarms(), F.col("event_name"))
    sortable_update = F.struct(
        alarm_position,
        "event_name",
        "start_ts",
        F.struct(*_UPDATE_FIELDS).alias("update"),
    )
    sorted_updates = F.sort_array(F.collect_list(sortable_update))
    return updates.groupBy("vin", "trigger_ts", "trigger_seq").agg(
        sorted_updates["update"].alias("updates")
    )


def unbundle_updates(bundles: DataFrame) -> DataFrame:
    """Explode bundles into one row per update. The inverse of `bundle_updates`."""
    return bundles.select(F.inline("updates"), "trigger_ts", "trigger_seq")


def build_close_log(updates: DataFrame) -> DataFrame:
    """Return the updates or episodes that were closed by a gap, with the `CLOSE_LOG_SCHEMA`."""
    return updates.filter(F.col("status") == CLOSED).select(
        "vin", "event_name", "start_ts", "end_ts", "duration_ms"
    )
