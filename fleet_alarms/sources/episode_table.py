"""A persisted episode table that incrementally merges new and late records without rereading old ones."""

from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import alarm_name
from fleet_alarms.functions.times import date_of_day, periods_between, utc_date
from fleet_alarms.model import DAY_MS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.chains import chain_cells, to_cells
from fleet_alarms.operators.episodes import (
    ALARM_KEY,
    EPISODE_MEASURES,
    chains_to_episodes,
    episode_spans,
    hit_spans,
)
from fleet_alarms.sources.stored import VersionedTable
from fleet_alarms.sources.workspace import discarding_intermediates, materialize

SCHEMA = (
    "vin STRING, event_name STRING, start_ts BIGINT, end_ts BIGINT, n_hits BIGINT, start_mileage DOUBLE, "
    "open_seq BIGINT, start_day DATE"
)


class EpisodeTable(VersionedTable):
    """Episodes partitioned by UTC start date.

    An episode aggregates its hits: a new hit belongs to it if and only if it falls within `gap_ms` of
    its time range. Stored episodes and new hits can therefore be chained like any other spans, which
    inserts, extends and merges episodes in one step.

    The table metadata holds the latest episode end date of each partition. A merge scans only the partitions
    that new hits could affect, chains only the episodes near new hits for the same vehicle and alarm, and
    rewrites only the partitions that lose or gain an episode.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: TrackingRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path, SCHEMA, partition_by="start_day")
        self.rules = rules
        if self.notes.get("gap_ms", rules.gap_ms) != rules.gap_ms:
            raise ValueError(
                f"{path} was built with a gap of {self.notes['gap_ms']} ms, not {rules.gap_ms}"
            )

    def merge(self, records: DataFrame, version: int) -> list[date]:
        """Merge alarm records unless this version is already applied, and return the partition dates written."""
        if self.has_version(version):
            return []
        gap_ms = self.rules.gap_ms
        with discarding_intermediates():
            cells = materialize(
                to_cells(hit_spans(records), ALARM_KEY, gap_ms, EPISODE_MEASURES).drop(
                    "cell"
                )
            )
            existing = self.read().filter(
                F.col("start_day").isin(self._days_in_reach(cells))
            )
            candidates = materialize(
                _filter_episodes_near_cells(existing, cells, gap_ms)
            )
            chains = chain_cells(
                cells.unionByName(episode_spans(candidates)),
                ALARM_KEY,
                gap_ms,
                EPISODE_MEASURES,
            )
            merged = chains_to_episodes(chains).withColumn(
                "start_day", utc_date("start_ts")
            )
            merged = materialize(merged.select(existing.columns))

            # Safe to collect: there is only one row per date partition that loses or gains an episode.
            stats = (
                candidates.select(existing.columns)
                .union(merged)
                .groupBy("start_day")
                .agg(F.max(utc_date("end_ts")))
            )
            end_days = dict(stats.collect())
            last_days = dict(self.notes.get("last_days", {}))
            for start_day, end_day in end_days.items():
                last_days[str(start_day)] = max(
                    str(end_day), last_days.get(str(start_day), "")
                )
            rows_to_rewrite = existing.filter(F.col("start_day").isin(list(end_days)))
            unchanged = rows_to_rewrite.join(
                candidates, ["vin", "event_name", "start_ts"], "left_anti"
            )
            metadata = {"gap_ms": gap_ms, "last_days": last_days}
            self.replace(
                merged.unionByName(unchanged),
                partitions=end_days,
                version=version,
                notes=metadata,
            )
        return sorted(end_days)

    def _days_in_reach(self, cells: DataFrame) -> list[date]:
        """Use table metadata to prune to the partitions that may hold an episode within `gap_ms` of a new hit."""
        periods = periods_between(
            F.col("start_ts") - self.rules.gap_ms,
            F.col("end_ts") + self.rules.gap_ms,
            DAY_MS,
        )
        days = (
            cells.select(F.explode(periods).alias("day"))
            .distinct()
            .select(date_of_day(F.col("day")))
        )
        affected_days = sorted(str(day) for (day,) in days.collect())
        return [
            date.fromisoformat(start_day)
            for start_day, end_day in self.notes.get("last_days", {}).items()
            if bisect_left(affected_days, start_day)
            < bisect_right(affected_days, end_day)
        ]


def _filter_episodes_near_cells(
    episodes: DataFrame, cells: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the episodes within `gap_ms` of the overall time range of the cells for the same vehicle and alarm."""
    time_ranges = cells.groupBy(
        *ALARM_KEY, alarm_name("alarm_no").alias("event_name")
    ).agg(
        (F.min("start_ts") - gap_ms).alias("from_ts"),
        (F.max("end_ts") + gap_ms).alias("until_ts"),
    )
    return episodes.join(time_ranges, ["vin", "event_name"]).filter(
        "end_ts >= from_ts AND start_ts <= until_ts"
    )
