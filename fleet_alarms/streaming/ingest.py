"""Streaming ingestion of the raw feed into validated, typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_alarms.functions.alarms import flag_mask
from fleet_alarms.functions.times import utc_date
from fleet_alarms.functions.validity import is_plausible_time
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.decode import decode_lines
from fleet_alarms.operators.records import (
    PACKED_FLAGS,
    pack_flags,
    unpack_flags,
    valid_records,
)
from fleet_alarms.sources.replay import Replay, replay_into_log
from fleet_alarms.sources.stored import BatchLog
from fleet_alarms.sources.tables import SCHEMAS, read_table, read_telemetry
from fleet_alarms.sources.workspace import (
    discarding_intermediates,
    materialize,
    new_folder,
)
from fleet_alarms.streaming.control import BatchHandler, start_foreach_batch
from fleet_alarms.streaming.event_clock import with_event_time_watermark


class FeedIngest:
    """Appends valid lines to `accepted` (parsed, partitioned by day) and invalid lines unchanged to `quarantine`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: TrackingRules = DEFAULT_RULES
    ) -> None:
        self._rules = rules
        accepted_schema = f"{SCHEMAS['telemetry']}, received_day DATE"
        quarantine_schema = f"{SCHEMAS['telemetry_lines']}, received_day DATE, verdict STRING, vin STRING, ts BIGINT"
        self.accepted = BatchLog(
            spark,
            f"{output_dir}/accepted",
            accepted_schema,
            partition_by="received_day",
        )
        self.quarantine = BatchLog(spark, f"{output_dir}/quarantine", quarantine_schema)

    def start(self, lines: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        """Start a query that ingests raw lines, resuming from the checkpoint if one exists."""
        return start_foreach_batch(lines, self.apply, checkpoint_dir)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch, decoding it once for both tables."""
        validation_status = (
            F.when(F.col("corrupt_record").isNotNull(), "malformed")
            .when(F.col("vin").isNull(), "no_vin")
            .when(is_plausible_time(self._rules), "accepted")
            .otherwise("bad_time")
        )
        is_accepted = F.col("verdict") == "accepted"
        classified = (
            decode_lines(lines)
            .withColumns(
                {"verdict": validation_status, "received_day": utc_date("received_ts")}
            )
            .withColumn("raw_line", F.when(~is_accepted, F.col("raw_line")))
            .drop("corrupt_record")
        )
        with discarding_intermediates():
            classified = materialize(classified)
            self.accepted.append(classified.filter(is_accepted), batch_id)
            self.quarantine.append(classified.filter(~is_accepted), batch_id)

    def account(self) -> DataFrame:
        """Return one row per accepted or quarantined line, with its validation status."""
        n_alarms = F.bit_count(flag_mask())
        accepted = self.accepted.read().withColumns(
            {"verdict": F.lit("accepted"), "n_alarms": n_alarms}
        )
        combined = accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined.select(
            "seq", "received_day", "verdict", "vin", "ts", "n_alarms"
        )


def feed_ingest(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Ingest the recorded raw feed as typed telemetry, quarantining each invalid line with its rejection reason."""
    work_dir = new_folder(spark, "ingest")
    ingest = FeedIngest(spark, work_dir, rules)
    with Replay(read_table(spark, data_dir, "telemetry_lines"), "seq") as replay:
        replay.play(ingest.start(replay.stream(), f"{work_dir}/checkpoint"))
    return ingest.account()


def start_resend_filter(
    telemetry: DataFrame,
    sink: BatchHandler,
    checkpoint_dir: str,
    rules: TrackingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that deduplicates valid records within the allowed clock skew by `vin` and `ts`.

    The first record received for each key is written to `sink`. The state store holds only the keys, until the
    watermark rules out further duplicates, and flags those seen in earlier batches. Payloads bypass the state store.
    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all rows for a key to one task.
    """
    records = with_event_time_watermark(pack_flags(valid_records(telemetry, rules)))
    seen_keys = (
        records.select("event_time", "vin", F.current_timestamp().alias("batch_time"))
        .groupBy("event_time", "vin")
        .agg((F.min("batch_time") < F.max("batch_time")).alias("is_old"))
        .filter("is_old")
        .select("vin", F.unix_millis("event_time").alias("ts"), "is_old")
    )
    payload = F.struct("received_ts", "seq", "veh_odo", *PACKED_FLAGS)

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        readings = batch.groupBy("ts", "vin").agg(
            F.min("content").alias("first"), F.count("is_old").alias("n_old")
        )
        sink(
            unpack_flags(readings.filter("n_old = 0").select("vin", "ts", "first.*")),
            batch_id,
        )

    combined = records.select("vin", "ts", payload.alias("content")).unionByName(
        seen_keys, allowMissingColumns=True
    )
    return start_foreach_batch(
        combined, deduplicate_batch, checkpoint_dir, mode="update"
    )


def stream_resend_filter(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate the replayed telemetry with bounded memory, emitting each reading once."""
    start_query = partial(start_resend_filter, rules=rules)
    deduped = replay_into_log(
        read_telemetry(spark, data_dir),
        "received_ts",
        start_query,
        SCHEMAS["telemetry"],
    )
    return deduped.select(
        "vin",
        "ts",
        "seq",
        "received_ts",
        "veh_odo",
        F.bit_count(flag_mask()).alias("n_alarms"),
    )
