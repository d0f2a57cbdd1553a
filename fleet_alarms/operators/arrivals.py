"""Stateful rules that process each vehicle's alarm records in arrival order, splitting skewed VINs across tasks.

A rule's output for a record depends on all earlier records, but a VIN shared by many units can account for a
third of the data. Records are therefore range-partitioned by vehicle and arrival order into *slices*, and the rule
runs in three steps, in both batch and streaming:

1. *Summarize* each slice's effect on each of its vehicles as a few numbers per alarm.
2. *Advance* each vehicle's state through its summaries to get its initial state for every slice. This is the only
   step keyed by vehicle, and the only one that uses the state store in streaming.
3. *Replay* each slice from those initial states, for all of its vehicles at once.

Spark samples the range boundaries, so recomputing the slices could give different results. The steps therefore form
one linear pipeline of *payloads*. In streaming, a slice's records pass through step 2 serialized and compressed, under
their own key. In batch, the payloads are materialized instead and the records bypass that step.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleet_alarms.functions.alarms import active_names
from fleet_alarms.functions.evaluation import prevent_inlining
from fleet_alarms.operators.records import with_active_alarms
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.tables import to_struct_type
from fleet_alarms.sources.workspace import materialize, shuffle_partitions

# Per-vehicle state: maps each alarm to the fields of a *state row*, a synthetic record representing its earlier hits.
State = dict[str, dict]

# A payload with a null `vin` holds a slice's serialized records. Otherwise it holds a summary or a state as JSON.
# A state with a null `slice` is *released*: it is final, and no more records will be applied to it.
PAYLOAD_SCHEMA = "vin STRING, slice BIGINT, content BINARY"
Payload = tuple[str | None, int | None, bytes]

_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {"vin": pa.string(), "slice": pa.int64(), "content": pa.binary()}
)
_SLICE_ROWS = 1 << 16


class Hits(NamedTuple):
    """The hits in a slice, grouped by alarm and then by vehicle, in arrival order within each group."""

    places: np.ndarray
    names: pa.Array
    is_first: np.ndarray
    is_last: np.ndarray


class Slice:
    """Records sorted by vehicle and arrival order, with `alarms` as a list of names. State rows have a null `seq`."""

    def __init__(self, records: pa.Table) -> None:
        self.records = records
        vins = records["vin"]
        self.new_vehicle = np.r_[
            True, pc.not_equal(vins[1:], vins[:-1]).to_numpy(zero_copy_only=False)
        ].astype(bool)
        self.is_stand_in = records["seq"].is_null().to_numpy(zero_copy_only=False)
        self.ts = records["ts"].to_numpy()

    @cached_property
    def hits(self) -> Hits:
        """One hit per record and alarm name; `is_first` and `is_last` mark the bounds of each vehicle/alarm group."""
        alarms = self.records["alarms"].combine_chunks()
        codes = alarms.flatten().dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        row_indices = np.repeat(np.arange(len(alarms)), alarms.value_lengths())[order]
        is_boundary = (np.diff(codes[order]) != 0) | (
            np.diff(np.cumsum(self.new_vehicle)[row_indices]) != 0
        )
        return Hits(
            row_indices,
            alarms.flatten().take(order),
            np.r_[True, is_boundary],
            np.r_[is_boundary, True],
        )

    def by_vehicle_and_name(self, values: Iterable) -> list[dict]:
        """Return one dict per vehicle mapping its alarms to `values`, which must follow the order of the last hits."""
        vehicle_indices = (
            np.cumsum(self.new_vehicle)[self.hits.places[self.hits.is_last]] - 1
        )
        mappings = [{} for _ in range(self.new_vehicle.sum())]
        names = self.hits.names.filter(self.hits.is_last).to_pylist()
        for vehicle_index, name, value in zip(
            vehicle_indices.tolist(), names, values, strict=True
        ):
            mappings[vehicle_index][name] = value
        return mappings


class ArrivalRule(ABC):
    """Base class for rules that implement the summarize, advance and replay steps.

    Attributes:
        output_schema: The schema of the columns returned by `replay`.
        remembered: Names of the integer fields that a state row has in addition to the record columns.
    """

    output_schema: str
    remembered: tuple[str, ...] = ()

    @abstractmethod
    def summarize(self, records: Slice) -> list[dict]:
        """Return one summary per vehicle in the slice, containing everything `advance` needs."""

    @abstractmethod
    def advance(self, state: State, summary: dict) -> State:
        """Return the vehicle's state after applying a summary."""

    @abstractmethod
    def replay(self, records: Slice) -> dict:
        """Compute the output columns for a slice in which each vehicle's state rows precede its records."""

    def expiry(self, state: State) -> int | None:
        """Return the time after which a stream releases the state, or None to keep it indefinitely."""
        return None


def apply_rule(
    records: DataFrame,
    rule: ArrivalRule,
    propagate_state: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a rule to alarm records that have `seq` and `received_ts`. Alarm names can be arbitrary.

    Records are processed in `seq` order, or by `turn` and then `seq` if they have an integer `turn` column.
    Each released state is also replayed on its own, and the `released` column flags the resulting rows.

    Args:
        propagate_state: Step 2, as a transformation of the payloads. The default treats the input as bounded:
            every vehicle starts with empty state, which is released after its last record.
    """
    alarm_df = records if "alarms" in records.columns else with_active_alarms(records)
    sort_keys = [name for name in ("vin", "turn", "seq") if name in records.columns]
    projected = alarm_df.select(
        *sort_keys,
        "received_ts",
        "ts",
        "veh_odo",
        prevent_inlining(active_names("alarms")).alias("alarms"),
    )
    projected = projected.where(
        "vin IS NOT NULL AND ts IS NOT NULL AND size(alarms) > 0"
    )
    # Sampling the range boundaries takes an extra pass over the records. Shuffle first to avoid decoding them twice.
    shuffled = projected.repartition("seq").withColumn(
        "seq", prevent_inlining(F.col("seq"))
    )
    partitioned = shuffled.repartitionByRange(*sort_keys).withColumn(
        "range_no", F.spark_partition_id()
    )
    if not records.isStreaming:
        partitioned = partitioned.sortWithinPartitions(*sort_keys)
    serialize = partial(
        _serialize_slices, rule=rule, sort_by=sort_keys if records.isStreaming else []
    )
    payloads = partitioned.mapInArrow(pickle_by_value(serialize), PAYLOAD_SCHEMA)

    propagated = (
        propagate_state(payloads)
        if propagate_state
        else _propagate_state(payloads, rule)
    )
    bucket = F.pmod(F.xxhash64("vin"), F.lit(shuffle_partitions(records.sparkSession)))
    schema = to_struct_type(f"{rule.output_schema}, released BOOLEAN")
    arrow_schema = to_arrow_schema(schema)

    def replay_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Buckets of released states grow with the fleet. The states are independent, so replay one batch at a time.
        is_released_bucket = key[0].as_py() < 0
        for group in (
            map(pa.table, batches)
            if is_released_bucket
            else [pa.Table.from_batches(batches)]
        ):
            yield from pa.table(_deserialize_and_replay(group, rule)).cast(
                arrow_schema
            ).to_batches()

    groups = propagated.withColumn("slice", F.coalesce("slice", -1 - bucket)).groupBy(
        "slice"
    )
    return groups.applyInArrow(pickle_by_value(replay_group), schema)


def compute_slice_states(
    rule: ArrivalRule, state: State, summaries: Iterable[Payload]
) -> tuple[list[Payload], State]:
    """Apply one vehicle's summaries in order, returning each slice's initial state (if any) and the final state."""
    initial_states = []
    for vin, slice_id, summary in sorted(summaries, key=itemgetter(1)):
        if state:
            initial_states.append((vin, slice_id, json.dumps(state).encode()))
        state = rule.advance(state, json.loads(summary))
    return initial_states, state


def with_state_rows(
    rule: ArrivalRule, states: dict[str, State], records: Iterable[pa.Table]
) -> Slice:
    """Build a slice from sorted records, if any, inserting each vehicle's state rows before its records."""
    columns = {
        "vin": pa.string(),
        "veh_odo": pa.float64(),
        "alarms": pa.list_(pa.string()),
    }
    columns |= dict.fromkeys(["seq", "received_ts", "ts", *rule.remembered], pa.int64())
    rows = [
        {"vin": vin, "alarms": [name], **fields}
        for vin, state in states.items()
        for name, fields in state.items()
    ]
    table = pa.concat_tables(
        [pa.Table.from_pylist(rows, pa.schema(columns)), *records],
        promote_options="permissive",
    )
    return Slice(table.sort_by("vin"))


def _as_batch(payloads: list[Payload]) -> pa.RecordBatch:
    return pa.record_batch(
        [[payload[i] for payload in payloads] for i in range(3)], _PAYLOAD_ARROW_SCHEMA
    )


def _serialize_slices(
    batches: Iterator[pa.RecordBatch], rule: ArrivalRule, sort_by: list[str]
) -> Iterator[pa.RecordBatch]:
    """Split a range partition into slices and yield their payloads. Spark cannot sort streams, so sort them here."""
    if sort_by and (unsorted_batches := list(batches)):
        sorted_table = pa.Table.from_batches(unsorted_batches).sort_by(
            [(name, "ascending") for name in sort_by]
        )
        batches = sorted_table.to_batches(_SLICE_ROWS)
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for i, batch in enumerate(filter(len, batches)):
        slice_id, records = batch["range_no"][0].as_py() << 32 | i, Slice(
            pa.table(batch).drop_columns("range_no")
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, records.records.schema, options=write_options
        ) as writer:
            writer.write(records.records)
        summaries = zip(
            batch["vin"].filter(records.new_vehicle).to_pylist(),
            rule.summarize(records),
            strict=True,
        )
        summary_payloads = [
            (vin, slice_id, json.dumps(summary).encode()) for vin, summary in summaries
        ]
        yield _as_batch(
            [(None, slice_id, sink.getvalue().to_pybytes()), *summary_payloads]
        )


def _propagate_state(payloads: DataFrame, rule: ArrivalRule) -> DataFrame:
    def compute_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer = []
        for vin, summaries in groupby(rows, itemgetter(0)):
            initial_states, final_state = compute_slice_states(rule, {}, summaries)
            buffer += [*initial_states, (vin, None, json.dumps(final_state).encode())]
            if len(buffer) >= _SLICE_ROWS:
                yield _as_batch(buffer)
                buffer = []
        yield _as_batch(buffer)

    materialized = materialize(payloads)
    by_vin = (
        materialized.where("vin IS NOT NULL")
        .repartition("vin")
        .sortWithinPartitions("vin")
    )
    return by_vin.mapInArrow(
        pickle_by_value(compute_states), PAYLOAD_SCHEMA
    ).unionByName(materialized.where("vin IS NULL"))


def _deserialize_and_replay(payloads: pa.Table, rule: ArrivalRule) -> dict:
    contents = dict(
        zip(payloads["vin"].to_pylist(), payloads["content"].to_pylist(), strict=True)
    )
    records = (
        [pa.ipc.open_stream(contents.pop(None)).read_all()] if None in contents else []
    )
    output = rule.replay(
        with_state_rows(
            rule, {vin: json.loads(state) for vin, state in contents.items()}, records
        )
    )
    return {**output, "released": np.full(len(output["vin"]), not records)}
