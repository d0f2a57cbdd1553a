"""Apply an `operators.arrivals` rule to a stream, keeping per-vehicle state in Spark's state store.

Each micro-batch reads and writes state only for its own vehicles. The stateful operator receives one summary per
vehicle slice instead of raw records, so a skewed VIN with a third of the feed does not become a bottleneck.
"""

import json
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleet_alarms.operators.arrivals import (
    PAYLOAD_SCHEMA,
    ArrivalRule,
    apply_rule,
    compute_slice_states,
)
from fleet_alarms.operators.shipping import pickle_by_value


def apply_streaming_rule(
    records: DataFrame, rule: ArrivalRule, watermark_df: DataFrame | None = None
) -> DataFrame:
    """Streaming version of `apply_rule`. Pass `watermark_df` from `build_watermark_stream` to evict expired state."""

    def propagate_state(payloads: DataFrame) -> DataFrame:
        keyed_df = payloads.withColumn(
            "packed_slice", F.when(F.col("vin").isNull(), F.col("slice")).otherwise(-1)
        )
        # Payload rows have no event time, so the watermark never drops them as late data.
        input_df = (
            keyed_df
            if watermark_df is None
            else watermark_df.unionByName(keyed_df, allowMissingColumns=True)
        )
        return input_df.groupBy("vin", "packed_slice").applyInPandasWithState(
            pickle_by_value(partial(_update_vehicle_state, rule=rule)),
            outputStructType=PAYLOAD_SCHEMA,
            stateStructType="alarms STRING",
            outputMode="append",
            timeoutConf=(
                GroupStateTimeout.NoTimeout
                if watermark_df is None
                else GroupStateTimeout.EventTimeTimeout
            ),
        )

    return apply_rule(records, rule, propagate_state)


def _update_vehicle_state(
    key: tuple, chunks: Iterator[pd.DataFrame], stored: GroupState, rule: ArrivalRule
) -> Iterator[pd.DataFrame]:
    vin, _ = key
    payloads = [
        (vin, *payload)
        for chunk in chunks
        for payload in zip(chunk["slice"], chunk["content"])
    ]
    if vin is not None:
        payloads, state = compute_slice_states(
            rule, json.loads(stored.get[0]) if stored.exists else {}, payloads
        )
        expiry = rule.expiry(state)
        if expiry is not None and max(expiry, 1) < stored.getCurrentWatermarkMs():
            payloads.append((vin, None, json.dumps(state).encode()))
            stored.remove()
        else:
            stored.update((json.dumps(state),))
            if expiry is not None:
                stored.setTimeoutTimestamp(max(expiry, 1))
    if payloads:
        yield pd.DataFrame(payloads, columns=["vin", "slice", "content"], dtype=object)
