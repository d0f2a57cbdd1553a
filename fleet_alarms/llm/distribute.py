"""Broadcast and join helpers for models and lookup tables that bound the data sent to any task."""

import pickle
from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

BROADCAST_BYTES = 16 << 20


class _PickledByValue:
    """A wrapper that unpickles as its model, even where the model's class is not installed."""

    def __init__(self, model: object) -> None:
        self._pickled = pickle_by_value(cloudpickle.dumps)(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters. A Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def adaptive_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a materialized lookup table of numeric and string columns with at most a few rows per key.

    The lookup table is broadcast if its estimated size is at most `BROADCAST_BYTES`. Otherwise the join is
    salted on `salt_by`, which must vary within a key. Either way, a hot key is spread across tasks.
    """
    row_bytes = F.lit(8 * (len(lookup_df.columns) + 2))
    for name, dtype in lookup_df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return skew_aware_join(df, lookup_df, join_keys, salt_by, how)


def collect_most_frequent(df: DataFrame, frequency: Column, limit: int) -> pa.Table:
    """Collect up to `limit` of a materialized DataFrame's most frequent rows, using a histogram-based cutoff."""
    bucket = F.floor(8 * F.log2(frequency))
    cumulative_count, meets_cutoff = 0, F.lit(False)
    for min_bucket, count in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        cumulative_count += count
        if cumulative_count <= limit:
            meets_cutoff = bucket >= min_bucket
    return df.filter(meets_cutoff).toArrow().combine_chunks()


def assign_block_pairs(
    members_df: DataFrame, block_size: int, salt_by: str
) -> DataFrame:
    """Assign the members of each `cell` to groups of bounded size, so that every pair shares a group.

    A cell with more than `block_size` members is hash-partitioned into blocks, and each pair of blocks forms a
    group. Adds `part` (the member's block), plus `low_part` and `high_part`, which identify a group in the cell.
    """
    block_counts_df = members_df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("parts")
    )
    n_blocks = F.coalesce("parts", F.lit(1))
    return (
        adaptive_join(
            members_df,
            materialize(block_counts_df.filter("parts > 1")),
            ["cell"],
            salt_by,
        )
        .withColumn("part", F.pmod(F.xxhash64("cell", salt_by), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .drop("parts", "partner")
    )
