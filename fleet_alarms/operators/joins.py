"""A salted join that keeps partitions balanced when one key has most of the rows.

Spark's built-in skew join handling applies only if both sides come directly from a shuffle, which is
not the case when the other side has just been aggregated by the same key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.sources.workspace import shuffle_partitions


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to a lookup table with at most a few rows per key.

    A bounded-size sketch detects hot keys, each of which would fill a partition on its own. Their rows are
    salted by `salt_by`, a column that varies within a key, and their lookup rows are replicated for each salt.
    `df` is scanned twice, so it should be a stored table or already materialized.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    sketch = F.call_function(
        "approx_top_k", key_hash, F.lit(n_partitions), F.lit(16 * n_partitions)
    )
    n_rows, top_keys = df.agg(F.count("*"), sketch).first()
    hot_keys = [item for item, count in top_keys if count * n_partitions > n_rows]
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    salt = F.when(
        key_hash.isin(hot_keys), F.pmod(F.hash(salt_by), F.lit(4 * n_partitions))
    ).otherwise(0)
    salts = F.explode(
        F.sequence(
            F.lit(0), F.when(key_hash.isin(hot_keys), 4 * n_partitions - 1).otherwise(0)
        )
    )
    return (
        df.withColumn("salt", salt)
        .join(lookup_df.withColumn("salt", salts), [*keys, "salt"], how)
        .drop("salt")
    )
