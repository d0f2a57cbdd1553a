"""Approximate and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.operators.merges import SUM
from fleet_alarms.operators.slices import with_running_aggregates

# The relative rank error of an estimate is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def approx_quantiles(value_col: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Return one aggregate per percentile, all from one mergeable sketch. Each result is an actual input value."""
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percentiles.values()], _SKETCH_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(percentiles)]


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key, with a column per percentile `p`: the value at ascending rank `ceil(p * n / 100)`.

    Spark's built-in `percentile` collects all distinct values of a group in one task. This counts each
    distinct value first, then computes cumulative counts over range-partitioned slices. Nulls are ignored.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n_equal"))
    )
    return quantiles_of_counts(counts, keys, value_col, percentiles)


def quantiles_of_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Like `exact_quantiles`, but takes one row per key and distinct value, with its count in `n_equal`."""
    n_equal = F.col("n_equal")
    ranked = with_running_aggregates(
        counts,
        keys,
        [value_col],
        before={"n_below": (SUM, n_equal)},
        after={"n_above": (SUM, n_equal)},
    )
    n_cumulative = F.zeroifnull("n_below") + n_equal
    n_total = n_cumulative + F.zeroifnull("n_above")
    return ranked.groupBy(*keys).agg(
        *(
            F.min(F.when(100 * n_cumulative >= p * n_total, F.col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        )
    )
