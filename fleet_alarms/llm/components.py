"""Connected components of the near-duplicate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.sources.workspace import materialize_as_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the smallest id in its `component`, omitting the smallest node itself.

    `edges_df` has long columns `node` and `neighbour`. Each node points to its smallest neighbour, the trees
    are flattened, and the edges between trees form a contracted graph. Every two rounds at least halve the
    node count. A component is never collected in one place, regardless of its size.
    """
    directed_df = edges_df.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    edges_df = materialize_as_table(directed_df.filter("node > neighbour").distinct())
    if not edges_df.count():
        return edges_df.toDF("node", "component").limit(0)
    roots_df = _compress_paths(
        edges_df.groupBy("node").agg(F.min("neighbour").alias("component"))
    )
    merges_df = connected_components(
        _remap_ids(_remap_ids(edges_df, "node", roots_df), "neighbour", roots_df)
    )
    return materialize_as_table(
        _remap_ids(roots_df, "component", merges_df).unionByName(merges_df)
    )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point every node of a forest at its root by pointer jumping, halving the depth each iteration."""
    previous_checksum = None
    while True:
        parents_df = materialize_as_table(parents_df)
        # Parent ids only decrease, so an unchanged sum means the pointers have converged.
        checksum = parents_df.agg(
            F.sum(F.col("component").cast("decimal(38,0)"))
        ).first()[0]
        if checksum == previous_checksum:
            return parents_df
        previous_checksum = checksum
        parents_df = _remap_ids(parents_df, "component", parents_df)


def _remap_ids(pairs_df: DataFrame, id_col: str, mapping_df: DataFrame) -> DataFrame:
    """Remap `id_col` of a two-column DataFrame using `mapping_df`, leaving unmatched ids unchanged."""
    (other_col,) = set(pairs_df.columns) - {id_col}
    lookup_df = mapping_df.selectExpr(f"node AS {id_col}", "component AS onward")
    joined_df = skew_aware_join(
        pairs_df, lookup_df, [id_col], salt_by=other_col, how="left"
    )
    return joined_df.withColumn(id_col, F.coalesce("onward", id_col)).select(
        pairs_df.columns
    )
