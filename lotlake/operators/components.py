"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from lotlake.session import checkpoint_and_measure


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a graph with a ``component`` id. Isolated nodes are excluded.

    ``edges_df`` has the bigint columns ``node`` and ``neighbour`` and lists every edge in both directions.
    Each iteration merges every node into the node with the smallest hash among itself and its neighbours.
    This removes a constant fraction of the nodes, so even a long chain converges in O(log n)
    iterations, and no step collects a whole component in a single task.
    """
    mappings = []
    edges_df, edge_count = _stored(edges_df)
    while edge_count:
        mappings.append(_choose_merge_targets(edges_df, seed=len(mappings)))
        edges_df, edge_count = _stored(_contract_edges(edges_df, mappings[-1]))

    labels_df = edges_df.select("node", col("neighbour").alias("component"))
    for mapping_df in reversed(mappings):
        labels_df = mapping_df.join(
            labels_df.withColumnRenamed("node", "target"), "target", "left"
        ).select("node", coalesce("component", "target").alias("component"))
    return labels_df


def _stored(edges_df: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges_df = (
        edges_df.where(col("node") != col("neighbour"))
        .select("node", "neighbour")
        .distinct()
    )
    return checkpoint_and_measure(distinct_edges_df, count("*"))


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.select(
        "node", explode(array("node", "neighbour")).alias("target")
    )
    return candidates_df.groupBy("node").agg(
        min_by("target", xxhash64(lit(seed), "target")).alias("target")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Map both endpoints to their merge targets. Each pass relabels one endpoint and reverses the edge."""
    for _ in range(2):
        edges_df = edges_df.join(mapping_df, "node").select(
            col("neighbour").alias("node"), col("target").alias("neighbour")
        )
    return edges_df
