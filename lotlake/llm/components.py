"""Connected components for similarity graphs, which have many small star-shaped clusters and a few very large ones."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    size,
    xxhash64,
)

from lotlake.llm.arrays import rebatch
from lotlake.operators.joins import broadcast_if_small
from lotlake.session import Stage, ship_package

EDGES_PER_BATCH = 1 << 21


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edge list with its smallest reachable node as ``component``.

    Each task contracts its local edges, using the smallest node of each local component as the root. Conflicting
    roots for the same node become the edges of the next, much smaller round. No task needs to hold a whole component.
    """
    ship_package(edges.sparkSession)
    # Materialise first so a task does not hold one Python worker to generate the edges and another to contract them.
    edges = stage(edges.select("left", "right"))
    rounds = []
    while True:
        # Sort so that a retried task batches the edges the same way as the failed attempt.
        roots = edges.sortWithinPartitions("left", "right").mapInArrow(
            _find_local_roots, "node long, root long"
        )
        merged = roots.groupBy("node").agg(
            F.min("root").alias("component"), collect_set("root").alias("roots")
        )
        conflicts = Observation()
        rounds.append(
            stage(merged.observe(conflicts, count_if(size("roots") > 1).alias("nodes")))
        )
        if not conflicts.get["nodes"]:
            break
        edges = rounds[-1].select(
            col("component").alias("left"), explode("roots").alias("right")
        )
        edges = (
            edges.where(col("left") != col("right"))
            .distinct()
            .repartition(_edge_partition_key(len(rounds)))
        )

    labels = rounds.pop().select("node", "component")
    for previous_round in reversed(rounds):
        joined = previous_round.join(
            broadcast_if_small(labels.toDF("component", "final")), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _edge_partition_key(round_number: int) -> Column:
    """Return the edge partition key for a round.

    Odd rounds use the smaller endpoint to contract stars; even rounds use a pseudorandom endpoint to shorten chains.
    """
    if round_number % 2:
        return col("left")
    return least(
        *(xxhash64(lit(round_number), endpoint) for endpoint in ("left", "right"))
    )


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for endpoints in rebatch(
        ((batch["left"].to_numpy(), batch["right"].to_numpy()) for batch in batches),
        EDGES_PER_BATCH,
    ):
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        parents = np.arange(len(nodes))
        edges = node_indices.reshape(2, -1)
        while edges.size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edges = parents[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parents]})
