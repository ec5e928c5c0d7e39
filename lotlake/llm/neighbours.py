"""Approximate nearest neighbour search by maximum inner product, using a k-means tree with calibrated recall.

The tree is fitted on a sample, and every row is assigned to a leaf. A brute-force search on a sample of the queries
determines how many leaves to probe for the target recall. Each query is then routed to the shards that hold its
top-ranked leaves. Large leaves and large groups of queries are both split to bound task size under skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lotlake.llm.arrays import RaggedArray, to_list_array, concat_ranges, run_starts
from lotlake.llm.kmeans_tree import KMeansTree
from lotlake.session import ship_package, stage

SHARD_ROWS = 8192
QUERIES_PER_TASK = 8192
QUERIES_PER_BATCH = 256

_RESULT_SCHEMA = "query_id long, id long, leaf int, score double"
_EMPTY_RESULT = pa.schema(
    {"query_id": "int64", "id": "int64", "leaf": "int32", "score": "double"}
).empty_table()


class Calibration(NamedTuple):
    """The number of ``leaves`` to probe per query and the ``recall`` measured on the calibration queries."""

    leaves: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """Vector index holding the ``tree``, the ``rows`` (``id``, ``vector``, ``leaf``) and the row count per leaf.

    Rows and queries are dropped if their integer id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Ids are deduplicated by keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and either table may be empty.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_values: int = 1 << 21,
        branching_factor: int = 16,
        leaf_size: int = 32,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> Self:
        """Fit the tree on a sample totalling about ``sample_values`` vector components, then index every row."""
        ship_package(vectors.sparkSession)
        rows = stage(_prepare_vectors(vectors, key, vector))
        row_count, dimensions = rows.agg(
            count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        sample = _sample_by_hash(rows, row_count, max(sample_values // dimensions, 1))
        tree = KMeansTree(
            _to_matrix(sample["vector"], dimensions), branching_factor, leaf_size
        )
        assign = partial(_assign_leaves, rows.sparkSession.sparkContext.broadcast(tree))
        indexed_rows = stage(
            rows.mapInArrow(assign, "id long, vector array<double>, leaf int")
        )
        sizes = indexed_rows.groupBy("leaf").count().toArrow()
        return cls(
            tree,
            indexed_rows,
            np.bincount(sizes["leaf"], sizes["count"], tree.leaves).astype(np.int64),
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        sample_queries: int = 256,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> Calibration:
        """Find how many leaves to probe to reach ``target_recall`` on a sample of about ``sample_queries`` queries."""
        valid_queries = _prepare_vectors(queries, key, vector)
        sample = _sample_by_hash(valid_queries, valid_queries.count(), sample_queries)
        scan = partial(
            _scan,
            self.rows.sparkSession.sparkContext.broadcast(sample),
            self.tree.dimensions,
            k,
        )
        ground_truth = (
            _top_k(self.rows.mapInArrow(scan, _RESULT_SCHEMA), k)
            .select("query_id", "leaf")
            .toArrow()
            .to_pandas()
        )
        true_leaves = ground_truth.groupby("query_id")["leaf"].agg(list)
        hits_by_rank = np.zeros(self.tree.leaves)
        for query_id, query in zip(
            sample["id"].to_pylist(), _to_matrix(sample["vector"], self.tree.dimensions)
        ):
            hits_by_leaf = np.bincount(
                np.array(true_leaves.get(query_id, []), np.int64),
                minlength=self.tree.leaves,
            )
            hits_by_rank += hits_by_leaf[list(self.tree.best_bins(query))]
        if ground_truth.empty:
            return Calibration(self.tree.leaves, 1.0)
        cumulative_recall = np.cumsum(hits_by_rank) / len(ground_truth)
        leaves = min(
            int(np.searchsorted(cumulative_recall, target_recall)) + 1, self.tree.leaves
        )
        return Calibration(leaves, float(cumulative_recall[leaves - 1]))

    def search(
        self,
        queries: DataFrame,
        k: int,
        leaves: int | None = None,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours for each ``query_id``.

        Each result has a 1-based ``rank``, the neighbour's id, and the exact inner product as ``score``. A query
        probes ``leaves`` leaves (chosen by ``calibrate`` by default), or more if those hold too few rows. The row
        with the query's own id is excluded. Ties are broken by the smaller id.
        """
        spark = self.rows.sparkSession
        leaves = leaves or self.calibrate(queries, k, key=key, vector=vector).leaves
        shard_rows = min(
            SHARD_ROWS,
            int(self.leaf_sizes.sum()) // spark.sparkContext.defaultParallelism + 1,
        )
        leaf_to_shard = (np.cumsum(self.leaf_sizes) - self.leaf_sizes) // shard_rows
        route = partial(
            _route_queries,
            spark.sparkContext.broadcast((self.tree, self.leaf_sizes, leaf_to_shard)),
            leaves,
            k,
        )
        probes = _prepare_vectors(queries, key, vector).repartition(
            spark.sparkContext.defaultParallelism
        )
        probes = stage(
            probes.mapInArrow(
                route, "id long, vector array<double>, shard long, leaves array<int>"
            )
        )

        # Both lookup tables are safe to broadcast: they have at most one row per leaf.
        leaf_metadata = {
            "leaf": np.arange(len(leaf_to_shard)),
            "shard": leaf_to_shard,
            "n": self.leaf_sizes,
        }
        leaf_shards = spark.createDataFrame(pa.table(leaf_metadata))
        shard_splits = stage(
            leaf_shards.groupBy("shard")
            .agg(greatest(floor(F.sum("n") / shard_rows), lit(1)).alias("row_parts"))
            .join(
                probes.groupBy("shard").agg(
                    ceil(count("*") / QUERIES_PER_TASK).alias("query_parts")
                ),
                "shard",
            )
        )
        row_tiles = _group_into_tiles(
            self.rows.join(broadcast(leaf_shards.drop("n")), "leaf"),
            shard_splits,
            "row_parts",
            "query_parts",
        )
        tiles = _group_into_tiles(
            probes, shard_splits, "query_parts", "row_parts"
        ).cogroup(row_tiles)
        candidates = tiles.applyInArrow(
            partial(_search_tile, self.tree.dimensions, k), _RESULT_SCHEMA
        )
        return _top_k(candidates, k).select(
            "query_id", "rank", col("id").alias(key), "score"
        )


def _prepare_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    typed = rows.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    # The NaN check evaluates to null if a component is null, so it filters out those vectors too.
    is_valid = (
        ~array_contains("vector", float("nan"))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return (
        typed.where(is_valid & col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_by_hash(rows: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample about ``sample_size`` of the ``row_count`` rows by hashing their unique ids."""
    return rows.where(
        pmod(xxhash64("id"), lit(max(row_count, 1))) < sample_size
    ).toArrow()


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _group_into_tiles(
    rows: DataFrame, shard_splits: DataFrame, salt_col: str, replica_col: str
) -> GroupedData:
    """Salt one side of a shard on ``salt_col`` and replicate it across the other side's ``replica_col`` splits."""
    tile_columns: dict[str, Column] = {
        salt_col: pmod(xxhash64("id"), salt_col),
        replica_col: sequence(lit(0), col(replica_col) - 1),
    }
    salted = (
        rows.join(broadcast(shard_splits), "shard")
        .withColumns(tile_columns)
        .withColumn(replica_col, explode(replica_col))
    )
    return salted.groupBy("shard", "row_parts", "query_parts")


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    sizes = np.array(pc.list_value_length(column))
    values = np.array(pc.list_flatten(column))
    if (sizes == dimensions).all():
        return values.reshape(len(sizes), dimensions)
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max())))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _assign_leaves(
    tree: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "leaf",
            pa.array(
                tree.value.assign(_to_matrix(batch["vector"], tree.value.dimensions))
            ),
        )


def _route_queries(
    index: Broadcast, num_probes: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the leaves to probe in that shard."""
    tree, leaf_sizes, leaf_to_shard = index.value
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(QUERIES_PER_BATCH)
    ):
        probes = []
        for query in _to_matrix(batch["vector"], tree.dimensions):
            ranked_leaves = tree.best_bins(query)
            probe_leaves = list(islice(ranked_leaves, num_probes))
            while (
                leaf_sizes[probe_leaves].sum() <= k
                and (next_leaf := next(ranked_leaves, None)) is not None
            ):
                probe_leaves.append(next_leaf)
            probes.append(np.sort(np.array(probe_leaves, np.int32)))
        leaves = np.concatenate(probes)
        query_indices = np.repeat(np.arange(len(batch)), list(map(len, probes)))
        group_starts = np.flatnonzero(
            run_starts(query_indices) | run_starts(leaf_to_shard[leaves])
        )
        routed = batch.take(query_indices[group_starts]).append_column(
            "shard", pa.array(leaf_to_shard[leaves[group_starts]])
        )
        yield routed.append_column(
            "leaves", to_list_array(leaves, np.append(group_starts, len(leaves)))
        )


def _scan(
    queries: Broadcast, dimensions: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a brute-force search for the calibration queries over each batch of rows."""
    for batch in batches:
        block = _VectorBlock(pa.table(batch), dimensions, k)
        for query_batch in queries.value.to_batches(QUERIES_PER_BATCH):
            vectors = _to_matrix(query_batch["vector"], dimensions)
            yield block.best(
                query_batch["id"].to_numpy(), vectors, vectors @ block.vectors.T
            )


def _search_tile(dimensions: int, k: int, probes: pa.Table, rows: pa.Table) -> pa.Table:
    if not len(probes) or not len(rows):
        return _EMPTY_RESULT
    block = _VectorBlock(rows, dimensions, k)
    results = []
    for batch in probes.to_batches(QUERIES_PER_BATCH):
        vectors = _to_matrix(batch["vector"], dimensions)
        products = np.full((len(batch), len(block.ids)), -np.inf)
        codes, leaves = pd.factorize(batch["leaves"].flatten().to_numpy())
        query_indices = np.repeat(
            np.arange(len(batch)), batch["leaves"].value_lengths()
        )
        for leaf, leaf_queries in zip(
            leaves, RaggedArray.grouped(query_indices, codes, len(leaves))
        ):
            leaf_rows = slice(*np.searchsorted(block.leaves, [leaf, leaf + 1]))
            products[leaf_queries, leaf_rows] = (
                vectors[leaf_queries] @ block.vectors[leaf_rows].T
            )
        results.append(block.best(batch["id"].to_numpy(), vectors, products))
    return pa.Table.from_batches(results)


class _VectorBlock:
    """Rows sorted by leaf. Keeps the ``k + 1`` smallest ids per distinct vector, as no others can be returned."""

    def __init__(self, rows: pa.Table, dimensions: int, k: int):
        rows = rows.sort_by([("leaf", "ascending"), ("id", "ascending")])
        vectors = _to_matrix(rows["vector"], dimensions)
        vector_bytes = pd.Series([vector.tobytes() for vector in vectors])
        keep_mask = (
            vector_bytes.groupby(vector_bytes, sort=False).cumcount().to_numpy() <= k
        )
        self.ids = rows["id"].to_numpy()[keep_mask]
        self.leaves = rows["leaf"].to_numpy()[keep_mask]
        self.vectors = vectors[keep_mask]
        self._k = k

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, products: np.ndarray
    ) -> pa.RecordBatch:
        """Return the top ``k`` rows per query. ``products`` must be ``-inf`` for rows the query did not probe."""
        products[query_ids[:, None] == self.ids] = -np.inf
        kth = -min(self._k, len(self.ids))
        # Rounding in a matrix product depends on row position, so keep near ties and rescore in a fixed summation order.
        tolerance = 1e-12 * np.abs(queries) @ np.abs(self.vectors).max(axis=0)
        query_indices, row_indices = np.nonzero(
            products
            > (np.partition(products, kth, axis=1)[:, kth] - tolerance - 1e-300)[
                :, None
            ]
        )
        scores = np.zeros(len(row_indices))
        for query_values, row_values in zip(queries.T, self.vectors.T):
            scores += query_values[query_indices] * row_values[row_indices]
        order = np.lexsort((self.ids[row_indices], -scores, query_indices))[
            concat_ranges(0, np.bincount(query_indices)) < self._k
        ]
        columns = [
            query_ids[query_indices],
            self.ids[row_indices],
            self.leaves[row_indices],
            scores,
        ]
        return pa.record_batch(columns, schema=_EMPTY_RESULT.schema).take(order)
