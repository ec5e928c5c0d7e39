"""Approximate nearest neighbours along shifted Z-order curves (after Zhang, Li and Jestes, 2012)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    transform,
)

from lotlake.operators.ranking import number_rows, top_k
from lotlake.session import checkpoint_and_measure

BLOCK_ROWS = 2048
NUM_CURVES = 8

_CURVE_AXES = 8
_BITS_PER_AXIS = 7


def assign_z_order_blocks(
    df: DataFrame,
    overlap: int,
    block_rows: int = BLOCK_ROWS,
    num_curves: int = NUM_CURVES,
) -> DataFrame:
    """Assign each ``id`` and its ``vector`` of values between 0 and 1 to a ``block`` on every ``curve``.

    Each Z-order curve sorts the vectors so that similar ones tend to be adjacent. The sorted rows are split into at
    least two equal-sized blocks, regardless of data density. Blocks extend ``overlap`` rows into adjacent blocks.
    """
    df, row_count = checkpoint_and_measure(df.select("id", "vector"), count("*"))
    blocks_per_curve = math.ceil(row_count / block_rows) + 1
    encoded_df = df.select(
        "*", posexplode(_compute_z_order_codes(num_curves)).alias("curve", "code")
    )
    position = col("place") - 1 - col("curve").cast("bigint") * row_count
    overlap_range = sequence(
        greatest(position - overlap, lit(0)),
        least(position + overlap, lit(row_count - 1)),
    )
    block_ids = array_distinct(
        transform(
            overlap_range, lambda pos: floor(pos * blocks_per_curve / max(row_count, 1))
        )
    )
    return number_rows(
        encoded_df, ["curve", "code", "vector", "id"], "place"
    ).withColumn("block", explode(block_ids))


def find_approx_nearest_neighbours(
    df: DataFrame, k: int, block_rows: int = BLOCK_ROWS, num_curves: int = NUM_CURVES
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each string ``id``.

    The result includes ``rank``, ``neighbour`` and the exact Euclidean ``distance``. Each block from
    ``assign_z_order_blocks`` is searched exhaustively and emits ``k`` rows per vector, so the cost is linear in the
    number of vectors.
    """

    def search_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("id")
        ids = block_pdf["id"].to_numpy()
        points = np.stack(block_pdf["vector"])
        block_k = min(k, len(ids) - 1)
        # Squared distances, minus a per-row constant that does not affect the ranking.
        scores = (points**2).sum(axis=1) - 2 * points @ points.T
        np.fill_diagonal(scores, np.inf)
        nearest = np.argpartition(scores, block_k, axis=1)[:, :block_k]
        distances = np.linalg.norm(points[nearest] - points[:, None], axis=2)
        return pd.DataFrame(
            {
                "id": ids.repeat(block_k),
                "neighbour": ids[nearest.ravel()],
                "distance": distances.ravel(),
            }
        )

    blocks = assign_z_order_blocks(df, k, block_rows, num_curves).groupBy(
        "curve", "block"
    )
    candidates_df = blocks.applyInPandas(
        search_block, "id string, neighbour string, distance double"
    )
    deduplicated_df = candidates_df.groupBy("id", "neighbour").agg(
        F.min("distance").alias("distance")
    )
    return top_k(deduplicated_df, ["id"], ["distance", "neighbour"], k)


def _compute_z_order_codes(num_curves: int) -> Column:
    """Compute one Z-order code per curve for each ``vector`` by interleaving the bits of seeded random projections."""

    @pandas_udf("array<bigint>")
    def encode_vectors(vectors: pd.Series) -> pd.Series:
        centred = np.stack(vectors) - 0.5
        z_codes = np.zeros((len(centred), num_curves), dtype=np.int64)
        for curve in range(num_curves):
            rng = np.random.default_rng(curve)
            directions = rng.normal(size=(centred.shape[1], _CURVE_AXES)) / math.sqrt(
                centred.shape[1]
            )
            shifted = centred @ directions / 2 + rng.random(_CURVE_AXES)
            quantised = np.floor(shifted * 2**_BITS_PER_AXIS).astype(np.int64)
            for bit in reversed(range(_BITS_PER_AXIS)):
                bit_plane = ((quantised >> bit) & 1) @ (1 << np.arange(_CURVE_AXES))
                z_codes[:, curve] = (z_codes[:, curve] << _CURVE_AXES) | bit_plane
        return pd.Series(list(z_codes))

    return encode_vectors("vector")
