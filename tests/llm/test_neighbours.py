"""Tests comparing nearest-neighbour search with brute force."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from lotlake.llm.neighbours import NeighbourIndex
from tests.llm.corpus import table


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))


def test_reaches_target_recall_with_few_leaves_and_is_exact_with_all_leaves(
    spark, monkeypatch
):
    monkeypatch.setattr("lotlake.llm.neighbours.QUERIES_PER_TASK", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.4, (3000, 12)
    )
    vectors *= rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = NeighbourIndex.build(embeddings_df, sample_values=12 * 2000)
    queries_df = embeddings_df.where("vec_id % 20 = 0")

    dot_products = (vectors[::20, None] * vectors).sum(axis=2)
    dot_products[np.arange(150), np.arange(0, 3000, 20)] = -inf
    top_k_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :10]
    expected = [
        (20 * query_index, rank, int(vec_id))
        for query_index, vec_ids in enumerate(top_k_ids)
        for rank, vec_id in enumerate(vec_ids, 1)
    ]

    calibration = index.calibrate(queries_df, 10, sample_queries=100)
    actual = index.search(queries_df, 10, calibration.leaves).collect()
    assert index.leaf_sizes.sum() == 3000 and calibration.leaves < index.tree.leaves / 3
    assert len(
        {(row.query_id, row.vec_id) for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [dot_products[row.query_id // 20, row.vec_id] for row in actual]
    )
    assert (
        sorted(
            row[:3] for row in index.search(queries_df, 10, index.tree.leaves).collect()
        )
        == expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0]),
        (5, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, nan],
        [inf, 1.0],
        [1.0, -inf],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = NeighbourIndex.build(embeddings_df, leaf_size=1).search(
        embeddings_df.where("vec_id = 1 OR vec_id >= 10"), 20, leaves=1
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 5, 0.0),
        (1, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no row", "one row"])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    assert (
        NeighbourIndex.build(make_embeddings_df(spark, rows))
        .search(make_embeddings_df(spark, rows), 3)
        .collect()
        == []
    )
