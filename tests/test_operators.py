"""Tests comparing the distributed operators with brute-force reference implementations."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array

from lotlake.functions.geo import EARTH_RADIUS_KM
from lotlake.operators.as_of import join_as_of, join_as_of_within
from lotlake.operators.components import connected_components
from lotlake.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from lotlake.operators.quantiles import exact_median
from lotlake.operators.series import aggregate_and_partition_series
from lotlake.operators.similarity import (
    NUM_CURVES,
    assign_z_order_blocks,
    find_approx_nearest_neighbours,
)
from lotlake.operators.smoothing import holt_smooth
from lotlake.operators.trailing import with_trailing_stats
from tests.builders import at, collect_sorted_rows
from tests.compare import get_physical_plan


@pytest.fixture
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from tuples."""
    return lambda rows, *columns: spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), columns)
    ).repartition(3)


def great_circle_km(origins: list[tuple], destinations: list[tuple]) -> np.ndarray:
    """Return pairwise distances in km between two coordinate lists, using the angle between unit vectors."""

    def to_unit_vectors(coordinates):
        lat, lon = np.radians(coordinates).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    a = to_unit_vectors(origins)
    b = to_unit_vectors(destinations)
    return EARTH_RADIUS_KM * np.arctan2(
        np.linalg.norm(np.cross(a[:, None], b[None]), axis=2), a @ b.T
    )


def generate_coordinates(seed: int, count: int) -> list[tuple]:
    """Generate random coordinates in Singapore, across the antimeridian, near both poles and near (0, 0)."""
    rng = Random(seed)

    def sample_coordinate():
        lat_offset = rng.uniform(-0.01, 0.01)
        lon_offset = rng.uniform(-0.01, 0.01)
        near_pole = (
            rng.choice([-1, 1]) * (90 - abs(lat_offset)),
            rng.uniform(-180, 180),
        )
        return rng.choice(
            [
                (1.3 + lat_offset, 103.8 + lon_offset),
                (lat_offset - 16, lon_offset % 360 - 180),
                (lat_offset, lon_offset),
                near_pole,
            ]
        )

    return [sample_coordinate() for _ in range(count)]


def test_connected_components_handles_long_chain_and_large_star(table):
    nodes = Random(8).sample(range(10**6), 502)
    chain = nodes[:300]
    star = nodes[300:500]
    pair = nodes[500:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair),
        (-1, -1),
    ]
    labels_df = connected_components(
        table(edges + [edge[::-1] for edge in edges], "node", "neighbour")
    )
    members_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members_df, "nodes") == sorted(
        (sorted(component),) for component in (chain, star, pair)
    )


@pytest.mark.parametrize("within_seconds", [None, 0, 1200, 9000])
def test_as_of_joins_match_latest_row_at_or_before_timestamp(table, within_seconds):
    rng = Random(9)

    def sample_timestamp(days):
        jitter = rng.choice([-1, 0, 0, 1])
        return at(
            days=rng.choice(days), minutes=10 * rng.randrange(40), microseconds=jitter
        )

    right_rows = sorted(
        {(rng.choice("ab"), sample_timestamp([0, 400])) for _ in range(60)}
    )
    left_rows = [
        (
            n,
            rng.choice(["a", "a", "b", "c", None]),
            sample_timestamp([-1, 0, 0, 30, 400]),
        )
        for n in range(500)
    ]
    join_args = (
        table(left_rows, "n", "key", "asked"),
        table(right_rows, "key", "seen"),
        ["key"],
        "asked",
        "seen",
    )
    joined_df = (
        join_as_of(*join_args)
        if within_seconds is None
        else join_as_of_within(*join_args, within_seconds)
    )

    def find_expected_match(key, left_ts):
        match_ts = max(
            (
                right_ts
                for right_key, right_ts in right_rows
                if right_key == key and right_ts <= left_ts
            ),
            default=None,
        )
        is_stale = (
            match_ts
            and within_seconds is not None
            and (left_ts - match_ts).total_seconds() > within_seconds
        )
        return None if is_stale else match_ts

    assert collect_sorted_rows(joined_df, "n", "seen") == [
        (n, find_expected_match(key, left_ts)) for n, key, left_ts in left_rows
    ]


def test_weighted_median_is_exact(table):
    rng = Random(10)
    samplers = [
        lambda: rng.gauss(0, 1e6),
        lambda: 5000 + rng.random(),
        lambda: float(rng.randint(-1, 1)),
    ]
    rows = [
        (group, samplers[group % 3](), rng.randint(1, 4))
        for group in range(30)
        for _ in range(1 + group)
    ]
    medians_df = exact_median(
        table([*rows, (0, None, 9), (99, None, 1)], "group", "value", "n"),
        ["group"],
        "value",
        "n",
    )
    expected = {
        g: np.median(
            [value for group, value, n in rows if group == g for _ in range(n)]
        )
        for g in range(30)
    }
    assert dict(collect_sorted_rows(medians_df)) == expected


def test_series_aggregation_matches_group_by_for_aligned_and_unaligned_timestamps(
    table,
):
    rng = Random(14)
    timestamps = [
        at(days=days, minutes=10 * n, seconds=s)
        for days in (0, -25000)
        for n in range(20)
        for s in (0, -1e-6, 7)
    ]
    values = [None, -3, 0, 8, 2**31 - 1]
    df = table(
        [tuple(map(rng.choice, ("ab", timestamps, values))) for _ in range(500)],
        "k",
        "t",
        "x",
    )
    aggregated_df = aggregate_and_partition_series(
        df, ["k"], "t", total=(F.sum, "x"), n=(F.count, "x")
    )
    assert collect_sorted_rows(aggregated_df) == collect_sorted_rows(
        df.groupBy("k", "t").agg(F.sum("x").alias("total"), F.count("x").alias("n"))
    )


def test_trailing_aggregates_match_sliding_window(table):
    rng = Random(13)
    seconds = [
        600 * step + offset for step in range(-40, 40) for offset in (-1e-6, 0, 1e-6)
    ]
    sizes = {"dense": 200, "sparse": 12, "single": 1}
    rows = [
        (key, at(seconds=s), rng.uniform(-9, 99))
        for key, n in sizes.items()
        for s in rng.sample(seconds, n)
    ]
    actual = collect_sorted_rows(
        with_trailing_stats(
            table(rows, "key", "time", "value"), ["key"], "time", "value", 3600
        )
    )
    assert len(actual) == len(rows)
    for key, window_end, _, mean, minimum in actual:
        window_values = [
            value
            for row_key, row_ts, value in rows
            if row_key == key and 0 <= (window_end - row_ts).total_seconds() < 3600
        ]
        assert (mean, minimum) == (
            pytest.approx(np.mean(window_values)),
            min(window_values),
        )


def test_holt_smoothing_matches_recurrence_across_batches_and_gaps(table, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = Random(11)
    rows, expected = [], []
    for key, length in (("a", 400), ("b", 1), ("c", 150)):
        minutes, level, trend = 0, None, 0.0
        for _ in range(length):
            (gap_minutes,) = rng.choices([10, 1, 60, 61], [40, 2, 2, 1])
            minutes = minutes + gap_minutes
            value = float(rng.randrange(500))
            gap_hours = gap_minutes / 60
            if level is None or gap_minutes > 60:
                level, trend = value, 0.0
            else:
                previous_level = level
                level = 0.5 * value + 0.5 * (level + gap_hours * trend)
                trend = 0.2 * (level - previous_level) / gap_hours + 0.8 * trend
            rows.append((key, at(minutes=minutes), value))
            expected.append((level, trend))
    smoothed_df = holt_smooth(
        table(rows, "key", "time", "value"), ["key"], "time", "value", 0.5, 0.2, 3600
    )
    np.testing.assert_allclose(
        [row[3:] for row in collect_sorted_rows(smoothed_df)],
        expected,
        rtol=1e-9,
        atol=1e-9,
    )


def test_small_vector_set_is_split_into_multiple_blocks(table):
    vectors_df = table([(str(i), [i / 28] * 4) for i in range(28)], "id", "vector")
    assert (
        collect_sorted_rows(
            assign_z_order_blocks(vectors_df, 3).groupBy("curve", "block").count(),
            "count",
        )
        == [(14 + 3,)] * 2 * NUM_CURVES
    )


@pytest.mark.parametrize(
    ("count", "block_rows", "share"), [(3, 64, 1.0), (200, 256, 1.0), (3000, 128, 0.9)]
)
def test_approx_nearest_neighbour_distances_are_close_to_exact(
    table, count, block_rows, share
):
    rng = np.random.default_rng(12)
    level, amplitude, phase = rng.random((3, count, 1))
    wave = np.sin(np.arange(48) * np.pi / 12 + 6 * phase)
    vectors = np.clip(
        level + 0.4 * amplitude * wave + rng.normal(0, 0.01, (count, 48)), 0, 1
    )
    vectors[: count // 3] = vectors[0]
    vectors_df = table(
        [(str(i), list(vector)) for i, vector in enumerate(vectors)], "id", "vector"
    )
    neighbours = find_approx_nearest_neighbours(vectors_df, 3, block_rows).collect()

    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    sorted_distances = np.sort(distances, axis=1)
    assert len({(row.id, row.neighbour) for row in neighbours}) == count * min(
        3, count - 1
    )
    assert [row.distance for row in neighbours] == pytest.approx(
        [distances[int(r.id), int(r.neighbour)] for r in neighbours]
    )
    assert (
        np.mean(
            [
                row.distance <= 1.2 * sorted_distances[int(row.id), row.rank - 1] + 0.01
                for row in neighbours
            ]
        )
        >= share
    )


@pytest.mark.parametrize(
    "value",
    ["binary(text)", "struct(id, text)", "array(struct(text), null)", "map(id, text)"],
)
def test_broadcast_size_check_includes_nested_values(spark, configured, value):
    configured({BROADCAST_LIMIT_SETTING: 10_000})
    for length, should_broadcast in ((10, True), (5000, False)):
        lookup_df = (
            spark.range(3)
            .withColumn("text", lit("x" * length))
            .selectExpr("id", f"{value} AS value")
        )
        assert (
            "Broadcast"
            in get_physical_plan(
                spark.range(9).join(broadcast_if_small(lookup_df), "id")
            )
        ) == should_broadcast
