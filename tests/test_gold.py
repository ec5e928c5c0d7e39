"""Tests for the gold queries on small, hand-verifiable histories and for the persisted gold tables."""

import os
import shutil
from math import nan

import pytest

from lotlake.gold import trips
from lotlake.gold.capacity import with_occupancy
from lotlake.gold.incremental import IncrementalWeeklyStats
from lotlake.gold.regions import CarparkSketches
from tests.builders import (
    START,
    at,
    make_df,
    interrupt,
    collect_sorted_rows,
    silver_row,
)


@pytest.fixture
def history(spark):
    return lambda *rows: make_df(spark, "silver_history", list(rows))


def make_silver_series(
    carpark_id: str, counts: list[int], total_lots: int = 100
) -> list[dict]:
    return [
        silver_row(carpark_id, at(minutes=10 * step), lots, total_lots)
        for step, lots in enumerate(counts)
    ]


def test_capacity_falls_back_from_reported_to_series_total_to_peak(history):
    counts = [
        ("A", 10, 40),
        ("A", 20, None),
        ("A", 99, 80),
        ("B", 5, None),
        ("B", 20, None),
        ("C", 0, 0),
    ]
    occupancy_df = with_occupancy(
        history(
            *(
                silver_row(carpark_id, START, lots, total_lots)
                for carpark_id, lots, total_lots in counts
            )
        )
    )
    assert collect_sorted_rows(
        occupancy_df,
        "carpark_id",
        "lots_available",
        "capacity",
        "capacity_source",
        "occupancy",
    ) == [
        ("A", 10, 40, "reported", 0.75),
        ("A", 20, 80, "series_total", 0.75),
        ("A", 99, 80, "reported", 0.0),
        ("B", 5, 20, "series_peak", 0.75),
        ("B", 20, 20, "series_peak", 0.0),
        ("C", 0, 0, "reported", None),
    ]


def test_ranks_nearby_carparks_by_hourly_availability_using_latest_location(history):
    target = (1.3, 103.8)
    just_inside = (1.30899, 103.8)
    just_outside = (1.309, 103.8)
    silver_df = history(
        silver_row("busy then", START, 10, 100, target),
        silver_row("busy then", at(hours=1), 100, 100, (nan, nan)),
        silver_row("free", START, 60, 100, just_inside),
        silver_row("moved away", START, 90, 100, target),
        silver_row("moved away", at(days=1), 90, 100, just_outside),
    )
    ranked_df = trips.rank_nearby_carparks(silver_df, *target, weekday=1, hour=8)
    assert collect_sorted_rows(
        ranked_df, "rank", "carpark_id", "mean_availability"
    ) == [(1, "free", 0.6), (2, "busy then", 0.1)]


def test_applies_each_load_exactly_once_after_interrupted_refresh(
    spark, lake, history, monkeypatch
):
    silver_df = history(
        *(silver_row("A", at(weeks=n), 2**31 - 1 - n) for n in range(11))
    )
    interrupted_stats = IncrementalWeeklyStats(spark, lake)
    commit_fns = iter([interrupted_stats.table.commit, interrupt])
    monkeypatch.setattr(
        interrupted_stats.table,
        "commit",
        lambda df, ledger: next(commit_fns)(df, ledger=ledger),
    )
    with pytest.raises(InterruptedError):
        interrupted_stats.add_loads(silver_df)
    assert collect_sorted_rows(interrupted_stats.applied_loads()) == [
        (at(days=1, minutes=1),)
    ]

    resumed_stats = IncrementalWeeklyStats(spark, lake)
    for batch_df in (silver_df, silver_df, silver_df.limit(1)):
        resumed_stats.add_loads(batch_df, backlog_until=at(weeks=9))
    assert resumed_stats.applied_loads().count() == 11
    assert collect_sorted_rows(
        resumed_stats.read(), "n", "mean_lots", "variance_lots"
    ) == [(11, 2**31 - 6, pytest.approx(10))]


def test_sketches_merge_separately_loaded_utc_days_into_one_local_day(
    spark, lake, history
):
    sketches = CarparkSketches(spark, lake)
    sketches.update(history(*(silver_row(str(i), at(hours=-1), 1) for i in range(10))))
    for _ in range(2):
        sketches.update(history(silver_row("0", START, 1), silver_row("new", START, 1)))
    assert collect_sorted_rows(
        sketches.estimates(), "day", "row_count", "carparks"
    ) == [(START.date(), 12, 11)]
