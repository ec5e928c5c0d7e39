"""Tests for the jobs that write daily silver partitions."""

import logging
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lotlake.silver.keyed import KeyedSilver
from lotlake.sources.bronze_stores import BronzeLake
from lotlake.sources.day_table import DayPartitionedTable
from tests.builders import (
    START,
    write_bronze_files,
    at,
    make_df,
    collect_sorted_rows,
    silver_row,
)

TRIGGER_TIME = "2026-03-03T00:00:00Z"


def list_partition_files(lake: str, day: int, level: str = "silver") -> list[Path]:
    return sorted(
        Path(lake).glob(f"level={level}/year=2026/month=03/day={day:02d}/*.parquet")
    )


@pytest.fixture
def land(spark, lake):
    def land_files(*objects) -> BronzeLake:
        write_bronze_files(Path(lake), objects)
        return BronzeLake(spark, lake)

    return land_files


@pytest.fixture
def stopped_mid_swap(monkeypatch):
    """Return a runner that interrupts a job after the 2 March partition is deleted but before it is replaced."""

    def delete_partition_and_fail(table, *_):
        shutil.rmtree(table.path(START.date()))
        raise InterruptedError

    def run_interrupted(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DayPartitionedTable, "_swap_in", delete_partition_and_fail)
            job()

    return run_interrupted


def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    spark, lake, stopped_mid_swap
):
    existing_df, new_df = (
        make_df(spark, "silver_history", [silver_row(carpark_id, START, 1)])
        for carpark_id in ("only here", "new")
    )
    KeyedSilver(spark, lake).load(existing_df)
    stopped_mid_swap(lambda: KeyedSilver(spark, lake).upsert(new_df))
    assert collect_sorted_rows(
        KeyedSilver(spark, lake).upsert(new_df), "carpark_id"
    ) == [("new",), ("only here",)]


class SpyStore(BronzeLake):
    """Bronze store that records the days read and raises once day of month ``stop_at`` is requested."""

    def __init__(self, spark, lake, stop_at=None):
        super().__init__(spark, lake)
        self.stop_at = stop_at
        self.read_days = []

    def files(self, days=None):
        self.read_days += [day.day for day in days]
        if self.stop_at in self.read_days:
            raise InterruptedError
        return super().files(days)


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    keyed_silver = KeyedSilver(spark, lake)
    history_rows = [silver_row(carpark_id, START, 5, 50) for carpark_id in "ABC"] + [
        silver_row("E", at(days=1), 5)
    ]
    keyed_silver.load(make_df(spark, "silver_history", history_rows))
    unaffected_files = list_partition_files(lake, 3, "silver_keyed")
    incoming_rows = [("A", 5, 50), ("A", 9, 20), ("B", 5, None), ("D", 1, 10)]
    changes_df = make_df(
        spark,
        "silver_history",
        [
            silver_row(carpark_id, START, *counts)
            for carpark_id, *counts in incoming_rows
        ],
    )

    first_run, second_run = (
        collect_sorted_rows(
            keyed_silver.upsert(changes_df), "carpark_id", "total_lots", "action"
        )
        for _ in range(2)
    )
    assert [row[2] for row in first_run] == [
        "unchanged",
        "updated",
        "kept",
        "inserted",
        "kept",
    ]
    assert [row[2] for row in second_run] == [
        "unchanged",
        "unchanged",
        "kept",
        "unchanged",
        "kept",
    ]
    assert (
        [row[1] for row in first_run]
        == [row[1] for row in second_run]
        == [50, None, 50, 10, None]
    )
    assert (
        unaffected_files
        and list_partition_files(lake, 3, "silver_keyed") == unaffected_files
    )
