"""Tests for cluster performance and safety: scan pruning, broadcast limits, skew joins and shared directories."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from lotlake.bronze.snapshots import parse_snapshots
from lotlake.gold.capacity import with_occupancy
from lotlake.gold.neighbourhoods import compute_neighbour_correlations
from lotlake.gold.trips import (
    find_carparks_within_radius,
    find_nearest_carpark,
    recommend_carparks,
)
from lotlake.operators.joins import BROADCAST_LIMIT_SETTING
from lotlake.plans.catalog import QUERIES
from lotlake.session import (
    BODY_SCAN_TUNING,
    CHECKPOINT_SETTING,
    TUNING,
    checkpoint,
    get_shared_dir,
    stage,
)
from lotlake.silver.merge import merge_feeds, merge_nearest_earlier
from lotlake.sources.bronze_stores import ObjectTable
from lotlake.sources.tables import read_silver
from tests.builders import (
    START,
    at,
    make_snapshot_files_df,
    make_df,
    make_hdb_record,
    make_lta_record,
    silver_row,
    make_snapshot_row,
)
from tests.compare import assert_same_rows, get_physical_plan

ROW_COUNT = 6000


@pytest.fixture
def assert_split(configured):
    """Lower the session's size thresholds for test data and return a function asserting that a skewed key was split."""
    configured(
        {
            BROADCAST_LIMIT_SETTING: 0,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 500,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 500,
        }
    )

    def assert_skew_join(result_df) -> None:
        assert len(result_df.collect()) == ROW_COUNT
        assert "skew=true" in get_physical_plan(result_df)

    return assert_skew_join


@pytest.mark.parametrize("merge", [merge_feeds, merge_nearest_earlier])
def test_merge_splits_skewed_carpark_across_tasks(spark, assert_split, merge):
    lta_rows = [
        make_snapshot_row(
            "lta", START, [make_lta_record(lots=n) for n in range(100)], zone=zone
        )
        for zone in range(ROW_COUNT // 100)
    ]
    files_df = make_snapshot_files_df(
        spark, [*lta_rows, make_snapshot_row("hdb", START, [make_hdb_record()])]
    ).repartition(4)
    assert_split(merge(parse_snapshots(files_df)))


@pytest.mark.parametrize("limit", [20, 0], ids=["hash join", "sort-merge join"])
def test_capacity_join_splits_skewed_series_across_tasks(
    spark, assert_split, configured, limit
):
    configured({BROADCAST_LIMIT_SETTING: limit})
    silver_df = make_df(
        spark,
        "silver_history",
        [silver_row("A", START, lots) for lots in range(ROW_COUNT)],
    )
    assert_split(with_occupancy(silver_df.repartition(4)))


def test_recommendations_read_silver_twice_and_trips_once(spark):
    def with_read_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    silver_df, silver_reads = with_read_counter(
        make_df(spark, "silver_history", [silver_row("A", START, 5, 10)])
    )
    trip = {
        "trip_id": 1,
        "target_latitude": 1.3,
        "target_longitude": 103.8,
        "arrival_time": START,
    }
    trips_df, trip_reads = with_read_counter(make_df(spark, "trip_requests", [trip]))
    assert len(recommend_carparks(trips_df, silver_df).collect()) == 1
    assert (silver_reads.value, trip_reads.value) == (2, 1)


def test_read_does_not_modify_session_tuning(spark, awkward_dir):
    session = spark.newSession()
    read_silver(session, awkward_dir)
    assert {session.conf.get(key, None) for key in TUNING | BODY_SCAN_TUNING} == {None}


def test_join_strategy_depends_on_measured_lookup_size(spark, awkward_dir, configured):
    broadcast_df = QUERIES["gold_occupancy"](spark, awkward_dir)
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_physical_plan(broadcast_df)
    for limit, join_strategy in ((3000, "ShuffledHashJoin"), (100, "SortMergeJoin")):
        configured({BROADCAST_LIMIT_SETTING: limit})
        shuffled_df = QUERIES["gold_occupancy"](spark, awkward_dir)
        assert_same_rows(broadcast_df, shuffled_df)
        assert join_strategy in get_physical_plan(
            shuffled_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)


def test_merge_parses_each_feed_once_and_does_not_auto_broadcast(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["silver_merge"](spark, awkward_dir))
    assert plan.count("parseJson") == 2
    assert len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE)) == 1
    assert "Broadcast" not in plan
    for source in ("lta", "hdb"):
        assert f"StringStartsWith(object_key,level=bronze/source={source}/)" in plan


def test_date_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(
        ObjectTable(spark, awkward_dir).files([date(2025, 12, 31)])
    )
    assert (
        "StringStartsWith(object_key,level=bronze/source=hdb/year=2025/month=12/day=31/)"
        in plan
    )


def test_rows_are_aggregated_per_poll_before_partitioning_by_series(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["gold_fill_rate"](spark, awkward_dir))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [
        ["carpark_id", "lot_type", "_start"],
        ["carpark_id", "lot_type"],
    ]
    assert (
        "struct<carpark_id:string,snapshot_timestamp:timestamp,lot_type:string,lots_available:int>"
        in plan
    )


def test_top_k_avoids_global_sort(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["gold_nearby_topk"](spark, awkward_dir)
    )


def test_intermediate_results_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert all(checkpoint_dir in file for file in stage(checkpointed_df).inputFiles())


def test_cluster_requires_configured_shared_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)
