"""Streaming jobs match the batch results regardless of arrival order or failure point."""

from datetime import date, timedelta
from itertools import batched
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from lotlake.bronze.polls import lta_snapshots
from lotlake.plans.catalog import get_equivalent_sql
from lotlake.plans.hot_path import ON_TIME_SECONDS
from lotlake.sources.bronze_stores import BronzeLake, ObjectTable
from lotlake.sources.tables import read_silver, stream_table
from lotlake.streaming.alerts import FullAlerts
from lotlake.streaming.chain import SilverState
from lotlake.streaming.current_state import LatestState, LiveEta
from lotlake.streaming.hot_silver import HotSilver, UnbuiltDayError
from lotlake.streaming.hourly import HourlyAvailability
from lotlake.streaming.landing import HdbLandingJob, LtaLandingJob
from lotlake.streaming.sessions import FeedSessions
from lotlake.streaming.trip_answers import TripRecommendations
from tests import awkward_tables
from tests.builders import (
    START,
    add_parquet_file,
    write_bronze_files,
    at,
    make_poll_attempt_row,
    make_snapshot_files_df,
    make_df,
    make_hdb_record,
    make_lta_record,
    make_lta_page_row,
    collect_sorted_rows,
    silver_row,
    make_snapshot_row,
)
from tests.compare import assert_same_rows, run_sql


class OnTimeSilverStream(HotSilver):
    def __init__(self, spark, lake):
        super().__init__(spark, lake, ON_TIME_SECONDS)


JOBS = {
    "hot_bronze_landing": LtaLandingJob,
    "hot_silver_stream": OnTimeSilverStream,
    "hot_latest_state": LatestState,
    "hot_fill_eta": LiveEta,
    "hot_feed_sessions": FeedSessions,
    "hot_hourly_availability": HourlyAvailability,
    "hot_full_alerts": FullAlerts,
    "hot_trip_answers": TripRecommendations,
}


@pytest.mark.parametrize("query", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, lake, tmp_path, awkward_dir, query
):
    job_type = JOBS[query]

    class CrashingJob(job_type):
        """Fails after writing its second micro-batch, before Spark commits it to the checkpoint."""

        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("crash")

    def read_input_stream():
        if job_type.follows == "bronze_files":
            return ObjectTable(spark, str(tmp_path)).stream(files_per_batch=1)
        return stream_table(spark, str(tmp_path), job_type.follows, files_per_batch=1)

    rows = awkward_tables.tables()[job_type.follows]
    Random(1).shuffle(rows)
    for part in (0, 1):
        add_parquet_file(tmp_path, job_type.follows, rows[part::3])
    if job_type in (LiveEta, TripRecommendations):
        job_type(spark, lake).learn(read_silver(spark, awkward_dir))
    with pytest.raises(StreamingQueryException, match="crash"):
        CrashingJob(spark, lake).catch_up(read_input_stream())
    add_parquet_file(tmp_path, job_type.follows, rows[2::3])
    result_df = job_type(spark, lake).catch_up(read_input_stream())

    expected = run_sql(get_equivalent_sql(query), awkward_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)


@pytest.mark.parametrize("query", ["hot_hourly_availability", "hot_full_alerts"])
def test_ordered_stream_with_late_rows_matches_batch(spark, lake, awkward_dir, query):
    rng = Random(2)

    def simulate_arrival_time(row: dict):
        return row["snapshot_timestamp"] + timedelta(
            minutes=rng.choice([0, 0, 0, 25, 1500])
        )

    job = JOBS[query](spark, lake)
    rows = sorted(awkward_tables.tables()["silver_history"], key=simulate_arrival_time)
    for batch_id, batch in enumerate(batched(rows, len(rows) // 4 + 1)):
        job.apply_batch(
            job.prepare(make_df(spark, "silver_history", list(batch))), batch_id
        )
    assert_same_rows(job.result(), run_sql(get_equivalent_sql(query), awkward_dir))


@pytest.mark.parametrize(
    "step",
    [timedelta(days=1), timedelta(minutes=40)],
    ids=["days apart", "within hours"],
)
def test_alerts_persist_across_batches_and_are_revised_by_late_readings(
    spark, lake, step
):
    job = FullAlerts(spark, lake)

    def ingest_and_collect_alerts(
        batch_id: int, lots_by_step: dict[int, int]
    ) -> list[tuple]:
        rows = [
            silver_row("A", START + step_index * step, lots, 100)
            for step_index, lots in lots_by_step.items()
        ]
        job.apply_batch(job.prepare(make_df(spark, "silver_history", rows)), batch_id)
        alerts = collect_sorted_rows(job.result(), "snapshot_timestamp", "event")
        return [((timestamp - START) // step, event) for timestamp, event in alerts]

    assert ingest_and_collect_alerts(0, {0: 6, 1: 5, 2: 10}) == [(1, "full")]
    assert ingest_and_collect_alerts(1, {5: 0, 6: 11}) == [(1, "full"), (6, "open")]
    assert ingest_and_collect_alerts(2, {3: 50}) == [
        (1, "full"),
        (3, "open"),
        (5, "full"),
        (6, "open"),
    ]
    assert ingest_and_collect_alerts(3, {0: 0, 3: 0, 6: 0}) == [(0, "full")]


def test_sessions_split_at_exact_gap_and_merge_on_late_file(spark, lake, tmp_path):
    def ingest_and_collect_sessions(*offsets: float) -> list[tuple]:
        objects = [
            make_snapshot_row(
                "lta", START, [], f"{offset}", landed_at=at(seconds=offset)
            )
            for offset in offsets
        ]
        add_parquet_file(tmp_path, "bronze_files", objects)
        sessions_df = FeedSessions(spark, lake).catch_up(
            ObjectTable(spark, str(tmp_path)).stream()
        )
        return collect_sorted_rows(
            sessions_df, "first_landed", "files", "silent_seconds"
        )

    assert ingest_and_collect_sessions(0, 1500, 2999.999999) == [
        (START, 1, 1500),
        (at(seconds=1500), 2, None),
    ]
    assert ingest_and_collect_sessions(1) == [(START, 4, None)]


def test_late_page_can_retract_landed_snapshot(spark, lake):
    job = LtaLandingJob(spark, lake)

    def ingest_and_collect_snapshots(batch_id: int, row: dict) -> list[tuple]:
        job.apply_batch(job.prepare(make_df(spark, "lta_pages", [row])), batch_id)
        return collect_sorted_rows(job.result(), "carpark_ids")

    assert ingest_and_collect_snapshots(
        0, make_lta_page_row(2, START, 2, [make_lta_record("first poll")])
    ) == [("first poll",)]
    assert ingest_and_collect_snapshots(
        1, make_lta_page_row(4, at(minutes=1), 2, [make_lta_record("second poll")])
    ) == [("second poll",)]
    assert ingest_and_collect_snapshots(
        2, make_poll_attempt_row(3, at(minutes=1), {"fault": 1}, page_no=1)
    ) == [("first poll",)]
    assert (
        ingest_and_collect_snapshots(
            3, make_poll_attempt_row(1, START, {"fault": 1}, page_no=1)
        )
        == []
    )


def test_hot_silver_isolates_late_and_invalid_files_and_moves_completed_days_to_cold_tier(
    spark, lake
):
    job = OnTimeSilverStream(spark, lake)
    bronze = BronzeLake(spark, lake)

    def ingest_and_collect_silver(*objects) -> list[tuple]:
        write_bronze_files(Path(lake), objects)
        job.catch_up(bronze.stream())
        return collect_sorted_rows(job.unified(), "carpark_id", "total_lots", "tier")

    late_file = make_snapshot_row(
        "lta", START, [make_lta_record("late")], zone=2, landed_at=at(minutes=21)
    )
    # Synthetic error page in place of a snapshot.
    invalid_file = make_snapshot_row("lta", START, [], zone=3, body="<html>")
    assert ingest_and_collect_silver(
        make_snapshot_row("lta", START, [make_lta_record("A")]), late_file, invalid_file
    ) == [("A", None, "hot")]
    assert ingest_and_collect_silver(
        make_snapshot_row("hdb", START, [make_hdb_record("A")])
    ) == [("A", 50, "hot")]
    assert collect_sorted_rows(job.late.read(), "object_key") == [
        (late_file["object_key"],)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "object_key", "body") == [
        (invalid_file["object_key"], "<html>")
    ]

    pre_handover_df = job.unified()
    job.hand_over(bronze, [date(2026, 3, 2)])
    next_day_file = make_snapshot_row("lta", at(days=1), [make_lta_record("next")])
    assert ingest_and_collect_silver(next_day_file) == [
        ("A", 50, "cold"),
        ("late", None, "cold"),
        ("next", None, "hot"),
    ]
    assert collect_sorted_rows(pre_handover_df, "carpark_id", "tier") == [("A", "hot")]
    (superseded_path,) = HotSilver(spark, lake).retire()
    assert Path(superseded_path).exists() and not any(
        superseded_path in file for file in job.unified().inputFiles()
    )
    assert job.retire() == [] and not Path(superseded_path).exists()

    with pytest.raises(UnbuiltDayError, match="2026-03-03"):
        job.hand_over(BronzeLake(spark, f"{lake}/elsewhere"), [date(2026, 3, 3)])
    assert job.unified().count() == 3


def test_end_to_end_streaming_pipeline_matches_daily_build(spark, lake, tmp_path):
    bronze = BronzeLake(spark, lake)

    class CrashingJob(SilverState):
        def apply_batch(self, batch_df, batch_id):
            self.merge_batch(batch_df, batch_id)
            raise InterruptedError("crash")

    def run_landing_job(job_type, *rows) -> None:
        add_parquet_file(tmp_path, job_type.follows, list(rows))
        job_type(spark, lake).start(
            stream_table(spark, str(tmp_path), job_type.follows)
        ).awaitTermination()

    def refresh_and_collect_state() -> list[tuple]:
        return collect_sorted_rows(
            SilverState(spark, lake).catch_up(bronze.stream()).drop("lot_type")
        )

    retracted_slot = START
    first_slot = at(hours=1)
    later_slot = at(hours=1, minutes=10)
    first_pages = [
        (first_slot, "A", 10),
        (later_slot, "A", 8),
        (later_slot, "cut off", 1),
        (retracted_slot, "A", 3),
    ]
    run_landing_job(
        LtaLandingJob,
        *(
            make_lta_page_row(n, start, 2 * n, [make_lta_record(*reading)])
            for n, (start, *reading) in enumerate(first_pages, 1)
        ),
    )
    assert refresh_and_collect_state() == [
        ("A", later_slot, 8, None, 3, 0, 21),
        ("cut off", later_slot, 1, None, 1, 0, 1),
    ]

    run_landing_job(
        LtaLandingJob,
        make_lta_page_row(5, later_slot, 5, []),
        make_poll_attempt_row(6, retracted_slot, {"fault": 1}, page_no=1),
    )
    run_landing_job(
        HdbLandingJob,
        make_poll_attempt_row(
            1, first_slot, {"items": [{"carpark_data": [make_hdb_record("A")]}]}
        ),
    )
    with pytest.raises(StreamingQueryException, match="crash"):
        CrashingJob(spark, lake).catch_up(bronze.stream())
    assert refresh_and_collect_state() == [("A", later_slot, 8, None, 2, 1, 13)]
    latest_df = LatestState(spark, lake).catch_up(bronze.stream())
    assert collect_sorted_rows(
        latest_df, "carpark_id", "as_of", "lots_available", "total_lots"
    ) == [("A", later_slot, 8, 50)]

    job = SilverState(spark, lake)
    hot_table = job.unified().toArrow()
    job.hand_over(bronze, [START.date()])
    assert_same_rows(
        job.unified().where("tier = 'cold'"),
        hot_table,
        ignore=["ingestion_timestamp", "tier"],
    )


def test_reingested_slot_overwrites_previous_counts(spark, lake):
    bronze = BronzeLake(spark, lake)
    for lots in (30, 10):
        bronze.land(
            "lta",
            lta_snapshots(
                make_df(
                    spark,
                    "lta_pages",
                    [make_lta_page_row(1, START, 1, [make_lta_record("A", lots)])],
                )
            ),
        )
        assert collect_sorted_rows(
            LatestState(spark, lake).catch_up(bronze.stream()), "lots_available"
        ) == [(lots,)]
        assert collect_sorted_rows(
            LiveEta(spark, lake).catch_up(bronze.stream()), "lots"
        ) == [(lots,)]


def test_late_row_revises_only_affected_series(spark, lake):
    job = FullAlerts(spark, lake)
    initial_rows = [
        silver_row(carpark_id, at(hours=hours), lots, 100)
        for carpark_id in "ABC"
        for hours, lots in ((1, 0), (30, 50))
    ]
    for batch_id, rows in enumerate([initial_rows, [silver_row("A", START, 0, 100)]]):
        job.apply_batch(job.prepare(make_df(spark, "silver_history", rows)), batch_id)
    revisions_df = job.alerts.table.read().where("batch = 1")
    assert collect_sorted_rows(
        revisions_df, "carpark_id", "snapshot_timestamp", "sign"
    ) == [("A", START, 1), ("A", at(hours=1), -1)]


def test_new_file_revises_only_affected_feed(spark, lake):
    job = FeedSessions(spark, lake)
    initial_objects = [
        make_snapshot_row(source, START, [], zone=zone)
        for source in ("lta", "hdb")
        for zone in (1, 2)
    ]
    for batch_id, objects in enumerate(
        [initial_objects, [make_snapshot_row("hdb", at(minutes=10), [], zone=2)]]
    ):
        job.apply_batch(job.prepare(make_snapshot_files_df(spark, objects)), batch_id)
    revisions_df = job.sessions.table.read().where("batch = 1")
    assert collect_sorted_rows(revisions_df, "source", "zone_id", "files", "sign") == [
        ("hdb", 2, 1, -1),
        ("hdb", 2, 2, 1),
    ]


def test_revisions_are_compacted(spark, lake):
    job = HourlyAvailability(spark, lake)
    job.figures.max_revisions = 3
    for batch_id in range(4):
        job.apply_batch(
            job.prepare(
                make_df(spark, "silver_history", [silver_row("A", START, batch_id)])
            ),
            batch_id,
        )
    assert len(job.figures.table.read().inputFiles()) == 2
    assert collect_sorted_rows(job.result(), "n", "mean_lots") == [(4, 1.5)]


def test_reads_file_with_old_modification_time(spark, lake):
    for slot, carpark_id in (
        (at(days=30), "recent"),
        (START, "restored from a backup"),
    ):
        write_bronze_files(
            Path(lake), [make_snapshot_row("lta", slot, [make_lta_record(carpark_id)])]
        )
        state_df = LatestState(spark, lake).catch_up(BronzeLake(spark, lake).stream())
    assert collect_sorted_rows(state_df, "carpark_id") == [
        ("recent",),
        ("restored from a backup",),
    ]
