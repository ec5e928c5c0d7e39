"""Tests for merging the LTA and HDB feeds into silver rows."""

import pytest

from lotlake.bronze.snapshots import parse_snapshots
from lotlake.schemas import SILVER
from lotlake.silver.merge import merge_by_lot_type, merge_feeds, merge_nearest_earlier
from tests.builders import (
    ABSENT,
    START,
    at,
    make_snapshot_files_df,
    make_hdb_entry,
    make_hdb_record,
    make_lta_record,
    collect_sorted_rows,
    make_snapshot_row,
)

LOT_COLUMNS = ["lot_type", "lots_available", "total_lots"]


@pytest.fixture
def parse(spark):
    return lambda *objects: parse_snapshots(
        make_snapshot_files_df(spark, list(objects))
    )


def test_matched_row_uses_hdb_counts_and_lta_attributes(parse):
    lta_row = make_snapshot_row(
        "lta",
        START,
        [make_lta_record("A", 30, LotType="H", Agency="URA", Development=ABSENT)],
    )
    hdb_row = make_snapshot_row(
        "hdb",
        START,
        [
            make_hdb_record(
                "A", make_hdb_entry("12", "105", "C"), make_hdb_entry(9, 9, "H")
            )
        ],
        zone=2,
    )
    assert collect_sorted_rows(
        merge_feeds(parse(lta_row, hdb_row), ingested_at=at(days=1)), *SILVER.names
    ) == [
        (
            "A",
            START,
            "C",
            12,
            105,
            1.3,
            103.8,
            "",
            None,
            "URA",
            at(days=1),
            lta_row["object_key"],
        )
    ]


@pytest.mark.parametrize(
    ("lta_minutes", "hdb_minutes"),
    [
        ([0, 10, 20], [0, 10, 20]),
        ([0, 10], [0, 10, 20, 30]),
        ([0, 10, 20, 30], [10, 20]),
        ([0], []),
    ],
    ids=["both feeds", "lta polls lost", "hdb polls lost", "no hdb at all"],
)
def test_merge_returns_one_row_per_lta_record(parse, lta_minutes, hdb_minutes):
    lta_rows = [
        make_snapshot_row(
            "lta",
            at(minutes=m),
            [make_lta_record(carpark_id, 100 + m) for carpark_id in "AB"],
        )
        for m in lta_minutes
    ]
    hdb_rows = [
        make_snapshot_row(
            "hdb",
            at(minutes=m),
            [
                make_hdb_record(carpark_id, make_hdb_entry(m, 70))
                for carpark_id in "ABZ"
            ],
        )
        for m in hdb_minutes
    ]
    rows = collect_sorted_rows(
        merge_feeds(parse(*lta_rows, *hdb_rows)),
        "snapshot_timestamp",
        "carpark_id",
        "lots_available",
        "total_lots",
    )
    expected_counts = {
        m: (m, 70) if m in hdb_minutes else (100 + m, None) for m in lta_minutes
    }
    assert rows == [
        (at(minutes=m), carpark_id, *expected_counts[m])
        for m in lta_minutes
        for carpark_id in "AB"
    ]


def test_hdb_deduplication_keeps_last_record_by_file_then_position(parse):
    snapshots_df = parse(
        make_snapshot_row("lta", START, [make_lta_record()]),
        make_snapshot_row(
            "hdb",
            START,
            [make_hdb_record("A", make_hdb_entry(lots)) for lots in (4, 3)],
            name="b",
        ),
        make_snapshot_row(
            "hdb",
            START,
            [make_hdb_record("A", make_hdb_entry(9))] * 3,
            name="a",
            landed_at=at(days=1),
        ),
    )
    assert collect_sorted_rows(merge_feeds(snapshots_df), "lots_available") == [(3,)]


def test_records_join_on_exact_id_timestamp_and_hour_partition(parse):
    snapshots_df = parse(
        make_snapshot_row(
            "lta",
            START,
            [
                make_lta_record(carpark_id)
                for carpark_id in ("case", "folder", "instant", "spelling")
            ],
        ),
        make_snapshot_row(
            "hdb", START, [make_hdb_record("CASE"), make_hdb_record("case ")]
        ),
        make_snapshot_row(
            "hdb", START, [make_hdb_record("folder")], filed_at=at(hours=1)
        ),
        make_snapshot_row("hdb", at(seconds=1), [make_hdb_record("instant")]),
        make_snapshot_row(
            "hdb",
            START,
            [make_hdb_record("spelling")],
            zone=2,
            timestamp="2026-03-02T08:00:00+08:00",
        ),
    )
    assert collect_sorted_rows(
        merge_feeds(snapshots_df).dropna(subset="total_lots"), "carpark_id"
    ) == [("spelling",)]


def test_standard_merge_overrides_all_lot_types_but_merge_by_lot_type_does_not(parse):
    entries = [
        make_hdb_entry(5, 50, ABSENT),
        make_hdb_entry(2, 20, "Y"),
        make_hdb_entry(3, 30, "Y"),
    ]
    snapshots_df = parse(
        make_snapshot_row(
            "lta",
            START,
            [make_lta_record("A", 10, LotType=lot_type) for lot_type in "CHY"],
        ),
        make_snapshot_row("hdb", START, [make_hdb_record("A", *entries)]),
    )
    assert (
        collect_sorted_rows(merge_feeds(snapshots_df), *LOT_COLUMNS)
        == [("unknown", 5, 50)] * 3
    )
    assert collect_sorted_rows(merge_by_lot_type(snapshots_df), *LOT_COLUMNS) == [
        ("C", 10, None),
        ("H", 10, None),
        ("Y", 2, 20),
    ]


def test_missing_hdb_poll_falls_back_up_to_twenty_minutes_across_midnight(parse):
    lta_rows = [
        make_snapshot_row("lta", at(minutes=minutes), [make_lta_record()])
        for minutes in (-20, -10, 10, 10.01)
    ]
    merged_df = merge_nearest_earlier(
        parse(*lta_rows, make_snapshot_row("hdb", at(minutes=-10), [make_hdb_record()]))
    )
    assert [
        total
        for _, total in collect_sorted_rows(
            merged_df, "snapshot_timestamp", "total_lots"
        )
    ] == [None, 50, 50, None]
