"""Tests for ingesting poller logs into bronze, and for the bronze stores."""

import json
from datetime import date
from pathlib import Path

import pytest
from lotlake.bronze.polls import hdb_snapshots, lta_snapshots
from lotlake.sources.bronze_stores import BronzeLake, ObjectTable
from lotlake.sources.tables import read_table
from tests.builders import (
    START,
    add_parquet_file,
    write_bronze_files,
    at,
    make_poll_attempt_row,
    make_snapshot_files_df,
    make_df,
    interrupt,
    make_lta_record,
    make_lta_page_row,
    collect_sorted_rows,
    make_snapshot_row,
)
from tests.compare import get_physical_plan


def collect_records_by_zone(snapshots_df) -> list[tuple]:
    rows = collect_sorted_rows(snapshots_df, "zone_id", "pages", "records")
    return [(zone, pages, json.loads(records)) for zone, pages, records in rows]


def test_concatenates_pages_until_first_empty_page(spark):
    polls = {
        1: {3: ["c"], 1: ["a", "b"], 4: [], 5: ["stray"]},
        2: {page_no: [str(page_no)] for page_no in range(11)},
        3: {1: None},
        4: {1: ["a"], 2: "no list", 3: []},
    }
    all_pages = [
        (zone, page_no, records)
        for zone, pages in polls.items()
        for page_no, records in pages.items()
    ]
    log_rows = [
        make_lta_page_row(request_id, START, page_no, records, zone=zone)
        for request_id, (zone, page_no, records) in enumerate(all_pages)
    ]
    assert collect_records_by_zone(
        lta_snapshots(make_df(spark, "lta_pages", log_rows * 2))
    ) == [
        (1, 3, ["a", "b", "c"]),
        (2, 10, list("123456789")),
        (3, 0, []),
    ]


def test_selects_earliest_valid_response_per_page_and_latest_valid_poll_per_slot(spark):
    log_rows = [
        make_lta_page_row(1, START, 1, ["earlier poll"]),
        make_lta_page_row(2, at(minutes=5), 1, ["rate limited"], status=429),
        make_poll_attempt_row(3, at(minutes=5), '{"value": ["cut', page_no=1),
        make_lta_page_row(4, at(minutes=5), 1, ["kept"]),
        make_lta_page_row(5, at(minutes=5), 1, ["answered again"]),
        make_poll_attempt_row(
            6, at(minutes=9), {"fault": "voids this poll"}, page_no=1
        ),
    ]
    assert collect_records_by_zone(
        lta_snapshots(make_df(spark, "lta_pages", log_rows))
    ) == [(1, 10, ["kept"])]


def test_hdb_polls_allow_up_to_three_attempts(spark):
    ok_response = (
        200,
        {"items": [{"carpark_data": ["a"]}, {"carpark_data": ["second item"]}]},
    )
    polls = {
        1: [(None, None), (429, None), ok_response],
        2: [(200, {"items": []}), (200, "<html>"), (429, None), ok_response],
        3: [(503, None), ok_response],
        4: [(200, {}), ok_response],
        5: [(200, {"items": [{}]})],
        6: [(200, {"items": [{"carpark_data": None}]}), ok_response],
    }
    attempts = [
        (zone, *response) for zone, responses in polls.items() for response in responses
    ]
    log_rows = [
        make_poll_attempt_row(request_id, START, content, status, zone)
        for request_id, (zone, status, content) in enumerate(attempts)
    ]
    snapshots_df = hdb_snapshots(make_df(spark, "hdb_responses", log_rows * 2))
    assert collect_records_by_zone(snapshots_df) == [
        (1, 1, ["a"]),
        (4, 1, []),
        (5, 1, []),
    ]


def test_landed_envelope_preserves_raw_records(spark, lake):
    records = [
        make_lta_record("广", "7", Area=None, Rates={"day": [1.25, 5.0, True, 10**40]}),
        None,
        "closed\n",
    ]
    poll_start = at(minutes=17, seconds=0.5)
    log_rows = [
        make_poll_attempt_row(
            1, poll_start, json.dumps({"value": records}, indent=2), page_no=1
        ),
        make_lta_page_row(2, poll_start, 2, [], seconds=2.5),
    ]
    BronzeLake(spark, lake).land(
        "lta", lta_snapshots(make_df(spark, "lta_pages", log_rows))
    )

    (file,) = Path(lake).glob(
        "level=bronze/source=lta/year=2026/month=03/day=02/hour=00/*"
    )
    assert file.name == "snapshot_20260302T001000Z_z1.json"
    assert json.loads(file.read_bytes()) == {
        "timestamp": "2026-03-02T00:10:00+00:00",
        "source": "lta",
        "poll_start": "2026-03-02T00:17:00.500000+00:00",
        "poll_end": "2026-03-02T00:17:03+00:00",
        "pages": 1,
        "records_count": 3,
        "value": records,
    }
    assert json.dumps(json.loads(file.read_bytes())["value"]) == json.dumps(records)


def test_numbers_and_escapes_are_not_reserialized(spark):
    raw_records = '[ {"a": 12345678901234567890.5, "value": [1e400, -0, 1.10], "b": "\\ud800]\\"}"} ]'
    lta_row = make_poll_attempt_row(
        1,
        START,
        f'{{"value": [0], "note": "\\"value\\": [", "\\u0076alue" : {raw_records}}}',
        page_no=1,
    )
    hdb_row = make_poll_attempt_row(
        1,
        START,
        f' {{"items": [{{"carpark_data": {raw_records}}}, {{"carpark_data": [1]}}]}}',
    )
    assert collect_sorted_rows(
        lta_snapshots(make_df(spark, "lta_pages", [lta_row])), "records"
    ) == [(raw_records,)]
    assert collect_sorted_rows(
        hdb_snapshots(make_df(spark, "hdb_responses", [hdb_row])), "records"
    ) == [(raw_records,)]


@pytest.mark.parametrize(
    ("assemble", "table"),
    [(lta_snapshots, "lta_pages"), (hdb_snapshots, "hdb_responses")],
)
def test_records_are_shuffled_once(spark, awkward_dir, assemble, table):
    assert (
        get_physical_plan(assemble(read_table(spark, awkward_dir, table))).count(
            "hashpartitioning"
        )
        == 1
    )


def test_landing_does_not_overwrite_standalone_poller_files(spark, lake):
    original = make_snapshot_row("lta", START, [])
    bronze = BronzeLake(spark, lake)
    write_bronze_files(Path(lake), [original])
    bronze.land(
        "lta",
        lta_snapshots(
            make_df(spark, "lta_pages", [make_lta_page_row(1, START, 1, [])])
        ),
    )
    assert Path(lake, original["object_key"]).read_text() == original["body"]
    assert bronze.files().count() == 2


def normalize_file_rows(rows) -> list[tuple]:
    return sorted(
        (row["object_key"], row["zone_id"], row["landed_at"], row["body"])
        for row in rows
    )


def collect_file_rows(files_df) -> list[tuple]:
    return normalize_file_rows(files_df.toArrow().to_pylist())


@pytest.mark.parametrize("origin", ["export", "poller", "copy"])
def test_all_stores_return_same_files(spark, lake, origin):
    names = [
        "snapshot_2026-03-02T00:00:00+00:00_z1.json",
        "a b%20+_z1.retry",
        "deeper/no_suffix_z1",
    ]
    names += ["_x_z1", ".x_z1.gz"]
    first_day_objects = [
        make_snapshot_row("lta", START, [], name, body=f'{{\n  "name": "{name}"\r\n}}')
        for name in names
    ]
    objects = [
        *first_day_objects,
        make_snapshot_row("hdb", at(days=2), [], zone=12, body=""),
    ]
    unrelated_objects = [
        {**objects[0], "object_key": key}
        for key in ("level=bronze/source=lta/notes", "level=silver/a.json")
    ]
    store = ObjectTable(spark, lake) if origin == "export" else BronzeLake(spark, lake)
    if origin == "export":
        add_parquet_file(Path(lake), "bronze_files", objects + unrelated_objects)
    elif origin == "poller":
        hadoop_markers = [
            make_snapshot_row("lta", START, [], name, body="")
            for name in ("_SUCCESS", "._SUCCESS.crc")
        ]
        write_bronze_files(Path(lake), objects + unrelated_objects + hadoop_markers)
    else:
        store.copy_in(make_snapshot_files_df(spark, objects + unrelated_objects))

    assert store.days() == [date(2026, 3, 2), date(2026, 3, 4)]
    assert collect_file_rows(store.files()) == normalize_file_rows(objects)
    assert collect_file_rows(
        store.files([date(2026, 3, 2), date(2026, 3, 3)])
    ) == normalize_file_rows(first_day_objects)
    assert store.files([date(2026, 3, 3)]).isEmpty()


def test_rejects_path_traversal_in_object_key(spark, lake):
    with pytest.raises(Exception, match="does not name a file inside the lake"):
        BronzeLake(spark, lake).copy_in(
            make_snapshot_files_df(
                spark, [make_snapshot_row("lta", START, [], "../../escape.json")]
            )
        )


def test_compaction_handles_interruption_late_files_and_retired_file_expiry(
    spark, lake, monkeypatch
):
    bronze = BronzeLake(spark, lake)
    bodies = {"_empty": "", "odd": " 广\r\n", "twin": " 广\r\n"}
    slots = [at(days=day) for day in range(3)]
    objects = [
        make_snapshot_row("lta", slot, [], name, zone=7, body=body)
        for name, body in bodies.items()
        for slot in slots
    ]
    bronze.copy_in(make_snapshot_files_df(spark, objects))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bronze.packs["hdb"], "append", interrupt)
        bronze.compact()
    assert (
        collect_file_rows(bronze.files()) == normalize_file_rows(objects)
        and bronze.retired().isEmpty()
    )

    bronze.compact()
    second_day_files = sorted(Path(lake).glob("level=bronze_packed/*/*/*/day=03/*"))
    objects[0] = {**objects[0], "body": "replaced", "landed_at": at(days=5)}
    objects.append(make_snapshot_row("hdb", START, []))
    bronze.copy_in(make_snapshot_files_df(spark, objects))
    bronze.compact()
    retired_keys = collect_sorted_rows(bronze.retired())
    for (key,) in retired_keys:
        Path(lake, key).unlink()

    assert len(retired_keys) == 7 and collect_file_rows(
        bronze.files()
    ) == normalize_file_rows(objects)
    assert collect_file_rows(
        bronze.find(objects[0]["object_key"])
    ) == normalize_file_rows(objects[:1])
    assert second_day_files and second_day_files == sorted(
        Path(lake).glob("level=bronze_packed/*/*/*/day=03/*")
    )
