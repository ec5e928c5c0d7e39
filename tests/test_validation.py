"""Tests for snapshot validation. The malformed bodies are synthetic."""

import json
from lotlake.bronze.snapshots import parse_snapshots
from lotlake.bronze.violations import count_rule_violations, split_records
from tests.builders import (
    ABSENT,
    START,
    make_snapshot_files_df,
    make_hdb_entry,
    make_hdb_record,
    make_lta_record,
    collect_sorted_rows,
    make_snapshot_row,
)


def assert_validation_results(spark, cases: dict[str, list[dict]]) -> None:
    labelled_rows = [(verdict, row) for verdict, rows in cases.items() for row in rows]
    objects = [
        {**row, "object_key": f"{row['object_key']}.{index}"}
        for index, (_, row) in enumerate(labelled_rows)
    ]
    actual = collect_sorted_rows(
        parse_snapshots(make_snapshot_files_df(spark, objects)), "verdict", "body"
    )
    assert actual == sorted((verdict, row["body"]) for verdict, row in labelled_rows)


def test_validates_envelopes(spark):
    def make_envelope(**overrides):
        return make_snapshot_row("lta", START, [make_lta_record()], **overrides)

    required_fields = [
        "timestamp",
        "poll_start",
        "poll_end",
        "pages",
        "records_count",
        "value",
    ]
    cases = {
        "valid": [
            make_envelope(),
            make_envelope(value=[]),
            make_envelope(records_count=5),
            make_envelope(pages="6"),
            make_envelope(extra={}),
        ],
        "bad_envelope": [
            *(
                make_envelope(**{field: missing})
                for field in required_fields
                for missing in (ABSENT, None)
            ),
            *(
                make_envelope(value={}),
                make_envelope(timestamp="noon"),
                make_envelope(pages=1.5),
                make_envelope(body="{}"),
            ),
        ],
        "not_json": [
            make_envelope(body=body)
            for body in ("", "[]", "null", "<html>", make_envelope()["body"][:-1])
        ],
    }
    assert_validation_results(spark, cases)


def test_validates_lta_records(spark):
    valid = [
        make_lta_record(Area=ABSENT, Development=None),
        make_lta_record(lots="7"),
        make_lta_record(Location="n/a", Extra=[1]),
    ]
    invalid = [
        *(make_lta_record(lots=lots) for lots in (-1, 5.5, 2**31, None, ABSENT)),
        *(
            make_lta_record(LotType=lot_type)
            for lot_type in ("X", "c", "unknown", ABSENT)
        ),
        *(
            make_lta_record(carpark_id=5),
            make_lta_record(Area=5),
            make_lta_record(Location=None),
            make_lta_record(Agency="hdb"),
        ),
        *(None, "closed", []),
    ]
    cases = {"valid": valid, "bad_record": invalid}
    files_by_verdict = {
        verdict: [
            make_snapshot_row("lta", START, [make_lta_record(), record])
            for record in cases[verdict]
        ]
        for verdict in cases
    }
    assert_validation_results(spark, files_by_verdict)


def test_validates_hdb_records(spark):
    valid = [
        make_hdb_record("A", make_hdb_entry("5", "50", lot_type))
        for lot_type in ("S", "unknown", ABSENT)
    ]
    invalid_entries = [
        make_hdb_entry(lot_type=None),
        make_hdb_entry(total=-1),
        make_hdb_entry(lots=ABSENT),
        5,
    ]
    invalid = [
        *(make_hdb_record("A", make_hdb_entry(), entry) for entry in invalid_entries),
        *(
            make_hdb_record(carpark_info=entries)
            for entries in ([], None, make_hdb_entry())
        ),
        make_hdb_record(update_datetime=ABSENT),
        make_lta_record(),
    ]
    cases = {"valid": valid, "bad_record": invalid}
    assert_validation_results(
        spark,
        {
            verdict: [
                make_snapshot_row("hdb", START, [record]) for record in cases[verdict]
            ]
            for verdict in cases
        },
    )


def test_violations_distinguish_absent_null_and_invalid_fields(spark):
    entries = [
        make_hdb_entry(lots=ABSENT, lot_type=ABSENT),
        make_hdb_entry(lot_type=None),
        make_hdb_entry(total="many"),
        "x",
    ]
    files_df = make_snapshot_files_df(
        spark,
        [
            make_snapshot_row(
                "hdb",
                START,
                [
                    make_hdb_record("A", *entries),
                    make_hdb_record(carpark_info=[]),
                    None,
                ],
            )
        ],
    )
    assert collect_sorted_rows(
        count_rule_violations(files_df, "hdb"), "field", "problem"
    ) == [
        ("carpark_info", "invalid"),
        ("entry", "invalid"),
        ("lot_type", "null"),
        ("lots_available", "absent"),
        ("record", "invalid"),
        ("total_lots", "invalid"),
    ]


def test_split_records_keeps_valid_records_and_is_idempotent(spark, lake):
    invalid_record = make_lta_record("B", -1, Agency=None)
    objects = [
        make_snapshot_row(
            "lta", START, [make_lta_record("A"), invalid_record, make_lta_record("C")]
        ),
        make_snapshot_row("hdb", START, [make_hdb_record("A")]),
        make_snapshot_row("hdb", START, [], zone=2, body="<html>"),
    ]
    for _ in range(2):
        quarantine_df = split_records(make_snapshot_files_df(spark, objects), lake)

    quarantined_file, quarantined_record = collect_sorted_rows(
        quarantine_df, "position", "carpark_id", "failed_fields", "json"
    )
    assert quarantined_file == (-1, None, "envelope", "<html>")
    assert (
        quarantined_record[:3] == (1, "B", "Agency,AvailableLots")
        and json.loads(quarantined_record[3]) == invalid_record
    )
    lta_df, hdb_df = (
        spark.read.parquet(f"{lake}/level=accepted/source={source}")
        for source in ("lta", "hdb")
    )
    assert collect_sorted_rows(lta_df, "position", "carpark_id", "latitude") == [
        (0, "A", 1.3),
        (2, "C", 1.3),
    ]
    assert collect_sorted_rows(hdb_df, "carpark_id") == [("A",)]
