"""Tests that plain JSON snapshots parse to the same result without VARIANT. The malformed bodies are synthetic."""

import json
from random import Random

from pyspark.sql.functions import lit, when

from lotlake.bronze import snapshots
from lotlake.functions.plain_json import JsonPattern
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

LTA = make_snapshot_row(
    "lta",
    START,
    [
        make_lta_record('"value": [é\\', "007", Area=None, value=1.5),
        make_lta_record(Area=ABSENT),
    ],
)
HDB = make_snapshot_row(
    "hdb",
    START,
    [make_hdb_record("A", make_hdb_entry("5", lot_type=ABSENT), make_hdb_entry())],
    note=True,
)


def make_corrupted_files_df(spark):
    rng, objects = Random(0), []
    fragments = ["", " ", ",", '"', "\\", "\n", "0", "-", "]", "}", "null"]
    fragments += ['"values": 1, ', '"value": [], ', '"pages": 2, ']
    for i in range(3000):
        row = (LTA, HDB)[i % 2]
        offset = rng.randrange(len(row["body"]) + 1)
        body = (
            row["body"][:offset]
            + rng.choice(fragments)
            + row["body"][offset + rng.choice([0, 0, 1, 3]) :]
        )
        objects.append({**row, "object_key": f"{row['object_key']}.{i}", "body": body})
    return make_snapshot_files_df(spark, objects)


def test_plain_files_are_parsed_without_variants(spark, monkeypatch):
    members = snapshots.envelope_members()
    monkeypatch.setattr(
        snapshots, "envelope_members", lambda _: when(lit(False), members)
    )
    large_snapshot = make_snapshot_row(
        "lta", START, [make_lta_record()] * 20_000, zone=2
    )
    parsed_df = snapshots.parse_snapshots(
        make_snapshot_files_df(spark, [LTA, HDB, large_snapshot])
    )
    assert collect_sorted_rows(parsed_df, "verdict", "records") == [
        ("valid", 1),
        ("valid", 2),
        ("valid", 20_000),
    ]


def test_plain_and_variant_parsers_return_same_rows(spark, monkeypatch):
    files_df = make_corrupted_files_df(spark)
    original_plain_parts = snapshots._plain_parts
    actual = collect_sorted_rows(snapshots.parse_snapshots(files_df))
    monkeypatch.setattr(
        snapshots,
        "_plain_parts",
        lambda *args: when(lit(False), original_plain_parts(*args)),
    )
    assert actual == collect_sorted_rows(snapshots.parse_snapshots(files_df))
