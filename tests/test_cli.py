"""End-to-end tests for daily data lake operations through the CLI."""

import re
from pathlib import Path

import pytest

from lotlake.cli import main
from lotlake.plans.catalog import QUERIES
from lotlake.streaming.hot_silver import HotSilver
from tests.builders import (
    START,
    write_bronze_files,
    at,
    make_lta_record,
    collect_sorted_rows,
    make_snapshot_row,
)

TRIGGER_TIME = "2026-03-03T00:00:00Z"


@pytest.fixture
def run(spark, lake):
    return lambda *args: main([*map(str, args), "--lake", lake], spark)


def test_invalid_trigger_time_raises_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("build-day", "--time", "yesterday")
    assert "not an ISO 8601 time" in capsys.readouterr().err


def test_hand_over_moves_streamed_day_to_cold_tier(spark, lake, run):
    write_bronze_files(
        Path(lake),
        [
            make_snapshot_row("lta", slot, [make_lta_record()])
            for slot in (START, at(days=1))
        ],
    )
    assert run("stream", "hot_silver") == 0
    assert run("hand-over", "2026-03-02") == 0
    assert collect_sorted_rows(HotSilver(spark, lake).unified(), "tier") == [
        ("cold",),
        ("hot",),
    ]
    with pytest.raises(SystemExit, match="needs --tables"):
        run("stream", "full_alerts")


def test_query_command_prints_or_writes_results(spark, awkward_dir, lake, capsys):
    command = ["query", "carpark_directory", "--tables", awkward_dir]
    assert main(command, spark) == 0 and "never free" in capsys.readouterr().out
    assert main([*command, "--output", lake], spark) == 0
    assert spark.read.parquet(lake).count() == 17


def test_every_query_is_documented():
    guide = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text()
    sections = guide[guide.index("\n## ") :]
    assert sorted(re.findall(r"^\| `(\w+)` \|", sections, re.MULTILINE)) == sorted(
        QUERIES
    )
