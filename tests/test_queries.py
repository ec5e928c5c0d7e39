"""Tests comparing each catalog query with its independently written SQL equivalent."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest

from lotlake.plans.catalog import QUERIES, get_equivalent_sql
from lotlake.schemas import INPUT_TABLES
from tests.builders import add_parquet_file
from tests.compare import assert_same_rows, get_physical_plan, run_sql

WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]

# The main jobs and the five analytical queries, which are also checked on the sample data.
MAIN_QUERIES = [
    "feeds_to_silver",
    "silver_daily_build",
    "silver_build_with_quarantine",
    "gold_trip_recommendations",
    "gold_typical_week",
    "gold_eta_95",
    "gold_volatility",
    "gold_always_full",
    "hot_silver_stream",
]

# These queries branch on a metric or lookup computed up front, so empty input takes a different code path.
QUERIES_WITH_METRICS = [
    "feeds_to_silver",
    "silver_scheduled_backfill",
    "bronze_day_compaction",
    "bronze_migration_cutover",
    "hot_feeds_to_state",
    "silver_late_file_repair",
    "silver_upsert_readings",
    "silver_schema_check",
    "bronze_missing_slots",
    "gold_publish_marts",
    "gold_incremental_refresh",
    "walkable_carpark_groups",
    "hot_to_cold_handover",
    "hot_hourly_availability",
    "hot_full_alerts",
    "hot_trip_answers",
]

# Columns generated at run time, which the reference SQL cannot reproduce.
RUN_METADATA_COLUMNS = {"ingestion_timestamp", "source_filepath"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        add_parquet_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def runs(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected tests' queries concurrently, since planning dominates the run time of small queries."""

    def run_query(name: str, data_dir: str) -> tuple:
        result_df = QUERIES[name](spark, data_dir)
        sql = get_equivalent_sql(name)
        return result_df, result_df.toArrow(), sql and run_sql(sql, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }


@pytest.mark.parametrize(
    ("name", "tables"),
    [*product(WITH_SQL, ["awkward_dir"]), *product(MAIN_QUERIES, ["sample_dir"])],
)
def test_matches_sql(runs, name, tables):
    result_df, actual, expected = runs[name, tables].result()
    ignored_columns = RUN_METADATA_COLUMNS & set(actual.column_names) - set(
        expected.column_names
    )
    assert actual.num_rows > 0 and all(
        actual[column].null_count == 0 for column in ignored_columns
    )
    assert_same_rows(actual, expected, ignore=ignored_columns)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    ("name", "tables"), [*product(QUERIES_WITH_METRICS, ["empty_dir"])]
)
def test_handles_empty_input_tables(runs, name, tables):
    _, actual, _ = runs[name, tables].result()
    if name == "silver_schema_check":
        assert (
            actual["violations"].to_pylist()
            == actual["carparks"].to_pylist()
            == [0] * 11
        )
    else:
        assert actual.num_rows == 0
