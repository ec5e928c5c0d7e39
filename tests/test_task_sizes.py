"""Task count scales with input size while task size stays bounded, regardless of the session's shuffle settings."""

import re

import pytest
from lotlake.models import fullness
from lotlake.operators.sizing import estimate_aggregation_partitions
from tests.builders import at, make_df, silver_row
from tests.compare import assert_same_rows, get_physical_plan

CARPARKS, HOURS, TASKS = 120, 6, 12


@pytest.fixture
def silver(spark, configured):
    configured({"spark.lotlake.rowsPerTask": CARPARKS * HOURS // TASKS})
    rows = [
        silver_row(f"{n}", at(hours=hour), 50 - hour, 60)
        for n in range(CARPARKS)
        for hour in range(HOURS)
    ]
    return make_df(spark, "silver_history", rows)


def get_shuffle_partitioning(df) -> list[tuple[list[str], int]]:
    matches = re.findall(r"hashpartitioning\((.*), (\d+)\)", get_physical_plan(df))
    return [
        (re.findall(r"(\w+)#", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]


def assert_task_sizes(df, expected_row_count: int) -> None:
    assert [num_partitions for _, num_partitions in get_shuffle_partitioning(df)] == [
        TASKS,
        TASKS,
    ]
    assert len(df.collect()) == expected_row_count


@pytest.mark.parametrize(
    ("million_groups", "tasks"), [(20, 120), (150, 200), (500, 500)]
)
def test_aggregation_partitions_are_capped_until_group_count_requires_more(
    spark, million_groups, tasks
):
    num_groups = million_groups * 1_000_000
    assert estimate_aggregation_partitions(spark, 6 * num_groups, num_groups) == tasks


def test_label_readings_sizes_partitions_by_row_count(silver):
    assert_task_sizes(fullness.label_readings(silver), CARPARKS * HOURS)


def test_fullness_training_and_scoring_size_partitions_by_row_count(
    spark, silver, lake, configured
):
    num_cells = CARPARKS * 2 * 144
    configured({"spark.lotlake.rowsPerTask": num_cells // TASKS})
    model = fullness.FullnessModel(spark, lake)
    model.train(silver, at(hours=3))
    assert (
        model.parameters.read().count(),
        len(model.parameters.read().inputFiles()),
    ) == (num_cells, TASKS)
    scored_df = model.backtest(silver, at(hours=3))
    assert [
        num_partitions
        for keys, num_partitions in get_shuffle_partitioning(scored_df)
        if "step" in keys
    ] == [TASKS + 1] * 2
    assert_same_rows(scored_df, model.predict(scored_df.drop("probability")))
