"""Tests comparing sketch estimates with exact results and validating models on held-out data."""

from datetime import timedelta
from math import ceil, floor, pi, sin

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from lotlake.gold.capacity import get_availability_rows
from lotlake.models.capacity import estimate_capacities
from lotlake.models.fullness import FullnessModel
from lotlake.models.profiles import cluster_profiles, build_availability_profiles
from lotlake.plans import common_sql, timelines, weekly_patterns
from lotlake.plans.inputs import read_availability
from lotlake.schemas import SERIES_KEYS
from lotlake.session import checkpoint
from lotlake.sources.tables import read_silver
from tests.builders import START, at, make_df, collect_sorted_rows, silver_row
from tests.compare import assert_same_rows, run_sql

READING_KEY_COLUMNS = [*SERIES_KEYS, "snapshot_timestamp"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_expected_profiles(data_dir: str) -> pd.DataFrame:
    query = f"""WITH {common_sql.RATED}
    SELECT carpark_id, hour + if(weekday > 5, 24, 0) AS step, availability FROM rated"""
    availability_pdf = run_sql(query, data_dir).to_pandas()
    means = availability_pdf.pivot_table("availability", "step", "carpark_id").reindex(
        range(48)
    )
    return means.fillna(availability_pdf.groupby("carpark_id")["availability"].mean()).T


def perturb_counts_after(silver_df, cutoff):
    """Overwrite ``lots_available`` with a fixed value for snapshots at or after ``cutoff``."""
    at_or_after_cutoff = col("snapshot_timestamp") >= cutoff
    return silver_df.withColumn(
        "lots_available",
        when(at_or_after_cutoff, 12345).otherwise(col("lots_available")),
    )


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    query = f"WITH {common_sql.RATED} SELECT agency, weekday, hour, list(1 - availability) FROM rated GROUP BY ALL"
    exact = {
        row[:3]: sorted(row[3])
        for row in zip(*run_sql(query, data_dir).to_pydict().values())
    }
    estimates = weekly_patterns.approx_occupancy_percentiles(spark, data_dir).collect()
    assert {row[:3]: row.n for row in estimates} == {
        key: len(values) for key, values in exact.items()
    }
    for row in estimates:
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.95, row.p95)):
            min_rank = max(1, floor((quantile - 0.01) * row.n))
            max_rank = min(row.n, ceil((quantile + 0.01) * row.n) + 1)
            assert (
                exact[row[:3]][min_rank - 1] <= estimate <= exact[row[:3]][max_rank - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""
    WITH seen AS (
        SELECT DISTINCT agency, {common_sql.to_local_time("snapshot_timestamp")}::DATE AS day, carpark_id FROM silver_history)
    SELECT agency, today, count(DISTINCT carpark_id) FILTER (day = today) AS one,
        count(DISTINCT carpark_id) FILTER (day > today - 7) AS week, count(DISTINCT carpark_id) AS ever
    FROM (SELECT DISTINCT agency, day AS today FROM seen) JOIN seen USING (agency) WHERE day <= today GROUP BY ALL"""
    exact = sorted(zip(*run_sql(query, data_dir).to_pydict().values()))
    estimates = collect_sorted_rows(
        weekly_patterns.approx_distinct_carparks(spark, data_dir).drop("row_count")
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        [row[2:] for row in estimates], [row[2:] for row in exact], rtol=0.05
    )


def test_clusters_are_compact_and_centroids_are_written(spark, lake, data_dir):
    profiles = compute_expected_profiles(data_dir)
    assignments_df = cluster_profiles(
        build_availability_profiles(read_availability(spark, data_dir)), lake
    )
    assignments_pdf = (
        assignments_df.toPandas().set_index("carpark_id").loc[profiles.index]
    )
    centroids = profiles.groupby(assignments_pdf["cluster"]).mean()
    centroid_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert set(centroids.index) <= set(range(6))
    np.testing.assert_allclose(
        assignments_pdf["distance"], centroid_distances.min(axis=1), atol=1e-9
    )
    assert (assignments_pdf["distance"] ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(f"{lake}/level=models/profile_clusters"),
        "cluster",
        "mean_profile",
    )
    np.testing.assert_allclose(
        [profile for _, profile in saved_centroids], centroids, atol=1e-9
    )


def test_equal_profiles_share_a_cluster(spark, lake):
    silver_df = make_df(
        spark,
        "silver_history",
        [silver_row(carpark_id, START, 5, 10) for carpark_id in "ABC"],
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    cluster_profiles(
                        build_availability_profiles(get_availability_rows(silver_df)),
                        lake,
                    ),
                    "cluster",
                    "distance",
                )
            )
        )
        == 1
    )


def test_reported_capacity_does_not_leak_into_its_own_estimate(spark, awkward_dir):
    silver_df = read_silver(spark, awkward_dir)
    is_target = col("carpark_id") == "A"
    estimates_df = estimate_capacities(silver_df)
    perturbed_df = estimate_capacities(
        silver_df.withColumn(
            "total_lots", when(is_target, 7777).otherwise(col("total_lots"))
        )
    )
    assert collect_sorted_rows(
        estimates_df.where("estimate BETWEEN 0 AND 1e12"), *SERIES_KEYS
    ) == collect_sorted_rows(silver_df.select(SERIES_KEYS).distinct())
    assert_same_rows(
        perturbed_df.where(is_target),
        estimates_df.where(is_target),
        ignore=["reported"],
    )


def test_smoothed_trend_matches_holt_recurrence(spark, awkward_dir):
    actual = timelines.smoothed_fill_trend(spark, awkward_dir).toArrow()
    query = f"WITH {common_sql.READINGS} SELECT {', '.join(READING_KEY_COLUMNS)}, lots FROM slots"
    assert_same_rows(actual, run_sql(query, awkward_dir), ignore=["level", "trend"])

    current = actual.to_pandas().sort_values(READING_KEY_COLUMNS)
    previous = current.groupby(SERIES_KEYS).shift()
    gap_hours = (current.snapshot_timestamp - previous.snapshot_timestamp) / timedelta(
        hours=1
    )
    level = (
        0.5 * current.lots + 0.5 * (previous.level + gap_hours * previous.trend)
    ).where(gap_hours <= 1, current.lots)
    trend = (0.2 * (level - previous.level) / gap_hours + 0.8 * previous.trend).where(
        gap_hours <= 1, 0.0
    )
    np.testing.assert_allclose(
        [current.level, current.trend], [level, trend], atol=1e-3
    )
