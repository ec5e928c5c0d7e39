"""Query plans for occupancy patterns by hour of week and area, and for week-over-week trends."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lotlake.gold import capacity, regions, variability, week
from lotlake.gold.incremental import IncrementalWeeklyStats
from lotlake.gold.marts import GoldMarts
from lotlake.plans import common_sql as sql
from lotlake.plans.inputs import create_lake, read_weekly_profile, read_availability
from lotlake.schemas import SERIES_KEYS
from lotlake.sources.tables import read_silver

BACKLOG_UNTIL = datetime(2025, 12, 28, tzinfo=UTC)


def gold_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity, availability and occupancy for each silver row, imputing capacity where the feed has none."""
    return capacity.with_occupancy(read_silver(spark, data_dir)).select(
        *SERIES_KEYS,
        "snapshot_timestamp",
        "lots_available",
        "capacity",
        "capacity_source",
        "availability",
        "occupancy",
    )


GOLD_OCCUPANCY_SQL = f"""WITH {sql.RATED}
SELECT carpark_id, lot_type, snapshot_timestamp, lots_available, capacity,
    CASE WHEN total_lots IS NOT NULL THEN 'reported'
        WHEN count(total_lots) OVER (PARTITION BY carpark_id, lot_type) > 0 THEN 'series_total'
        ELSE 'series_peak' END AS capacity_source,
    CASE WHEN capacity > 0 THEN greatest(0, least(1, lots_available / capacity)) END AS availability,
    1 - availability AS occupancy
FROM capacities"""


def capacity_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate peak available lots as a capacity estimate for series with a reported capacity."""
    return capacity.evaluate_capacity_estimates(read_silver(spark, data_dir))


CAPACITY_ESTIMATE_ERROR_SQL = """
SELECT carpark_id, lot_type, count(*) AS n, max(total_lots) AS reported, max(lots_available) AS peak,
    quantile_cont(lots_available::DOUBLE, 0.99) AS p99, peak / reported AS peak_ratio, p99 / reported AS p99_ratio,
    count(DISTINCT total_lots) > 1 AS resized
FROM silver_history GROUP BY carpark_id, lot_type HAVING reported > 0"""


def gold_typical_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carpark's occupancy statistics by weekday and hour."""
    return week.typical_week(read_availability(spark, data_dir))


GOLD_TYPICAL_WEEK_SQL = f"""WITH {sql.RATED}
SELECT carpark_id, weekday, hour, count(*) AS n, avg(occupancy) AS mean_occupancy, min(occupancy) AS min_occupancy,
    max(occupancy) AS max_occupancy, quantile_cont(occupancy, 0.5) AS p50_occupancy,
    quantile_cont(occupancy, 0.95) AS p95_occupancy
FROM (SELECT *, 1 - availability AS occupancy FROM rated) GROUP BY ALL"""


def gold_always_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of the week in which each carpark is usually full."""
    return week.always_full(read_weekly_profile(spark, data_dir))


GOLD_ALWAYS_FULL_SQL = f"""WITH {sql.RATED}
SELECT carpark_id, weekday, hour, n, full_rows, full_rows / n AS full_share, mean_availability
FROM cells WHERE usually_full"""


def avoid_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive hours in which a carpark is usually full into weekly time windows."""
    return week.periods_to_avoid(read_weekly_profile(spark, data_dir))


AVOID_WINDOWS_SQL = f"""WITH RECURSIVE {sql.RATED},
bad AS (SELECT carpark_id, (weekday - 1) * 24 + hour AS cell, n, full_rows FROM cells WHERE usually_full),
walk AS (
    SELECT *, cell AS start FROM bad b
    WHERE NOT EXISTS (FROM bad p WHERE p.carpark_id = b.carpark_id AND (p.cell + 1) % 168 = b.cell)
        OR cell = 0 AND carpark_id IN (SELECT carpark_id FROM bad GROUP BY ALL HAVING count(*) = 168)
    UNION ALL
    SELECT b.*, w.start FROM walk w
    JOIN bad b ON b.carpark_id = w.carpark_id AND b.cell = (w.cell + 1) % 168 AND b.cell <> w.start)
SELECT carpark_id, start // 24 + 1 AS start_weekday, start % 24 AS start_hour, count(*)::INT AS hours,
    sum(full_rows) / sum(n) AS full_share
FROM walk GROUP BY carpark_id, start"""


def best_and_worst_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with the highest and lowest mean availability for each carpark and weekday."""
    return week.daily_extremes(read_weekly_profile(spark, data_dir))


BEST_AND_WORST_HOURS_SQL = f"""WITH {sql.RATED}
SELECT carpark_id, weekday, count(*) AS hours,
    first(hour ORDER BY level DESC, hour) AS best_hour,
    first(mean_availability ORDER BY level DESC, hour) AS best_availability,
    first(hour ORDER BY level, hour) AS worst_hour, first(mean_availability ORDER BY level, hour) AS worst_availability
FROM (SELECT *, round(mean_availability, 9) AS level FROM cells WHERE n >= 12) GROUP BY ALL"""


def gold_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carparks by availability variance, from most volatile to most predictable."""
    return variability.volatility(read_weekly_profile(spark, data_dir))


GOLD_VOLATILITY_SQL = f"""WITH {sql.RATED},
spread AS (
    SELECT carpark_id, count(*) AS n, avg(availability) AS mean_availability,
        if(var_pop(availability) < 1e-12, 0, var_pop(availability)) AS variance,
        if(var_pop(availability) < 1e-12, 0, stddev_samp(availability)) AS stddev
    FROM rated GROUP BY carpark_id HAVING n >= 30)
SELECT *, stddev / nullif(mean_availability, 0) AS cv,
    row_number() OVER (ORDER BY round(variance, 9) DESC, carpark_id) AS volatile_rank,
    row_number() OVER (ORDER BY round(variance, 9), carpark_id) AS predictable_rank
FROM spread"""


def weekly_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each carpark's availability variance not explained by weekly seasonality."""
    return variability.predictability(read_weekly_profile(spark, data_dir))


WEEKLY_PREDICTABILITY_SQL = f"""WITH {sql.RATED}
SELECT carpark_id, count(*) AS n, count(DISTINCT (weekday, hour)) AS cells,
    if(var_pop(availability) < 1e-12, 0, var_pop(availability)) AS variance,
    if(avg(squared) < 1e-12, 0, avg(squared)) AS residual_variance,
    residual_variance / nullif(variance, 0) AS unexplained_share
FROM (SELECT *, pow(availability - avg(availability) OVER (PARTITION BY carpark_id, weekday, hour), 2) AS squared
      FROM rated)
GROUP BY carpark_id HAVING n >= 30"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each carpark's mean availability."""
    return variability.week_over_week(read_availability(spark, data_dir))


WEEKLY_TREND_SQL = f"""WITH {sql.RATED},
weeks AS (
    SELECT carpark_id, date_trunc('week', local_time)::DATE AS week_start, count(*) AS n,
        avg(availability) AS mean_availability, avg(is_full::INT) AS full_share
    FROM rated GROUP BY ALL)
SELECT w.*,
    if(abs(w.mean_availability - p.mean_availability) < 1e-9, 0, w.mean_availability - p.mean_availability) AS change
FROM weeks w LEFT JOIN weeks p ON p.carpark_id = w.carpark_id AND p.week_start = w.week_start - 7"""


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in a carpark's hourly availability relative to the same weekday and hour in other weeks."""
    return variability.outlying_hours(read_availability(spark, data_dir))


UNUSUAL_HOURS_SQL = f"""WITH {sql.RATED},
hours AS (
    SELECT carpark_id, {sql.floor_timestamp("snapshot_timestamp", 3600)} AS hour_start, weekday, hour,
        avg(availability) AS observed
    FROM rated GROUP BY ALL)
SELECT carpark_id, h.hour_start, h.observed, median(p.observed) AS expected, count(*) AS peers,
    if(h.observed < expected, 'fuller', 'emptier') AS direction
FROM hours h JOIN hours p USING (carpark_id, weekday, hour) WHERE p.hour_start <> h.hour_start
GROUP BY carpark_id, h.hour_start, h.observed HAVING peers >= 2 AND abs(round(h.observed - expected, 9)) > 0.2"""


def area_occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up availability by agency, area and local day, with subtotals and a grand total."""
    return regions.build_area_rollup(read_availability(spark, data_dir))


AREA_OCCUPANCY_ROLLUP_SQL = f"""WITH {sql.RATED},
named AS (
    SELECT * EXCLUDE (area), local_time::DATE AS day,
        translate(trim(coalesce(area, ''), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS area
    FROM rated)
SELECT CASE grouping(agency, area, day) WHEN 0 THEN 'day' WHEN 1 THEN 'area'
    WHEN 3 THEN 'agency' ELSE 'total' END AS level,
    agency, area, day, count(*) AS n, count(DISTINCT carpark_id) AS carparks, avg(availability) AS mean_availability,
    avg(is_full::INT) AS full_share
FROM named GROUP BY ROLLUP (agency, area, day) HAVING n > 0"""


def availability_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean availability on a roughly 1 km grid for each hour of the week."""
    return regions.build_heatmap(read_availability(spark, data_dir))


AVAILABILITY_HEATMAP_SQL = f"""WITH {sql.RATED}
SELECT floor(location_latitude * 100)::INT AS grid_row, floor(location_longitude * 100)::INT AS grid_col, weekday, hour,
    count(*) AS n, count(DISTINCT carpark_id) AS carparks, avg(availability) AS mean_availability,
    avg(is_full::INT) AS full_share
FROM rated WHERE {sql.has_valid_coordinates("location")} GROUP BY ALL"""


def approx_occupancy_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate occupancy percentiles for each agency and hour of the week."""
    return regions.compute_occupancy_percentiles(read_availability(spark, data_dir))


def approx_distinct_carparks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct carpark counts from stored daily sketches."""
    sketches = regions.CarparkSketches(spark, create_lake(spark))
    sketches.update(read_silver(spark, data_dir))
    return sketches.estimates()


def gold_publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold marts and return a per-carpark summary of them."""
    marts = GoldMarts(spark, create_lake(spark))
    marts.publish(read_silver(spark, data_dir))
    return marts.summary()


GOLD_PUBLISH_MARTS_SQL = f"""WITH {sql.RATED}, {sql.PLACES},
overall AS (
    SELECT carpark_id, count(*) AS n, avg(availability) AS mean_availability,
        if(var_pop(availability) < 1e-12, 0, var_pop(availability)) AS variance
    FROM rated GROUP BY ALL),
weekly AS (SELECT carpark_id, count(*) AS week_cells, count(*) FILTER (usually_full) AS full_cells FROM cells
    GROUP BY ALL)
FROM overall JOIN weekly USING (carpark_id) LEFT JOIN places USING (carpark_id)"""


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, backlog_until: datetime = BACKLOG_UNTIL
) -> DataFrame:
    """Initialise the weekly statistics table from the backlog, then merge each later load incrementally."""
    weekly_stats = IncrementalWeeklyStats(spark, create_lake(spark))
    weekly_stats.add_loads(read_silver(spark, data_dir), backlog_until)
    return weekly_stats.read()


GOLD_INCREMENTAL_REFRESH_SQL = f"""
SELECT carpark_id, lot_type, isodow({sql.to_local_time("snapshot_timestamp")})::INT AS weekday,
    hour({sql.to_local_time("snapshot_timestamp")})::INT AS hour, count(*) AS n, avg(lots_available) AS mean_lots,
    min(lots_available) AS min_lots, max(lots_available) AS max_lots,
    if(var_pop(lots_available) < 1e-9, 0, var_pop(lots_available)) AS variance_lots,
    max(ingestion_timestamp) AS last_load
FROM silver_history GROUP BY ALL"""
