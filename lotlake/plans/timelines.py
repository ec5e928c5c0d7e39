"""Query plans for time series analysis and time-to-full estimates."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.gold import carparks, filling, timelines
from lotlake.plans import common_sql as sql
from lotlake.plans.inputs import HOLDOUT_START
from lotlake.sources.tables import read_silver, read_table


def gold_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carpark's fill rate by hour of day."""
    return filling.fill_rates(read_silver(spark, data_dir))


GOLD_FILL_RATE_SQL = f"""WITH {sql.READINGS}
SELECT carpark_id, lot_type, hour, count(*) AS steps, avg(rate) AS fill_rate, any_value(overall) AS overall_rate
FROM (SELECT *, avg(rate) OVER (PARTITION BY carpark_id, lot_type) AS overall FROM readings)
WHERE rate IS NOT NULL GROUP BY ALL"""


def gold_eta_95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to 95% occupancy for each carpark that is currently filling."""
    return filling.current_eta(read_silver(spark, data_dir))


GOLD_ETA_95_SQL = f"""WITH {sql.READINGS}
SELECT carpark_id, lot_type, snapshot_timestamp AS as_of, lots, capacity,
    CASE WHEN capacity <= 0 THEN 'no_capacity' WHEN is_full THEN 'full' WHEN change < 0 THEN 'filling'
        ELSE 'not_filling' END AS status,
    CASE status WHEN 'full' THEN 0 WHEN 'filling' THEN (lots - 0.05 * capacity) / usual END AS eta_hours
FROM (SELECT *, avg(rate) OVER (PARTITION BY carpark_id, lot_type, hour) AS usual FROM readings)
WHERE next_at IS NULL"""


def gold_eta_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carpark's state and estimated time to 95% occupancy as of each lookup."""
    return filling.eta_at_lookup(
        read_table(spark, data_dir, "carpark_lookups"), read_silver(spark, data_dir)
    )


GOLD_ETA_AT_LOOKUP_SQL = f"""WITH {sql.READINGS},
states AS (SELECT *, avg(rate) OVER (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp) AS so_far
    FROM readings)
SELECT lookup_id, snapshot_timestamp AS as_of, lots, capacity,
    CASE WHEN is_full THEN 0 WHEN capacity > 0 AND change < 0 THEN (lots - 0.05 * capacity) / so_far END AS eta_hours
FROM carpark_lookups l ASOF LEFT JOIN states s
    ON s.carpark_id = l.carpark_id AND s.lot_type = l.lot_type AND l.asked_at >= s.snapshot_timestamp"""


def eta_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest time-to-full estimates against actuals, using only fill rates from before the holdout period."""
    return filling.backtest_eta(read_silver(spark, data_dir), HOLDOUT_START)


ETA_BACKTEST_SQL = f"""WITH {sql.READINGS},
rates AS (
    SELECT carpark_id, lot_type, avg(rate) AS usual
    FROM readings WHERE snapshot_timestamp < '{HOLDOUT_START}' AND change < 0 GROUP BY ALL),
cases AS (
    SELECT r.carpark_id, r.lot_type, (r.lots - 0.05 * r.capacity) / usual AS predicted,
        {sql.seconds_between("r.snapshot_timestamp", "f.snapshot_timestamp")} / 3600 AS actual
    FROM readings r JOIN rates USING (carpark_id, lot_type)
    ASOF LEFT JOIN (FROM readings WHERE is_full) f
        ON f.carpark_id = r.carpark_id AND f.lot_type = r.lot_type AND r.snapshot_timestamp < f.snapshot_timestamp
    WHERE r.snapshot_timestamp >= '{HOLDOUT_START}' AND r.change < 0 AND r.capacity > 0 AND NOT r.is_full)
SELECT carpark_id, lot_type, count(*) AS cases, count(*) FILTER (actual <= 6) AS reached,
    avg(predicted) FILTER (actual <= 6) AS mean_predicted_hours, avg(actual) FILTER (actual <= 6) AS mean_actual_hours,
    avg(abs(predicted - actual)) FILTER (actual <= 6) AS mean_abs_error
FROM cases GROUP BY ALL"""


def smoothed_fill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carpark's smoothed available lot count and its trend per hour."""
    return filling.smoothed_trend(read_silver(spark, data_dir))


def carpark_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each carpark's name, area and capacity."""
    return carparks.attribute_history(read_silver(spark, data_dir))


CARPARK_ATTRIBUTE_HISTORY_SQL = """WITH
reports AS (
    SELECT carpark_id, lot_type, snapshot_timestamp AS valid_from, max(nullif(development, '')) AS development,
        max(nullif(area, '')) AS area, max(total_lots) AS total_lots
    FROM silver_history GROUP BY ALL),
states AS (
    SELECT carpark_id, lot_type, valid_from, {
        development: last_value(development IGNORE NULLS) OVER in_time,
        area: last_value(area IGNORE NULLS) OVER in_time,
        total_lots: last_value(total_lots IGNORE NULLS) OVER in_time} AS state
    FROM reports WINDOW in_time AS (PARTITION BY carpark_id, lot_type ORDER BY valid_from)),
versions AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY carpark_id, lot_type ORDER BY valid_from))
SELECT carpark_id, lot_type, (row_number() OVER in_time)::INT AS version, valid_from,
    lead(valid_from) OVER in_time AS valid_to, state.*
FROM versions WINDOW in_time AS (PARTITION BY carpark_id, lot_type ORDER BY valid_from)"""


def regular_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each carpark's lot counts to ten-minute intervals, linearly interpolating short gaps."""
    return timelines.regular_grid(read_silver(spark, data_dir))


REGULAR_SERIES_FILL_SQL = """WITH
observed AS (
    SELECT carpark_id, lot_type, floor(epoch(snapshot_timestamp) / 600)::BIGINT AS tick, avg(lots_available) AS lots
    FROM silver_history GROUP BY ALL),
spans AS (
    SELECT *, lead(tick) OVER in_time AS next_tick, lead(lots) OVER in_time AS next_lots
    FROM observed WINDOW in_time AS (PARTITION BY carpark_id, lot_type ORDER BY tick))
SELECT carpark_id, lot_type, to_timestamp(tick * 600) AS slot, lots, false AS filled FROM observed
UNION ALL
SELECT carpark_id, lot_type, to_timestamp(added * 600),
    lots + (next_lots - lots) * (added - tick) / (next_tick - tick), true
FROM (SELECT *, unnest(range(tick + 1, next_tick)) AS added FROM spans WHERE next_tick - tick <= 6)"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each carpark's reporting gaps, distinguishing them from feed-wide outages."""
    return timelines.silences(read_silver(spark, data_dir))


REPORTING_GAPS_SQL = f"""WITH
feed AS (SELECT DISTINCT snapshot_timestamp AS moment FROM silver_history),
spans AS (
    SELECT carpark_id, snapshot_timestamp AS last_before,
        lead(snapshot_timestamp) OVER (PARTITION BY carpark_id ORDER BY snapshot_timestamp) AS first_after
    FROM silver_history)
SELECT *, floor({sql.seconds_between("last_before", "first_after")} / 60)::BIGINT AS minutes,
    (SELECT count(*) FROM feed WHERE moment > last_before AND moment < first_after) AS feed_slots
FROM spans WHERE {sql.seconds_between("last_before", "first_after")} > 1800"""


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counters that reported the same positive value for at least six hours."""
    return timelines.stuck_runs(read_silver(spark, data_dir))


STUCK_COUNTERS_SQL = f"""WITH {sql.READINGS}
SELECT carpark_id, lot_type, min(snapshot_timestamp) AS run_start, max(snapshot_timestamp) AS run_end,
    count(*) AS readings, lots, bool_or(next_at IS NULL) AS ongoing
FROM (SELECT *, number - row_number() OVER (PARTITION BY carpark_id, lot_type, lots ORDER BY number) AS run
    FROM readings)
WHERE lots > 0 GROUP BY carpark_id, lot_type, lots, run
HAVING count(*) >= 24 AND {sql.seconds_between("run_start", "run_end")} >= 6 * 3600"""


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carpark's daily peak occupancy time and lower bounds on its arrivals and departures."""
    return timelines.daily_traffic(read_silver(spark, data_dir))


DAILY_PEAKS_SQL = f"""WITH {sql.READINGS}
SELECT carpark_id, lot_type, {sql.to_local_time("snapshot_timestamp")}::DATE AS day, count(*) AS readings,
    min(lots) AS min_lots,
    max(lots) AS max_lots, first(snapshot_timestamp ORDER BY lots, snapshot_timestamp) AS peak_at,
    coalesce(sum(-change) FILTER (change < 0 AND elapsed <= 1800), 0) AS arrivals,
    coalesce(sum(change) FILTER (change > 0 AND elapsed <= 1800), 0) AS departures
FROM readings GROUP BY ALL"""


def full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in which a carpark was full and when lots became available again."""
    return timelines.full_spells(read_silver(spark, data_dir))


FULL_EPISODES_SQL = f"""WITH {sql.READINGS},
numbered AS (
    SELECT *, count(*) FILTER (NOT is_full OR elapsed > 1800)
        OVER (PARTITION BY carpark_id, lot_type ORDER BY number) AS breaks
    FROM readings)
SELECT carpark_id, lot_type, min(snapshot_timestamp) AS episode_start, max(snapshot_timestamp) AS episode_end,
    count(*) AS readings, min(lots) AS min_lots,
    last(CASE WHEN {sql.seconds_between("snapshot_timestamp", "next_at")} <= 1800 THEN next_at END ORDER BY number) AS freed_at
FROM numbered WHERE is_full GROUP BY carpark_id, lot_type, breaks"""


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour statistics of available lots, plus the value one week earlier."""
    return timelines.moving_averages(read_silver(spark, data_dir))


ROLLING_AVAILABILITY_SQL = f"""WITH {sql.READINGS}
SELECT carpark_id, lot_type, snapshot_timestamp, lots, count(*) OVER past_hour AS readings_1h,
    avg(lots) OVER past_hour AS mean_1h, avg(lots) OVER past_day AS mean_24h, min(lots) OVER past_day AS min_24h,
    (SELECT p.lots FROM slots p WHERE p.carpark_id = s.carpark_id AND p.lot_type = s.lot_type
        AND p.snapshot_timestamp = s.snapshot_timestamp - INTERVAL 168 HOUR) AS lots_week_ago
FROM slots s
WINDOW past_hour AS (PARTITION BY carpark_id, lot_type ORDER BY epoch_us(snapshot_timestamp)
    RANGE 3599999999 PRECEDING),
    past_day AS (PARTITION BY carpark_id, lot_type ORDER BY epoch_us(snapshot_timestamp) RANGE 86399999999 PRECEDING)"""
