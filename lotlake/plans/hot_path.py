"""Run each streaming job over all available input. The SQL defines the batch result that the job must match."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.functions.clock import MINUTE
from lotlake.plans import common_sql as sql
from lotlake.plans.inputs import create_lake
from lotlake.plans.landing import FEEDS_TO_SILVER_SQL, LTA_POLL_TO_BRONZE_SQL
from lotlake.plans.places import GOLD_TRIP_RECOMMENDATIONS_SQL
from lotlake.sources.bronze_stores import ObjectTable
from lotlake.sources.tables import read_silver, stream_table
from lotlake.streaming.alerts import FullAlerts
from lotlake.streaming.chain import catch_up_pipeline
from lotlake.streaming.current_state import LatestState, LiveEta
from lotlake.streaming.hot_silver import HotSilver
from lotlake.streaming.hourly import HourlyAvailability
from lotlake.streaming.landing import LtaLandingJob
from lotlake.streaming.sessions import FeedSessions
from lotlake.streaming.trip_answers import TripRecommendations

# Allowed lateness after a file's slot. Files that land later are left to the daily batch build.
ON_TIME_SECONDS = 20 * MINUTE

_ON_TIME = "landed_at <= snapshot_timestamp + INTERVAL 20 MINUTE"


def hot_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land LTA snapshots from a stream of pages that may include late arrivals and duplicates."""
    landed_df = LtaLandingJob(spark, create_lake(spark)).catch_up(
        stream_table(spark, data_dir, "lta_pages")
    )
    return landed_df.drop("poll_end", "folder")


HOT_BRONZE_LANDING_SQL = (
    f"SELECT * EXCLUDE (poll_end, folder) FROM ({LTA_POLL_TO_BRONZE_SQL})"
)


def hot_feeds_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both poller logs through bronze and silver, and maintain each carpark's state."""
    log_streams = (
        stream_table(spark, data_dir, name) for name in ("lta_pages", "hdb_responses")
    )
    return catch_up_pipeline(spark, create_lake(spark), *log_streams)


HOT_FEEDS_TO_STATE_SQL = f"""
SELECT carpark_id, lot_type, as_of, min(lots_available) FILTER (snapshot_timestamp = as_of) AS lots_available,
    max(total_lots) FILTER (snapshot_timestamp = as_of) AS total_lots, count(*) AS row_count,
    count(total_lots) AS matched_rows, sum(lots_available)::BIGINT AS lots_sum
FROM (SELECT *, max(snapshot_timestamp) OVER (PARTITION BY carpark_id, lot_type) AS as_of FROM ({FEEDS_TO_SILVER_SQL}))
GROUP BY carpark_id, lot_type, as_of"""


def hot_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into silver as their snapshots land."""
    return HotSilver(spark, create_lake(spark), ON_TIME_SECONDS).catch_up(
        ObjectTable(spark, data_dir).stream()
    )


# Excludes ingestion_timestamp, which is set at write time.
HOT_SILVER_STREAM_SQL = (
    f"WITH {sql.bronze(_ON_TIME)} SELECT * EXCLUDE (day) FROM merged"
)


def hot_to_cold_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily build for all but the latest day while the stream runs; return the unified hot and cold view."""
    bronze = ObjectTable(spark, data_dir)
    job = HotSilver(spark, create_lake(spark), ON_TIME_SECONDS)
    query = job.start(bronze.stream())
    try:
        job.hand_over(bronze, bronze.days()[:-1])
        query.awaitTermination()
    finally:
        query.stop()
    job.retire()
    return job.unified()


# Excludes ingestion_timestamp, which is set at write time.
HOT_TO_COLD_HANDOVER_SQL = f"""WITH {sql.bronze(f"day < (SELECT max(day) FROM files) OR {_ON_TIME}")}
SELECT *, if(day < (SELECT max(day) FROM files), 'cold', 'hot') AS tier FROM merged"""


def hot_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each carpark's latest available lots and capacity as snapshots arrive."""
    return LatestState(spark, create_lake(spark)).catch_up(
        ObjectTable(spark, data_dir).stream()
    )


HOT_LATEST_STATE_SQL = f"""WITH {sql.bronze()},
free AS (
    SELECT DISTINCT ON (carpark_id, lot_type) carpark_id, lot_type, snapshot_timestamp AS as_of, lots_available,
        object_key AS source_filepath
    FROM lta ORDER BY snapshot_timestamp DESC, object_key DESC, position DESC),
sizes AS (
    SELECT DISTINCT ON (carpark_id, lot_type) carpark_id, lot_type, total_lots, snapshot_timestamp AS capacity_as_of
    FROM hdb ORDER BY snapshot_timestamp DESC, object_key DESC, position DESC, entry_position DESC)
FROM free LEFT JOIN sizes USING (carpark_id, lot_type)"""


def hot_fill_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each carpark will be 95% full from streaming snapshots and historical fill rates."""
    job = LiveEta(spark, create_lake(spark))
    job.learn(read_silver(spark, data_dir))
    return job.catch_up(ObjectTable(spark, data_dir).stream())


HOT_FILL_ETA_SQL = f"""WITH {sql.bronze()}, {sql.READINGS},
sizes AS (SELECT carpark_id, lot_type, coalesce(max(reported), max(peak)) AS capacity FROM slots GROUP BY ALL),
rates AS (SELECT carpark_id, lot_type, avg(rate) AS rate FROM readings GROUP BY ALL),
live AS (
    SELECT *, lag(lots) OVER in_time AS previous_lots
    FROM (SELECT carpark_id, lot_type, snapshot_timestamp AS as_of, avg(lots_available) AS lots FROM lta GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY carpark_id, lot_type ORDER BY as_of) QUALIFY lead(as_of) OVER in_time IS NULL)
SELECT *,
    CASE WHEN capacity > 0 AND 20 * lots <= capacity THEN 0
        WHEN capacity > 0 AND lots < previous_lots THEN (lots - 0.05 * capacity) / rate END AS eta_hours
FROM live LEFT JOIN sizes USING (carpark_id, lot_type) LEFT JOIN rates USING (carpark_id, lot_type)"""


def hot_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly aggregates of available lots per carpark as silver rows stream in."""
    job = HourlyAvailability(spark, create_lake(spark))
    return job.catch_up(stream_table(spark, data_dir, "silver_history"))


HOT_HOURLY_AVAILABILITY_SQL = f"""
SELECT carpark_id, lot_type, {sql.floor_timestamp("snapshot_timestamp", 3600)} AS hour_start, count(*) AS n,
    avg(lots_available) AS mean_lots, min(lots_available) AS min_lots, max(lots_available) AS max_lots,
    first(lots_available ORDER BY snapshot_timestamp DESC, lots_available) AS last_lots, max(total_lots) AS total_lots
FROM silver_history GROUP BY ALL"""


def hot_full_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a carpark becomes 95% full, and another when occupancy falls back below 90%."""
    return FullAlerts(spark, create_lake(spark)).catch_up(
        stream_table(spark, data_dir, "silver_history")
    )


HOT_FULL_ALERTS_SQL = """WITH
counted AS (
    SELECT carpark_id, lot_type, snapshot_timestamp, min(lots_available) AS lots_available,
        max(total_lots) AS total_lots
    FROM silver_history WHERE total_lots > 0 GROUP BY ALL),
states AS (
    SELECT *, coalesce(last_value(CASE WHEN 20 * lots_available::BIGINT <= total_lots THEN 'full'
            WHEN 10 * lots_available::BIGINT > total_lots THEN 'open' END IGNORE NULLS)
        OVER (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp), 'open') AS event
    FROM counted)
SELECT carpark_id, lot_type, snapshot_timestamp, event, lots_available, total_lots FROM states
QUALIFY event <> lag(event, 1, 'open') OVER (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp)"""


def hot_trip_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the nearby carpark with the highest mean availability, once per incoming trip request."""
    job = TripRecommendations(spark, create_lake(spark))
    job.learn(read_silver(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "trip_requests"))


HOT_TRIP_ANSWERS_SQL = f"""
SELECT trip_id, carpark_id, distance_km, mean_availability
FROM (SELECT DISTINCT trip_id FROM trip_requests)
LEFT JOIN (FROM ({GOLD_TRIP_RECOMMENDATIONS_SQL}) WHERE rank = 1) USING (trip_id)"""


def hot_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize file arrivals per zone and feed, reporting the inactivity gap after each session."""
    return FeedSessions(spark, create_lake(spark)).catch_up(
        ObjectTable(spark, data_dir).stream()
    )


HOT_FEED_SESSIONS_SQL = f"""WITH {sql.FILES},
waits AS (
    SELECT zone_id, source, landed_at,
        {sql.seconds_between("lag(landed_at) OVER (PARTITION BY zone_id, source ORDER BY landed_at)", "landed_at")} AS waited
    FROM files),
sessions AS (
    SELECT zone_id, source, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS files
    FROM (SELECT *, count(*) FILTER (waited >= 1500) OVER (PARTITION BY zone_id, source ORDER BY landed_at) AS breaks
          FROM waits)
    GROUP BY zone_id, source, breaks),
followed AS (
    SELECT *, lead(first_landed) OVER (PARTITION BY zone_id, source ORDER BY first_landed) AS resumed FROM sessions)
SELECT * EXCLUDE (resumed), floor({sql.seconds_between("last_landed", "resumed")})::BIGINT AS silent_seconds FROM followed"""
