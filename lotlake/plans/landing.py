"""Queries that ingest the poller logs into bronze and audit the polls."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.bronze.inventory import landed_snapshots
from lotlake.bronze.poll_audits import compute_hourly_poll_health, find_incomplete_polls
from lotlake.bronze.polls import hdb_snapshots, lta_snapshots
from lotlake.plans import common_sql as sql
from lotlake.plans.inputs import create_lake
from lotlake.silver.build import build_with_quarantine
from lotlake.sources.bronze_stores import BronzeLake
from lotlake.sources.tables import read_table

_LTA_ANSWERS = f"""
answers AS (
    SELECT zone_id, poll_start, page_no, {sql.elements("doc->'value'")} AS items,
        coalesce(json_type(doc, 'value') = 'NULL' OR len(items) = 0, false) AS ends
    FROM (SELECT *, {sql.JSON_OBJECT} AS doc FROM lta_pages WHERE status = 200 AND page_no BETWEEN 1 AND 9)
    WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, poll_start, page_no ORDER BY received_at, request_id) = 1),
endings AS (SELECT zone_id, poll_start, min(page_no) AS end_page FROM answers WHERE ends GROUP BY ALL)"""

_WINNERS = f"""{_LTA_ANSWERS},
counted AS (
    SELECT zone_id, poll_start, flatten(list(items ORDER BY page_no)) AS items, bool_or(items IS NULL) AS void
    FROM answers LEFT JOIN endings USING (zone_id, poll_start) WHERE page_no < coalesce(end_page, 10) GROUP BY ALL),
attempts AS (
    SELECT *, {sql.JSON_OBJECT} AS doc,
        row_number() OVER (PARTITION BY zone_id, poll_start ORDER BY received_at, request_id) AS attempt
    FROM (SELECT DISTINCT * FROM hdb_responses)),
polls AS (
    SELECT 'lta' AS source, zone_id, poll_start, poll_end, coalesce(end_page - 1, 10) AS pages,
        coalesce(items, []) AS items
    FROM (SELECT zone_id, poll_start, max(received_at) AS poll_end FROM lta_pages GROUP BY ALL)
    LEFT JOIN endings USING (zone_id, poll_start) LEFT JOIN counted USING (zone_id, poll_start)
    WHERE void IS NOT TRUE
    UNION ALL
    SELECT 'hdb', zone_id, poll_start, received_at, 1,
        CASE WHEN status <> 200 THEN NULL WHEN NOT json_exists(doc, '$.items[0].carpark_data') THEN []
            ELSE {sql.elements("doc->'$.items[0].carpark_data'")} END
    FROM attempts
    WHERE attempt <= 3 AND (status NOT IN (200, 429)
        OR status = 200 AND (NOT json_exists(doc, 'items') OR json_type(doc, '$.items[0]') = 'OBJECT'))
    QUALIFY row_number() OVER (PARTITION BY zone_id, poll_start ORDER BY attempt) = 1),
winners AS (
    SELECT *, {sql.floor_timestamp("poll_start", 600)} AS snapshot_timestamp FROM polls WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, zone_id, snapshot_timestamp ORDER BY poll_start DESC) = 1)"""


def _landed_sql(source: str, id_key: str) -> str:
    return f"""WITH {_WINNERS}
SELECT zone_id, snapshot_timestamp, poll_start, poll_end, pages, len(items)::INT AS records_count,
    coalesce(array_to_string([{sql.text(f"json_extract(item, '{id_key}')")} FOR item IN items], ','), '')
        AS carpark_ids,
    strftime({sql.to_utc_time("snapshot_timestamp")}, 'level=bronze/source={source}/year=%Y/month=%m/day=%d/hour=%H') AS folder
FROM winners WHERE source = '{source}'"""


def lta_poll_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble LTA pages into one snapshot per zone and slot, write them to bronze, and return their metadata."""
    bronze = BronzeLake(spark, create_lake(spark))
    bronze.land("lta", lta_snapshots(read_table(spark, data_dir, "lta_pages")))
    return landed_snapshots(bronze.files(), "lta")


LTA_POLL_TO_BRONZE_SQL = _landed_sql("lta", "CarParkID")


def hdb_poll_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse HDB responses into one snapshot per zone and slot, write them to bronze, and return their metadata."""
    bronze = BronzeLake(spark, create_lake(spark))
    bronze.land("hdb", hdb_snapshots(read_table(spark, data_dir, "hdb_responses")))
    return landed_snapshots(bronze.files(), "hdb")


HDB_POLL_TO_BRONZE_SQL = _landed_sql("hdb", "carpark_number")


def feeds_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: land both feeds, quarantine invalid snapshots, and merge the rest into silver."""
    bronze = BronzeLake(spark, create_lake(spark))
    bronze.land("lta", lta_snapshots(read_table(spark, data_dir, "lta_pages")))
    bronze.land("hdb", hdb_snapshots(read_table(spark, data_dir, "hdb_responses")))
    return build_with_quarantine(bronze.files(), bronze.lake).drop("day")


# Excludes ingestion_timestamp and source_filepath, which differ between runs.
FEEDS_TO_SILVER_SQL = f"""WITH {_WINNERS},
files AS (
    SELECT printf('%s/%s/%020d', source, snapshot_timestamp::VARCHAR, zone_id) AS object_key, source, items,
        snapshot_timestamp, {sql.to_utc_time("snapshot_timestamp")}::DATE AS day, hour({sql.to_utc_time("snapshot_timestamp")}) AS hour
    FROM winners),
{sql.RECORDS}, valid AS (FROM files ANTI JOIN breaches USING (object_key)), {sql.VALID_RECORDS}
SELECT * EXCLUDE (source_filepath, day) FROM merged"""


def lta_incomplete_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find LTA polls that have missing pages or never reached the end of pagination."""
    return find_incomplete_polls(read_table(spark, data_dir, "lta_pages"))


LTA_INCOMPLETE_POLLS_SQL = f"""WITH {_LTA_ANSWERS},
polls AS (
    SELECT zone_id, poll_start, end_page, coalesce(end_page, max(page_no)) AS last_page
    FROM lta_pages LEFT JOIN endings USING (zone_id, poll_start) WHERE page_no BETWEEN 1 AND 9
    GROUP BY zone_id, poll_start, end_page)
SELECT zone_id, poll_start, end_page IS NOT NULL AS ended, last_page,
    coalesce(string_agg(page_no, ',' ORDER BY page_no) FILTER (items IS NULL AND ends IS NOT TRUE), '')
        AS missing_pages,
    coalesce(sum(len(items)), 0)::BIGINT AS records
FROM (SELECT *, unnest(generate_series(1, last_page)) AS page_no FROM polls)
LEFT JOIN answers USING (zone_id, poll_start, page_no)
GROUP BY zone_id, poll_start, end_page, last_page HAVING NOT ended OR missing_pages <> ''"""


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each feed's attempts, rate-limited requests, errors and poll durations by hour."""
    return compute_hourly_poll_health(
        read_table(spark, data_dir, "lta_pages"),
        read_table(spark, data_dir, "hdb_responses"),
    )


POLL_HEALTH_HOURLY_SQL = f"""WITH
attempts AS (
    SELECT DISTINCT source, request_id, zone_id, poll_start, received_at, status,
        {sql.floor_timestamp("poll_start", 3600)} AS hour_start
    FROM (SELECT 'lta' AS source, * FROM lta_pages UNION ALL BY NAME SELECT 'hdb' AS source, * FROM hdb_responses)),
outcomes AS (
    SELECT source, hour_start, count(*) AS attempts, count(*) FILTER (status = 200) AS ok,
        count(*) FILTER (status = 429) AS rate_limited, count(*) FILTER (status IS NULL) AS no_response,
        count(*) FILTER (status NOT IN (200, 429)) AS http_errors
    FROM attempts GROUP BY ALL),
polls AS (
    SELECT source, hour_start, {sql.seconds_between("poll_start", "max(received_at)")} AS duration
    FROM attempts GROUP BY source, hour_start, zone_id, poll_start)
SELECT source, hour_start, count(*) AS polls, attempts, ok, rate_limited, no_response, http_errors,
    count(*) FILTER (duration > 30) AS slow_polls, median(duration) AS median_seconds, max(duration) AS max_seconds
FROM polls JOIN outcomes USING (source, hour_start) GROUP BY ALL"""
