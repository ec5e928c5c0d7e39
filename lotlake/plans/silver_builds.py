"""Query plans to build, repair and audit silver. The SQL omits ``ingestion_timestamp`` where it varies by run."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlake.bronze.migration import MIGRATED, migrate
from lotlake.gold.marts import GoldMarts
from lotlake.gold.nightly import publish_if_stale, run_night
from lotlake.plans import common_sql as sql
from lotlake.plans.inputs import (
    create_lake,
    read_snapshot_files,
    read_snapshots,
    restore_lake,
)
from lotlake.plans.weekly_patterns import GOLD_PUBLISH_MARTS_SQL
from lotlake.schemas import SILVER
from lotlake.session import checkpoint
from lotlake.silver import audits, build, merge
from lotlake.silver.backfill import backfill
from lotlake.silver.cutover import rehearse_cutover
from lotlake.silver.keyed import KeyedSilver
from lotlake.sources.bronze_stores import BronzeLake
from lotlake.sources.silver_lake import SilverLake
from lotlake.sources.tables import create_empty_df, read_silver, read_table

log = logging.getLogger(__name__)

TRIGGER_TIME = "2026-01-01T00:00:00Z"
LOCAL_DAY = date(2025, 12, 25)
NIGHTLY_DATABASE = "lotlake_nightly"


def silver_daily_build(
    spark: SparkSession, data_dir: str, trigger_time: str = TRIGGER_TIME
) -> DataFrame:
    """Run the daily job for one trigger and return the rows written.

    If a snapshot fails validation, log the error and return an empty DataFrame.
    """
    bronze = restore_lake(spark, data_dir, [build.data_day(trigger_time)])
    try:
        return build.build_day(spark, bronze.lake, trigger_time)
    except build.InvalidSnapshotError as error:
        log.error("nothing was written: %s", error)
        return create_empty_df(spark, SILVER)


SILVER_DAILY_BUILD_SQL = f"""WITH {sql.bronze()}
SELECT * EXCLUDE (day) FROM merged SEMI JOIN sound_days USING (day) WHERE day = DATE '2025-12-31'"""


def silver_scheduled_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the days requested by daily triggers, all-or-nothing per day, and return each day's status."""
    bronze = restore_lake(spark, data_dir)
    return backfill(read_table(spark, data_dir, "schedule_events"), bronze, bronze.lake)


SILVER_SCHEDULED_BACKFILL_SQL = f"""WITH {sql.bronze("day IN (FROM sound_days)")},
asked AS (
    SELECT TRY_CAST(event_time[:10] AS DATE) - 1 AS day, count(DISTINCT event_id) AS events
    FROM schedule_events WHERE cadence = '1d' AND {sql.parse_iso_timestamp("event_time")} IS NOT NULL GROUP BY ALL),
checked AS (
    SELECT day, events, count(verdict) AS files, count(*) FILTER (verdict <> 'valid') AS invalid_files
    FROM asked LEFT JOIN snapshots USING (day) GROUP BY ALL)
SELECT day AS data_day, events, files, invalid_files,
    CASE WHEN invalid_files > 0 THEN 'failed' WHEN files = 0 THEN 'empty' ELSE 'built' END AS status,
    count(carpark_id) AS silver_rows, count(total_lots) AS matched_rows,
    coalesce(sum(lots_available), 0)::BIGINT AS lots_sum
FROM checked LEFT JOIN merged USING (day) GROUP BY ALL"""


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline on a lake preloaded with the silver history.

    Return each carpark's gold metrics alongside its ``n`` and ``full_cells`` from before the run.
    """
    lake = restore_lake(spark, data_dir).lake
    silver = SilverLake(spark, lake)
    marts = GoldMarts(spark, lake, NIGHTLY_DATABASE)
    silver.load(read_silver(spark, data_dir))
    publish_if_stale(silver, marts)
    previous_df = checkpoint(marts.summary().select("carpark_id", "n", "full_cells"))
    run_night(read_table(spark, data_dir, "schedule_events"), lake, NIGHTLY_DATABASE)
    return marts.summary().join(
        previous_df.toDF("carpark_id", "previous_n", "previous_full_cells"),
        "carpark_id",
        "left",
    )


BRONZE_TO_GOLD_SQL = f"""WITH
built AS (SELECT data_day AS day FROM ({SILVER_SCHEDULED_BACKFILL_SQL}) WHERE status = 'built'),
final_lake AS (
    FROM silver_history WHERE {sql.to_utc_time("snapshot_timestamp")}::DATE NOT IN (FROM built)
    UNION ALL BY NAME (WITH {sql.bronze("day IN (FROM built)")} FROM merged))
FROM (WITH silver_history AS (FROM final_lake) FROM ({GOLD_PUBLISH_MARTS_SQL}))
LEFT JOIN (SELECT carpark_id, n AS previous_n, full_cells AS previous_full_cells FROM ({GOLD_PUBLISH_MARTS_SQL}))
    USING (carpark_id)"""


def bronze_migration_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate bronze, build silver from both the original and migrated data, and report the differences per day."""
    original = restore_lake(spark, data_dir)
    migrated = BronzeLake(spark, original.lake, MIGRATED)
    migrate(original.files(), migrated)
    return rehearse_cutover(original, migrated)


def _build_summary_sql(ctes: str) -> str:
    return f"""WITH {ctes}
SELECT day, true AS is_file, count(*) AS files, count(*) FILTER (verdict = 'valid') AS valid FROM snapshots GROUP BY day
UNION ALL BY NAME SELECT * EXCLUDE (source_filepath), count(*) AS n FROM merged GROUP BY ALL"""


BRONZE_MIGRATION_CUTOVER_SQL = f"""WITH
sides AS (
    SELECT *, false AS is_new FROM ({_build_summary_sql(sql.bronze())})
    UNION ALL BY NAME SELECT *, true AS is_new FROM ({_build_summary_sql(sql.bronze_after_migration())})),
paired AS (
    SELECT * EXCLUDE (files, valid, n, is_new), max(files) AS all_files,
        coalesce(sum(valid) FILTER (NOT is_new), 0) AS was_valid, coalesce(sum(valid) FILTER (is_new), 0) AS is_valid,
        coalesce(sum(n) FILTER (NOT is_new), 0) AS was, coalesce(sum(n) FILTER (is_new), 0) AS now
    FROM sides GROUP BY ALL)
SELECT day, max(all_files) AS files, sum(was_valid)::BIGINT AS old_valid, sum(is_valid)::BIGINT AS new_valid,
    sum(was)::BIGINT AS old_rows, sum(now)::BIGINT AS new_rows,
    sum(if(total_lots IS NULL, 0, now))::BIGINT AS new_matched,
    coalesce(sum(now * lots_available), 0)::BIGINT AS new_lots,
    sum(greatest(was - now, 0))::BIGINT AS lost_rows, sum(greatest(now - was, 0))::BIGINT AS gained_rows
FROM paired GROUP BY day"""


def silver_build_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver for all days in bronze, quarantining invalid files instead of failing the day's build."""
    bronze = restore_lake(spark, data_dir)
    return build.build_with_quarantine(bronze.files(), bronze.lake)


SILVER_BUILD_WITH_QUARANTINE_SQL = f"WITH {sql.bronze()} FROM merged"


def silver_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver history, overwrite the days whose bronze snapshots are all valid, and summarise every day."""
    silver = SilverLake(spark, create_lake(spark))
    silver.load(read_silver(spark, data_dir))
    with build.checked_snapshots(read_snapshot_files(spark, data_dir)) as snapshots:
        rebuilt_days = build.rebuild_sound_days(snapshots, silver)
    summary_df = audits.summarise_by_day(silver.read())
    return summary_df.select(
        "day", col("day").isin(rebuilt_days).alias("rebuilt"), *summary_df.columns[1:]
    )


SILVER_DAY_OVERWRITE_SQL = f"""WITH {sql.bronze("day IN (FROM sound_days)")},
history AS (SELECT *, {sql.to_utc_time("snapshot_timestamp")}::DATE AS day FROM silver_history)
SELECT day, rebuilt, count(*) AS row_count, count(DISTINCT carpark_id) AS carparks, count(total_lots) AS matched_rows,
    sum(lots_available)::BIGINT AS lots_sum
FROM (SELECT *, true AS rebuilt FROM merged
      UNION ALL BY NAME SELECT *, false AS rebuilt FROM history ANTI JOIN sound_days USING (day))
GROUP BY ALL"""


def silver_late_file_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day from files landed by midnight, rebuild days with late-arriving files, and compare the totals."""
    silver = SilverLake(spark, create_lake(spark))
    with build.checked_snapshots(read_snapshot_files(spark, data_dir)) as snapshots:
        build.write_days(
            snapshots.rows.where(~build.missed_daily_run()), silver, snapshots.days
        )
        return build.repair_late_days(snapshots, silver)


_DAY_TOTALS = """
SELECT day, count(*) AS n, count(total_lots) AS matched, sum(lots_available) AS lots FROM merged GROUP BY day"""
_LATE = f"{sql.to_utc_time('landed_at')} >= day + 1"

SILVER_LATE_FILE_REPAIR_SQL = f"""WITH
first_build AS (WITH {sql.bronze(f"NOT {_LATE}")} {_DAY_TOTALS}),
{sql.bronze()}, final_build AS ({_DAY_TOTALS})
SELECT day, late_files, coalesce(a.n, 0) AS first_rows, coalesce(a.matched, 0) AS first_matched,
    coalesce(a.lots, 0)::BIGINT AS first_lots, coalesce(b.n, 0) AS final_rows, coalesce(b.matched, 0) AS final_matched,
    coalesce(b.lots, 0)::BIGINT AS final_lots
FROM (SELECT day, count(*) FILTER ({_LATE}) AS late_files FROM valid GROUP BY day)
LEFT JOIN first_build a USING (day) LEFT JOIN final_build b USING (day)"""


def silver_merge(
    spark: SparkSession, data_dir: str, ingested_at: str = TRIGGER_TIME
) -> DataFrame:
    """Dry-run the silver build: merge all valid snapshots with the given ingestion timestamp, without writing."""
    merged_df = merge.merge_feeds(
        read_snapshots(spark, data_dir), datetime.fromisoformat(ingested_at)
    )
    return merged_df.select(SILVER.names)


SILVER_MERGE_SQL = f"""WITH {sql.bronze()}
SELECT * EXCLUDE (source_filepath, day), TIMESTAMPTZ '{TRIGGER_TIME}' AS ingestion_timestamp, source_filepath
FROM merged"""


def silver_merge_by_lot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds by lot type so that motorcycle and heavy-vehicle rows keep their own counts and capacities."""
    return merge.merge_by_lot_type(read_snapshots(spark, data_dir))


SILVER_MERGE_BY_LOT_TYPE_SQL = f"""WITH {sql.bronze()}
SELECT l.object_key, l.position, snapshot_timestamp, carpark_id, lot_type,
    coalesce(h.lots_available, l.lots_available) AS lots_available, total_lots
FROM lta l LEFT JOIN last_hdb h USING (day, hour, snapshot_timestamp, carpark_id, lot_type)
QUALIFY row_number() OVER (PARTITION BY l.object_key, l.position ORDER BY entry_position) = 1"""


def silver_merge_nearest_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds using an as-of join to the latest HDB record, with a 20-minute lookback."""
    return merge.merge_nearest_earlier(read_snapshots(spark, data_dir))


SILVER_MERGE_NEAREST_EARLIER_SQL = f"""WITH {sql.bronze()}
SELECT l.object_key, l.position, l.snapshot_timestamp, l.carpark_id, coalesce(h.lot_type, l.lot_type) AS lot_type,
    coalesce(h.lots_available, l.lots_available) AS lots_available, total_lots, h.snapshot_timestamp AS hdb_timestamp
FROM lta l LEFT JOIN (FROM hdb WHERE entry_position = 0) h ON h.carpark_id = l.carpark_id
    AND h.snapshot_timestamp BETWEEN l.snapshot_timestamp - INTERVAL 20 MINUTE AND l.snapshot_timestamp
QUALIFY row_number() OVER (
    PARTITION BY l.object_key, l.position ORDER BY h.snapshot_timestamp DESC, h.object_key DESC, h.position DESC) = 1"""


def silver_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver history into a table with a unique key and upsert the merged snapshots into it."""
    keyed_silver = KeyedSilver(spark, create_lake(spark))
    keyed_silver.load(read_silver(spark, data_dir))
    return keyed_silver.upsert(merge.merge_feeds(read_snapshots(spark, data_dir)))


_KEYED = "SELECT carpark_id, lot_type, snapshot_timestamp, min(lots_available) AS lots, max(total_lots) AS total"

SILVER_UPSERT_READINGS_SQL = f"""WITH {sql.bronze()}
SELECT carpark_id, lot_type, snapshot_timestamp, coalesce(c.lots, t.lots) AS lots_available,
    if(c.lots IS NULL, t.total, c.total) AS total_lots,
    CASE WHEN c.lots IS NULL THEN 'kept' WHEN t.lots IS NULL THEN 'inserted'
        WHEN c.lots = t.lots AND c.total IS NOT DISTINCT FROM t.total THEN 'unchanged' ELSE 'updated' END AS action
FROM ({_KEYED} FROM silver_history GROUP BY ALL) t
FULL JOIN ({_KEYED} FROM merged GROUP BY ALL) c USING (carpark_id, lot_type, snapshot_timestamp)"""


def silver_local_day_read(
    spark: SparkSession, data_dir: str, day: date = LOCAL_DAY
) -> DataFrame:
    """Partition the silver history by UTC day and read one local calendar day from the two partitions it spans."""
    silver = SilverLake(spark, create_lake(spark))
    silver.load(read_silver(spark, data_dir))
    return silver.read_local_day(day)


SILVER_LOCAL_DAY_READ_SQL = f"""
SELECT *, hour({sql.to_local_time("snapshot_timestamp")})::INT AS local_hour
FROM silver_history WHERE {sql.to_local_time("snapshot_timestamp")}::DATE = DATE '2025-12-25'"""


def silver_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that fail schema, key uniqueness or sanity checks."""
    return audits.check_rules(read_silver(spark, data_dir))


SILVER_SCHEMA_CHECK_SQL = f"""WITH
checked AS (
    SELECT carpark_id, lots_available < 0 AS negative_lots, coalesce(total_lots < 0, false) AS negative_total,
        lot_type NOT IN ('C', 'H', 'S', 'Y', 'unknown') AS bad_lot_type,
        agency NOT IN ('HDB', 'LTA', 'URA') AS bad_agency,
        coalesce(lots_available > total_lots, false) AS over_capacity,
        location_latitude IS NULL OR location_longitude IS NULL AS no_location,
        NOT no_location AND NOT {sql.has_valid_coordinates("location")} AS bad_location,
        epoch_us(snapshot_timestamp) % 600000000 <> 0 AS off_slot,
        row_number() OVER (PARTITION BY carpark_id, ingestion_timestamp) > 1 AS repeated_declared_key,
        row_number() OVER (PARTITION BY carpark_id, lot_type, snapshot_timestamp) > 1 AS repeated_reading,
        row_number() OVER (PARTITION BY s) > 1 AS repeated_row
    FROM silver_history s)
SELECT rule, count(*) FILTER (broken) AS violations, count(DISTINCT carpark_id) FILTER (broken) AS carparks
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (carpark_id)) INTO NAME rule VALUE broken) GROUP BY rule"""


def silver_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each silver day's loads and source files, flagging incomplete and late loads."""
    return audits.audit_loads(read_silver(spark, data_dir))


SILVER_LOAD_AUDIT_SQL = f"""
SELECT moment::DATE AS day, ingestion_timestamp, count(*) AS row_count, count(DISTINCT source_filepath) AS source_files,
    count(DISTINCT moment) AS slots, min(snapshot_timestamp) AS first_snapshot,
    max(snapshot_timestamp) AS last_snapshot,
    (24 - count(DISTINCT hour(moment)))::INT AS empty_hours, NOT bool_or(hour(moment) = 23) AS unfinished,
    {sql.to_utc_time("ingestion_timestamp")} > day + INTERVAL 25 HOUR AS late
FROM (SELECT *, {sql.to_utc_time("snapshot_timestamp")} AS moment FROM silver_history) GROUP BY day, ingestion_timestamp"""


def silver_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver rows against the LTA files in bronze and flag the days that need a rebuild."""
    return audits.reconcile_lineage(
        read_silver(spark, data_dir), read_snapshots(spark, data_dir)
    )


SILVER_LINEAGE_AUDIT_SQL = f"""WITH {sql.bronze("source = 'lta'")},
loaded AS (SELECT source_filepath AS object_key, count(*) AS n FROM silver_history GROUP BY ALL),
folders AS (SELECT DISTINCT day, strftime(day, 'year=%Y/month=%m/day=%d') AS folder FROM files),
compared AS (
    SELECT records, n,
        regexp_extract(object_key, '^level=bronze/source=(?:lta|hdb)/(.{{25}})/hour=(?:[01][0-9]|2[0-3])/', 1) AS folder
    FROM valid FULL JOIN loaded USING (object_key))
SELECT day, count(records) AS files, coalesce(sum(records), 0)::BIGINT AS records,
    coalesce(sum(n), 0)::BIGINT AS silver_rows,
    count(*) FILTER (records > 0 AND n IS NULL) AS missing_files, count(*) FILTER (records <> n) AS miscounted_files,
    count(*) - count(records) AS orphaned_files, missing_files + miscounted_files + orphaned_files > 0 AS needs_rebuild
FROM compared JOIN folders USING (folder) GROUP BY day"""


def silver_capacity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of silver rows with a capacity from the HDB feed, by day and agency."""
    return audits.compute_capacity_coverage(read_silver(spark, data_dir))


SILVER_CAPACITY_COVERAGE_SQL = f"""
SELECT {sql.to_utc_time("snapshot_timestamp")}::DATE AS day, agency, count(*) AS row_count, count(total_lots) AS matched,
    count(*) FILTER (total_lots IS NULL AND ever) AS missed, count(*) FILTER (NOT ever) AS never_matched,
    matched / row_count AS matched_share, count(DISTINCT carpark_id) AS carparks,
    count(DISTINCT carpark_id) FILTER (total_lots IS NOT NULL) AS carparks_matched
FROM (SELECT *, count(total_lots) OVER (PARTITION BY carpark_id) > 0 AS ever FROM silver_history)
GROUP BY day, agency"""
