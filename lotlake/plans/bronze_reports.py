"""Bronze layer reports: inventory, data quality checks and reconciliation of the two feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from lotlake.bronze import inventory, violations
from lotlake.bronze.migration import migrate
from lotlake.bronze.snapshots import explode_hdb_entries, explode_lta_records
from lotlake.plans import common_sql as sql
from lotlake.plans.inputs import (
    create_lake,
    read_snapshot_files,
    read_snapshots,
    restore_lake,
)
from lotlake.silver import merge_audits
from lotlake.sources.bronze_stores import BronzeLake
from lotlake.sources.tables import read_table

FIRST_COMPACTION = datetime(2025, 12, 31, 1, tzinfo=UTC)


def bronze_snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot file with its partition, validation result, envelope fields and landing delay."""
    return inventory.snapshot_catalog(restore_lake(spark, data_dir).files())


BRONZE_SNAPSHOT_CATALOG_SQL = f"""WITH {sql.SNAPSHOTS}
SELECT object_key, source, day, hour, verdict, snapshot_timestamp, poll_start, poll_end, pages, records_count, records,
    date_trunc('hour', {sql.to_utc_time("snapshot_timestamp")}) <> day + to_hours(hour) AS misfiled,
    floor({sql.seconds_between("snapshot_timestamp", "landed_at")})::BIGINT AS delay_seconds
FROM snapshots"""


def bronze_day_compaction(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_COMPACTION
) -> DataFrame:
    """Compact completed days at ``first_run_at`` and again after all files have landed, then read every file back."""
    bronze = BronzeLake(spark, create_lake(spark))
    files_df = read_snapshot_files(spark, data_dir)
    for batch_filter in (
        col("landed_at") < first_run_at,
        col("landed_at") >= first_run_at,
    ):
        bronze.copy_in(files_df.where(batch_filter))
        bronze.compact()
    size = octet_length("body").cast("bigint").alias("body_bytes")
    digest = sha2("body", 256).alias("body_sha256")
    return bronze.files().select(
        "object_key", "source", "day", "packed", "zone_id", "landed_at", size, digest
    )


BRONZE_DAY_COMPACTION_SQL = f"""WITH {sql.FILES}
SELECT object_key, source, day, day < max(day) OVER () AS packed, zone_id, landed_at, strlen(body) AS body_bytes,
    sha256(body) AS body_sha256
FROM files JOIN (SELECT object_key, body FROM bronze_files) USING (object_key)"""


def bronze_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and records for every hour of each landed day, comparing declared and actual record counts."""
    return inventory.hour_counts(read_snapshot_files(spark, data_dir))


BRONZE_HOUR_COUNTS_SQL = f"""WITH {sql.bronze()},
folders AS (
    SELECT day, hour::INT AS hour, source
    FROM (SELECT DISTINCT day FROM files), range(24) hours(hour), (VALUES ('lta'), ('hdb')) sources(source))
SELECT f.day, f.hour, f.source, count(s.object_key) AS files, count(v.object_key) AS valid_files,
    count(DISTINCT v.snapshot_timestamp) AS snapshots, coalesce(sum(v.records), 0)::BIGINT AS records,
    coalesce(sum(v.records_count), 0)::BIGINT AS declared_records,
    count(*) FILTER (v.records <> v.records_count) AS miscounted_files, count(*) FILTER (v.records = 0) AS empty_files
FROM folders f LEFT JOIN snapshots s USING (day, hour, source) LEFT JOIN valid v ON v.object_key = s.object_key
GROUP BY ALL"""


def bronze_missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled slots with no valid snapshot, per zone and feed."""
    return inventory.missing_slots(
        read_snapshot_files(spark, data_dir),
        read_table(spark, data_dir, "schedule_events"),
    )


BRONZE_MISSING_SLOTS_SQL = f"""WITH {sql.bronze()},
scheduled AS (
    SELECT DISTINCT {sql.floor_timestamp(sql.parse_iso_timestamp("event_time"), 600)} AS slot FROM schedule_events
    WHERE cadence = '10m'),
present AS (SELECT DISTINCT zone_id, source, snapshot_timestamp AS slot FROM valid),
expected AS (
    SELECT zone_id, source, slot
    FROM (SELECT DISTINCT zone_id FROM files), (VALUES ('lta'), ('hdb')) sources(source), scheduled
    WHERE {sql.to_utc_time("slot")}::DATE IN (SELECT day FROM files))
SELECT *, EXISTS (FROM present p WHERE p.zone_id = e.zone_id AND p.slot = e.slot) AS other_source_present
FROM expected e ANTI JOIN present USING (zone_id, source, slot)"""


def _violations_sql(source: str) -> str:
    return f"""WITH {sql.FILES}, {sql.RECORDS}
SELECT day, field, problem, count(*) AS violations, count(DISTINCT object_key) AS files, min(object_key) AS first_key
FROM breaches JOIN files USING (object_key) WHERE source = '{source}' GROUP BY ALL"""


def lta_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations in LTA records by day, field and violation type."""
    return violations.count_rule_violations(read_snapshot_files(spark, data_dir), "lta")


LTA_RULE_VIOLATIONS_SQL = _violations_sql("lta")


def hdb_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations in HDB records and their nested entries by day, field and violation type."""
    return violations.count_rule_violations(read_snapshot_files(spark, data_dir), "hdb")


HDB_RULE_VIOLATIONS_SQL = _violations_sql("hdb")


def bronze_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both feeds into accepted and quarantined records, and return the quarantined ones."""
    quarantine_df = violations.split_records(
        read_snapshot_files(spark, data_dir), create_lake(spark)
    )
    return quarantine_df.drop("json", "day")


BRONZE_RECORD_QUARANTINE_SQL = f"""WITH {sql.SNAPSHOTS}
SELECT object_key, -1 AS position, source, NULL AS carpark_id, 'envelope' AS failed_fields
FROM snapshots WHERE records IS NULL
UNION ALL
SELECT object_key, position, source, carpark_id,
    array_to_string(list_sort(list(DISTINCT if(kind = 'entry', 'carpark_info', field))), ',')
FROM breaches JOIN snapshots USING (object_key) WHERE records IS NOT NULL GROUP BY ALL"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in each feed to detect schema drift."""
    return violations.detect_schema_drift(read_snapshot_files(spark, data_dir))


BRONZE_SCHEMA_DRIFT_SQL = f"""WITH {sql.FILES}, {sql.RECORDS},
holders AS (
    SELECT object_key, 'envelope' AS level, doc AS holder FROM files
    UNION ALL SELECT object_key, 'record', item FROM raw_records
    UNION ALL SELECT object_key, 'entry', entry FROM typed_entries),
members AS (
    SELECT object_key, level, unnest(json_keys(holder)) AS name, unnest(json_type(holder, '$.*')) AS kind
    FROM holders WHERE json_type(holder) = 'OBJECT')
SELECT source, level, name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS occurrences, min(day) AS first_day, max(day) AS last_day,
    CASE WHEN level = 'envelope'
            THEN name IN ('timestamp', 'source', 'poll_start', 'poll_end', 'pages', 'records_count', 'value')
        WHEN level = 'entry' THEN name IN ('lots_available', 'lot_type', 'total_lots')
        WHEN source = 'hdb' THEN name IN ('carpark_info', 'carpark_number', 'update_datetime')
        ELSE name IN ('CarParkID', 'Area', 'Development', 'Location', 'AvailableLots', 'LotType', 'Agency') END AS known
FROM members JOIN files USING (object_key) GROUP BY ALL"""


def bronze_rename_value_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate bronze to a new lake, renaming the ``value`` key to ``values``, and report the action per file."""
    return migrate(
        read_snapshot_files(spark, data_dir), BronzeLake(spark, create_lake(spark))
    )


BRONZE_RENAME_VALUE_KEY_SQL = f"""WITH {sql.FILES}
SELECT object_key,
    CASE WHEN json_type(doc, 'value') = 'ARRAY' AND NOT json_exists(doc, 'values') THEN 'renamed'
        WHEN json_type(doc, 'values') = 'ARRAY' AND NOT json_exists(doc, 'value') THEN 'already'
        ELSE 'skipped' END AS action,
    (CASE action WHEN 'renamed' THEN len(items) WHEN 'already' THEN json_array_length(doc, 'values') END)::INT
        AS records
FROM files"""


def lta_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten LTA snapshots into one typed row per record, with coordinates and lineage."""
    return explode_lta_records(read_snapshots(spark, data_dir)).select(
        "object_key",
        "position",
        "snapshot_timestamp",
        "carpark_id",
        "lot_type",
        "lots_available",
        "latitude",
        "longitude",
        "area",
        "development",
        "agency",
    )


LTA_RECORDS_FLATTEN_SQL = f"""WITH {sql.bronze()}
SELECT object_key, position, snapshot_timestamp, carpark_id, lot_type, lots_available, latitude, longitude, area,
    development, agency
FROM lta"""


def hdb_lot_entries_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten HDB snapshots into one typed row per lot type entry, including entries that the merge discards."""
    return explode_hdb_entries(read_snapshots(spark, data_dir)).select(
        "object_key",
        "position",
        "entry_position",
        "snapshot_timestamp",
        "carpark_id",
        "lot_type",
        "lots_available",
        "total_lots",
        "updated_at",
    )


HDB_LOT_ENTRIES_FLATTEN_SQL = f"""WITH {sql.bronze()}
SELECT object_key, position, entry_position, snapshot_timestamp, carpark_id, lot_type, lots_available, total_lots,
    updated_at
FROM hdb"""


def hdb_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate HDB records per carpark and snapshot as the merge does, reporting duplicates and conflicts."""
    return merge_audits.deduplicate_hdb_records(read_snapshots(spark, data_dir))


HDB_LAST_WINS_SQL = f"""WITH {sql.bronze()},
rivals AS (
    SELECT day, hour, snapshot_timestamp, carpark_id, count(*) AS listings,
        count(DISTINCT (lot_type, lots_available, total_lots)) > 1 AS conflict
    FROM hdb WHERE entry_position = 0 GROUP BY ALL)
SELECT day, hour, snapshot_timestamp, carpark_id, lot_type, lots_available, total_lots, object_key, listings, conflict
FROM last_hdb JOIN rivals USING (day, hour, snapshot_timestamp, carpark_id) WHERE entry_position = 0"""


def location_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carparks whose location strings cannot be parsed or contain invalid coordinates."""
    return merge_audits.find_invalid_locations(read_snapshots(spark, data_dir))


LOCATION_PARSE_REPORT_SQL = f"""WITH {sql.bronze()},
classed AS (
    SELECT carpark_id, location,
        CASE WHEN latitude IS NULL THEN 'unreadable'
            WHEN NOT (isfinite(latitude) AND isfinite(longitude)) THEN 'not_finite'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' ELSE 'usable' END AS class
    FROM lta)
SELECT carpark_id, count(*) AS records, count(*) FILTER (class = 'unreadable') AS unreadable,
    count(*) FILTER (class = 'not_finite') AS not_finite, count(*) FILTER (class = 'out_of_range') AS out_of_range,
    count(*) FILTER (class = 'usable') AS usable, min(location) FILTER (class <> 'usable') AS example
FROM classed GROUP BY carpark_id HAVING example IS NOT NULL"""


def hdb_unmatched_carparks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per carpark, the HDB readings that the merge drops because no LTA record matches that snapshot."""
    return merge_audits.find_unmatched_hdb_readings(read_snapshots(spark, data_dir))


HDB_UNMATCHED_CARPARKS_SQL = f"""WITH {sql.bronze()},
hdb_readings AS (SELECT DISTINCT day, hour, snapshot_timestamp, carpark_id FROM hdb),
lost AS (FROM hdb_readings ANTI JOIN lta USING (day, hour, snapshot_timestamp, carpark_id))
SELECT carpark_id, (SELECT count(*) FROM hdb_readings r WHERE r.carpark_id = lost.carpark_id) AS readings,
    count(*) AS dropped, min(snapshot_timestamp) AS first_dropped, max(snapshot_timestamp) AS last_dropped,
    carpark_id IN (SELECT carpark_id FROM lta) AS ever_in_lta
FROM lost GROUP BY carpark_id"""


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies between the LTA and HDB feeds for each carpark."""
    return merge_audits.compare_feeds(read_snapshots(spark, data_dir))


FEED_DISAGREEMENT_SQL = f"""WITH {sql.bronze()},
paired AS (
    SELECT carpark_id, CASE WHEN h.lot_type = l.lot_type THEN h.lots_available - l.lots_available END AS difference
    FROM lta l JOIN last_hdb h USING (day, hour, snapshot_timestamp, carpark_id) WHERE entry_position = 0)
SELECT carpark_id, count(*) AS pairs, count(*) - count(difference) AS type_changed,
    count(*) FILTER (difference <> 0) AS count_changed, avg(difference) AS mean_diff,
    avg(abs(difference)) AS mean_abs_diff, max(abs(difference)) AS max_abs_diff
FROM paired GROUP BY carpark_id"""


def hdb_stale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale each carpark's HDB counts were when polled."""
    return merge_audits.measure_update_staleness(read_snapshots(spark, data_dir))


HDB_STALE_UPDATES_SQL = f"""WITH {sql.bronze()},
ages AS (SELECT carpark_id, {sql.seconds_between("updated_at", "snapshot_timestamp")} AS age FROM hdb WHERE entry_position = 0)
SELECT carpark_id, count(*) AS records, count(*) - count(age) AS unreadable, count(*) FILTER (age > 3600) AS stale,
    count(*) FILTER (age < -600) AS future, median(age) AS median_age_seconds, max(age) AS max_age_seconds
FROM ages GROUP BY carpark_id"""
