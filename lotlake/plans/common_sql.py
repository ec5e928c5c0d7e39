"""DuckDB CTEs and expressions shared by the ``*_SQL`` statements.

They favor readability over performance and share no code with the Spark queries they validate.
"""


def text(value: str) -> str:
    """Build SQL that extracts a JSON string, yielding null for any other JSON type."""
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"


def parse_integer(value: str) -> str:
    """Build SQL that coerces a JSON value to a 32-bit integer, yielding null if it does not represent one."""
    raw = f"json_extract_string({value}, '$')"
    return rf"""TRY_CAST(CASE
        WHEN json_type({value}) = 'BOOLEAN' THEN ({raw} = 'true')::INT
        WHEN json_type({value}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST({raw} AS DOUBLE) % 1 = 0
            THEN TRY_CAST({raw} AS DOUBLE)
        WHEN json_type({value}) = 'VARCHAR' AND regexp_full_match({raw}, '\s*[+-]?\d+(_\d+)*(\.0+)?\s*')
            THEN TRY_CAST(regexp_replace({raw}, '[_\s]', '', 'g') AS DOUBLE)
    END AS INT)"""


def parse_iso_timestamp(value: str) -> str:
    """Build SQL that parses an ISO 8601 string as a timestamp, assuming UTC when it has no offset."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""(CASE
        WHEN regexp_full_match({value}, '{datetime_pattern}') THEN TRY_CAST({value} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({value}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN TRY_CAST({value} AS TIMESTAMPTZ)
    END)"""


def parse_timestamp(value: str) -> str:
    """Build SQL that parses a JSON value (ISO 8601 string or epoch seconds) as a timestamp."""
    return f"""(CASE WHEN json_type({value}) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN to_timestamp(TRY_CAST({value} AS DOUBLE)) ELSE {parse_iso_timestamp(text(value))} END)"""


def elements(value: str) -> str:
    """Build SQL that extracts the elements of a JSON array, yielding null for any other JSON type."""
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END)"


def floor_timestamp(value: str, interval_seconds: int) -> str:
    """Build SQL that rounds a timestamp down to a multiple of ``interval_seconds``."""
    return (
        f"to_timestamp(floor(epoch({value}) / {interval_seconds}) * {interval_seconds})"
    )


def to_utc_time(value: str) -> str:
    """Build SQL that converts a timestamp to UTC wall-clock time."""
    return f"make_timestamp(epoch_us({value}))"


def to_local_time(value: str) -> str:
    """Build SQL that converts a timestamp to local wall-clock time (UTC+8)."""
    return f"({to_utc_time(value)} + INTERVAL 8 HOUR)"


def seconds_between(start: str, end: str) -> str:
    """Build SQL that computes the seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def has_valid_coordinates(prefix: str) -> str:
    """Build a SQL predicate for finite, in-range coordinates. Parquet statistics can hide NaN from a range filter."""
    latitude = f"{prefix}_latitude"
    longitude = f"{prefix}_longitude"
    return f"(isfinite({latitude} + {longitude}) AND abs({latitude}) <= 90 AND abs({longitude}) <= 180)"


def distance(latitude: str, longitude: str, to_latitude: str, to_longitude: str) -> str:
    """Build SQL that computes the great-circle (haversine) distance in kilometres."""
    return f"""(2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians({to_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({to_latitude}))
        * pow(sin(radians({to_longitude} - {longitude}) / 2), 2)))))"""


JSON_OBJECT = "(CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END)"

FILES = rf"""
keyed_objects AS (
    SELECT *, regexp_extract(object_key,
        '^level=bronze/source=(lta|hdb)/year=(\d{{4}})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/',
        ['source', 'y', 'm', 'd', 'h']) AS part
    FROM bronze_files WHERE NOT ends_with(object_key, '/')),
files AS (
    SELECT object_key, zone_id, landed_at, part.source AS source,
        TRY_CAST(part.y || '-' || part.m || '-' || part.d AS DATE) AS day, TRY_CAST(part.h AS INT) AS hour,
        {JSON_OBJECT} AS doc, {elements("doc->'value'")} AS items
    FROM keyed_objects WHERE day IS NOT NULL AND hour < 24)"""

_NUMBER_PATTERN = r"[+-]?(?:(?:\d+(?:_\d+)*(?:\.(?:\d+(?:_\d+)*)?)?|\.\d+(?:_\d+)*)(?:e[+-]?\d+(?:_\d+)*)?|nan|infinity|inf)"
_LOCATION_PATTERN = (
    rf"(?i)^[\s\pZ]*({_NUMBER_PATTERN})[\s\pZ]+({_NUMBER_PATTERN})[\s\pZ]*$"
)

# Requires a preceding ``files`` CTE with ``object_key``, ``source`` and an ``items`` list column.
RECORDS = f"""
raw_records AS (
    SELECT object_key, source, unnest(range(len(items)))::INT AS position, unnest(items) AS item FROM files),
typed_lta AS (
    SELECT object_key, position, item, {text("item->'CarParkID'")} AS carpark_id, {text("item->'Area'")} AS area,
        {text("item->'Development'")} AS development, {text("item->'Location'")} AS location,
        {parse_integer("item->'AvailableLots'")} AS lots_available, {text("item->'LotType'")} AS lot_type,
        {text("item->'Agency'")} AS agency,
        TRY_CAST(replace(regexp_extract(location, '{_LOCATION_PATTERN}', 1), '_', '') AS DOUBLE) AS latitude,
        TRY_CAST(replace(regexp_extract(location, '{_LOCATION_PATTERN}', 2), '_', '') AS DOUBLE) AS longitude
    FROM raw_records WHERE source = 'lta'),
typed_hdb AS (
    SELECT object_key, position, item, {text("item->'carpark_number'")} AS carpark_id,
        {text("item->'update_datetime'")} AS update_datetime, {elements("item->'carpark_info'")} AS entries
    FROM raw_records WHERE source = 'hdb'),
typed_entries AS (
    SELECT *, {parse_integer("entry->'lots_available'")} AS lots_available, {parse_integer("entry->'total_lots'")} AS total_lots,
        CASE WHEN json_exists(entry, 'lot_type') THEN {text("entry->'lot_type'")} ELSE 'unknown' END AS lot_type
    FROM (SELECT object_key, position, carpark_id, update_datetime,
              unnest(range(len(entries)))::INT AS entry_position, unnest(entries) AS entry FROM typed_hdb)),
field_checks AS (
    SELECT object_key, position, carpark_id, 'record' AS kind, item AS holder, unnest([
        {{field: 'CarParkID', ok: carpark_id IS NOT NULL}},
        {{field: 'Area', ok: coalesce(json_type(item, 'Area'), 'NULL') IN ('NULL', 'VARCHAR')}},
        {{field: 'Development', ok: coalesce(json_type(item, 'Development'), 'NULL') IN ('NULL', 'VARCHAR')}},
        {{field: 'Location', ok: location IS NOT NULL}},
        {{field: 'AvailableLots', ok: lots_available >= 0}},
        {{field: 'LotType', ok: lot_type IN ('C', 'H', 'S', 'Y')}},
        {{field: 'Agency', ok: agency IN ('HDB', 'LTA', 'URA')}}], recursive := true)
    FROM typed_lta
    UNION ALL
    SELECT object_key, position, carpark_id, 'record', item, unnest([
        {{field: 'carpark_number', ok: carpark_id IS NOT NULL}},
        {{field: 'update_datetime', ok: update_datetime IS NOT NULL}},
        {{field: 'carpark_info', ok: len(entries) > 0}}], recursive := true)
    FROM typed_hdb
    UNION ALL
    SELECT object_key, position, carpark_id, 'entry', entry, unnest([
        {{field: 'lots_available', ok: lots_available >= 0}},
        {{field: 'total_lots', ok: total_lots >= 0}},
        {{field: 'lot_type', ok: lot_type IN ('C', 'H', 'S', 'Y', 'unknown')}}], recursive := true)
    FROM typed_entries),
breaches AS (
    SELECT object_key, position, carpark_id, kind, field,
        CASE WHEN NOT json_exists(holder, field) THEN 'absent' WHEN json_type(holder, field) = 'NULL' THEN 'null'
            ELSE 'invalid' END AS problem
    FROM field_checks WHERE json_type(holder) = 'OBJECT' AND ok IS NOT TRUE
    UNION ALL
    SELECT object_key, position, NULL, 'record', 'record', 'invalid'
    FROM raw_records WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT object_key, position, carpark_id, 'entry', 'entry', 'invalid'
    FROM typed_entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT')"""

# Must follow ``RECORDS`` and a ``valid`` CTE that selects the files to include.
VALID_RECORDS = rf"""
lta AS (
    SELECT r.* EXCLUDE (item), day, hour, snapshot_timestamp FROM typed_lta r JOIN valid USING (object_key)),
hdb AS (
    SELECT e.* EXCLUDE (entry), day, hour, snapshot_timestamp,
        CASE WHEN regexp_full_match(update_datetime, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
            THEN TRY_CAST(update_datetime || '+08:00' AS TIMESTAMPTZ) END AS updated_at
    FROM typed_entries e JOIN valid USING (object_key)),
last_hdb AS (
    SELECT * FROM hdb QUALIFY rank() OVER (
        PARTITION BY day, hour, snapshot_timestamp, carpark_id ORDER BY object_key DESC, position DESC) = 1),
merged AS (
    SELECT carpark_id, snapshot_timestamp, coalesce(h.lot_type, l.lot_type) AS lot_type,
        coalesce(h.lots_available, l.lots_available) AS lots_available, h.total_lots, latitude AS location_latitude,
        longitude AS location_longitude, area, development, agency, l.object_key AS source_filepath, day
    FROM lta l LEFT JOIN (FROM last_hdb WHERE entry_position = 0) h
        USING (day, hour, snapshot_timestamp, carpark_id))"""

SNAPSHOTS = f"""{FILES}, {RECORDS},
envelopes AS (
    SELECT * FROM (
        SELECT object_key, {parse_timestamp("doc->'timestamp'")} AS snapshot_timestamp, {text("doc->'source'")} AS declared,
            {parse_timestamp("doc->'poll_start'")} AS poll_start, {parse_timestamp("doc->'poll_end'")} AS poll_end,
            {parse_integer("doc->'pages'")} AS pages, {parse_integer("doc->'records_count'")} AS records_count,
            len(items)::INT AS records
        FROM files)
    WHERE COLUMNS(*) IS NOT NULL),
snapshots AS (
    SELECT * EXCLUDE (doc, items),
        CASE WHEN doc IS NULL THEN 'not_json' WHEN records IS NULL THEN 'bad_envelope'
            WHEN object_key IN (SELECT object_key FROM breaches) THEN 'bad_record' ELSE 'valid' END AS verdict
    FROM files LEFT JOIN envelopes USING (object_key)),
sound_days AS (SELECT day FROM snapshots GROUP BY day HAVING bool_and(verdict = 'valid'))"""


def bronze(condition: str = "true") -> str:
    """Build all bronze CTEs, merging the valid files that satisfy ``condition``."""
    return f"{SNAPSHOTS}, valid AS (FROM snapshots WHERE verdict = 'valid' AND ({condition})), {VALID_RECORDS}"


def bronze_after_migration() -> str:
    """Build the ``bronze`` CTEs, reading records from the ``values`` key in files that have it."""
    return bronze().replace(
        "doc->'value'", "if(json_exists(doc, 'values'), doc->'values', doc->'value')"
    )


RATED = f"""
capacities AS (
    SELECT *, coalesce(total_lots, max(total_lots) OVER series, max(lots_available) OVER series) AS capacity
    FROM silver_history WINDOW series AS (PARTITION BY carpark_id, lot_type)),
rated AS (
    SELECT *, greatest(0, least(1, lots_available / capacity)) AS availability,
        20 * lots_available::BIGINT <= capacity AS is_full, {to_local_time("snapshot_timestamp")} AS local_time,
        isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour
    FROM capacities WHERE capacity > 0),
cells AS (
    SELECT carpark_id, weekday, hour, count(*) AS n, count(*) FILTER (is_full) AS full_rows,
        avg(availability) AS mean_availability, n >= 12 AND 5 * full_rows >= 4 * n AS usually_full
    FROM rated GROUP BY carpark_id, weekday, hour)"""

PLACES = f"""
places AS (
    SELECT carpark_id, location_latitude AS latitude, location_longitude AS longitude
    FROM silver_history WHERE {has_valid_coordinates("location")}
    QUALIFY row_number() OVER (PARTITION BY carpark_id
        ORDER BY snapshot_timestamp DESC, location_latitude DESC, location_longitude DESC) = 1)"""

TRIP_DISTANCES = f"""{PLACES},
trips AS (
    SELECT DISTINCT *, isodow({to_local_time("arrival_time")})::INT AS weekday, hour({to_local_time("arrival_time")})::INT AS hour
    FROM trip_requests),
usable_trips AS (FROM trips WHERE {has_valid_coordinates("target")}),
distances AS (
    SELECT *, {distance("target_latitude", "target_longitude", "latitude", "longitude")} AS distance_km
    FROM usable_trips, places)"""

READINGS = f"""
slots AS (
    SELECT carpark_id, lot_type, snapshot_timestamp, sum(lots_available)::DOUBLE / count(*) AS lots,
        max(total_lots) AS reported, max(lots_available) AS peak
    FROM silver_history GROUP BY ALL),
readings AS (
    SELECT carpark_id, lot_type, snapshot_timestamp, lots, hour({to_local_time("snapshot_timestamp")})::INT AS hour,
        coalesce(reported, max(reported) OVER series, max(peak) OVER series) AS capacity,
        capacity > 0 AND 20 * lots <= capacity AS is_full,
        row_number() OVER in_time AS number, lots - lag(lots) OVER in_time AS change,
        {seconds_between("lag(snapshot_timestamp) OVER in_time", "snapshot_timestamp")} AS elapsed,
        lead(snapshot_timestamp) OVER in_time AS next_at, CASE WHEN change < 0 THEN -change * 3600 / elapsed END AS rate
    FROM slots
    WINDOW series AS (PARTITION BY carpark_id, lot_type),
        in_time AS (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp))"""
