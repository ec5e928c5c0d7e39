"""Table schemas and allowed values for the LTA and HDB feeds."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source feeds and their allowed lot types and agencies.
SOURCES = ("lta", "hdb")
LTA_LOT_TYPES = ("C", "H", "S", "Y")
UNKNOWN_LOT_TYPE = "unknown"
LOT_TYPES = (*LTA_LOT_TYPES, UNKNOWN_LOT_TYPE)
AGENCIES = ("HDB", "LTA", "URA")

# Key columns that identify a time series: one lot type in one carpark.
SERIES_KEYS = ["carpark_id", "lot_type"]

# Silver table schema, with columns in storage order.
SILVER = StructType(
    [
        StructField("carpark_id", StringType(), nullable=False),
        StructField("snapshot_timestamp", TimestampType(), nullable=False),
        StructField("lot_type", StringType(), nullable=False),
        StructField("lots_available", IntegerType(), nullable=False),
        StructField("total_lots", IntegerType()),
        StructField("location_latitude", DoubleType()),
        StructField("location_longitude", DoubleType()),
        StructField("area", StringType()),
        StructField("development", StringType()),
        StructField("agency", StringType(), nullable=False),
        StructField("ingestion_timestamp", TimestampType(), nullable=False),
        StructField("source_filepath", StringType(), nullable=False),
    ]
)

INPUT_TABLES = {
    "silver_history": SILVER,
    "bronze_files": "object_key string, zone_id bigint, landed_at timestamp, body string",
    "lta_pages": (
        "request_id bigint, zone_id bigint, poll_start timestamp, received_at timestamp, "
        "page_no int, status int, body string"
    ),
    "hdb_responses": (
        "request_id bigint, zone_id bigint, poll_start timestamp, received_at timestamp, status int, body string"
    ),
    "schedule_events": "event_id bigint, cadence string, event_time string",
    "trip_requests": (
        "trip_id bigint, requested_at timestamp, target_latitude double, target_longitude double, "
        "arrival_time timestamp"
    ),
    "carpark_lookups": "lookup_id bigint, carpark_id string, lot_type string, asked_at timestamp",
}
