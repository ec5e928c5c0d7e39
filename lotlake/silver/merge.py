"""Merge the LTA feed (all carparks and their locations) with the HDB feed (capacity for a subset).

The functions take parsed snapshots and ignore invalid ones. HDB records are first deduplicated by
carpark and timestamp to prevent join fan-out. Including the timestamp in the join key reduces skew by
distributing a high-volume carpark across tasks.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, max_by, struct

from lotlake.bronze.snapshots import explode_hdb_records, explode_lta_records
from lotlake.functions.clock import MINUTE
from lotlake.operators.as_of import join_as_of_within
from lotlake.operators.joins import join_with_adaptive_skew

# Records match within the same hour partition, regardless of zone, agency or lot type.
JOIN_KEYS = ["carpark_id", "snapshot_timestamp", "day", "hour"]

FALLBACK_SECONDS = 20 * MINUTE

_RECORD_ID = ["object_key", "position", "snapshot_timestamp", "carpark_id"]


def last_by_file_position(column: Column | str) -> Column:
    """Aggregate ``column`` to its last value, ordered by file precedence and then position in the file."""
    return max_by(column, struct("precedence", "position"))


def first_hdb_entry() -> Column:
    """Return the first entry of an HDB record, which is the one the standard merge uses."""
    return col("entries")[0]


def join_lta_to_hdb(snapshots_df: DataFrame, hdb_column: Column | str) -> DataFrame:
    """Left join LTA to HDB, adding ``hdb_column`` from the last matching record as ``partner`` (null if unmatched)."""
    hdb_df = (
        explode_hdb_records(snapshots_df)
        .groupBy(JOIN_KEYS)
        .agg(last_by_file_position(hdb_column).alias("partner"))
    )
    return join_with_adaptive_skew(
        explode_lta_records(snapshots_df), hdb_df, JOIN_KEYS, "left"
    )


def merge_feeds(
    snapshots_df: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Build one silver row per LTA record, with the ``day`` and ``hour`` of its source file.

    The first entry of a matching HDB record overrides the lot type and both counts, even if the LTA record
    has a different lot type; use ``merge_by_lot_type`` to preserve lot types. Unmatched HDB records are
    dropped. ``ingested_at`` defaults to the current time.
    """
    return _apply_hdb_overrides(
        join_lta_to_hdb(snapshots_df, first_hdb_entry())
    ).select(
        "carpark_id",
        "snapshot_timestamp",
        "lot_type",
        "lots_available",
        "total_lots",
        col("latitude").alias("location_latitude"),
        col("longitude").alias("location_longitude"),
        "area",
        "development",
        "agency",
        lit(ingested_at or datetime.now(UTC)).alias("ingestion_timestamp"),
        col("object_key").alias("source_filepath"),
        "day",
        "hour",
    )


def merge_by_lot_type(snapshots_df: DataFrame) -> DataFrame:
    """Merge the feeds, preserving each LTA lot type and overriding counts only from an HDB entry of that type."""
    matching_entry = get(
        F.filter("partner", lambda entry: entry["lot_type"] == col("lot_type")), 0
    )
    joined_df = join_lta_to_hdb(snapshots_df, "entries").withColumn(
        "partner", matching_entry
    )
    return _apply_hdb_overrides(joined_df).select(
        *_RECORD_ID, "lot_type", "lots_available", "total_lots"
    )


def merge_nearest_earlier(
    snapshots_df: DataFrame, within_seconds: int = FALLBACK_SECONDS
) -> DataFrame:
    """As-of join to each carpark's latest HDB record within ``within_seconds`` to cover missed or misaligned polls."""
    hdb_df = (
        explode_hdb_records(snapshots_df)
        .groupBy("carpark_id", col("snapshot_timestamp").alias("hdb_timestamp"))
        .agg(last_by_file_position(first_hdb_entry()).alias("partner"))
    )
    lta_df = explode_lta_records(snapshots_df)
    joined_df = join_as_of_within(
        lta_df,
        hdb_df,
        ["carpark_id"],
        "snapshot_timestamp",
        "hdb_timestamp",
        within_seconds,
    )
    return _apply_hdb_overrides(joined_df).select(
        *_RECORD_ID, "lot_type", "lots_available", "total_lots", "hdb_timestamp"
    )


def _apply_hdb_overrides(joined_df: DataFrame) -> DataFrame:
    # A valid HDB entry has all three values, so an override is never partial.
    return joined_df.withColumns(
        {
            "lot_type": coalesce("partner.lot_type", "lot_type"),
            "lots_available": coalesce("partner.lots_available", "lots_available"),
            "total_lots": col("partner.total_lots"),
        }
    )
