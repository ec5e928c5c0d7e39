"""Audit data that the merge overrides, drops or ignores. Functions take parsed snapshots and skip invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from lotlake.bronze.snapshots import explode_hdb_records, is_valid, explode_lta_records
from lotlake.functions.binding import with_columns_once
from lotlake.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, micros_between
from lotlake.functions.geo import is_valid_coordinate
from lotlake.operators.quantiles import exact_median
from lotlake.schemas import SOURCES
from lotlake.session import checkpoint
from lotlake.silver.merge import (
    JOIN_KEYS,
    first_hdb_entry,
    last_by_file_position,
    join_lta_to_hdb,
)

STALE_SECONDS = HOUR
CLOCK_SKEW_SECONDS = 10 * MINUTE


def deduplicate_hdb_records(snapshots_df: DataFrame) -> DataFrame:
    """Return the HDB record the merge uses per carpark and snapshot, with a candidate count and conflict flag."""
    return (
        explode_hdb_records(snapshots_df)
        .withColumn("entry", first_hdb_entry())
        .groupBy(JOIN_KEYS)
        .agg(
            last_by_file_position(struct("entry.*", "object_key")).alias("winner"),
            count("*").alias("listings"),
            (F.min("entry") != F.max("entry")).alias("conflict"),
        )
        .select(
            "day",
            "hour",
            "snapshot_timestamp",
            "carpark_id",
            "winner.*",
            "listings",
            "conflict",
        )
    )


def find_unmatched_hdb_readings(snapshots_df: DataFrame) -> DataFrame:
    """Return carparks with HDB readings that are dropped because no LTA record matches at that timestamp."""
    carpark_ids = coalesce(*(f"{source}.carpark_id" for source in SOURCES))
    dropped_at = when(col("in_hdb") & ~col("in_lta"), col("snapshot_timestamp"))
    return (
        snapshots_df.where(is_valid())
        .withColumn("carpark_id", explode(carpark_ids))
        .groupBy(JOIN_KEYS)
        .agg(
            *(
                bool_or(col("source") == source).alias(f"in_{source}")
                for source in SOURCES
            )
        )
        .groupBy("carpark_id")
        .agg(
            count_if("in_hdb").alias("readings"),
            count(dropped_at).alias("dropped"),
            F.min(dropped_at).alias("first_dropped"),
            F.max(dropped_at).alias("last_dropped"),
            bool_or("in_lta").alias("ever_in_lta"),
        )
        .where(col("dropped") > 0)
    )


def compare_feeds(snapshots_df: DataFrame) -> DataFrame:
    """Count lot type overrides per carpark, and measure availability differences where the lot types match."""
    is_same_type = col("partner.lot_type") == col("lot_type")
    lots_diff = when(
        is_same_type, col("partner.lots_available") - col("lots_available")
    )
    return (
        join_lta_to_hdb(snapshots_df, first_hdb_entry())
        .where(col("partner").isNotNull())
        .groupBy("carpark_id")
        .agg(
            count("*").alias("pairs"),
            count_if(~is_same_type).alias("type_changed"),
            count_if(lots_diff != 0).alias("count_changed"),
            avg(lots_diff).alias("mean_diff"),
            avg(F.abs(lots_diff)).alias("mean_abs_diff"),
            F.max(F.abs(lots_diff)).alias("max_abs_diff"),
        )
    )


def measure_update_staleness(snapshots_df: DataFrame) -> DataFrame:
    """Measure staleness at poll time per HDB carpark, using ``updated_at``, which silver does not retain."""
    age = col("age")
    records_df = explode_hdb_records(snapshots_df).withColumn(
        "age", micros_between("updated_at", "snapshot_timestamp")
    )
    ages_df = checkpoint(records_df.groupBy("carpark_id", "age").count())
    conditions = {
        "records": lit(True),
        "unreadable": age.isNull(),
        "stale": age > STALE_SECONDS * MICROS_PER_SECOND,
        "future": age < -CLOCK_SKEW_SECONDS * MICROS_PER_SECOND,
    }
    counts_df = ages_df.groupBy("carpark_id").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.max(age).alias("oldest"),
    )
    return counts_df.join(
        exact_median(ages_df, ["carpark_id"], "age", weight="count"),
        "carpark_id",
        "left",
    ).select(
        "carpark_id",
        *conditions,
        (col("median") / MICROS_PER_SECOND).alias("median_age_seconds"),
        (col("oldest") / MICROS_PER_SECOND).alias("max_age_seconds"),
    )


def find_invalid_locations(snapshots_df: DataFrame) -> DataFrame:
    """Return LTA carparks that reported invalid coordinates, with record counts by location class."""
    is_finite = greatest(F.abs("latitude"), F.abs("longitude")) < float("inf")
    location_class = (
        when(col("latitude").isNull(), "unreadable")
        .when(is_valid_coordinate("latitude", "longitude"), "usable")
        .when(is_finite, "out_of_range")
        .otherwise("not_finite")
    )
    class_names = ("unreadable", "not_finite", "out_of_range", "usable")
    return (
        with_columns_once(
            explode_lta_records(snapshots_df), location_class=location_class
        )
        .groupBy("carpark_id")
        .agg(
            count("*").alias("records"),
            *(
                count_if(col("location_class") == name).alias(name)
                for name in class_names
            ),
            F.min(when(col("location_class") != "usable", col("location"))).alias(
                "example"
            ),
        )
        .where(col("usable") < col("records"))
    )
