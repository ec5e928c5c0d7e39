"""Data quality audits for the silver table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from lotlake.bronze.snapshots import is_valid
from lotlake.functions.clock import DAY, HOUR, SLOT_SECONDS, floor_to, utc_day, utc_hour
from lotlake.functions.geo import is_valid_coordinate
from lotlake.functions.keys import parse_object_key
from lotlake.operators.joins import broadcast_if_small
from lotlake.schemas import AGENCIES, LOT_TYPES, SERIES_KEYS, SILVER
from lotlake.session import checkpoint
from lotlake.sources.bronze_stores import from_source

LOAD_GRACE_SECONDS = HOUR

_DUPLICATE_RULES = ["repeated_declared_key", "repeated_reading", "repeated_row"]


def _row_rules() -> dict[str, Column]:
    has_location = (
        col("location_latitude").isNotNull() & col("location_longitude").isNotNull()
    )
    return {
        "negative_lots": col("lots_available") < 0,
        "negative_total": col("total_lots") < 0,
        "bad_lot_type": ~col("lot_type").isin(*LOT_TYPES),
        "bad_agency": ~col("agency").isin(*AGENCIES),
        "over_capacity": col("lots_available") > col("total_lots"),
        "no_location": ~has_location,
        "bad_location": has_location
        & ~is_valid_coordinate("location_latitude", "location_longitude"),
        "off_slot": col("snapshot_timestamp")
        != floor_to("snapshot_timestamp", SLOT_SECONDS),
    }


def check_rules(silver_df: DataFrame) -> DataFrame:
    """Return the number of violations and affected carparks for each data quality rule.

    Duplicate rows are also duplicate readings, so full rows are shuffled only for the carparks and days
    that have duplicate readings.
    """

    def count_duplicates(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
        return df.groupBy(keys).agg((count("*") - 1).alias(rule)).where(col(rule) > 0)

    row_rules = _row_rules()
    rules = [*row_rules, *_DUPLICATE_RULES]
    day = utc_day("snapshot_timestamp").alias("day")
    duplicates_df = checkpoint(
        count_duplicates(
            silver_df, [*SERIES_KEYS, "snapshot_timestamp"], "repeated_reading"
        )
        .groupBy("carpark_id", day)
        .agg(F.sum("repeated_reading").alias("repeated_reading"))
    )
    candidates_df = silver_df.select("*", day).join(
        broadcast_if_small(duplicates_df), ["carpark_id", "day"], "left_semi"
    )
    counts_df = silver_df.groupBy("carpark_id", "ingestion_timestamp").agg(
        (count("*") - 1).alias("repeated_declared_key"),
        *(
            count_if(is_violation).alias(rule)
            for rule, is_violation in row_rules.items()
        ),
    )
    for rule_counts_df in (
        duplicates_df,
        count_duplicates(candidates_df, SILVER.names, "repeated_row"),
    ):
        counts_df = counts_df.unionByName(rule_counts_df, allowMissingColumns=True)

    def summarise_rule(rule: str) -> Column:
        violations = coalesce(F.sum(rule), lit(0)).alias("violations")
        return struct(
            lit(rule).alias("rule"),
            violations,
            count_if(col(rule) > 0).alias("carparks"),
        )

    return (
        counts_df.groupBy("carpark_id")
        .agg(*(F.sum(rule).alias(rule) for rule in rules))
        .agg(array(*map(summarise_rule, rules)).alias("totals"))
        .select(inline("totals"))
    )


def audit_loads(silver_df: DataFrame) -> DataFrame:
    """Summarise the loads and source files for each UTC day, flagging incomplete or late loads."""
    snapshot_ts = col("snapshot_timestamp")
    hour_bitmask = bit_or(call_function("shiftleft", lit(1), utc_hour(snapshot_ts)))
    deadline = timestamp_seconds(
        (unix_date("day").cast("bigint") + 1) * DAY + LOAD_GRACE_SECONDS
    )
    return (
        silver_df.groupBy(
            "ingestion_timestamp", "snapshot_timestamp", "source_filepath"
        )
        .count()
        .groupBy(utc_day(snapshot_ts).alias("day"), "ingestion_timestamp")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("source_filepath").alias("source_files"),
            count_distinct(snapshot_ts).alias("slots"),
            F.min(snapshot_ts).alias("first_snapshot"),
            F.max(snapshot_ts).alias("last_snapshot"),
            (24 - bit_count(hour_bitmask)).alias("empty_hours"),
        )
        .withColumns(
            {
                "unfinished": utc_hour("last_snapshot") < 23,
                "late": col("ingestion_timestamp") > deadline,
            }
        )
    )


def reconcile_lineage(silver_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Reconcile silver against its LTA source files for each day that still has files in bronze.

    Each record in a valid file should produce one silver row with that file's key. A file is *missing* if
    silver has none of its records, *miscounted* if the counts differ, and *orphaned* if silver references
    it but bronze has no such valid file. Any of these sets ``needs_rebuild`` for the day.
    """
    valid_record_count = when(from_source("lta") & is_valid(), col("records"))
    expected_df = snapshots_df.select(
        "object_key", valid_record_count.alias("records"), lit(True).alias("in_bronze")
    )
    actual_df = silver_df.groupBy(col("source_filepath").alias("object_key")).agg(
        count("*").alias("rows")
    )
    expected_count = col("records")
    actual_count = col("rows")
    mismatch_conditions = {
        "missing_files": (expected_count > 0) & actual_count.isNull(),
        "miscounted_files": expected_count != actual_count,
        "orphaned_files": expected_count.isNull() & actual_count.isNotNull(),
    }
    return (
        expected_df.join(actual_df, "object_key", "full")
        .groupBy(parse_object_key("object_key")["day"].alias("day"))
        .agg(
            count(expected_count).alias("files"),
            coalesce(F.sum(expected_count), lit(0)).alias("records"),
            coalesce(F.sum(actual_count), lit(0)).alias("silver_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in mismatch_conditions.items()
            ),
            bool_or("in_bronze").alias("in_bronze"),
        )
        .where("in_bronze")
        .drop("in_bronze")
        .withColumn("needs_rebuild", greatest(*mismatch_conditions) > 0)
    )


def compute_capacity_coverage(silver_df: DataFrame) -> DataFrame:
    """Count rows per UTC day and agency whose capacity is present, missing due to an outage, or never reported."""
    matched_count = col("matched")
    unmatched_count = col("row_count") - col("matched")
    ever_matched = col("ever_matched")
    return (
        silver_df.groupBy(
            utc_day("snapshot_timestamp").alias("day"), "agency", "carpark_id"
        )
        .agg(count("*").alias("row_count"), count("total_lots").alias("matched"))
        .withColumn(
            "ever_matched",
            F.max(matched_count).over(Window.partitionBy("carpark_id")) > 0,
        )
        .groupBy("day", "agency")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(matched_count).alias("matched"),
            F.sum(when(ever_matched, unmatched_count).otherwise(0)).alias("missed"),
            F.sum(when(ever_matched, 0).otherwise(unmatched_count)).alias(
                "never_matched"
            ),
            (F.sum(matched_count) / F.sum("row_count")).alias("matched_share"),
            count("*").alias("carparks"),
            count_if(matched_count > 0).alias("carparks_matched"),
        )
    )


def summarise_by_day(silver_df: DataFrame) -> DataFrame:
    """Count rows, carparks and rows with a capacity, and sum available lots, for each ``day`` partition."""
    return silver_df.groupBy("day").agg(
        count("*").alias("row_count"),
        count_distinct("carpark_id").alias("carparks"),
        count("total_lots").alias("matched_rows"),
        F.sum("lots_available").alias("lots_sum"),
    )
