"""Availability aggregated across carparks by agency, area and map grid cell."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    translate,
    trim,
    unix_date,
    xxhash64,
)

from lotlake.functions.clock import local_day, utc_day, week_hour, weekday_and_hour
from lotlake.functions.geo import is_valid_coordinate
from lotlake.sources.day_table import DayPartitionedTable

# Grid cells are 0.01 degrees wide, which is about 1.1 km at the equator.
SQUARES_PER_DEGREE = 100

# Percentile rank error is at most 1 / accuracy; relative distinct count error is about 1.04 / sqrt(2 ** bits).
PERCENTILE_ACCURACY = 1000
SKETCH_BITS = 14


def _aggregate_per_carpark(
    availability_df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Pre-aggregate per carpark so that the distinct carpark count processes fewer rows."""
    return availability_df.groupBy(*keys, "carpark_id").agg(
        count("*").alias("n"),
        F.sum("availability").alias("availability_sum"),
        count_if("is_full").alias("full_rows"),
    )


def _totals(carpark_count: Column) -> list[Column]:
    return [
        F.sum("n").alias("n"),
        carpark_count.alias("carparks"),
        (F.sum("availability_sum") / F.sum("n")).alias("mean_availability"),
        (F.sum("full_rows") / F.sum("n")).alias("full_share"),
    ]


def build_area_rollup(availability_df: DataFrame) -> DataFrame:
    """Roll up availability by agency, area and local day, with subtotals. Areas are trimmed and ASCII-uppercased."""
    area = translate(trim(coalesce("area", lit(""))), ascii_lowercase, ascii_uppercase)
    level = lit(["day", "area", "agency", "total"])[bit_count(grouping_id())]
    group_keys = ["agency", "area", "day"]
    return (
        _aggregate_per_carpark(
            availability_df,
            "agency",
            "area",
            local_day("snapshot_timestamp").alias("day"),
        )
        .withColumn("area", area)
        .rollup(group_keys)
        .agg(level.alias("level"), *_totals(count_distinct("carpark_id")))
        .select(
            "level", *group_keys, "n", "carparks", "mean_availability", "full_share"
        )
    )


def build_heatmap(availability_df: DataFrame) -> DataFrame:
    """Aggregate availability by grid cell and hour of the week, using each row's own reported coordinates."""
    grid_cell = [
        floor(col("location_latitude") * SQUARES_PER_DEGREE)
        .cast("int")
        .alias("grid_row"),
        floor(col("location_longitude") * SQUARES_PER_DEGREE)
        .cast("int")
        .alias("grid_col"),
    ]
    valid_df = availability_df.where(
        is_valid_coordinate("location_latitude", "location_longitude")
    )
    return (
        _aggregate_per_carpark(
            valid_df, *grid_cell, week_hour("snapshot_timestamp").alias("week_hour")
        )
        .groupBy("grid_row", "grid_col", *weekday_and_hour())
        .agg(*_totals(count("*")))
    )


def compute_occupancy_percentiles(availability_df: DataFrame) -> DataFrame:
    """Compute approximate 10th, 50th and 95th percentiles of occupancy per agency and hour of the week."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        "occupancy", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        availability_df.groupBy(
            "agency", week_hour("snapshot_timestamp").alias("week_hour")
        )
        .agg(
            count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .select("agency", *weekday_and_hour(), "n", *quantiles)
    )


class CarparkSketches:
    """HyperLogLog sketches of the reporting carparks per agency and local day.

    Silver is loaded by UTC day, so each local day is stored as two sketches, one per overlapping UTC day partition.
    """

    def __init__(self, spark: SparkSession, lake: str):
        schema = "agency string, local_day date, row_count bigint, sketch binary"
        self.table = DayPartitionedTable(
            spark, f"{lake}/level=gold/carpark_sketches", schema
        )

    def update(self, silver_df: DataFrame) -> None:
        """Overwrite the sketches for each day in the input, using its ``day`` column if present, else the UTC day."""
        day = (
            "day"
            if "day" in silver_df.columns
            else utc_day("snapshot_timestamp").alias("day")
        )
        # Hash the IDs first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64("carpark_id"), SKETCH_BITS)
        grouped = silver_df.groupBy(
            "agency", day, local_day("snapshot_timestamp").alias("local_day")
        )
        self.table.replace(
            grouped.agg(count("*").alias("row_count"), sketch.alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate daily, trailing 7-day and cumulative distinct carpark counts using only the stored sketches."""
        window = Window.partitionBy("agency").orderBy(unix_date("day"))

        def estimate_distinct_since(start: int) -> Column:
            return hll_sketch_estimate(
                hll_union_agg("sketch").over(
                    window.rangeBetween(start, Window.currentRow)
                )
            )

        grouped = self.table.read().groupBy("agency", col("local_day").alias("day"))
        return grouped.agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        ).select(
            "agency",
            "day",
            "row_count",
            hll_sketch_estimate("sketch").alias("carparks"),
            estimate_distinct_since(-6).alias("carparks_7d"),
            estimate_distinct_since(Window.unboundedPreceding).alias(
                "carparks_to_date"
            ),
        )
