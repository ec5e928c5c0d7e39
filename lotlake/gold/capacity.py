"""Capacity, availability and occupancy metrics.

Only the hdb feed reports capacities, so gold estimates the rest from each series' history. The merge
assigns the hdb lot type to matched rows, so one physical lot type can appear as two series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, percentile, try_divide, when

from lotlake.functions.numeric import clamp
from lotlake.operators.joins import broadcast_if_small
from lotlake.schemas import SERIES_KEYS

# Full means at least 95% occupied: at most one lot in twenty is available.
FULL_THRESHOLD_DIVISOR = 20


def is_full(lots: Column | str, capacity_col: str = "capacity") -> Column:
    """Check whether capacity is positive and occupancy is at least 95%."""
    available = col(lots) if isinstance(lots, str) else lots
    return (col(capacity_col) > 0) & (
        float(FULL_THRESHOLD_DIVISOR) * available <= col(capacity_col)
    )


def compute_series_capacities(silver_df: DataFrame) -> DataFrame:
    """Compute the maximum reported capacity and peak available lots per series."""
    return silver_df.groupBy(SERIES_KEYS).agg(
        F.max("total_lots").alias("series_total"),
        F.max("lots_available").alias("series_peak"),
    )


def with_occupancy(
    silver_df: DataFrame, capacities_df: DataFrame | None = None
) -> DataFrame:
    """Add ``capacity``, ``capacity_source``, ``availability`` and ``occupancy`` columns.

    Availability and occupancy range from 0 to 1, and are null unless capacity is positive. Pass
    ``capacities_df`` to reuse a stored result of ``compute_series_capacities``.
    """
    lookup_df = broadcast_if_small(
        compute_series_capacities(silver_df) if capacities_df is None else capacities_df
    )
    source = (
        when(col("total_lots").isNotNull(), "reported")
        .when(col("series_total").isNotNull(), "series_total")
        .otherwise("series_peak")
    )
    capacity = col("capacity")
    return (
        silver_df.join(lookup_df, SERIES_KEYS)
        .withColumns(
            {
                "capacity": coalesce("total_lots", "series_total", "series_peak"),
                "capacity_source": source,
            }
        )
        .withColumn(
            "availability",
            when(capacity > 0, clamp(col("lots_available") / capacity, 0.0, 1.0)),
        )
        .withColumn("occupancy", 1 - col("availability"))
        .drop("series_total", "series_peak")
    )


def get_availability_rows(
    silver_df: DataFrame, capacities_df: DataFrame | None = None
) -> DataFrame:
    """Return the ``with_occupancy`` rows with a positive capacity, adding an ``is_full`` flag."""
    availability_df = with_occupancy(silver_df, capacities_df).where(
        col("capacity") > 0
    )
    return availability_df.withColumn("is_full", is_full("lots_available"))


def evaluate_capacity_estimates(silver_df: DataFrame) -> DataFrame:
    """Compare reported capacities with the peak and 99th percentile of available lots.

    The percentile stores one counter per distinct lot count, regardless of the series' row count.
    """
    reported = F.max("total_lots")
    peak = F.max("lots_available")
    p99 = percentile("lots_available", 0.99)
    return (
        silver_df.groupBy(SERIES_KEYS)
        .agg(
            count("*").alias("n"),
            reported.alias("reported"),
            peak.alias("peak"),
            p99.alias("p99"),
            try_divide(peak, reported).alias("peak_ratio"),
            try_divide(p99, reported).alias("p99_ratio"),
            (F.min("total_lots") != reported).alias("resized"),
        )
        .where(col("reported") > 0)
    )
