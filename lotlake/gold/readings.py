"""Aggregate silver rows into readings: one value per series and snapshot timestamp.

Silver may contain any number of rows per series and timestamp. Averaging them first, with a map-side
combine, leaves at most one reading per series and poll. Downstream window partitions therefore grow with
the time range (about 53,000 readings a year) rather than with a series' raw row count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, when

from lotlake.functions.clock import HOUR, seconds_between
from lotlake.operators.joins import broadcast_if_small
from lotlake.operators.series import aggregate_and_partition_series
from lotlake.schemas import SERIES_KEYS


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending snapshot timestamp."""
    return Window.partitionBy(SERIES_KEYS).orderBy("snapshot_timestamp")


def cumulative_series_window() -> WindowSpec:
    """Return a window over the current and all preceding readings in a series."""
    return ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window() -> WindowSpec:
    """Return a window over all readings in a series. It shares its sort with the other two windows."""
    return ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def aggregate_readings(
    silver_df: DataFrame, capacities_df: DataFrame | None = None
) -> DataFrame:
    """Compute the mean available ``lots`` and the ``capacity`` per series and ``snapshot_timestamp``.

    Capacity is the maximum reported at that timestamp, falling back to the maximum ever reported, then to the
    peak available lots. If ``silver_df`` covers only part of the history, pass the result of
    ``compute_series_capacities`` over the full history as ``capacities_df``.
    """
    df = aggregate_and_partition_series(
        silver_df,
        SERIES_KEYS,
        "snapshot_timestamp",
        lots=(avg, "lots_available"),
        reported=(F.max, "total_lots"),
        peak=(F.max, "lots_available"),
    )
    if capacities_df is None:
        fallbacks = [
            F.max(column).over(full_series_window()) for column in ("reported", "peak")
        ]
    else:
        df = df.join(broadcast_if_small(capacities_df), SERIES_KEYS)
        fallbacks = ["series_total", "series_peak"]
    return df.select(
        *SERIES_KEYS,
        "snapshot_timestamp",
        "lots",
        coalesce("reported", *fallbacks).alias("capacity")
    )


def compute_reading_deltas(silver_df: DataFrame) -> DataFrame:
    """Return readings with the ``change`` in lots and ``elapsed_seconds`` since the previous reading.

    ``rate`` is the decrease in available lots per hour, or null if the carpark is not filling.
    """
    change = col("change")
    previous_time = lag("snapshot_timestamp").over(ordered_series_window())
    return (
        aggregate_readings(silver_df)
        .withColumns(
            {
                "change": col("lots") - lag("lots").over(ordered_series_window()),
                "elapsed_seconds": seconds_between(previous_time, "snapshot_timestamp"),
            }
        )
        .withColumn("rate", when(change < 0, -change / (col("elapsed_seconds") / HOUR)))
    )


def run_number(continues_run: Column) -> Column:
    """Number the runs in a series (gaps and islands). A reading starts a new run unless ``continues_run`` is true."""
    return F.sum(when(continues_run, 0).otherwise(1)).over(cumulative_series_window())
