"""Rolling aggregates over long trailing time windows, at a constant cost per row (after van Herk, 1992)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    last,
    least,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from lotlake.functions.clock import MICROS_PER_SECOND, period_index


def descending_time_window(keys: list[str], time_col: str) -> WindowSpec:
    """Return a per-key window in descending time order, so positive range offsets are microseconds into the past."""
    return Window.partitionBy(*keys).orderBy(unix_micros(time_col).desc())


def with_trailing_stats(
    df: DataFrame, keys: list[str], time_col: str, value_col: str, window_seconds: int
) -> DataFrame:
    """Add ``trailing_mean`` and ``trailing_min`` over rows less than ``window_seconds`` old, including the current row.

    Spark recomputes a sliding frame for every row. To avoid this, time is split into blocks of the window length, so
    each frame is a prefix of one block plus a suffix of the previous block, and both are running aggregates.
    ``df`` must have one row per key and timestamp. No shuffle is needed if it is already partitioned by key.
    """
    block_window = Window.partitionBy(*keys, "_block")

    def compute_running_stats(order: Column) -> Column:
        frame = block_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        agg_funcs = {"n": count, "total": F.sum, "low": F.min}
        return struct(
            *(
                agg_func(value_col).over(frame).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )

    lookback_window = descending_time_window(keys, time_col).rangeBetween(
        Window.unboundedPreceding, window_seconds * MICROS_PER_SECOND - 1
    )
    prefix, suffix = col("_head"), col("_tail")
    spans_blocks = last("_block").over(lookback_window) < col("_block")
    suffix_count, suffix_sum, suffix_min = (
        when(spans_blocks, last(suffix[stat]).over(lookback_window))
        for stat in ("n", "total", "low")
    )
    return (
        df.withColumn("_block", period_index(time_col, window_seconds))
        .withColumns(
            {
                "_head": compute_running_stats(asc(time_col)),
                "_tail": compute_running_stats(desc(time_col)),
            }
        )
        .select(
            *df.columns,
            (
                (prefix["total"] + zeroifnull(suffix_sum))
                / (prefix["n"] + zeroifnull(suffix_count))
            ).alias("trailing_mean"),
            least(prefix["low"], suffix_min).alias("trailing_min"),
        )
    )
