"""As-of joins: match each left row to the latest right row with the same key at or before its timestamp.

Both joins convert the right rows into validity intervals and join on key *and hour*. Each left row is
therefore compared with only one hour of its key's history, and hot keys are spread across many tasks.
The right side must be unique per key and timestamp, and share only the key columns with the left.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lead,
    least,
    sequence,
    struct,
    unix_micros,
)

from lotlake.functions.clock import HOUR, MICROS_PER_SECOND, period_index


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join to the latest right row, with no lookback limit.

    A marker row is inserted at the start of each hour present on the left side and forward-filled from the
    latest right row, so long gaps add no cost. Markers are partitioned by key, so a right side that is
    already partitioned by key into ``num_partitions`` partitions is not shuffled again.
    """
    value_cols = [name for name in right.columns if name not in keys]
    hours_df = left.select(
        *keys, period_index(left_time, HOUR).alias("_hour")
    ).distinct()
    hours_df = (
        hours_df.repartition(num_partitions, *keys)
        if num_partitions
        else hours_df.repartition(*keys)
    )
    markers_df = hours_df.withColumns(
        {"_from": col("_hour") * (HOUR * MICROS_PER_SECOND), "_asked": col("_hour")}
    )
    changes_df = right.select(
        *keys,
        period_index(right_time, HOUR).alias("_hour"),
        unix_micros(right_time).alias("_from"),
        struct(*value_cols).alias("_row"),
    )
    time_window = Window.partitionBy(*keys).orderBy(
        "_from", col("_asked").asc_nulls_last()
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals_df = (
        changes_df.unionByName(markers_df, allowMissingColumns=True)
        .withColumns(
            {
                "_row": last("_row", ignorenulls=True).over(running_window),
                "_asked": F.max("_asked").over(running_window),
                "_until": lead("_from").over(time_window),
            }
        )
        .where(col("_asked") == col("_hour"))
        .select(*keys, "_hour", "_from", "_until", "_row.*")
    )
    return _join_validity_intervals(left, intervals_df, keys, left_time)


def join_as_of_within(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Left join to the latest right row that is at most ``tolerance_seconds`` old. Reads each side once."""
    hours = sequence(
        period_index(right_time, HOUR),
        period_index(right_time, HOUR, offset=tolerance_seconds),
    )
    next_start = lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    intervals_df = (
        right.withColumn("_from", unix_micros(right_time))
        .withColumn(
            "_until",
            least(
                next_start, col("_from") + (tolerance_seconds * MICROS_PER_SECOND + 1)
            ),
        )
        .withColumn("_hour", explode(hours))
        .where(col("_hour") * (HOUR * MICROS_PER_SECOND) < col("_until"))
    )
    return _join_validity_intervals(left, intervals_df, keys, left_time)


def _join_validity_intervals(
    left: DataFrame, intervals_df: DataFrame, keys: list[str], left_time: str
) -> DataFrame:
    key_aliases = {key: f"_key_{key}" for key in keys}
    left_micros = unix_micros(left_time)
    condition = [
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
        period_index(left_time, HOUR) == col("_hour"),
        left_micros >= col("_from"),
        col("_until").isNull() | (left_micros < col("_until")),
    ]
    joined_df = left.join(
        intervals_df.withColumnsRenamed(key_aliases), condition, "left"
    )
    return joined_df.drop(*key_aliases.values(), "_hour", "_from", "_until")
