"""Exact median for groups with too many distinct values for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, shiftright, signum, when

_BUCKETS_PER_DOUBLING = 256


def exact_median(
    df: DataFrame, keys: list[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the ``median`` of the non-null values per group, averaging the middle two for an even count.

    A histogram of narrow logarithmic buckets locates the one or two buckets containing the middle ranks, and
    only their distinct values are sorted. ``df`` is read twice. ``weight`` names an optional column of
    frequency weights.
    """
    bucket = floor(
        signum(value_col) * log2(F.abs(value_col) + 1) * _BUCKETS_PER_DOUBLING
    )
    bucketed_df = df.where(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        bucket.alias("_bucket"),
        (col(weight) if weight else lit(1)).alias("_count")
    )
    group_window = Window.partitionBy(*keys)
    count = col("_count")

    def contains_rank(rank: str) -> Column:
        return (col("_before") <= col(rank)) & (col(rank) < col("_before") + count)

    median_buckets_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(F.sum(count).alias("_count"))
        .withColumns(
            {
                "_before": F.sum(count).over(group_window.orderBy("_bucket")) - count,
                "_lower": shiftright(F.sum(count).over(group_window) - 1, 1),
                "_upper": shiftright(F.sum(count).over(group_window), 1),
            }
        )
        .where(contains_rank("_lower") | contains_rank("_upper"))
        .drop("_count")
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    lower, upper = (
        F.max(when(contains_rank(rank), col(value_col)))
        for rank in ("_lower", "_upper")
    )
    return (
        bucketed_df.groupBy(*keys, "_bucket", value_col)
        .agg(F.sum(count).alias("_count"))
        .join(median_buckets_df, [*keys, "_bucket"])
        .withColumn(
            "_before", col("_before") + F.sum(count).over(bucket_window) - count
        )
        .groupBy(keys)
        .agg(((lower + upper) / 2).alias("median"))
    )
