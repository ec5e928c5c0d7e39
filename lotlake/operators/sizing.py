"""Size shuffle partitions by row count.

Adaptive execution sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
Readings compress to a few bytes each in a shuffle, so a single task can end up sorting many millions of rows.
"""

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.lotlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
DEFAULT_BYPASS_MERGE_THRESHOLD = 200


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partition count needed to sort each partition in memory and keep all cores busy."""
    return max(
        -(-row_count // get_rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def estimate_aggregation_partitions(
    spark: SparkSession, row_count: int, group_count: int
) -> int:
    """Estimate the partition count for aggregating rows read directly from files into wide rows.

    The row count determines the result up to the bypass merge threshold, where Spark stops streaming shuffle writes.
    Above it, each map task would buffer its whole split in memory, so it is exceeded only if the group count requires.
    """
    bypass_threshold = int(
        spark.conf.get(
            BYPASS_MERGE_THRESHOLD_SETTING, str(DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    )
    return max(
        min(estimate_sort_partitions(spark, row_count), bypass_threshold),
        estimate_sort_partitions(spark, group_count),
    )
