"""Hourly lot availability statistics, updated incrementally as silver rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from lotlake.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    floor_to,
    micros_between,
    utc_day,
)
from lotlake.schemas import SERIES_KEYS
from lotlake.streaming.job import StreamJob
from lotlake.streaming.revisions import MergeOnReadTable

_HOURLY_STATS_SCHEMA = (
    "carpark_id string, lot_type string, hour_start timestamp, n bigint, lots_sum bigint, min_lots int, max_lots int, "
    "last_order bigint, last_lots int, total_lots int"
)


class HourlyAvailability(StreamJob):
    """Consumes silver rows and stores partial aggregates per batch, which are merged on read.

    The cost of a batch therefore depends only on its size, not on how late its rows are or how long the history is.
    """

    name = "hourly_availability"
    follows = "silver_history"

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.figures = MergeOnReadTable(
            spark,
            f"{self.folder}/figures",
            _HOURLY_STATS_SCHEMA,
            _merge_partial_aggregates,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lots = col("lots_available")
        # Order by latest timestamp, then fewest lots. A numeric key instead of a struct keeps the aggregation hash-based.
        reverse_time_key = (
            micros_between("snapshot_timestamp", floor_to("snapshot_timestamp", HOUR))
            + HOUR * MICROS_PER_SECOND // 2
        )
        return stream_df.select(
            *SERIES_KEYS,
            floor_to("snapshot_timestamp", HOUR).alias("hour_start"),
            lit(1).alias("n"),
            *(
                lots.alias(name)
                for name in ("lots_sum", "min_lots", "max_lots", "last_lots")
            ),
            (reverse_time_key * 2**32 + lots).alias("last_order"),
            "total_lots",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.figures.revise(_merge_partial_aggregates(batch_df), batch_id)

    def result(self) -> DataFrame:
        mean_lots = (col("lots_sum") / col("n")).alias("mean_lots")
        stats_df = self.figures.read()
        return stats_df.select(
            *SERIES_KEYS,
            "hour_start",
            "n",
            mean_lots,
            "min_lots",
            "max_lots",
            "last_lots",
            "total_lots",
        )


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    stats_df = parts.groupBy(*SERIES_KEYS, "hour_start").agg(
        F.sum("n").alias("n"),
        F.sum("lots_sum").alias("lots_sum"),
        F.min("min_lots").alias("min_lots"),
        F.max("max_lots").alias("max_lots"),
        F.min("last_order").alias("last_order"),
        min_by("last_lots", "last_order").alias("last_lots"),
        F.max("total_lots").alias("total_lots"),
    )
    return stats_df.withColumn("day", utc_day("hour_start"))
