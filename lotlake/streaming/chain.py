"""The end-to-end hot path for one lake: from the poller logs through bronze and hot silver to per-series state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from lotlake.schemas import SERIES_KEYS
from lotlake.sources.bronze_stores import BronzeLake
from lotlake.sources.day_table import DayPartitionedTable
from lotlake.sources.versioned_table import VersionedTable
from lotlake.streaming.hot_silver import HotSilver
from lotlake.streaming.landing import HdbLandingJob, LtaLandingJob

_STATE_SCHEMA = (
    "carpark_id string, lot_type string, as_of timestamp, lots_available int, total_lots int, row_count bigint, "
    "matched_rows bigint, lots_sum bigint"
)
_TOTAL_COLUMNS = ["row_count", "matched_rows", "lots_sum"]


class SilverState(HotSilver):
    """Maintains hot silver plus each series' latest counts and totals. Run it instead of ``HotSilver``.

    A replaced or deleted snapshot cannot be retracted from a running aggregate, so the days affected by a batch
    are re-aggregated and the state is rebuilt from one summary row per series and day. Days promoted to the cold
    tier keep their last summary.
    """

    name = "silver_state"

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.summaries = DayPartitionedTable(
            spark, f"{self.folder}/summaries", _STATE_SCHEMA
        )
        self.state = VersionedTable(spark, f"{self.folder}/state", _STATE_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = set(self.merge_batch(batch_df, batch_id)).difference(
            self.cold_days()
        )
        grouped_readings = self.hot.read(affected_days).groupBy(
            *SERIES_KEYS, "day", col("snapshot_timestamp").alias("as_of")
        )
        stats_df = grouped_readings.agg(
            F.min("lots_available").alias("lots_available"),
            F.max("total_lots").alias("total_lots"),
            count("*").alias("row_count"),
            count("total_lots").alias("matched_rows"),
            F.sum("lots_available").alias("lots_sum"),
        )
        self.summaries.replace(_aggregate_state(stats_df, "day"), affected_days)
        # A snapshot stored in the wrong partition can make one timestamp appear under two days.
        by_timestamp_df = (
            self.summaries.read()
            .groupBy(*SERIES_KEYS, "as_of")
            .agg(
                F.min("lots_available").alias("lots_available"),
                F.max("total_lots").alias("total_lots"),
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            )
        )
        self.state.commit(_aggregate_state(by_timestamp_df), batch_id)

    def result(self) -> DataFrame:
        return self.state.read()


def catch_up_pipeline(
    spark: SparkSession, lake: str, lta_pages_df: DataFrame, hdb_responses_df: DataFrame
) -> DataFrame:
    """Land all available data from both log streams, process it into silver, and return the state."""
    queries = [
        LtaLandingJob(spark, lake).start(lta_pages_df),
        HdbLandingJob(spark, lake).start(hdb_responses_df),
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return SilverState(spark, lake).catch_up(BronzeLake(spark, lake).stream())


def _aggregate_state(by_timestamp_df: DataFrame, *extra_keys: str) -> DataFrame:
    return by_timestamp_df.groupBy(*SERIES_KEYS, *extra_keys).agg(
        *(
            max_by(name, "as_of").alias(name)
            for name in ("as_of", "lots_available", "total_lots")
        ),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
