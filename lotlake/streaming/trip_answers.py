"""Recommend carparks for a stream of trip requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlake.functions.clock import utc_day, week_hour
from lotlake.gold.trips import build_historical_candidates, with_top_candidates
from lotlake.operators.spatial import PLACE, TARGET
from lotlake.sources.day_table import DayPartitionedTable, collect_distinct_days
from lotlake.sources.versioned_table import VersionedTable
from lotlake.streaming.job import StreamJob, write_batch_to_log

_CANDIDATE_SCHEMA = "carpark_id string, week_hour int, mean_availability double, latitude double, longitude double"
_RECOMMENDATION_SCHEMA = (
    "trip_id bigint, carpark_id string, distance_km double, mean_availability double"
)


class TripRecommendations(StreamJob):
    """Recommends, once per trip, the nearby carpark with the highest historical availability at the arrival time.

    Recommendations are partitioned by request date. A duplicate request is an exact copy with the same date, so
    deduplication only reads that day's partition, however late the duplicate arrives.
    """

    name = "trip_answers"
    follows = "trip_requests"

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.offers = VersionedTable(spark, f"{self.folder}/offers", _CANDIDATE_SCHEMA)
        self.answers = DayPartitionedTable(
            spark, f"{self.folder}/answers", _RECOMMENDATION_SCHEMA, ["batch"]
        )

    def learn(self, silver: DataFrame) -> None:
        """Store each carpark's location and mean availability by hour of week. Batches use the latest version."""
        self.offers.commit(
            build_historical_candidates(silver, 1).select(
                "carpark_id", "week_hour", "mean_availability", *PLACE
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_columns = [
            week_hour("arrival_time").alias("week_hour"),
            utc_day("requested_at").alias("day"),
        ]
        return stream.select("trip_id", *TARGET, *time_columns)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        processed_trips = self.answers.read(collect_distinct_days(batch)).where(
            col("batch") < batch_id
        )
        new_trips = batch.distinct().join(processed_trips, "trip_id", "left_anti")
        write_batch_to_log(
            self.answers,
            with_top_candidates(new_trips, self.offers.read(), 1, how="left"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.answers.read().drop("day", "batch")
