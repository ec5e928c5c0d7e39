"""Sessionize file arrivals for each zone's feeds and measure the gaps between sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lead

from lotlake.functions.clock import MINUTE, period_index, seconds_between, utc_day
from lotlake.session import checkpoint_and_measure
from lotlake.streaming.job import StreamJob
from lotlake.streaming.revisions import (
    MergeOnReadTable,
    compute_revisions,
    net_of_signs,
)

# An inactivity gap of at least this length ends a session.
SESSION_GAP_SECONDS = 25 * MINUTE

_FEED_KEYS = ["zone_id", "source"]
_SESSION_SCHEMA = "zone_id bigint, source string, first_landed timestamp, last_landed timestamp, files bigint, sign bigint"


class FeedSessions(StreamJob):
    """Merges snapshot files, valid or not, into stored sessions that are partitioned by end date.

    A late file can extend an existing session or merge two. A batch reads only sessions that end near or after its
    earliest file, and writes only those that it changes.
    """

    name = "feed_sessions"
    follows = "bronze_files"

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.sessions = MergeOnReadTable(
            spark, f"{self.folder}/sessions", _SESSION_SCHEMA, net_of_signs
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("body").isNotNull()).select(*_FEED_KEYS, "landed_at")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Files in the same gap-sized period always share a session, so pre-aggregate busy feeds before the sort.
        periods = batch.groupBy(
            *_FEED_KEYS, period_index("landed_at", SESSION_GAP_SECONDS).alias("period")
        ).agg(
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            count("*").alias("files"),
        )
        lookback_start = F.min(
            utc_day(col("first_landed") - timedelta(seconds=SESSION_GAP_SECONDS))
        )
        incoming, first_day = checkpoint_and_measure(
            periods.drop("period"), lookback_start
        )
        if first_day:
            existing = self.sessions.read_before(
                batch_id, self.sessions.days_from(first_day)
            ).join(incoming, _FEED_KEYS, "semi")
            self.sessions.revise(
                compute_revisions(
                    existing,
                    _merge_sessions(incoming.union(existing.select(incoming.columns))),
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        next_session_start = lead("first_landed").over(
            Window.partitionBy(_FEED_KEYS).orderBy("first_landed")
        )
        gap_seconds = floor(seconds_between("last_landed", next_session_start))
        return (
            self.sessions.read()
            .drop("day", "sign")
            .withColumn("silent_seconds", gap_seconds)
        )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each feed's intervals that overlap or are less than the session gap apart."""
    feed_window = Window.partitionBy(_FEED_KEYS).orderBy("first_landed")
    max_previous_end = F.max("last_landed").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence",
            seconds_between(max_previous_end, "first_landed") >= SESSION_GAP_SECONDS,
        )
        .withColumn("session", count_if("after_silence").over(feed_window))
        .groupBy(*_FEED_KEYS, "session")
        .agg(
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
            F.sum("files").alias("files"),
        )
        .select(*intervals.columns, utc_day("last_landed").alias("day"))
    )
