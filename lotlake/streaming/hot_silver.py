"""Near-real-time silver (the hot tier) and its cutover to the daily build (the cold tier)."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from lotlake.bronze.snapshots import is_valid, parse_snapshots, drop_valid_bodies
from lotlake.functions.clock import seconds_between
from lotlake.operators.joins import broadcast_if_small
from lotlake.schemas import INPUT_TABLES, SILVER
from lotlake.silver.build import (
    QUARANTINED_FILE,
    checked_snapshots,
    write_with_quarantine,
)
from lotlake.silver.merge import merge_feeds
from lotlake.sources import filesystem
from lotlake.sources.bronze_stores import SnapshotStore, filter_snapshot_files
from lotlake.sources.day_table import DayPartitionedTable
from lotlake.sources.silver_lake import SilverLake
from lotlake.sources.tables import create_empty_df
from lotlake.streaming.job import StreamJob, write_batch_to_log

HOT_LEVEL = "silver_hot"

_LATE_FILE_SCHEMA = "object_key string, zone_id bigint, source string, snapshot_timestamp timestamp, landed_at timestamp"
_VERSION_KEYS = ["object_key", "batch", "landed_at"]


class UnbuiltDayError(ValueError):
    """A day could not be promoted to the cold tier because the store has no snapshot files for it."""


class HotSilver(StreamJob):
    """Consumes snapshot files and rebuilds each hourly partition in which a batch adds, replaces or deletes one.

    An LTA snapshot is therefore visible immediately and enriched with capacities when the HDB snapshot arrives. A
    stream-stream join would instead delay the latest rows until the watermark had passed them.
    Files that land more than ``on_time_seconds`` (if set) after their snapshot time are left to the daily build.
    """

    name = "hot_silver"
    follows = "bronze_files"

    def __init__(
        self, spark: SparkSession, lake: str, on_time_seconds: int | None = None
    ):
        super().__init__(spark, lake)
        self.on_time_seconds = on_time_seconds
        parsed_df = self.prepare(
            filter_snapshot_files(create_empty_df(spark, INPUT_TABLES["bronze_files"]))
        ).drop("day", "hour")
        self.intake = DayPartitionedTable(
            spark, f"{self.folder}/intake", parsed_df.schema, ["hour", "batch"]
        )
        self.quarantine = DayPartitionedTable(
            spark, f"{self.folder}/quarantine", QUARANTINED_FILE, ["hour"]
        )
        self.late = DayPartitionedTable(
            spark, f"{self.folder}/late", _LATE_FILE_SCHEMA, ["hour"]
        )
        self.hot = SilverLake(spark, lake, HOT_LEVEL, ["hour"])
        self.cold = SilverLake(spark, lake)
        self._markers = f"{lake}/level=control/handed_over"
        self._days_begun: set[date] = set()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_valid_bodies(
            parse_snapshots(stream_df.withColumn("withdrawn", col("body").isNull()))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge_batch(batch_df, batch_id)

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Merge a batch into the hot table, and return the days present in the batch."""
        hour_partitions = write_batch_to_log(self.intake, batch_df, batch_id)
        snapshots_df = _get_latest_versions(self.intake.read(hour_partitions)).where(
            ~col("withdrawn")
        )
        self.quarantine.replace(snapshots_df.where(~is_valid()), hour_partitions)
        if self.on_time_seconds is not None:
            is_on_time = (
                seconds_between("snapshot_timestamp", "landed_at")
                <= self.on_time_seconds
            )
            self.late.replace(
                snapshots_df.where(is_valid() & ~is_on_time), hour_partitions
            )
            snapshots_df = snapshots_df.where(is_on_time)

        cold_days = self.cold_days()
        existing_hot_days = self.hot.days()
        merged_df = merge_feeds(snapshots_df.where(~col("day").isin(cold_days)))
        written_partitions = self.hot.replace(
            merged_df,
            [(day, hour) for day, hour in hour_partitions if day not in cold_days],
        )
        self._days_begun |= {day for day, _ in written_partitions}.difference(
            existing_hot_days
        )
        return sorted({day for day, _ in hour_partitions})

    def result(self) -> DataFrame:
        return self.hot.read().select(SILVER.names)

    def cold_days(self) -> list[date]:
        """Return the days that have been promoted to the cold tier."""
        markers = filesystem.glob_paths(self.spark, f"{self._markers}/*")
        return sorted(
            date.fromisoformat(marker.rpartition("/")[2]) for marker in markers
        )

    def hand_over(self, bronze: SnapshotStore, days: Iterable[date]) -> None:
        """Build completed days in the cold tier from all their files, including late ones, and switch readers over.

        The cutover is one marker file per day, created after the day is written. The stream may keep running. Days
        with no files in ``bronze`` stay hot and are reported in an ``UnbuiltDayError`` after the others are promoted.
        """
        days = set(days)
        with checked_snapshots(bronze.files(days)) as snapshots:
            write_with_quarantine(snapshots, self.lake)
        for day in set(snapshots.days).difference(self.cold_days()):
            filesystem.create(self.spark, f"{self._markers}/{day}", b"")
        if missing_days := sorted(days.difference(snapshots.days)):
            raise UnbuiltDayError(
                f"no snapshot files for {', '.join(map(str, missing_days))}"
            )

    def retire(self) -> list[str]:
        """Delete hot partitions that this job instance created for days now cold. Call once their readers are done.

        Returns the superseded partition paths from earlier runs, which are left to the storage lifecycle policy.
        """
        superseded_days = set(self.cold_days()) & set(self.hot.days())
        for day in superseded_days & self._days_begun:
            filesystem.remove(self.spark, self.hot.path(day))
        return [
            self.hot.path(day) for day in sorted(superseded_days - self._days_begun)
        ]

    def unified(self) -> DataFrame:
        """Return a combined silver view in which every ``day`` comes from exactly one ``tier``, ``cold`` or ``hot``."""
        cold_days = self.cold_days()
        cold_df = self.cold.read(cold_days).withColumn("tier", lit("cold"))
        hot_df = (
            self.hot.read(set(self.hot.days()) - set(cold_days))
            .drop("hour")
            .withColumn("tier", lit("hot"))
        )
        return cold_df.unionByName(hot_df)


def _get_latest_versions(intake_df: DataFrame) -> DataFrame:
    """Return the latest version of each object key. Only key columns are shuffled to find superseded versions."""
    recency_rank = rank().over(
        Window.partitionBy("object_key").orderBy(desc("batch"), desc("landed_at"))
    )
    superseded_df = intake_df.select(*_VERSION_KEYS, recency_rank.alias("age")).where(
        col("age") > 1
    )
    return intake_df.join(broadcast_if_small(superseded_df), _VERSION_KEYS, "anti")
