"""Incrementally land snapshots from the pollers' streaming logs."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlake.bronze.inventory import landed_snapshots
from lotlake.bronze.polls import hdb_snapshots, lta_snapshots, with_snapshot_timestamp
from lotlake.functions.clock import utc_day, utc_hour
from lotlake.operators.joins import broadcast_if_small
from lotlake.schemas import INPUT_TABLES
from lotlake.sources.bronze_stores import SLOT_KEYS, BronzeLake
from lotlake.sources.day_table import DayPartitionedTable
from lotlake.streaming.job import StreamJob, write_batch_to_log


class LandingJob(StreamJob):
    """Consumes a poller's log and rebuilds the snapshots of the slots that each batch affects.

    A late row can extend a snapshot, truncate it or invalidate its poll. If the poll is invalidated, the slot
    falls back to an earlier poll, or its snapshot is retracted.
    """

    source: str

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.attempts = DayPartitionedTable(
            spark,
            f"{self.folder}/attempts",
            INPUT_TABLES[self.follows],
            ["hour", "batch"],
        )
        self.bronze = BronzeLake(spark, lake)

    @abstractmethod
    def assemble(self, attempts: DataFrame) -> DataFrame:
        """Build snapshots from ``attempts``, which holds every log row of the slots it covers."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumns(
            {"day": utc_day("poll_start"), "hour": utc_hour("poll_start")}
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempts = with_snapshot_timestamp(
            self.attempts.read(write_batch_to_log(self.attempts, batch, batch_id))
        )
        slots = attempts.where(col("batch") == batch_id).select(SLOT_KEYS).distinct()
        self.bronze.land(
            self.source,
            self.assemble(attempts.join(broadcast_if_small(slots), SLOT_KEYS, "semi")),
            slots,
        )

    def result(self) -> DataFrame:
        return landed_snapshots(self.bronze.files(), self.source)


class LtaLandingJob(LandingJob):
    """Lands LTA snapshots as pages arrive."""

    name = "lta_landing"
    follows = "lta_pages"
    source = "lta"

    def assemble(self, attempts: DataFrame) -> DataFrame:
        return lta_snapshots(attempts)


class HdbLandingJob(LandingJob):
    """Lands HDB snapshots as request attempts arrive."""

    name = "hdb_landing"
    follows = "hdb_responses"
    source = "hdb"

    def assemble(self, attempts: DataFrame) -> DataFrame:
        return hdb_snapshots(attempts)
