"""Base classes and helpers for streaming jobs.

Snapshots can arrive days late, and a watermark would drop them. State that is too large to keep in Spark's
state store indefinitely is therefore stored in tables, where batch writes are made idempotent in one of three ways:

* A **batch log** is a ``DayPartitionedTable`` with a partition per batch. A replay overwrites its own partitions,
  and the output is recomputed from the log for only the hours or days that the batch affected.
* A ``MergeOnReadTable`` stores only a batch's changes. A replay first removes those left by the failed attempt.
* **Running state** is a ``VersionedTable`` that is committed together with the ID of the last applied batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lotlake.session import configure, ship_package
from lotlake.sources.day_table import DayPartitionedTable
from lotlake.sources.versioned_table import VersionedTable


class StreamJob(ABC):
    """Streams the input table named by ``follows``. Its checkpoint and tables are in ``<lake>/level=stream/<name>``."""

    name: str
    follows: str

    def __init__(self, spark: SparkSession, lake: str):
        self.spark = configure(spark)
        self.lake = lake
        self.folder = f"{lake}/level=stream/{self.name}"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark plans together with the scan, before ``foreachBatch``."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with a micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, at an interval such as ``"10 minutes"`` or until the backlog is processed."""
        ship_package(self.spark)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class StatefulStreamJob(StreamJob):
    """A job that merges each batch into a single state table with the schema ``state_schema``."""

    state_schema: str

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.state = VersionedTable(spark, f"{self.folder}/state", self.state_schema)

    @abstractmethod
    def fold(self, state: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the state after applying a batch."""

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.state.progress(default=-1):
            self.state.commit(self.fold(self.state.read(), batch, batch_id), batch_id)


def write_batch_to_log(
    log: DayPartitionedTable, df: DataFrame, batch_id: int
) -> list[tuple]:
    """Write rows to a log whose last partition column is ``batch``, and return the affected parent partitions."""
    written_partitions = log.replace(df.withColumn("batch", lit(batch_id)))
    return [partition[:-1] for partition in written_partitions]
