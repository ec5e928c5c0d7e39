"""Merge-on-read tables that a stream updates by appending only the changes."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size

from lotlake.session import checkpoint_and_measure
from lotlake.sources.day_table import DayPartitionedTable, collect_distinct_days

MAX_REVISIONS = 24


class MergeOnReadTable:
    """A table where each batch appends revisions to the affected day partitions, and ``net`` merges them on read.

    The output of ``net`` must itself be a valid revision. A partition that reaches ``max_revisions`` is compacted
    into one revision, so file count and read cost do not grow with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        net: Callable[[DataFrame], DataFrame],
        max_revisions: int = MAX_REVISIONS,
    ):
        self.table = DayPartitionedTable(spark, root, f"{schema}, batch bigint")
        self.net = net
        self.max_revisions = max_revisions

    def read(self) -> DataFrame:
        """Return the current rows, with all revisions merged."""
        return self.net(self.table.read().drop("batch"))

    def read_before(self, batch_id: int, days: Iterable[date]) -> DataFrame:
        """Read the given days as they were before ``batch_id``, ignoring rows from a failed attempt at that batch."""
        return self.net(
            self.table.read_for_update(days)
            .where(col("batch") < batch_id)
            .drop("batch")
        )

    def days_from(self, start_day: date) -> list[date]:
        """Return the stored days on or after ``start_day``."""
        self.table.finish_swaps()
        return [day for day in self.table.days() if day >= start_day]

    def revise(self, revisions: DataFrame, batch_id: int) -> None:
        """Append a batch's revisions, first compacting days at the revision limit or with a failed attempt's rows."""
        revisions, days = checkpoint_and_measure(revisions, collect_set("day"))
        needs_compaction = (size(collect_set("batch")) >= self.max_revisions) | (
            F.max("batch") >= batch_id
        )
        if days_to_compact := collect_distinct_days(
            self.table.read_for_update(days)
            .groupBy("day")
            .agg(needs_compaction.alias("due"))
            .where("due")
        ):
            self.table.replace(
                _with_batch_id(
                    self.read_before(batch_id, days_to_compact), batch_id - 1
                ),
                days_to_compact,
            )
        self.table.append(_with_batch_id(revisions, batch_id))


def compute_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the revisions that turn ``old`` into ``new``, with ``sign`` 1 for inserts and -1 for retractions."""
    return net_of_signs(
        new.withColumn("sign", lit(1)).union(old.select(*new.columns, lit(-1)))
    )


def net_of_signs(revisions: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that cancel out."""
    grouped = revisions.groupBy([name for name in revisions.columns if name != "sign"])
    return grouped.agg(F.sum("sign").alias("sign")).where(col("sign") != 0)


def _with_batch_id(revisions: DataFrame, batch_id: int) -> DataFrame:
    return revisions.withColumn("batch", lit(batch_id).cast("bigint"))
