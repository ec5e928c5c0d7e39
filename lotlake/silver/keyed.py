"""A silver table with a unique primary key, maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, when

from lotlake.functions.clock import utc_day
from lotlake.schemas import SERIES_KEYS
from lotlake.session import checkpoint_and_measure
from lotlake.sources.day_table import DayPartitionedTable

PRIMARY_KEY = [*SERIES_KEYS, "snapshot_timestamp"]
VALUE_COLUMNS = ["lots_available", "total_lots"]
DEDUP_AGGREGATES = {
    "lots_available": (F.min, "lots_available"),
    "total_lots": (F.max, "total_lots"),
}

_STORED_SCHEMA = (
    "carpark_id string, lot_type string, snapshot_timestamp timestamp, lots_available int, total_lots int, "
    "action string"
)


def deduplicate_by_key(silver_df: DataFrame) -> DataFrame:
    """Deduplicate by primary key, keeping the minimum available lots and maximum capacity, and add ``day``."""
    return (
        silver_df.groupBy(PRIMARY_KEY)
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in DEDUP_AGGREGATES.items()
            )
        )
        .withColumn("day", utc_day("snapshot_timestamp"))
    )


class KeyedSilver:
    """A table with one row per carpark, lot type and snapshot timestamp, partitioned by UTC day."""

    def __init__(self, spark: SparkSession, lake: str):
        self.table = DayPartitionedTable(
            spark, f"{lake}/level=silver_keyed", _STORED_SCHEMA
        )

    def load(self, silver_df: DataFrame) -> None:
        """Run the initial load from deduplicated silver rows."""
        self.table.replace(
            deduplicate_by_key(silver_df).withColumn("action", lit("kept"))
        )

    def upsert(self, silver_df: DataFrame) -> DataFrame:
        """Upsert ``silver_df`` by primary key, rewriting only the affected day partitions.

        Returns the full table. ``action`` gives each row's outcome for this call: ``inserted``, ``updated``,
        ``unchanged``, or ``kept`` if its key was not in the input.
        """
        updates_df, affected_days = checkpoint_and_measure(
            deduplicate_by_key(silver_df), collect_set("day")
        )
        old, new = col("old"), col("new")
        action = (
            when(new.isNull(), "kept")
            .when(old.isNull(), "inserted")
            .when(old == new, "unchanged")
            .otherwise("updated")
        )
        merged_df = (
            self.table.read_for_update(affected_days)
            .select("day", *PRIMARY_KEY, struct(*VALUE_COLUMNS).alias("old"))
            .join(
                updates_df.select(
                    "day", *PRIMARY_KEY, struct(*VALUE_COLUMNS).alias("new")
                ),
                ["day", *PRIMARY_KEY],
                "full",
            )
            .withColumns({"action": action, "final": coalesce(new, old)})
        )
        self.table.replace(merged_df.select("day", *PRIMARY_KEY, "final.*", "action"))
        current_action = when(col("day").isin(affected_days), col("action")).otherwise(
            "kept"
        )
        return self.table.read().select(
            *PRIMARY_KEY, *VALUE_COLUMNS, current_action.alias("action")
        )
