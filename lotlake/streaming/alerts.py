"""Alerts for when carparks become full and when they reopen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, timestamp_micros, unix_micros, when

from lotlake.functions.clock import utc_day
from lotlake.gold.capacity import is_full
from lotlake.gold.readings import ordered_series_window
from lotlake.operators.joins import broadcast_if_small
from lotlake.operators.series import aggregate_and_partition_series
from lotlake.schemas import SERIES_KEYS
from lotlake.session import checkpoint
from lotlake.silver.keyed import PRIMARY_KEY, DEDUP_AGGREGATES, VALUE_COLUMNS
from lotlake.sources.day_table import DayPartitionedTable
from lotlake.streaming.job import StatefulStreamJob, write_batch_to_log
from lotlake.streaming.revisions import (
    MergeOnReadTable,
    compute_revisions,
    net_of_signs,
)

# A full carpark reopens only once more than 10% of its lots are available, so alerts do not flap.
OPEN_THRESHOLD_DIVISOR = 10

_READING_SCHEMA = "carpark_id string, lot_type string, snapshot_timestamp timestamp, lots_available int, total_lots int"


class FullAlerts(StatefulStreamJob):
    """Consumes silver rows and maintains a log of alternating ``full`` and ``open`` events per series.

    A late row can shift or cancel any later alert in its series, so each series in a batch is recomputed from its
    earliest new row and only changed alerts are written. The state holds the series that are currently full. Every
    alert toggles that status, so the parity of later alerts gives the prior state without reading earlier days.
    """

    name = "full_alerts"
    follows = "silver_history"
    state_schema = "carpark_id string, lot_type string"

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.rows = DayPartitionedTable(
            spark, f"{self.folder}/rows", _READING_SCHEMA, ["batch"], regroup=False
        )
        self.alerts = MergeOnReadTable(
            spark,
            f"{self.folder}/alerts",
            f"{_READING_SCHEMA}, event string, sign bigint",
            net_of_signs,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(col("total_lots") > 0).select(
            *PRIMARY_KEY, *VALUE_COLUMNS, utc_day("snapshot_timestamp").alias("day")
        )

    def fold(
        self, state_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        days = [day for (day,) in write_batch_to_log(self.rows, batch_df, batch_id)]
        if not days:
            return state_df
        new_rows_df = self.rows.read((day, batch_id) for day in days)
        affected_series_df = broadcast_if_small(
            new_rows_df.groupBy(SERIES_KEYS).agg(
                F.min("snapshot_timestamp").alias("since")
            )
        )
        # Use a literal so that predicate pushdown can skip the files of earlier batches.
        min_timestamp = timestamp_micros(
            lit(affected_series_df.agg(unix_micros(F.min("since"))).first()[0])
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            timestamp = col("snapshot_timestamp")
            return (
                df.where(timestamp >= min_timestamp)
                .join(affected_series_df, SERIES_KEYS)
                .where(timestamp >= col("since"))
            )

        affected_days = [day for day in self.rows.days() if day >= days[0]]
        old_alerts_df = checkpoint(
            filter_affected_rows(self.alerts.read_before(batch_id, affected_days))
        )
        readings_df = aggregate_and_partition_series(
            filter_affected_rows(self.rows.read(affected_days)),
            SERIES_KEYS,
            "snapshot_timestamp",
            **DEDUP_AGGREGATES,
        )
        revisions_df = checkpoint(
            compute_revisions(
                old_alerts_df,
                _detect_state_changes(
                    readings_df, _toggle_full_state(state_df, old_alerts_df)
                ),
            )
        )
        self.alerts.revise(revisions_df, batch_id)
        return _toggle_full_state(state_df, revisions_df)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*PRIMARY_KEY, "event", *VALUE_COLUMNS)


def _toggle_full_state(full_series_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return the series that are full after applying or retracting ``alerts_df``."""
    toggle_counts_df = (
        full_series_df.union(alerts_df.select(SERIES_KEYS)).groupBy(SERIES_KEYS).count()
    )
    return toggle_counts_df.where(col("count") % 2 == 1).select(SERIES_KEYS)


def _detect_state_changes(
    readings_df: DataFrame, initially_full_df: DataFrame
) -> DataFrame:
    """Return the readings that change a series' state.

    Readings between the two thresholds are ignored. Any other reading sets the state regardless of its
    previous value, so an alert is a reading whose event differs from the preceding event.
    """
    is_open = float(OPEN_THRESHOLD_DIVISOR) * col("lots_available") > col("total_lots")
    event = when(is_full("lots_available", "total_lots"), "full").when(is_open, "open")
    return (
        readings_df.withColumn("event", event)
        .where(col("event").isNotNull())
        .unionByName(
            initially_full_df.withColumn("event", lit("full")), allowMissingColumns=True
        )
        .withColumn(
            "before", lag("event", default="open").over(ordered_series_window())
        )
        .where((col("event") != col("before")) & col("snapshot_timestamp").isNotNull())
        .select(
            *PRIMARY_KEY,
            *VALUE_COLUMNS,
            "event",
            utc_day("snapshot_timestamp").alias("day"),
        )
    )
