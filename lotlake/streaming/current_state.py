"""The current state of each carpark. Both jobs consume snapshot files and ignore invalid ones.

A re-ingested snapshot overrides its earlier version for the series it contains. Other series keep their existing
values, even those from a snapshot that was later deleted; use ``SilverState`` to retract those too.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from lotlake.bronze.snapshots import is_valid, explode_lta_records, parse_snapshots
from lotlake.gold.filling import hours_to_full
from lotlake.gold.readings import compute_reading_deltas
from lotlake.schemas import SERIES_KEYS
from lotlake.sources.versioned_table import VersionedTable
from lotlake.streaming.job import StatefulStreamJob

_RECENCY_SCHEMA = "at timestamp, file struct<name string, zone_id bigint, landed_at timestamp>, position int"


class LatestState(StatefulStreamJob):
    """Tracks the latest LTA availability and the latest HDB capacity of every series.

    Both are structs ordered by recency, so the state update is a ``max`` and late files cannot override newer data.
    """

    name = "latest_state"
    follows = "bronze_files"
    state_schema = (
        "carpark_id string, lot_type string, "
        f"free struct<{_RECENCY_SCHEMA}, lots int, object_key string>, capacity struct<{_RECENCY_SCHEMA}, entry int, lots int>"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        recency_cols = [
            col("snapshot_timestamp").alias("at"),
            col("precedence").alias("file"),
            "position",
        ]
        availability = struct(
            *recency_cols, col("record.lta.lots_available").alias("lots"), "object_key"
        )
        capacity = struct(
            *recency_cols, "entry", col("offered.total_lots").alias("lots")
        )
        records = arrays_zip(
            *(coalesce(source, array()).alias(source) for source in ("lta", "hdb"))
        )
        return (
            parse_snapshots(stream_df)
            .where(is_valid())
            .select(
                "snapshot_timestamp",
                "precedence",
                "object_key",
                posexplode(records).alias("position", "record"),
            )
            .select(
                "*", posexplode_outer("record.hdb.entries").alias("entry", "offered")
            )
            .select(
                coalesce("record.lta.carpark_id", "record.hdb.carpark_id").alias(
                    "carpark_id"
                ),
                coalesce("record.lta.lot_type", "offered.lot_type").alias("lot_type"),
                when(col("entry").isNull(), availability).alias("free"),
                when(col("entry").isNotNull(), capacity).alias("capacity"),
            )
        )

    def fold(
        self, state_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        latest_aggs = (F.max(column).alias(column) for column in ("free", "capacity"))
        return state_df.unionByName(batch_df).groupBy(SERIES_KEYS).agg(*latest_aggs)

    def result(self) -> DataFrame:
        return (
            self.state.read()
            .where(col("free").isNotNull())
            .select(
                *SERIES_KEYS,
                col("free.at").alias("as_of"),
                col("free.lots").alias("lots_available"),
                col("free.object_key").alias("source_filepath"),
                col("capacity.lots").alias("total_lots"),
                col("capacity.at").alias("capacity_as_of"),
            )
        )


class LiveEta(StatefulStreamJob):
    """Estimates the time until each series is full from its two latest readings and its historical fill rate.

    Readings are stored as a sum and a count per file, because files for the same timestamp may still arrive or change.
    """

    name = "live_eta"
    follows = "bronze_files"
    state_schema = (
        "carpark_id string, lot_type string, "
        "newest array<struct<at timestamp, object_key string, landed_at timestamp, total bigint, n bigint>>, "
        "as_of timestamp, lots double, previous_lots double, capacity int, rate double, eta_hours double"
    )

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        schema = "carpark_id string, lot_type string, capacity int, rate double"
        self.history = VersionedTable(spark, f"{self.folder}/history", schema)

    def learn(self, silver_df: DataFrame) -> None:
        """Compute and store each series' capacity and mean fill rate. Batches use the latest stored version."""
        stats_df = (
            compute_reading_deltas(silver_df)
            .groupBy(SERIES_KEYS)
            .agg(F.max("capacity").alias("capacity"), avg("rate").alias("rate"))
        )
        self.history.commit(stats_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_lta_records(parse_snapshots(stream_df)).select(
            *SERIES_KEYS,
            col("snapshot_timestamp").alias("at"),
            "object_key",
            "precedence.landed_at",
            col("lots_available").alias("total"),
            lit(1).alias("n"),
        )

    def fold(
        self, state_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        def mean_lots(recency_rank: int) -> Column:
            total, count = (
                F.sum(when(col("age") == recency_rank, col(name)))
                for name in ("total", "n")
            )
            return total / count

        file_keys = ["at", "object_key", "landed_at"]
        return (
            state_df.select(*SERIES_KEYS, inline("newest"))
            .unionByName(batch_df)
            .groupBy(*SERIES_KEYS, *file_keys)
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .withColumn(
                "age",
                dense_rank().over(Window.partitionBy(SERIES_KEYS).orderBy(desc("at"))),
            )
            .where(col("age") <= 2)
            .withColumn(
                "last_landed",
                F.max("landed_at").over(Window.partitionBy(*SERIES_KEYS, "object_key")),
            )
            .where(col("landed_at") == col("last_landed"))
            .groupBy(SERIES_KEYS)
            .agg(
                collect_list(struct(*file_keys, "total", "n")).alias("newest"),
                F.max("at").alias("as_of"),
                mean_lots(1).alias("lots"),
                mean_lots(2).alias("previous_lots"),
            )
            .join(self.history.read(), SERIES_KEYS, "left")
            .withColumn(
                "eta_hours",
                hours_to_full(when(col("lots") < col("previous_lots"), col("rate"))),
            )
        )

    def result(self) -> DataFrame:
        return self.state.read().drop("newest")
