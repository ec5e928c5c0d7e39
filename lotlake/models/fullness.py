"""Estimate the probability that a carpark is full at a given time of week."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
)

from lotlake.functions.clock import DAY, HOUR, SLOT_SECONDS, day_type_time_bucket
from lotlake.gold.capacity import is_full, compute_series_capacities
from lotlake.gold.readings import aggregate_readings
from lotlake.operators.sizing import estimate_sort_partitions
from lotlake.schemas import SERIES_KEYS
from lotlake.session import checkpoint_and_measure
from lotlake.sources.versioned_table import VersionedTable

_NUM_TIME_STEPS = 2 * DAY // SLOT_SECONDS

# Time columns that subdivide a series, from coarse to fine. The window partitions are nested, so they share one sort.
_TIME_GRANULARITIES = ("hour_of_day", "routine_hour", "step")

# Prior weights (pseudo-counts) given to the parent level's estimate: first for the series, then for each granularity.
_WEIGHTS = (2, 1, 2, 6)


class FullnessModel:
    """Estimate fullness from hierarchically smoothed frequencies per series, day type and ten-minute slot.

    Each frequency is shrunk towards the next coarser level: the hour for that day type, the hour across all
    days, the series, and finally all carparks. An unseen slot or series falls back to its parent level.
    """

    def __init__(self, spark: SparkSession, lake: str):
        schema = "carpark_id string, lot_type string, step int, probability double"
        self.parameters = VersionedTable(spark, f"{lake}/level=models/fullness", schema)

    def train(self, silver_df: DataFrame, until: datetime) -> None:
        """Fit the model on the rows before ``until`` and save it. Capacities also use only those rows."""
        counts_df, global_rate = checkpoint_and_measure(
            label_readings(silver_df.where(col("snapshot_timestamp") < until))
            .groupBy(
                *SERIES_KEYS,
                day_type_time_bucket("snapshot_timestamp", SLOT_SECONDS).alias("step"),
            )
            .agg(count("*").alias("n"), count_if("is_full").alias("full")),
            coalesce((F.sum("full") + 1) / (F.sum("n") + 2), lit(0.5)),
        )
        series_df, series_count = checkpoint_and_measure(
            counts_df.select(SERIES_KEYS).distinct(), count("*")
        )
        day_type_hour = floor(col("step") / (HOUR // SLOT_SECONDS))
        params_df = (
            series_df.withColumn(
                "step", explode(sequence(lit(0), lit(_NUM_TIME_STEPS - 1)))
            )
            .unionByName(counts_df, allowMissingColumns=True)
            .repartition(
                estimate_sort_partitions(
                    silver_df.sparkSession, series_count * _NUM_TIME_STEPS
                ),
                *SERIES_KEYS,
            )
            .groupBy(*SERIES_KEYS, "step")
            .agg(F.sum("n").alias("n"), F.sum("full").alias("full"))
            .fillna(0)
            .withColumns(
                {"routine_hour": day_type_hour, "hour_of_day": day_type_hour % 24}
            )
            .withColumn("probability", lit(global_rate))
            .sortWithinPartitions(*SERIES_KEYS, *_TIME_GRANULARITIES)
        )
        for depth, weight in enumerate(_WEIGHTS):
            window = Window.partitionBy(*SERIES_KEYS, *_TIME_GRANULARITIES[:depth])
            smoothed = (F.sum("full").over(window) + weight * col("probability")) / (
                F.sum("n").over(window) + weight
            )
            params_df = params_df.withColumn("probability", smoothed)
        self.parameters.commit(
            params_df.select(*SERIES_KEYS, "step", "probability"),
            {"overall": global_rate},
        )

    def predict(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Add the ``probability`` of being full to rows with series keys and a ``snapshot_timestamp``.

        Pass an approximate ``row_count`` for ``df`` to size the join partitions by row count. Omit it when the input
        is skewed towards one series and time, so adaptive execution can size the partitions and split the hot key.
        """
        metadata = self.parameters.progress()
        if metadata is None:
            raise LookupError(f"no model has been trained in {self.parameters.root}")
        spark = df.sparkSession
        join_keys = [*SERIES_KEYS, "step"]
        params_df = self.parameters.read()
        features_df = df.withColumn(
            "step", day_type_time_bucket("snapshot_timestamp", SLOT_SECONDS)
        )
        num_partitions = (
            0
            if row_count is None
            else estimate_sort_partitions(spark, row_count + params_df.count())
        )
        # Skip repartitioning for small inputs so adaptive execution can coalesce their partitions.
        if num_partitions > spark.sparkContext.defaultParallelism:
            features_df = features_df.repartition(num_partitions, *join_keys)
            params_df = params_df.repartition(num_partitions, *join_keys).hint("merge")
        return (
            features_df.join(params_df, join_keys, "left")
            .withColumn(
                "probability", coalesce("probability", lit(metadata["overall"]))
            )
            .drop("step")
        )

    def backtest(self, silver_df: DataFrame, since: datetime) -> DataFrame:
        """Return predictions and actual labels for readings at or after ``since`` that have a positive capacity."""
        recent_df = silver_df.where(col("snapshot_timestamp") >= since)
        return self.predict(
            label_readings(recent_df, compute_series_capacities(silver_df)),
            recent_df.count(),
        )


def label_readings(
    silver_df: DataFrame, capacities_df: DataFrame | None = None
) -> DataFrame:
    """Return the aggregated readings that have a positive capacity, labelled with ``is_full``."""
    readings_df = aggregate_readings(silver_df, capacities_df).where(
        col("capacity") > 0
    )
    return readings_df.select(
        *SERIES_KEYS, "snapshot_timestamp", is_full("lots").alias("is_full")
    )
