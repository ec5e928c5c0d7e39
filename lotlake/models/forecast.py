"""Forecast available lots one hour ahead."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    median,
    unix_micros,
)

from lotlake.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    SLOT_SECONDS,
    day_type_time_bucket,
)
from lotlake.gold.readings import aggregate_readings
from lotlake.schemas import SERIES_KEYS
from lotlake.sources.versioned_table import VersionedTable

HORIZON_SECONDS = HOUR

# Drift estimated from n days is scaled by n / (n + DRIFT_SHRINKAGE) to dampen the effect of a single outlier day.
DRIFT_SHRINKAGE = 0.25


class DriftForecast:
    """Forecast available lots as the last known count plus the series' typical drift over that hour.

    The model has one parameter per series, day type and ten-minute slot: the median change, which minimises
    absolute error and is robust to counter spikes. If the parameter is missing, the model predicts no change.
    """

    def __init__(self, spark: SparkSession, lake: str):
        schema = "carpark_id string, lot_type string, step int, drift double"
        self.parameters = VersionedTable(
            spark, f"{lake}/level=models/drift_forecast", schema
        )

    def train(self, silver_df: DataFrame, until: datetime) -> None:
        """Fit the model on the rows before ``until`` and save its parameters."""
        day_count = count("*")
        drift = (
            median(col("actual") - col("last_known"))
            * day_count
            / (day_count + DRIFT_SHRINKAGE)
        )
        train_df = _build_examples(silver_df.where(col("snapshot_timestamp") < until))
        self.parameters.commit(
            train_df.groupBy(*SERIES_KEYS, "step").agg(drift.alias("drift")),
            until.isoformat(),
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` lots at ``snapshot_timestamp``, given the ``last_known`` lots an hour earlier."""
        predicted = greatest(col("last_known") + coalesce("drift", lit(0.0)), lit(0.0))
        return (
            features_df.withColumn(
                "step", day_type_time_bucket("snapshot_timestamp", SLOT_SECONDS)
            )
            .join(self.parameters.read(), [*SERIES_KEYS, "step"], "left")
            .withColumn("predicted", predicted)
            .drop("step", "drift")
        )

    def backtest(self, silver_df: DataFrame, since: datetime) -> DataFrame:
        """Forecast every reading at or after ``since`` that has a reading exactly one hour earlier."""
        timestamp = col("snapshot_timestamp")
        recent_df = silver_df.where(
            timestamp >= since - timedelta(seconds=HORIZON_SECONDS)
        )
        return self.predict(_build_examples(recent_df).where(timestamp >= since))


def _build_examples(silver_df: DataFrame) -> DataFrame:
    offset = -HORIZON_SECONDS * MICROS_PER_SECOND
    window = (
        Window.partitionBy(SERIES_KEYS)
        .orderBy(unix_micros("snapshot_timestamp"))
        .rangeBetween(offset, offset)
    )
    return (
        aggregate_readings(silver_df)
        .select(
            *SERIES_KEYS,
            "snapshot_timestamp",
            day_type_time_bucket("snapshot_timestamp", SLOT_SECONDS).alias("step"),
            col("lots").alias("actual"),
            F.max("lots").over(window).alias("last_known"),
        )
        .where(col("last_known").isNotNull())
    )
