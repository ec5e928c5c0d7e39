"""Holt's linear smoothing of irregular time series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, when
from pyspark.sql.types import DoubleType, StructField, StructType

from lotlake.functions.clock import HOUR, seconds_between

# Older readings no longer affect the result once their weight falls below this threshold.
_NEGLIGIBLE_WEIGHT = 1e-30


def holt_smooth(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value_col: str,
    level_weight: float,
    trend_weight: float,
    restart_after_seconds: int,
) -> DataFrame:
    """Add a smoothed ``level`` and its ``trend`` per hour to series with one row per key and timestamp.

    Window functions cannot express the recurrence. However, each step is an affine transform of (level, trend),
    and these transforms compose, so each Arrow batch is computed with a vectorised prefix scan.
    Only the final state is carried between batches, so a full series never needs to fit in memory.
    """
    elapsed = seconds_between(
        lag(time_col).over(Window.partitionBy(*keys).orderBy(time_col)), time_col
    )
    elapsed_df = df.withColumn(
        "_hours", when(elapsed <= restart_after_seconds, elapsed / HOUR)
    )

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros(2)
        for batch in batches:
            observed = batch.column(value_col).to_numpy(zero_copy_only=False)
            hours = batch.column("_hours").to_numpy(zero_copy_only=False)

            # coeffs[i] holds the coefficients of (previous level, previous trend, 1) for the level (0) or trend (1).
            coeffs = np.empty((2, 3, batch.num_rows))
            coeffs[0, 0], coeffs[0, 1], coeffs[0, 2] = (
                1 - level_weight,
                (1 - level_weight) * hours,
                level_weight * observed,
            )
            coeffs[1] = trend_weight * coeffs[0] / hours
            coeffs[1, 0] -= trend_weight / hours
            coeffs[1, 1] += 1 - trend_weight
            restart_mask = np.isnan(hours)
            coeffs[:, :, restart_mask] = 0
            coeffs[0, 2, restart_mask] = observed[restart_mask]

            stride = 1
            while (
                stride < batch.num_rows
                and np.abs(coeffs[:, :2, stride:]).max() > _NEGLIGIBLE_WEIGHT
            ):
                later = coeffs[:, :, stride:]
                earlier = coeffs[:, :, :-stride]
                composed = later[:, 0:1] * earlier[0] + later[:, 1:2] * earlier[1]
                composed[:, 2] += later[:, 2]
                coeffs[:, :, stride:] = composed
                stride *= 2

            smoothed = coeffs[:, 0] * state[0] + coeffs[:, 1] * state[1] + coeffs[:, 2]
            state = smoothed[:, -1]
            level, trend = map(pa.array, smoothed)
            yield batch.drop_columns("_hours").append_column(
                "level", level
            ).append_column("trend", trend)

    schema = StructType(
        [
            *df.schema,
            StructField("level", DoubleType()),
            StructField("trend", DoubleType()),
        ]
    )
    return elapsed_df.sortWithinPartitions(*keys, time_col).mapInArrow(
        smooth_batches, schema
    )
