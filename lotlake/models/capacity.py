"""Capacity estimation from lot availability, for carparks that do not report their capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lotlake.functions.numeric import clamp
from lotlake.schemas import SERIES_KEYS
from lotlake.session import checkpoint

NUM_FOLDS = 10

# A peak above SPIKE_FACTOR * p99 + SPIKE_MARGIN lots is treated as a counter fault.
SPIKE_FACTOR = 3
SPIKE_MARGIN = 1000

# Weight of the global ratio, as a pseudo-count of series, when smoothing each pattern's ratio.
GLOBAL_PRIOR_WEIGHT = 10

_LEVEL_BANDS = 5
_ANY_PATTERN = -1


def estimate_capacities(silver_df: DataFrame) -> DataFrame:
    """Return the capacity ``estimate``, ``reported`` capacity and ``peak`` available lots for each series.

    Carparks are rarely completely empty, so capacity exceeds peak availability by a ratio that depends on the
    usage pattern. The model is the median ratio per usage pattern, shrunk towards the global median.
    It is cross-fitted: each series' ratio comes only from carparks in other folds, never from its own.
    """
    series_df = checkpoint(_extract_series_features(silver_df))
    ratios_df = checkpoint(_compute_out_of_fold_ratios(series_df))
    global_ratios_df = ratios_df.where(col("pattern") == _ANY_PATTERN).select(
        "fold", col("ratio").alias("overall")
    )
    n = col("n")
    smoothed_ratio = (n * col("ratio") + GLOBAL_PRIOR_WEIGHT * col("overall")) / (
        n + GLOBAL_PRIOR_WEIGHT
    )
    # The ratios are small enough to broadcast, with at most one row per fold and pattern.
    return (
        series_df.join(broadcast(ratios_df), ["fold", "pattern"], "left")
        .join(broadcast(global_ratios_df), "fold", "left")
        .fillna({"n": 0, "ratio": 1.0, "overall": 1.0})
        .select(
            *SERIES_KEYS,
            "reported",
            "peak",
            (col("ceiling") * smoothed_ratio).alias("estimate"),
        )
    )


def publish_capacities(silver_df: DataFrame, lake_path: str) -> DataFrame:
    """Write the capacity estimates to ``<lake_path>/level=models/capacities`` and return them read back from there."""
    path = f"{lake_path}/level=models/capacities"
    estimates_df = estimate_capacities(silver_df)
    estimates_df.write.parquet(path, mode="overwrite")
    return silver_df.sparkSession.read.schema(estimates_df.schema).parquet(path)


def _extract_series_features(silver_df: DataFrame) -> DataFrame:
    """Compute each series' ``ceiling`` (peak availability excluding spikes) and usage ``pattern``.

    The pattern buckets median availability relative to the ceiling, with a separate bucket for series whose 99th
    percentile reaches the ceiling.
    """
    peak = col("peak")
    median = col("percentiles")[0]
    p99 = col("percentiles")[1]
    ceiling = greatest(
        when(peak > SPIKE_FACTOR * p99 + SPIKE_MARGIN, p99).otherwise(peak), lit(0.0)
    )
    availability_bucket = clamp(
        floor(_LEVEL_BANDS * median / (ceiling + 1)), 0, _LEVEL_BANDS - 1
    )
    return (
        silver_df.groupBy(SERIES_KEYS)
        .agg(
            F.max("total_lots").alias("reported"),
            F.max("lots_available").alias("peak"),
            percentile("lots_available", [0.5, 0.99]).alias("percentiles"),
        )
        .withColumns(
            {
                "ceiling": ceiling,
                "pattern": when(p99 >= ceiling, _LEVEL_BANDS).otherwise(
                    availability_bucket
                ),
                "fold": pmod(xxhash64("carpark_id"), NUM_FOLDS),
            }
        )
    )


def _compute_out_of_fold_ratios(series_df: DataFrame) -> DataFrame:
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    return (
        series_df.where((col("reported") > 0) & (col("ceiling") > 0))
        .withColumn("fold", explode(other_folds))
        .withColumn("pattern", explode(array("pattern", lit(_ANY_PATTERN))))
        .groupBy("fold", "pattern")
        .agg(
            count("*").alias("n"),
            percentile_approx(col("reported") / col("ceiling"), 0.5).alias("ratio"),
        )
    )
