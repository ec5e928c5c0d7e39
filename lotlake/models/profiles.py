"""Similarity search and clustering of carparks by weekly availability profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from lotlake.functions.clock import HOUR, day_type_time_bucket
from lotlake.functions.numeric import zero_below
from lotlake.operators.similarity import find_approx_nearest_neighbours
from lotlake.session import checkpoint_and_measure

PROFILE_LENGTH = 48
SIMILAR_CARPARKS = 3
NUM_CLUSTERS = 6
DISTANCE_TOLERANCE = 1e-9


def build_availability_profiles(availability_df: DataFrame) -> DataFrame:
    """Build each carpark's ``profile``: mean availability for the 24 weekday hours, then the 24 weekend hours.

    Missing hours are imputed with the carpark's overall mean.
    """
    total, n = col("total"), col("n")
    hours = sequence(lit(0), lit(PROFILE_LENGTH - 1))
    profile = transform(
        hours, lambda hour: coalesce(try_element_at("means", hour), "overall")
    )
    return (
        availability_df.groupBy(
            "carpark_id", day_type_time_bucket("snapshot_timestamp", HOUR).alias("hour")
        )
        .agg(F.sum("availability").alias("total"), count("*").alias("n"))
        .groupBy("carpark_id")
        .agg(
            map_from_entries(collect_list(struct("hour", total / n))).alias("means"),
            (F.sum(total) / F.sum(n)).alias("overall"),
        )
        .select("carpark_id", profile.alias("profile"))
    )


def find_similar_carparks(
    profiles_df: DataFrame, k: int = SIMILAR_CARPARKS
) -> DataFrame:
    """Find each carpark's approximate ``k`` nearest neighbours by profile, regardless of location."""
    return find_approx_nearest_neighbours(profiles_df.toDF("id", "vector"), k).select(
        col("id").alias("carpark_id"),
        "rank",
        col("neighbour").alias("similar_id"),
        zero_below(col("distance"), DISTANCE_TOLERANCE).alias("distance"),
    )


def cluster_profiles(
    profiles_df: DataFrame, lake: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign carparks to at most ``k`` clusters with k-means and compute each one's ``distance`` to its centroid.

    The centroids are written to ``<lake>/level=models/profile_clusters``.
    """
    profiles_df, profile_count = checkpoint_and_measure(profiles_df, count("*"))
    if profile_count:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer than k distinct profiles.
        k_means = KMeans(
            k=k, seed=1, maxIter=100, solver="row", predictionCol="cluster"
        )
        clustered_df = k_means.fit(features_df).transform(features_df)
    else:
        clustered_df = profiles_df.withColumn("cluster", lit(0))

    path = f"{lake}/level=models/profile_clusters"
    _compute_centroids(clustered_df).write.parquet(path, mode="overwrite")
    centroids_df = broadcast(profiles_df.sparkSession.read.parquet(path))
    return clustered_df.join(centroids_df, "cluster").select(
        "carpark_id",
        "cluster",
        _euclidean_distance("profile", "mean_profile").alias("distance"),
    )


def _compute_centroids(clustered_df: DataFrame) -> DataFrame:
    return (
        clustered_df.select("cluster", posexplode("profile").alias("hour", "value"))
        .groupBy("cluster", "hour")
        .agg(count("*").alias("carparks"), avg("value").alias("mean"))
        .groupBy("cluster", "carparks")
        .agg(
            sort_array(collect_list(struct("hour", "mean")))["mean"].alias(
                "mean_profile"
            )
        )
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
