"""Carpark proximity analytics: nearby alternatives, neighbour correlations and walkable groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    least,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from lotlake.functions.clock import utc_day, utc_hour, weekday_and_hour
from lotlake.functions.numeric import clamp
from lotlake.gold.trips import (
    QUERY_KEY,
    select_top_candidates,
    offers,
    merge_colocated_carparks,
)
from lotlake.gold.variability import NEGLIGIBLE_VARIANCE, hourly_availability
from lotlake.gold.week import is_usually_full, is_well_observed
from lotlake.operators.components import connected_components
from lotlake.operators.joins import broadcast_if_small, join_with_adaptive_skew
from lotlake.operators.spatial import (
    PLACE,
    TARGET,
    as_targets,
    clique_id,
    join_within,
    weigh_cliques_within,
)
from lotlake.session import checkpoint

NEIGHBOUR_RADIUS_KM = 0.5
MIN_COMMON_HOURS = 24
WALK_KM = 0.3


def find_alternatives(profile_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """For each hour a carpark is usually full, find the alternative with the highest availability within 1 km."""
    profile_df = checkpoint(profile_df.where(is_well_observed()))
    locations_df = checkpoint(locations_df)
    full_hours_df = profile_df.where(is_usually_full()).select(
        "carpark_id", "week_hour"
    )
    queries_df = full_hours_df.join(as_targets(locations_df), "carpark_id", "left")
    # Keep the top two candidates, since the first may be the full carpark itself.
    candidates_df = select_top_candidates(
        queries_df, offers(profile_df, locations_df, 2), 2
    ).select(
        *QUERY_KEY,
        "rank",
        struct(
            col("carpark_id").alias("alternative_id"),
            col("mean_availability").alias("alternative_availability"),
            "distance_km",
        ).alias("offer"),
    )
    rank_excluding_self = when(
        col("offer.alternative_id") != col("carpark_id"), col("rank")
    )
    return (
        join_with_adaptive_skew(queries_df, candidates_df, QUERY_KEY, "left")
        .groupBy("carpark_id", "week_hour")
        .agg(min_by("offer", rank_excluding_self).alias("offer"))
        .select("carpark_id", *weekday_and_hour(), "offer.*")
    )


def compute_neighbour_correlations(
    availability_df: DataFrame,
    locations_df: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Compute the correlation of hourly availability for each pair of carparks within the radius.

    Hourly values are packed into a 24-element array per carpark and day, then paired by day in a salted radius
    join. Only partial moments are shuffled for each pair.
    """
    hour_of_day = col("hour")
    daily_df = checkpoint(
        hourly_availability(availability_df)
        .withColumn("hour", utc_hour("hour_start"))
        .groupBy("carpark_id", utc_day("hour_start").alias("day"))
        .agg(
            array(
                *(
                    F.max(when(hour_of_day == hour, col("observed")))
                    for hour in range(24)
                )
            ).alias("hours")
        )
        .join(broadcast_if_small(locations_df), "carpark_id")
    )
    left_df = as_targets(daily_df).withColumnsRenamed(
        {"carpark_id": "carpark_a", "hours": "a"}
    )
    right_df = daily_df.withColumnsRenamed({"carpark_id": "carpark_b", "hours": "b"})

    has_variance = least(var_pop("a"), var_pop("b")) >= NEGLIGIBLE_VARIANCE
    correlation = clamp(
        try_divide(covar_pop("a", "b"), sqrt(var_pop("a") * var_pop("b"))), -1.0, 1.0
    )
    return (
        join_within(left_df, right_df, radius_km, on=["day"])
        .where(col("carpark_a") < col("carpark_b"))
        .select("carpark_a", "carpark_b", "distance_km", inline(arrays_zip("a", "b")))
        .where(col("a").isNotNull() & col("b").isNotNull())
        .groupBy("carpark_a", "carpark_b", "distance_km")
        .agg(
            count("*").alias("hours"),
            when(has_variance, correlation).alias("correlation"),
        )
        .where(col("hours") >= MIN_COMMON_HOURS)
    )


def find_walkable_groups(
    locations_df: DataFrame, walk_km: float = WALK_KM
) -> DataFrame:
    """Find connected components of carparks linked within ``walk_km``, labelled by their smallest carpark ID.

    Each graph node is a 3D grid cell small enough that its carparks form a clique. This bounds the
    number of edges per node regardless of carpark density.
    """
    locations_df = checkpoint(locations_df)
    points_df = merge_colocated_carparks(locations_df).withColumn(
        "clique", clique_id(walk_km)
    )
    edges_df = checkpoint(
        weigh_cliques_within(
            points_df.select(*PLACE, "clique", col("carparks").alias("weight")), walk_km
        )
    )
    components_df = connected_components(
        edges_df.select(col("clique").alias("node"), col("reached").alias("neighbour"))
    )
    labelled_df = checkpoint(
        points_df.join(
            components_df.withColumnRenamed("node", "clique"), "clique", "left"
        ).withColumn("component", coalesce("component", "clique"))
    )
    groups_df = labelled_df.groupBy("component").agg(
        F.min("carpark_id").alias("group_id"), F.sum("carparks").alias("group_size")
    )
    degrees_df = (
        edges_df.groupBy(TARGET)
        .agg((F.sum("weight") - 1).alias("neighbours"))
        .toDF(*PLACE, "neighbours")
    )
    stats_df = join_with_adaptive_skew(
        labelled_df.select(*PLACE, "component"), groups_df, ["component"]
    ).join(degrees_df, PLACE)
    return join_with_adaptive_skew(locations_df, stats_df, PLACE).select(
        "carpark_id", "group_id", "group_size", "neighbours"
    )
