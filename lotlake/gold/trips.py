"""Carpark recommendations for a target location and an arrival time.

Many trips share the same query key, so results are computed once per distinct key and joined back to the trips.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, struct, when

from lotlake.functions.clock import SLOT_SECONDS, floor_to, week_hour
from lotlake.functions.geo import distance_km, is_valid_coordinate
from lotlake.functions.numeric import round_for_comparison
from lotlake.gold.capacity import get_availability_rows, compute_series_capacities
from lotlake.gold.carparks import carpark_places, series_digest
from lotlake.gold.week import week_profile
from lotlake.operators.joins import broadcast_if_small, join_with_adaptive_skew
from lotlake.operators.ranking import top_k
from lotlake.operators.spatial import (
    PLACE,
    SLACK_KM,
    TARGET,
    join_nearest_candidates,
    join_within,
)
from lotlake.session import checkpoint

RADIUS_KM = 1.0
DEFAULT_TOP_K = 5

QUERY_KEY = [*TARGET, "week_hour"]
_RECOMMENDATION_COLUMNS = [
    "rank",
    "carpark_id",
    "distance_km",
    "mean_availability",
    "n",
]


def _availability_order() -> list[Column]:
    return [round_for_comparison("mean_availability").desc(), col("carpark_id").asc()]


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, add the arrival ``week_hour`` and checkpoint. Assumes a trip's rows are exact duplicates."""
    distinct_trips = trips.select("trip_id", *TARGET, "arrival_time").distinct()
    return checkpoint(distinct_trips.withColumn("week_hour", week_hour("arrival_time")))


def offers(profile: DataFrame, locations: DataFrame, k: int) -> DataFrame:
    """Build recommendation candidates by joining the weekly profile to carpark locations.

    Keeps the top ``k`` per location and ``week_hour``, since other co-located carparks can never be recommended.
    """
    return top_k(
        profile.join(locations, "carpark_id"),
        [*PLACE, "week_hour"],
        _availability_order(),
        k,
    ).drop("rank")


def build_historical_candidates(silver: DataFrame, k: int) -> DataFrame:
    """Build candidates (see ``offers``) from the full history in two scans."""
    digest = series_digest(silver)
    return offers(
        week_profile(get_availability_rows(silver, compute_series_capacities(digest))),
        carpark_places(digest),
        k,
    )


def select_top_candidates(
    queries: DataFrame, candidates: DataFrame, k: int, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return the ``k`` most available candidates within the radius for each distinct valid target and ``week_hour``."""
    valid_queries = (
        queries.where(is_valid_coordinate(*TARGET)).select(QUERY_KEY).distinct()
    )
    # Rounding is expensive, so do it once per candidate rather than once per joined pair.
    scored = candidates.withColumn("grade", round_for_comparison("mean_availability"))
    pairs = join_within(valid_queries, scored, radius_km, on=["week_hour"])
    return top_k(pairs, QUERY_KEY, [desc("grade"), "carpark_id"], k).drop("grade")


def with_top_candidates(
    trips: DataFrame,
    candidates: DataFrame,
    k: int,
    radius_km: float = RADIUS_KM,
    how: str = "inner",
) -> DataFrame:
    """Join trips to the result of ``select_top_candidates`` on target and ``week_hour``."""
    return join_with_adaptive_skew(
        trips, select_top_candidates(trips, candidates, k, radius_km), QUERY_KEY, how
    )


def rank_nearby_carparks(
    silver: DataFrame,
    latitude: float,
    longitude: float,
    weekday: int,
    hour: int,
    k: int = DEFAULT_TOP_K,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Rank the carparks around one target by their availability at a local weekday (Monday is 1) and hour."""
    distance = distance_km(lit(latitude), lit(longitude), *map(col, PLACE)).alias(
        "distance_km"
    )
    nearby = broadcast_if_small(
        carpark_places(silver)
        .select("carpark_id", distance)
        .where(col("distance_km") <= radius_km)
    )
    availability = get_availability_rows(silver.join(nearby, "carpark_id", "left_semi"))
    hour_profile = week_profile(availability).where(
        col("week_hour") == (weekday - 1) * 24 + hour
    )
    top_carparks = (
        hour_profile.join(nearby, "carpark_id").orderBy(_availability_order()).limit(k)
    )
    return top_k(top_carparks, ["week_hour"], _availability_order(), k).select(
        _RECOMMENDATION_COLUMNS
    )


def recommend_carparks(
    trips: DataFrame,
    silver: DataFrame,
    k: int = DEFAULT_TOP_K,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return each trip's top ``k`` carparks within the radius, ranked by mean availability at its arrival hour."""
    return with_top_candidates(
        deduplicate_trips(trips), build_historical_candidates(silver, k), k, radius_km
    ).select("trip_id", *_RECOMMENDATION_COLUMNS)


def find_carparks_within_radius(
    trips: DataFrame, locations: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return every carpark within the radius of each trip's target."""
    targets = (
        trips.where(is_valid_coordinate(*TARGET)).select("trip_id", *TARGET).distinct()
    )
    return join_within(targets, locations, radius_km).select(
        "trip_id", "carpark_id", "distance_km", *PLACE
    )


def merge_colocated_carparks(locations: DataFrame) -> DataFrame:
    """Aggregate to one row per location, with the minimum carpark ID and the carpark count."""
    return locations.groupBy(PLACE).agg(
        F.min("carpark_id").alias("carpark_id"), count("*").alias("carparks")
    )


def find_nearest_carpark(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each trip's nearest carpark at any distance, and the number of carparks within 1 km.

    The radius join matches nearly all targets; only unmatched targets fall back to a global search.
    """

    def aggregate_nearest(pairs: DataFrame) -> DataFrame:
        nearest = F.min(
            struct(round_for_comparison("distance_km"), "carpark_id", "distance_km")
        )
        return pairs.groupBy(TARGET).agg(
            nearest["carpark_id"].alias("carpark_id"),
            nearest["distance_km"].alias("distance_km"),
            F.sum(when(col("distance_km") <= RADIUS_KM, col("carparks"))).alias(
                "within_1km"
            ),
        )

    trips = trips.select("trip_id", *TARGET)
    distinct_locations = checkpoint(merge_colocated_carparks(locations))
    targets = trips.where(is_valid_coordinate(*TARGET)).select(TARGET).distinct()
    radius_matches = checkpoint(
        aggregate_nearest(
            join_within(targets, distinct_locations, RADIUS_KM + SLACK_KM)
        )
    )
    fallback_matches = aggregate_nearest(
        join_nearest_candidates(
            targets.join(radius_matches, TARGET, "left_anti"), distinct_locations
        )
    )
    return (
        trips.distinct()
        .join(radius_matches.unionByName(fallback_matches), TARGET, "left")
        .select(
            "trip_id",
            "carpark_id",
            "distance_km",
            coalesce("within_1km", lit(0)).alias("within_1km"),
        )
    )


def backtest_recommendations(
    trips: DataFrame, silver: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the expected and actual availability of each trip's top recommendation.

    Evaluates trips arriving at or after ``cutoff``, using a weekly profile built from the history before it.
    """
    snapshot_ts = col("snapshot_timestamp")
    digest = series_digest(silver)
    availability = get_availability_rows(silver, compute_series_capacities(digest))
    trips = deduplicate_trips(trips.where(col("arrival_time") >= cutoff))
    candidates = offers(
        week_profile(availability.where(snapshot_ts < cutoff)),
        carpark_places(digest),
        1,
    )
    actuals = (
        availability.where(snapshot_ts >= floor_to(lit(cutoff), SLOT_SECONDS))
        .groupBy("carpark_id", "snapshot_timestamp")
        .agg(avg("availability").alias("actual"))
    )
    recommendations = with_top_candidates(trips, candidates, 1).withColumn(
        "snapshot_timestamp", floor_to("arrival_time", SLOT_SECONDS)
    )
    with_actuals = join_with_adaptive_skew(
        recommendations, actuals, ["carpark_id", "snapshot_timestamp"], "left"
    )
    return with_actuals.select(
        "trip_id", "carpark_id", col("mean_availability").alias("expected"), "actual"
    )
