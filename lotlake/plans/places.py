"""Query plans for carpark locations and parking recommendations."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.gold import carparks, neighbourhoods, trips
from lotlake.plans import common_sql as sql
from lotlake.plans.inputs import (
    HOLDOUT_START,
    read_places,
    read_weekly_profile,
    read_availability,
)
from lotlake.sources.tables import read_silver, read_table

_PAIRS = f"""{sql.PLACES},
pairs AS (
    SELECT a.carpark_id AS carpark_a, b.carpark_id AS carpark_b,
        {sql.distance("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
    FROM places a, places b WHERE a.carpark_id <> b.carpark_id)"""


def carpark_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carpark's location, name, lot types and active status."""
    return carparks.directory(read_silver(spark, data_dir))


CARPARK_DIRECTORY_SQL = f"""WITH {sql.PLACES}
SELECT carpark_id, min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
    string_agg(DISTINCT lot_type, ',' ORDER BY lot_type) AS lot_types,
    last(agency ORDER BY snapshot_timestamp, agency) FILTER (agency <> '') AS agency,
    last(area ORDER BY snapshot_timestamp, area) FILTER (area <> '') AS area,
    last(development ORDER BY snapshot_timestamp, development) FILTER (development <> '') AS development,
    latitude, longitude, last_seen >= (SELECT max(snapshot_timestamp) FROM silver_history) - INTERVAL 24 HOUR AS active
FROM silver_history LEFT JOIN places USING (carpark_id) GROUP BY carpark_id, latitude, longitude"""


def gold_nearby_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five carparks within 1 km of a fixed venue by mean availability for a Friday 18:30 arrival."""
    return trips.rank_nearby_carparks(
        read_silver(spark, data_dir),
        latitude=1.32,
        longitude=103.72,
        weekday=5,
        hour=18,
    )


GOLD_NEARBY_TOPK_SQL = f"""WITH {sql.RATED}, {sql.PLACES}
SELECT row_number() OVER (ORDER BY round(mean_availability, 9) DESC, carpark_id)::INT AS rank, carpark_id,
    {sql.distance("1.32", "103.72", "latitude", "longitude")} AS distance_km, mean_availability, n
FROM cells JOIN places USING (carpark_id) WHERE weekday = 5 AND hour = 18 AND distance_km <= 1 QUALIFY rank <= 5"""


def gold_trip_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's top five carparks within 1 km, ranked by mean availability at the arrival weekday and hour."""
    return trips.recommend_carparks(
        read_table(spark, data_dir, "trip_requests"), read_silver(spark, data_dir)
    )


GOLD_TRIP_RECOMMENDATIONS_SQL = f"""WITH {sql.RATED}, {sql.TRIP_DISTANCES}
SELECT trip_id,
    row_number() OVER (PARTITION BY trip_id ORDER BY round(mean_availability, 9) DESC, carpark_id)::INT AS rank,
    carpark_id, distance_km, mean_availability, n
FROM distances JOIN cells USING (carpark_id, weekday, hour) WHERE distance_km <= 1 QUALIFY rank <= 5"""


def gold_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all carparks within 1 km of each trip's destination."""
    return trips.find_carparks_within_radius(
        read_table(spark, data_dir, "trip_requests"), read_places(spark, data_dir)
    )


GOLD_WITHIN_RADIUS_SQL = f"""WITH {sql.TRIP_DISTANCES}
SELECT trip_id, carpark_id, distance_km, latitude, longitude FROM distances WHERE distance_km <= 1"""


def trip_nearest_carpark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest carpark to each trip's destination, with no distance limit."""
    return trips.find_nearest_carpark(
        read_table(spark, data_dir, "trip_requests"), read_places(spark, data_dir)
    )


TRIP_NEAREST_CARPARK_SQL = f"""WITH {sql.TRIP_DISTANCES}
SELECT trip_id, first(carpark_id ORDER BY round(distance_km, 9), carpark_id) AS carpark_id,
    first(distance_km ORDER BY round(distance_km, 9), carpark_id) AS distance_km,
    count(*) FILTER (distance_km <= 1) AS within_1km
FROM trips LEFT JOIN distances USING (trip_id) GROUP BY trip_id"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each trip's top recommendation, based on pre-holdout history, against actual availability."""
    requests_df = read_table(spark, data_dir, "trip_requests")
    return trips.backtest_recommendations(
        requests_df, read_silver(spark, data_dir), HOLDOUT_START
    )


RECOMMENDATION_BACKTEST_SQL = f"""WITH {sql.RATED}, {sql.TRIP_DISTANCES},
earlier AS (
    SELECT carpark_id, weekday, hour, avg(availability) AS expected
    FROM rated WHERE snapshot_timestamp < '{HOLDOUT_START}' GROUP BY ALL),
chosen AS (
    SELECT trip_id, carpark_id, expected, {sql.floor_timestamp("arrival_time", 600)} AS snapshot_timestamp
    FROM distances JOIN earlier USING (carpark_id, weekday, hour)
    WHERE distance_km <= 1 AND arrival_time >= '{HOLDOUT_START}'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY round(expected, 9) DESC, carpark_id) = 1)
SELECT trip_id, carpark_id, expected, avg(availability) AS actual
FROM chosen LEFT JOIN rated USING (carpark_id, snapshot_timestamp) GROUP BY ALL"""


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best alternative within 1 km for each hour of the week in which a carpark is usually full."""
    return neighbourhoods.find_alternatives(
        read_weekly_profile(spark, data_dir), read_places(spark, data_dir)
    )


NEARBY_ALTERNATIVES_SQL = f"""WITH {sql.RATED}, {_PAIRS},
options AS (
    SELECT carpark_a AS carpark_id, weekday, hour, carpark_b AS alternative_id,
        mean_availability AS alternative_availability, distance_km
    FROM pairs JOIN cells ON cells.carpark_id = carpark_b WHERE distance_km <= 1 AND n >= 12
    QUALIFY row_number() OVER (
        PARTITION BY carpark_a, weekday, hour ORDER BY round(mean_availability, 9) DESC, carpark_b) = 1)
FROM (SELECT carpark_id, weekday, hour FROM cells WHERE usually_full)
LEFT JOIN options USING (carpark_id, weekday, hour)"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly availability for each pair of nearby carparks."""
    return neighbourhoods.compute_neighbour_correlations(
        read_availability(spark, data_dir), read_places(spark, data_dir)
    )


NEIGHBOUR_CORRELATION_SQL = f"""WITH {sql.RATED}, {_PAIRS},
hours AS (SELECT carpark_id, date_trunc('hour', local_time) AS start, avg(availability) AS value FROM rated
    GROUP BY ALL)
SELECT carpark_a, carpark_b, distance_km, count(*) AS hours,
    CASE WHEN least(var_pop(a.value), var_pop(b.value)) >= 1e-12 THEN corr(a.value, b.value) END AS correlation
FROM pairs JOIN hours a ON a.carpark_id = carpark_a JOIN hours b ON b.carpark_id = carpark_b AND b.start = a.start
WHERE carpark_a < carpark_b AND distance_km <= 0.5 GROUP BY ALL HAVING count(*) >= 24"""


def walkable_carpark_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group carparks into connected components, linking those within walking distance of each other."""
    return neighbourhoods.find_walkable_groups(read_places(spark, data_dir))


WALKABLE_CARPARK_GROUPS_SQL = f"""WITH RECURSIVE {_PAIRS},
links AS (FROM pairs WHERE distance_km <= 0.3),
reached AS (
    SELECT carpark_id, carpark_id AS other FROM places
    UNION SELECT carpark_id, carpark_b FROM reached JOIN links ON carpark_a = other)
SELECT carpark_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE carpark_a = carpark_id) AS neighbours
FROM reached GROUP BY carpark_id"""
