"""Coordinate parsing and distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    lit,
    radians,
    regexp_extract,
    replace,
    sin,
    sqrt,
    substring_index,
    when,
)

EARTH_RADIUS_KM = 6371.0088

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_NUMBER = rf"[+-]?(?:{_DECIMAL}|(?i:infinity|inf|nan))"
_LOCATION = rf"^{_SPACE}*+({_NUMBER}){_SPACE}++({_NUMBER}){_SPACE}*+\z"
_SIMPLE_LOCATION = r"^-?[0-9]++\.[0-9]++ -?[0-9]++\.[0-9]++\z"


def parse_location(text: Column) -> tuple[Column, Column]:
    """Parse latitude and longitude from a string of exactly two numbers, or return two nulls.

    Ranges are not validated: NaN, infinities and out-of-range values pass through.
    """

    def parse_coordinate(group: int, side: int) -> Column:
        token = regexp_extract(text, _LOCATION, group)
        # A signed "nan" is the only accepted token that the cast cannot parse.
        value = coalesce(replace(token, lit("_")).try_cast("double"), lit(float("nan")))
        fast_path_value = substring_index(text, " ", side).try_cast("double")
        return when(text.rlike(_SIMPLE_LOCATION), fast_path_value).when(
            token != "", value
        )

    return parse_coordinate(group=1, side=1), parse_coordinate(group=2, side=-1)


def is_valid_coordinate(latitude_col: str, longitude_col: str) -> Column:
    """Check that latitude and longitude are in range. Return false for NaN and null for null."""
    return col(latitude_col).between(-90, 90) & col(longitude_col).between(-180, 180)


def distance_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = sin(radians(to_latitude - latitude) / 2)
    lon_term = sin(radians(to_longitude - longitude) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(latitude)) * cos(radians(to_latitude)) * lon_term * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert to Earth-centred x, y and z coordinates, which need no special handling at the poles or date line."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(latitude))
    return [
        axis_distance * cos(radians(longitude)),
        axis_distance * sin(radians(longitude)),
        EARTH_RADIUS_KM * sin(radians(latitude)),
    ]
