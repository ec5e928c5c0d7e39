"""Time bucketing (slots, days, hours of the week) and ISO 8601 parsing and formatting.

All calculations use epoch time, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
HOURS_PER_WEEK = WEEK // HOUR

# The feeds are polled every ten minutes, in a city at UTC+8 without daylight saving.
SLOT_SECONDS = 10 * MINUTE
LOCAL_OFFSET = 8 * HOUR

# The Unix epoch falls on a Thursday.
_EPOCH_WEEK_HOUR = 3 * 24

_DATE = r"((?!0000)[0-9]{4})-?([0-9]{2})-?([0-9]{2})"
_TIME = r"([0-9]{2}):?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?"
_OFFSET = r"[Zz]|([+-][0-9]{2})(?::?([0-9]{2}))?"
_ISO_8601 = rf"^(?![0-9]+\z){_DATE}(?:[Tt ]{_TIME}(?:{_OFFSET})?)?\z"
_LOCAL_DATETIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
FULL_ISO_FORM = rf"{_LOCAL_DATETIME}(?:\.[0-9]+)?(?:Z|[+-][0-9][0-9]:[0-9][0-9])"


def period_index(instant: Column | str, seconds: int, offset: int = 0) -> Column:
    """Return the number of whole ``seconds``-long periods since the epoch, at a UTC offset of ``offset`` seconds."""
    return floor((unix_seconds(instant) + offset) / seconds)


def floor_to(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return timestamp_seconds(period_index(instant, seconds) * seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date, which determines a timestamp's partition in the lake."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of day."""
    return pmod(period_index(instant, HOUR), 24).cast("int")


def local_day(instant: Column | str) -> Column:
    """Return the local date."""
    return date_from_unix_date(period_index(instant, DAY, LOCAL_OFFSET).cast("int"))


def local_hour(instant: Column | str) -> Column:
    """Return the local hour of day."""
    return pmod(period_index(instant, HOUR, LOCAL_OFFSET), 24).cast("int")


def local_week_start(instant: Column | str) -> Column:
    """Return the Monday that starts the local week."""
    day = local_day(instant)
    return date_sub(day, weekday(day))


def week_hour(instant: Column | str) -> Column:
    """Return the local hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return pmod(
        period_index(instant, HOUR, LOCAL_OFFSET) + _EPOCH_WEEK_HOUR, HOURS_PER_WEEK
    ).cast("int")


def weekday_and_hour(
    week_hour_col: str = "week_hour", prefix: str = ""
) -> list[Column]:
    """Split an hour of the week into ``weekday`` (Monday is 1) and ``hour``."""
    index = col(week_hour_col)
    return [
        (floor(index / 24) + 1).cast("int").alias(f"{prefix}weekday"),
        (index % 24).alias(f"{prefix}hour"),
    ]


def day_type_time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long local time-of-day bucket. Weekend buckets follow weekday buckets."""
    buckets_per_day = DAY // seconds
    is_weekend = week_hour(instant) >= 5 * 24
    bucket = pmod(period_index(instant, seconds, LOCAL_OFFSET), buckets_per_day)
    return (bucket + is_weekend.cast("int") * buckets_per_day).cast("int")


def parse_date_ignoring_offset(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string, ignoring its UTC offset."""
    return when(
        text.rlike(_ISO_8601),
        regexp_replace(text, _ISO_8601, "$1-$2-$3").try_cast("date"),
    )


def parse_iso(text: Column, require_time: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. The offset defaults to UTC and the time to midnight."""
    hour, minute, second, fraction, offset_hours, offset_minutes = (
        regexp_extract(text, _ISO_8601, group) for group in range(4, 10)
    )
    time = format_string(
        "T%s:%s:%s.%s%s:%s",
        *(rpad(part, 2, "0") for part in (hour, minute, second)),
        rpad(fraction, 6, "0"),
        rpad(offset_hours, 3, "+00"),
        rpad(offset_minutes, 2, "0"),
    )
    normalized = concat(
        parse_date_ignoring_offset(text).cast("string"),
        when(hour != "", time) if require_time else time,
    )
    return (
        when(text.rlike(rf"^{FULL_ISO_FORM}\z"), text)
        .otherwise(normalized)
        .try_cast("timestamp_ltz")
    )


def parse_local_time(text: Column) -> Column:
    """Parse a local time in the exact format ``YYYY-MM-DDTHH:MM:SS``, or return null if invalid."""
    with_offset = concat(text, lit(f"+{LOCAL_OFFSET // HOUR:02d}:00"))
    return when(
        text.rlike(rf"^{_LOCAL_DATETIME}\z"), with_offset.try_cast("timestamp_ltz")
    )


def format_iso(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with a ``+00:00`` offset, including microseconds only if nonzero."""
    second = pmod(unix_seconds(instant), HOUR)
    micros = pmod(unix_micros(instant), MICROS_PER_SECOND)
    time = format_string(
        "T%02d:%02d:%02d", utc_hour(instant), floor(second / MINUTE), second % MINUTE
    )
    fraction = when(micros > 0, format_string(".%06d", micros)).otherwise("")
    return concat(utc_day(instant).cast("string"), time, fraction, lit("+00:00"))
