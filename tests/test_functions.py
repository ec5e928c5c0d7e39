"""Table-driven tests for column functions. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from math import inf, nan, pi
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from lotlake.functions import clock, geo, json_values, keys
from tests.builders import at

SAMPLE_TIMESTAMP = datetime(2026, 8, 11, 9, 10, tzinfo=UTC)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def check_cases(column_fn, cases: dict) -> None:
        df = spark.createDataFrame(pa.table({"given": list(cases)}))
        results = df.select(column_fn(col("given"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return check_cases


def wrap_with_json_parser(column_fn):
    return lambda text: column_fn(json_values.parse_document(text))


def test_as_integer_parses_supported_formats(check):
    five_literals = [
        "5",
        "5.0",
        "5e0",
        '"5"',
        '" 5 "',
        '"+5"',
        '"5.0"',
        '" 5.00 "',
        '"005"',
    ]
    other_valid = {
        '"1_000"': 1000,
        "true": 1,
        "false": 0,
        "-7": -7,
        '"-7"': -7,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "5.5",
        '"5.5"',
        '""',
        '"abc"',
        '"5."',
        '"5e0"',
        '"1__0"',
        '"_1"',
        '"true"',
        "null",
        "[5]",
        "{}",
    ]
    out_of_range = ["2147483648", '"2147483648"', "-2147483649", "1e30"]
    check(
        wrap_with_json_parser(json_values.as_integer),
        dict.fromkeys(five_literals, 5)
        | other_valid
        | dict.fromkeys(invalid + out_of_range),
    )


def test_as_count_rejects_negative_values(check):
    check(
        wrap_with_json_parser(json_values.as_count),
        {"0": 0, '"-0"': 0, "-1": None, '"-1"': None},
    )


def test_as_text_accepts_only_json_strings(check):
    check(
        wrap_with_json_parser(json_values.as_text),
        {'"5"': "5", '""': "", r'"广"': "广", "5": None, "null": None, "[]": None},
    )


def test_parse_document_requires_exactly_one_json_value(check):
    expected_types = {
        '"x"': "string",
        "1.5": "number",
        "true": "boolean",
        "null": "null",
        "[]": "array",
        " {}\n": "object",
    }
    malformed = [
        "",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": 1,}',
        '{},"end of document"',
        "<html>",
    ]
    check(
        wrap_with_json_parser(json_values.json_type),
        expected_types | dict.fromkeys(malformed),
    )


def test_list_length_counts_every_element(check):
    check(
        wrap_with_json_parser(json_values.list_length),
        {'[{}, null, 5, "x", []]': 5, "[]": 0, "{}": None, '"[]"': None},
    )


def test_duplicate_json_keys_use_last_value(check):
    check(
        wrap_with_json_parser(
            lambda value: json_values.as_integer(json_values.get_member(value, "$.a"))
        ),
        {'{"a": 1, "a": 2}': 2},
    )


def test_as_instant_parses_iso_strings_and_epoch_seconds(check):
    epoch = int(SAMPLE_TIMESTAMP.timestamp())
    cases = {
        f"{epoch}": SAMPLE_TIMESTAMP,
        f"{epoch}.25": SAMPLE_TIMESTAMP + timedelta(seconds=0.25),
        '"2026-08-11T09:10Z"': SAMPLE_TIMESTAMP,
    }
    check(
        wrap_with_json_parser(json_values.as_instant),
        cases | dict.fromkeys(["true", "null", "1e30", "[]", '"soon"']),
    )


def test_parse_iso_applies_offset_and_defaults_to_utc(check):
    times = [
        "T09:10:00+00:00",
        "T09:10:00Z",
        "T17:10:00+08:00",
        "T05:40:00-0330",
        "T10:10+01",
        " 09:10:00",
        "T09:10",
    ]
    cases = {f"2026-08-11{time}": SAMPLE_TIMESTAMP for time in times} | {
        "20260811T091000Z": SAMPLE_TIMESTAMP,
        "2026-08-11T09:10:00.1234569Z": SAMPLE_TIMESTAMP.replace(microsecond=123456),
        "2026-08-11T09:10:00,5": SAMPLE_TIMESTAMP.replace(microsecond=500000),
        "2026-08-11": SAMPLE_TIMESTAMP.replace(hour=0, minute=0),
    }
    invalid = [
        "",
        "now",
        "2026",
        "2026-8-11",
        "2026-02-30T00:00:00Z",
        "2026-08-11T24:10:00Z",
        "2026-08-11T09:10 PST",
    ]
    check(clock.parse_iso, cases | dict.fromkeys(invalid))
    check(
        lambda text: clock.parse_iso(text, require_time=True),
        {"2026-08-11": None, "2026-08-11T09:10": SAMPLE_TIMESTAMP},
    )


def test_parse_local_time_requires_exact_format(check):
    invalid = [
        "2026-08-11 17:10:00",
        "2026-08-11T17:10",
        "2026-08-11T17:10:00Z",
        "2026-02-30T17:10:00",
        "",
    ]
    check(
        clock.parse_local_time,
        {"2026-08-11T17:10:00": SAMPLE_TIMESTAMP} | dict.fromkeys(invalid),
    )


def test_format_iso_matches_python_isoformat(check):
    timestamps = [
        SAMPLE_TIMESTAMP,
        SAMPLE_TIMESTAMP.replace(microsecond=50),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    check(clock.format_iso, {ts: ts.isoformat() for ts in timestamps})


def test_floors_timestamps_to_ten_minute_slots(check):
    slot_starts = {0: 0, 599.999999: 0, 1053.5: 600, -1: -600}
    cases = {
        at(seconds=offset): at(seconds=start) for offset, start in slot_starts.items()
    }
    check(lambda ts: clock.floor_to(ts, clock.SLOT_SECONDS), cases)


def test_local_calendar_uses_utc_plus_eight(check):
    local_timestamps = [
        at(days=-62, minutes=97 * step).astimezone(timezone(timedelta(hours=8)))
        for step in range(120)
    ]
    check(clock.week_hour, {ts: ts.weekday() * 24 + ts.hour for ts in local_timestamps})
    check(
        clock.local_week_start,
        {ts: ts.date() - timedelta(ts.weekday()) for ts in local_timestamps},
    )


def test_parse_location_requires_exactly_two_numbers(check):
    valid = {
        "1.29375 103.85718": [1.29375, 103.85718],
        "-1.5 -0.25": [-1.5, -0.25],
        "  1.3 \t 103.8\n": [1.3, 103.8],
        "1.3\u00a0103.8": [1.3, 103.8],
        "+1. .5": [1.0, 0.5],
        "1_0 1e3": [10.0, 1000.0],
        "-NaN -Infinity": pytest.approx([nan, -inf], nan_ok=True),
    }
    invalid = [
        "",
        "n/a",
        "1.3",
        "1.3 x",
        "1.0 2.0 3.0",
        "1.3,103.8",
        "1.0d 103",
        "1__0 5",
        "0x10 5",
    ]
    check(
        lambda text: array(*geo.parse_location(text)),
        valid | dict.fromkeys(invalid, [None, None]),
    )


def test_parse_location_matches_python_float_on_random_input(check):
    def parse_with_python(text: str):
        try:
            latitude, longitude = map(float, text.split())
        except ValueError:
            return [None, None]
        return pytest.approx([latitude, longitude], nan_ok=True, rel=0, abs=0)

    rng = Random(1)
    fragments = [
        *"00112599..._eE+-d",
        "nan",
        "Inf",
        "INFINITY",
        " ",
        "\u2003",
        "\x1f",
        "\x85",
        "\u200b",
    ]
    texts = [
        " ".join("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in "xy")
        for _ in range(20_000)
    ]
    check(
        lambda text: array(*geo.parse_location(text)),
        {text: parse_with_python(text) for text in texts},
    )


def test_distance_km_returns_great_circle_distance(check):
    km_per_degree = pytest.approx(geo.EARTH_RADIUS_KM * pi / 180)
    cases = {
        179.5: 0.0,
        178.5: km_per_degree,
        -179.5: km_per_degree,
        -0.5: pytest.approx(geo.EARTH_RADIUS_KM * pi),
    }
    check(
        lambda longitude: geo.distance_km(lit(0.0), lit(179.5), lit(0.0), longitude),
        cases,
    )


def test_parse_object_key_returns_day_only_for_valid_hourly_partitions(check):
    key = "level=bronze/source=hdb/year=2024/month=02/day=29/hour=23/a.json"
    replacements = [
        ("2024", "2025"),
        ("=23", "=24"),
        ("=02", "=2"),
        ("hdb", "ura"),
        ("/a.json", ""),
        ("level", "old/level"),
    ]
    cases = {key: date(2024, 2, 29)} | {
        key.replace(*replacement): None for replacement in replacements
    }
    check(lambda text: keys.parse_object_key(text)["day"], cases)
