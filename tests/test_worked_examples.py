"""Check queries against hand-computed results on small inputs, covering both sides of each threshold.

Each example is a function named after its query. It returns the input tables, columns to compare and expected rows.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from math import nan, radians

import pytest

from lotlake.plans.catalog import QUERIES
from lotlake.plans.inputs import HOLDOUT_START
from tests.builders import (
    ABSENT,
    START,
    add_parquet_file,
    at,
    make_poll_attempt_row,
    make_hdb_entry,
    make_hdb_record,
    make_lta_record,
    make_lta_page_row,
    collect_sorted_rows,
    silver_row,
    make_snapshot_row,
)

DAY = START.date()
NEXT_DAY = at(days=1).date()
EXAMPLES: dict[str, Callable] = {}


def example(func: Callable) -> Callable:
    EXAMPLES[func.__name__] = func
    return func


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the queries for the selected tests concurrently, since planning dominates the runtime of small queries."""

    def run_example(name: str, data_dir) -> list[tuple]:
        tables, columns, _ = EXAMPLES[name]()
        for table, rows in tables.items():
            add_parquet_file(data_dir, table, rows)
        return collect_sorted_rows(
            QUERIES[name](spark, str(data_dir)), *columns.split()
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


def offset_north(km: float) -> tuple[float, float]:
    """Return the coordinates `km` kilometres north of the default test location."""
    return 1.3 + km / radians(6371.0088), 103.8


def counts(
    carpark_id: str,
    lots_by_minute: dict[float, int],
    total: int | None = 100,
    start=START,
) -> list[dict]:
    return [
        silver_row(carpark_id, start + timedelta(minutes=minute), lots, total)
        for minute, lots in lots_by_minute.items()
    ]


def make_trip_row(trip_id: int, km: float | None = 0, arrival=START) -> dict:
    latitude, longitude = (None, None) if km is None else offset_north(km)
    target = {"target_latitude": latitude, "target_longitude": longitude}
    return {
        "trip_id": trip_id,
        "requested_at": START,
        "arrival_time": arrival,
        **target,
    }


def history(*rows: dict) -> dict:
    return {"silver_history": list(rows)}


def bronze(*objects: dict) -> dict:
    return {"bronze_files": list(objects)}


def choices() -> dict:
    """Build tables with six carparks within 1 km (two tied) and one with higher availability outside that radius.

    Only the first trip can get a recommendation.
    """
    candidates = {
        "b": (80, 0),
        "a": (80, 0.999),
        "c": (70, 0),
        "d": (60, 0),
        "e": (50, 0),
        "f": (9, 0),
    }
    candidates["far"] = (99, 1.001)
    rows = [
        silver_row(carpark_id, START, lots, 100, offset_north(km))
        for carpark_id, (lots, km) in candidates.items()
    ]
    rows += [
        silver_row("c", at(weeks=1, minutes=59), 60),
        silver_row("f", at(hours=1), 100),
    ]
    trips = [
        make_trip_row(1),
        make_trip_row(1),
        make_trip_row(2, arrival=None),
        make_trip_row(3, None),
        make_trip_row(4, nan),
        make_trip_row(5, arrival=at(hours=2)),
    ]
    return {**history(*rows), "trip_requests": trips}


@example
def gold_trip_recommendations():
    ranked = [
        (1, "a", 0.8, 1),
        (2, "b", 0.8, 1),
        (3, "c", 0.65, 2),
        (4, "d", 0.6, 1),
        (5, "e", 0.5, 1),
    ]
    return (
        choices(),
        "trip_id rank carpark_id mean_availability n",
        [(1, *row) for row in ranked],
    )


@example
def hot_trip_answers():
    return (
        choices(),
        "trip_id carpark_id distance_km",
        [(1, "a", 0.999), *((trip_id, None, None) for trip_id in (2, 3, 4, 5))],
    )


@example
def gold_within_radius():
    tables = {
        **choices(),
        "trip_requests": [make_trip_row(1, 2, arrival=None)] * 2
        + [make_trip_row(2, nan)],
    }
    return tables, "trip_id carpark_id distance_km", [(1, "far", 0.999)]


@example
def trip_nearest_carpark():
    tables = {
        **choices(),
        "trip_requests": [
            make_trip_row(1),
            make_trip_row(2, 501.001),
            make_trip_row(3, None),
        ],
    }
    expected = [(1, "b", 0, 6), (2, "far", 500.0, 0), (3, None, None, 0)]
    return tables, "trip_id carpark_id distance_km within_1km", expected


@example
def recommendation_backtest():
    week_minutes = 7 * 24 * 60
    rows = counts("A", {-week_minutes: 60, 10: 20}, start=HOLDOUT_START) + counts(
        "B", {-week_minutes: 50, 0: 100}, start=HOLDOUT_START
    )
    trips = [
        make_trip_row(trip_id, arrival=HOLDOUT_START + timedelta(minutes=minute))
        for trip_id, minute in enumerate([0, 19, -week_minutes])
    ]
    tables = {**history(*rows), "trip_requests": trips}
    return (
        tables,
        "trip_id carpark_id expected actual",
        [(0, "A", 0.6, None), (1, "A", 0.6, 0.2)],
    )


@example
def gold_fill_rate():
    rows = counts("A", {0: 90, 10: 70, 20: 80, 50: 60, 55: 70, 175: 50}) + counts(
        "A", {10: 90}
    )
    rows += counts("B", {0: 1, 9: 2})
    expected = [("A", 8, 2, 50.0, 110 / 3), ("A", 10, 1, 10.0, 110 / 3)]
    return history(*rows), "carpark_id hour steps fill_rate overall_rate", expected


@example
def gold_eta_at_lookup():
    rows = counts("A", {0: 65, 60: 55, 120: 25, 180: 25, 240: 6, 300: 5}) + counts(
        "shut", {0: 2, 9: 0}, total=0
    )
    lookup_specs = [
        ("A", -1),
        ("A", 0),
        ("A", 60),
        ("A", 179),
        ("A", 180),
        ("A", 240),
        ("A", 9999),
        ("shut", 9),
        (None, 60),
    ]
    lookups = [
        {
            "lookup_id": lookup_id,
            "carpark_id": carpark_id,
            "lot_type": "C",
            "asked_at": at(minutes=minute),
        }
        for lookup_id, (carpark_id, minute) in enumerate(lookup_specs)
    ]
    expected = [
        (None, None),
        (65, None),
        (55, 5.0),
        (25, 1.0),
        (25, None),
        (6, 3 / 59),
        (5, 0),
        (0, None),
        (None, None),
    ]
    tables = {**history(*rows), "carpark_lookups": lookups}
    return (
        tables,
        "lookup_id lots eta_hours",
        [(lookup_id, *row) for lookup_id, row in enumerate(expected)],
    )


@example
def eta_backtest():
    rows = counts("A", {-120: 60, -60: 50, 0: 45, 1: 35, 361: 5}, start=HOLDOUT_START)
    rows += counts("no earlier rate", {0: 9, 10: 8}, start=HOLDOUT_START)
    columns = (
        "carpark_id cases reached mean_predicted_hours mean_actual_hours mean_abs_error"
    )
    return history(*rows), columns, [("A", 2, 1, 3.0, 6.0, 3.0)]


@example
def hot_fill_eta():
    readings = [
        (0, "A", 50),
        (10, "A", 40),
        (20, "A", 20),
        (20, "A", 30),
        (20, "new", 1),
    ]
    objects = [
        make_snapshot_row("lta", at(minutes=minute), [make_lta_record(*row)], zone=zone)
        for zone, (minute, *row) in enumerate(readings)
    ]
    tables = {**history(*counts("A", {0: 60, 60: 50})), **bronze(*objects)}
    return (
        tables,
        "carpark_id lots previous_lots eta_hours",
        [("A", 25, 40, 2.0), ("new", 1, None, None)],
    )


@example
def hot_hourly_availability():
    rows = counts("A", {0: 1, 59: 8, 60: 9}) + counts("A", {59: 3}, total=None)
    expected = [(START, 3, 4.0, 1, 8, 3, 100), (at(hours=1), 1, 9.0, 9, 9, 9, 100)]
    return (
        history(*rows),
        "hour_start n mean_lots min_lots max_lots last_lots total_lots",
        expected,
    )


@example
def regular_series_fill():
    interpolated = [
        (at(minutes=minute), 10.0 + minute, 0 < minute < 60)
        for minute in range(0, 70, 10)
    ]
    rows = counts("A", {0: 5, 9: 15, 60: 70, 130: 1})
    return (
        history(*rows),
        "slot lots filled",
        [*interpolated, (at(minutes=130), 1, False)],
    )


@example
def reporting_gaps():
    rows = counts("A", {0: 1, 30: 1, 60.5: 1, 120: 1}) + counts("B", {30: 1, 40: 1})
    expected = [("A", at(minutes=30), 30, 1), ("A", at(minutes=60.5), 59, 0)]
    return history(*rows), "carpark_id last_before minutes feed_slots", expected


@example
def stuck_counters():
    def make_constant_series(
        carpark_id: str, num_readings: int, duration_minutes: int, lots: int = 7
    ) -> list[dict]:
        return counts(
            carpark_id,
            dict.fromkeys([*range(num_readings - 1), duration_minutes], lots),
        )

    rows = (
        make_constant_series("stuck", 24, 360)
        + make_constant_series("freed", 24, 360)
        + counts("freed", {361: 8})
    )
    rows += (
        make_constant_series("few", 23, 360)
        + make_constant_series("brief", 24, 359)
        + make_constant_series("just full", 24, 360, lots=0)
    )
    expected = [("freed", at(hours=6), 24, False), ("stuck", at(hours=6), 24, True)]
    return history(*rows), "carpark_id run_end readings ongoing", expected


@example
def full_episodes():
    rows = counts("A", {0: 5, 30: 2, 61: 0, 91: 6}) + counts("shut", {0: 0}, total=0)
    expected = [(START, 2, 2, None), (at(minutes=61), 1, 0, at(minutes=91))]
    return history(*rows), "episode_start readings min_lots freed_at", expected


@example
def daily_peaks():
    rows = counts("A", {950: 50, 960: 40, 990: 45, 1021: 40})
    expected = [(DAY, 1, at(minutes=950), 0, 0), (NEXT_DAY, 3, at(minutes=960), 10, 5)]
    return history(*rows), "day readings peak_at arrivals departures", expected


@example
def rolling_availability():
    rows = counts("A", {0: 10, 1: 20, 60: 30, 1440: 40, 10080: 50})
    expected = [
        (10, 1, 10, 10, None),
        (20, 2, 15, 10, None),
        (30, 2, 20, 10, None),
        (40, 1, 30, 20, None),
    ]
    return (
        history(*rows),
        "lots readings_1h mean_24h min_24h lots_week_ago",
        [*expected, (50, 1, 50, 50, 10)],
    )


@example
def carpark_directory():
    rows = [
        silver_row("A", START, 1, place=(1.0, 9.0), area="West", lot_type="Y"),
        silver_row("A", START, 1, place=(2.0, 3.0), area="East"),
        silver_row("A", at(days=1), 1, place=(91.0, 0.0), area=""),
        silver_row("B", START, 1, place=(nan, nan)),
        silver_row("C", at(seconds=-1), 1),
    ]
    expected = [
        ("A", "C,Y", "West", 2.0, True),
        ("B", "C", None, None, True),
        ("C", "C", None, 1.3, False),
    ]
    return history(*rows), "carpark_id lot_types area latitude active", expected


@example
def carpark_attribute_history():
    states = [(None, None), ("Old", 50), ("", None), ("New", None), ("Old", 50)]
    rows = [
        silver_row("A", at(hours=hour), 1, total, development=development)
        for hour, (development, total) in enumerate(states)
    ]
    expected = [
        (1, at(hours=1), None, None),
        (2, at(hours=3), "Old", 50),
        (3, at(hours=4), "New", 50),
    ]
    return (
        history(*rows),
        "version valid_to development total_lots",
        [*expected, (4, None, "Old", 50)],
    )


@example
def nearby_alternatives():
    carparks = [
        ("full", 0, 0, 12),
        ("free", 50, 0.999, 12),
        ("thin", 99, 0, 11),
        ("far", 99, 1.001, 12),
    ]
    carparks.append(("lone", 0, 9, 12))
    rows = [
        row
        for carpark_id, lots, km, num_readings in carparks
        for row in [silver_row(carpark_id, START, lots, 100, offset_north(km))]
        * num_readings
    ]
    return (
        history(*rows),
        "carpark_id alternative_id distance_km",
        [("full", "free", 0.999), ("lone", None, None)],
    )


@example
def neighbour_correlation():
    carparks = [
        ("a", 0, 1, 24),
        ("b", 0.499, -1, 24),
        ("flat", -0.002, 0, 24),
        ("short", 0, 1, 23),
    ]
    rows = [
        silver_row(
            carpark_id, at(hours=hour + 5), 50 + slope * hour, 100, offset_north(km)
        )
        for carpark_id, km, slope, num_hours in carparks
        for hour in range(num_hours)
    ]
    return (
        history(*rows),
        "carpark_a carpark_b hours correlation",
        [("a", "b", 24, -1.0), ("a", "flat", 24, None)],
    )


@example
def walkable_carpark_groups():
    rows = [
        silver_row(carpark_id, START, 1, place=offset_north(km))
        for carpark_id, km in zip("cbade", [0, 0.299, 0.598, 0.899, nan])
    ]
    expected = [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)]
    return history(*rows), "carpark_id group_id group_size neighbours", expected


@example
def capacity_estimate_error():
    rows = (
        counts("A", {0: 0}, 40) + counts("A", {1: 100}, 50) + counts("shut", {0: 1}, 0)
    )
    return (
        history(*rows),
        "carpark_id n reported peak_ratio p99 resized",
        [("A", 2, 50, 2.0, 99.0, True)],
    )


@example
def best_and_worst_hours():
    rows = (
        counts("A", {0: 30, 60: 70, 120: 70, 180: 30}) * 12
        + counts("A", {240: 99}) * 11
    )
    return (
        history(*rows),
        "weekday hours best_hour best_availability worst_hour",
        [(1, 4, 9, 0.7, 8)],
    )


@example
def weekly_predictability():
    rows = (
        counts("erratic", {0: 0, 1: 100}) * 15 + counts("regular", {0: 0, 60: 100}) * 15
    )
    rows += counts("flat", {0: 7}) * 30 + counts("too new", {0: 7}) * 29
    expected = [("erratic", 0.25, 1.0), ("flat", 0, None), ("regular", 0.25, 0)]
    return history(*rows), "carpark_id variance unexplained_share", expected


@example
def weekly_trend():
    rows = counts("A", {-481: 50, -480: 5, 0: 15, 14 * 1440: 6})
    expected = [
        (at(weeks=-1).date(), 0, None),
        (DAY, 0.5, -0.4),
        (at(weeks=2).date(), 0, None),
    ]
    return history(*rows), "week_start full_share change", expected


@example
def unusual_hours():
    lots_by_carpark = {
        "A": [50, 52, 30],
        "on the edge": [50, 50, 70],
        "one peer": [0, 100],
    }
    rows = [
        silver_row(carpark_id, at(weeks=week), lots, 100)
        for carpark_id, weekly_lots in lots_by_carpark.items()
        for week, lots in enumerate(weekly_lots)
    ]
    return (
        history(*rows),
        "carpark_id hour_start expected peers direction",
        [("A", at(weeks=2), 0.51, 2, "fuller")],
    )


@example
def area_occupancy_rollup():
    rows = [
        silver_row("A", START, 5, 100, area=" east"),
        silver_row("A", at(hours=16), 55, area="EAST "),
    ]
    rows.append(silver_row("B", START, 90, 100))
    expected = [
        ("agency", None, 3, 2, 0.5),
        ("area", "", 1, 1, 0.9),
        ("area", "EAST", 2, 1, 0.3),
    ]
    expected += [
        ("day", "", 1, 1, 0.9),
        ("day", "EAST", 1, 1, 0.05),
        ("day", "EAST", 1, 1, 0.55),
    ]
    expected += [("total", None, 3, 2, 0.5)]
    return history(*rows), "level area n carparks mean_availability", expected


@example
def availability_heatmap():
    readings = [(1, (-0.001, 0.019)), (9, (-0.009, 0.011)), (20, (None, None))]
    rows = [
        silver_row("A", START, lots, place=coordinates)
        for lots, coordinates in readings
    ]
    return (
        history(*rows),
        "grid_row grid_col n carparks mean_availability full_share",
        [(-1, 1, 2, 1, 0.25, 0.5)],
    )


@example
def silver_schema_check():
    rows = [silver_row("twice", START, 5, 5, place=(nan, 1.0))] * 2 + [
        silver_row("twice", START, 6, 5)
    ]
    rows += [silver_row("twice", at(minutes=10), 0)]
    rows += [silver_row("odd", at(seconds=1), -1, -1, (None, 1.0), lot_type="c")]
    violation_counts = {
        "bad_agency": 0,
        "bad_location": 2,
        "bad_lot_type": 1,
        "negative_lots": 1,
        "negative_total": 1,
    }
    violation_counts |= {"no_location": 1, "off_slot": 1, "over_capacity": 1}
    violation_counts |= {
        "repeated_declared_key": 3,
        "repeated_reading": 2,
        "repeated_row": 1,
    }
    return (
        history(*rows),
        "rule violations carparks",
        [(rule, count, min(count, 1)) for rule, count in violation_counts.items()],
    )


@example
def silver_load_audit():
    rows = [
        silver_row("A", at(hours=hour), 1, ingestion_timestamp=at(hours=25))
        for hour in (0, 0, 23)
    ]
    rows.append(
        silver_row("A", at(hours=22.9), 1, ingestion_timestamp=at(hours=25, seconds=1))
    )
    expected = [(1, 1, 23, True, True), (3, 2, 22, False, False)]
    return history(*rows), "row_count slots empty_hours unfinished late", expected


@example
def silver_capacity_coverage():
    rows = (
        counts("A", {0: 1})
        + counts("A", {1440: 1}, None)
        + counts("B", {0: 1}, None) * 3
    )
    columns = "day matched missed never_matched matched_share carparks carparks_matched"
    return (
        history(*rows),
        columns,
        [(DAY, 1, 0, 3, 0.25, 2, 1), (NEXT_DAY, 0, 1, 0, 0, 1, 0)],
    )


@example
def silver_lineage_audit():
    valid, missing, miscounted = (
        make_snapshot_row("lta", at(days=day), [make_lta_record()]) for day in range(3)
    )
    invalid = make_snapshot_row("lta", at(days=3), [], body="")
    expired = make_snapshot_row("lta", at(days=4), [])
    loaded_files = [valid, miscounted, miscounted, invalid, expired]
    rows = [
        silver_row("A", START, 1, source_filepath=file["object_key"])
        for file in loaded_files
    ]
    expected = [(0, 0, 0, False), (1, 0, 0, True), (0, 1, 0, True), (0, 0, 1, True)]
    return (
        {**history(*rows), **bronze(valid, missing, miscounted, invalid)},
        "day missing_files miscounted_files orphaned_files needs_rebuild",
        [(at(days=day).date(), *row) for day, row in enumerate(expected)],
    )


@example
def bronze_migration_cutover():
    already_migrated = make_snapshot_row(
        "hdb", START, [], value=ABSENT, values=[make_hdb_record("A")]
    )
    records = [
        make_lta_record("A"),
        make_lta_record("A"),
        make_lta_record("B", Location="nan nan"),
    ]
    objects = [
        make_snapshot_row("lta", START, records),
        already_migrated,
        make_snapshot_row("lta", at(days=1), [], body=""),
    ]
    return (
        bronze(*objects),
        "",
        [(DAY, 2, 1, 2, 3, 3, 2, 20, 2, 2), (NEXT_DAY, 1, *[0] * 8)],
    )


@example
def hdb_last_wins():
    later = make_snapshot_row(
        "hdb",
        START,
        [
            make_hdb_record("A", make_hdb_entry(1)),
            make_hdb_record("A", make_hdb_entry(2)),
            make_hdb_record("B"),
        ],
        "b",
    )
    earlier = make_snapshot_row(
        "hdb",
        START,
        [make_hdb_record("B", make_hdb_entry("5"))],
        "a",
        landed_at=at(days=1),
    )
    expected = [("A", 2, 2, True), ("B", 5, 2, False)]
    return (
        bronze(later, earlier),
        "carpark_id lots_available listings conflict",
        expected,
    )


@example
def hdb_unmatched_carparks():
    hdb_files = [
        make_snapshot_row(
            "hdb",
            at(minutes=minute),
            [make_hdb_record(carpark_id) for carpark_id in "AABC"],
        )
        for minute in (0, 10)
    ]
    lta_files = [
        make_snapshot_row("lta", START, [make_lta_record("A"), make_lta_record("C")])
    ]
    lta_files += [make_snapshot_row("lta", at(minutes=10), [make_lta_record("C")])]
    expected = [("A", 2, 1, at(minutes=10), True), ("B", 2, 2, START, False)]
    return (
        bronze(*hdb_files, *lta_files),
        "carpark_id readings dropped first_dropped ever_in_lta",
        expected,
    )


@example
def feed_disagreement():
    records = [make_lta_record("A", lots) for lots in (11, 5, 2)] + [
        make_lta_record("B", LotType="Y"),
        make_lta_record("C"),
    ]
    tables = bronze(
        make_snapshot_row("lta", START, records),
        make_snapshot_row("hdb", START, [make_hdb_record("A"), make_hdb_record("B")]),
    )
    return tables, "", [("A", 3, 0, 2, -1.0, 3.0, 6), ("B", 1, 1, 0, None, None, None)]


@example
def hdb_stale_updates():
    times = ["07:00:00", "06:59:59", "08:10:00", "08:10:01", "25:00:00"]
    records = [make_hdb_record(update_datetime=f"2026-03-02T{time}") for time in times]
    return (
        bronze(make_snapshot_row("hdb", START, records)),
        "",
        [("A", 5, 1, 1, 1, 1500.0, 3601.0)],
    )


@example
def location_parse_report():
    records = [
        make_lta_record(Location=location)
        for location in ("90 -180", "90.1 0", "inf 0", "1.3d 2", "")
    ] + [make_lta_record("B")]
    return (
        bronze(make_snapshot_row("lta", START, records)),
        "",
        [("A", 5, 2, 1, 1, 1, "")],
    )


@example
def lta_records_flatten():
    records = [
        make_lta_record("A", " 1_0 "),
        make_lta_record("B", True, Area=ABSENT, Location="1 2 3"),
    ]
    tables = bronze(
        make_snapshot_row("lta", START, records),
        make_snapshot_row("lta", START, [make_lta_record(), None], zone=2),
    )
    return (
        tables,
        "position lots_available latitude area",
        [(0, 10, 1.3, ""), (1, 1, None, None)],
    )


@example
def hdb_lot_entries_flatten():
    records = [
        make_hdb_record("A", make_hdb_entry(), make_hdb_entry("7", 9.0, ABSENT)),
        make_hdb_record("B", update_datetime="soon"),
    ]
    expected = [
        (0, 0, "C", 50, START),
        (0, 1, "unknown", 9, START),
        (1, 0, "C", 50, None),
    ]
    return (
        bronze(make_snapshot_row("hdb", START, records)),
        "position entry_position lot_type total_lots updated_at",
        expected,
    )


@example
def bronze_snapshot_catalog():
    early_file = make_snapshot_row("lta", START, [None], landed_at=at(seconds=-0.5))
    objects = [
        early_file,
        make_snapshot_row("lta", at(hours=1), [], filed_at=START),
        make_snapshot_row("hdb", START, [], pages=None),
    ]
    expected = [
        ("bad_envelope", None, None, None),
        ("bad_record", 1, False, -1),
        ("valid", 0, True, 9),
    ]
    return bronze(*objects), "verdict records misfiled delay_seconds", expected


@example
def bronze_hour_counts():
    objects = [
        make_snapshot_row("lta", START, [make_lta_record()], records_count=3),
        make_snapshot_row("lta", START, [], zone=2),
    ]
    objects.append(make_snapshot_row("lta", START, [None], zone=3))
    columns = "files valid_files snapshots records declared_records miscounted_files empty_files"
    return bronze(*objects), columns, [(0,) * 7] * 47 + [(3, 2, 1, 1, 3, 1, 1)]


@example
def bronze_missing_slots():
    times = [
        "2026-03-02T08:09:59+08:00",
        "2026-03-02T00:10:00",
        "2026-03-03T00:00:00Z",
        "never",
    ]
    events = [
        {"event_id": event_id, "cadence": "10m", "event_time": time}
        for event_id, time in enumerate(times)
    ]
    tables = {
        **bronze(
            make_snapshot_row("lta", START, []), make_snapshot_row("hdb", START, [None])
        ),
        "schedule_events": events,
    }
    expected = [
        ("hdb", START, True),
        ("hdb", at(minutes=10), False),
        ("lta", at(minutes=10), False),
    ]
    return tables, "source slot other_source_present", expected


@example
def bronze_schema_drift():
    body = '{"value": [{"carpark_info": [{"total_lots": "5"}, {"total_lots": "6", "ev": {"deeper": 1}}]}, 7]}'
    expected = [
        ("entry", "ev", "object", 1, False),
        ("entry", "total_lots", "string", 2, True),
    ]
    expected += [
        ("envelope", "value", "array", 1, True),
        ("record", "carpark_info", "array", 1, True),
    ]
    return (
        bronze(make_snapshot_row("hdb", START, [], body=body)),
        "level name json_type occurrences known",
        expected,
    )


@example
def lta_incomplete_polls():
    polls = {
        1: {1: ["a"], 2: []},
        2: {2: ["a", "b"], 3: "no list", 4: None, 5: ["c"]},
        3: {1: ["a"], 10: []},
    }
    flattened_pages = [
        (zone, page_no, records)
        for zone, pages in polls.items()
        for page_no, records in pages.items()
    ]
    poll_log = [
        make_lta_page_row(request_id, START, page_no, records, zone=zone)
        for request_id, (zone, page_no, records) in enumerate(flattened_pages)
    ]
    expected = [(2, True, 4, "1,3", 2), (3, False, 1, "", 1)]
    return (
        {"lta_pages": poll_log},
        "zone_id ended last_page missing_pages records",
        expected,
    )


@example
def poll_health_hourly():
    responses = [(1, 429, 1), (1, 200, 30), (2, None, 2), (2, 500, 30.5)]
    poll_log = [
        make_poll_attempt_row(request_id, START, None, status, zone, seconds)
        for request_id, (zone, status, seconds) in enumerate(responses)
    ]
    return (
        {"lta_pages": [], "hdb_responses": poll_log * 2},
        "",
        [("hdb", START, 2, 4, 1, 1, 1, 1, 1, 30.25, 30.5)],
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    *_, expected = EXAMPLES[name]()
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert results[name].result() == expected_approx
