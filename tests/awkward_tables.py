"""Small input tables that cover the edge cases the schemas allow.

All data is synthetic, and much of it is deliberately malformed.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from math import inf, nan
from pathlib import Path
from random import Random

from tests.builders import (
    ABSENT,
    add_parquet_file,
    make_poll_attempt_row,
    make_hdb_entry,
    make_hdb_record,
    build_json_object,
    make_lta_record,
    silver_row,
    make_snapshot_row,
)

HISTORY_START = datetime(2025, 12, 8, tzinfo=UTC)
BRONZE_START = datetime(2025, 12, 30, 22, tzinfo=UTC)
MALFORMED_START = datetime(2026, 1, 1, tzinfo=UTC)
INT32_MAX = 2**31 - 1

CARPARK_COORDINATES = {
    "A": (1.32, 103.72),
    "a": (1.32, 103.72),
    "A ": (1.32, 103.72),
    "": (1.3215, 103.7215),
    "广": (1.323, 103.723),
    "😀": (1.328, 103.72),
    "～": (1.328, 103.72),
    "east": (-16.5, 179.999),
    "west": (-16.5, -180.0),
    "pole": (90.0, 0.0),
    "near pole": (89.998, -135.0),
    "origin": (-0.0, 0.0),
    "nowhere": (nan, 103.7),
}
INVALID_COORDINATES = [
    (None, None),
    (1.3, None),
    (nan, nan),
    (inf, 103.7),
    (103.72, 1.32),
    (1.3, -180.5),
]
LOCATION_STRINGS = [
    *(
        "1.3 103.8",
        "  1.3 \t 103.8\n",
        "1.3\u00a0103.8",
        "+1. .5",
        "1_0 1e1_0",
        "-NaN iNf",
        "-infinity 1e999",
        "91 0",
    ),
    *(
        "",
        "n/a",
        "1.3",
        "1 2 3",
        "1.3,103.8",
        "1.3d 103",
        "1__0 5",
        "_1 5",
        "0x10 5",
        ". 5",
        "1e 5",
    ),
]
VALID_COUNTS = [
    0,
    7,
    7,
    12,
    5.0,
    1e3,
    True,
    False,
    "8",
    " 9 ",
    "+5",
    "5.00",
    "1_000",
    "007",
    "-0",
    INT32_MAX,
]
INVALID_COUNTS = [
    -1,
    5.5,
    "5.5",
    "",
    "5.",
    "5e0",
    "1__0",
    "true",
    INT32_MAX + 1,
    str(10**30),
    [5],
    {},
    None,
    ABSENT,
]
UPDATE_TIMES = [
    "2025-12-31T06:05:00",
    "2025-12-31T09:59:59",
    "2025-02-30T10:00:00",
    "2025-12-31 06:00:00",
    "soon",
    "",
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "silver_history": _generate_silver_rows(rng),
        "bronze_files": _generate_bronze_files(rng),
        "lta_pages": _add_duplicates(rng, _generate_lta_pages(rng)),
        "hdb_responses": _add_duplicates(rng, _generate_hdb_responses(rng)),
        "schedule_events": _add_duplicates(rng, _generate_events()),
        "trip_requests": _add_duplicates(rng, _generate_trips(rng)),
        "carpark_lookups": _generate_lookups(rng),
    }


def write(folder: Path, seed: int = 1) -> str:
    for name, rows in tables(seed).items():
        add_parquet_file(folder, name, rows[::2])
        add_parquet_file(folder, name, rows[1::2])
    return str(folder)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng: Random, default, *edge_cases, chance: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _generate_silver_rows(rng: Random) -> list[dict]:
    rows = []
    for index, (carpark_id, coordinates) in enumerate(CARPARK_COORDINATES.items()):
        total = [100, None, 40, 0][index % 4]
        for day in range(23):
            lots = rng.randrange(60)
            # Readings span local midnight, except for one carpark whose readings span UTC midnight.
            snapshot_time = HISTORY_START + timedelta(
                days=day, hours=23 if index == 2 else 15
            )
            for _ in range(12):
                lots = max(0, lots + rng.randrange(-9, 6))
                overrides = {
                    "lot_type": _maybe_edge_case(rng, "C", "Y", "c", "", "unknown"),
                    "agency": _maybe_edge_case(rng, "HDB", "URA", "hdb", ""),
                    "area": _maybe_edge_case(
                        rng,
                        "Harbour",
                        None,
                        "",
                        " harbour ",
                        "\tharbour",
                        "straße",
                        chance=0.2,
                    ),
                    "development": _maybe_edge_case(
                        rng, f"Block {day // 10}", None, "", "Annex"
                    ),
                    "source_filepath": f"file-{snapshot_time:%d-%H}",
                }
                if day == 21:
                    overrides["ingestion_timestamp"] = HISTORY_START + timedelta(
                        days=23, microseconds=index % 2
                    )
                for _ in range(6 if carpark_id == "a" else 1):
                    reported_lots = _maybe_edge_case(
                        rng, lots, -3, 9999, lots + 1, chance=0.03
                    )
                    reported_total = _maybe_edge_case(
                        rng, total, None, None, 0 if total == 0 else -5, total and 120
                    )
                    reported_coordinates = _maybe_edge_case(
                        rng, coordinates, *INVALID_COORDINATES
                    )
                    rows.append(
                        silver_row(
                            carpark_id,
                            snapshot_time,
                            reported_lots,
                            reported_total,
                            reported_coordinates,
                            **overrides,
                        )
                    )
                snapshot_time += timedelta(
                    seconds=_maybe_edge_case(
                        rng, 600, 90.000001, 1800, 1800.5, 3600, 4200
                    )
                )
    for hour in range(168):
        snapshot_time = HISTORY_START + timedelta(hours=hour)
        rows += [silver_row("never free", snapshot_time, 0, 10, (1.321, 103.72))] * 12
        rows += [
            silver_row(
                "full at night",
                snapshot_time,
                0 if 12 <= hour % 24 < 20 else 9,
                10,
                (None, None),
            )
        ] * 12
        rows.append(
            silver_row(
                "stuck",
                snapshot_time,
                17 if hour % 60 > 10 else hour,
                200,
                (1.3205, 103.7205),
            )
        )
    rows.append(silver_row("vast", HISTORY_START, INT32_MAX, INT32_MAX, (48.0, 11.0)))
    return _add_duplicates(rng, rows)


def _generate_lta_records(rng: Random, error_rate: float) -> list:
    def generate_record():
        fields = {
            "Location": _maybe_edge_case(
                rng, rng.choice(LOCATION_STRINGS), None, 5, ABSENT, chance=error_rate
            ),
            "Area": _maybe_edge_case(
                rng, rng.choice(["", "Harbour", None, ABSENT]), 5, [], chance=error_rate
            ),
            "Development": _maybe_edge_case(
                rng,
                rng.choice(['The "value": 广场', None, ABSENT]),
                True,
                chance=error_rate,
            ),
            "LotType": _maybe_edge_case(
                rng,
                rng.choice("CCHSY"),
                "c",
                "unknown",
                None,
                ABSENT,
                chance=error_rate,
            ),
            "Agency": _maybe_edge_case(
                rng, rng.choice(["HDB", "LTA", "URA"]), "HDB ", None, chance=error_rate
            ),
            "area": _maybe_edge_case(rng, ABSENT, {"value": [1]}, None, 1.5),
        }
        carpark_id = _maybe_edge_case(
            rng,
            rng.choice(list(CARPARK_COORDINATES)[:7]),
            7,
            None,
            ABSENT,
            chance=error_rate,
        )
        lots = _maybe_edge_case(
            rng, rng.choice(VALID_COUNTS), *INVALID_COUNTS, chance=3 * error_rate
        )
        return _maybe_edge_case(
            rng,
            make_lta_record(carpark_id, lots, **fields),
            None,
            "closed",
            [],
            {},
            chance=error_rate,
        )

    return [generate_record() for _ in range(rng.randrange(8))]


def _generate_hdb_records(rng: Random, error_rate: float) -> list:
    def generate_entry():
        lots, total = (
            _maybe_edge_case(
                rng, rng.choice(VALID_COUNTS), *INVALID_COUNTS, chance=error_rate
            )
            for _ in range(2)
        )
        lot_type = _maybe_edge_case(
            rng,
            rng.choice(["C", "C", "Y", "unknown", ABSENT]),
            None,
            "L",
            5,
            chance=error_rate,
        )
        return _maybe_edge_case(
            rng, make_hdb_entry(lots, total, lot_type), None, 5, [], chance=error_rate
        )

    def generate_record():
        entries = [generate_entry() for _ in range(rng.randint(1, 3))]
        fields = {
            "carpark_info": _maybe_edge_case(
                rng, entries, [], None, entries[0], ABSENT, chance=error_rate
            ),
            "update_datetime": _maybe_edge_case(
                rng, rng.choice(UPDATE_TIMES), None, 5, ABSENT, chance=error_rate
            ),
        }
        carpark_id = _maybe_edge_case(
            rng,
            rng.choice(list(CARPARK_COORDINATES)[1:9]),
            7,
            None,
            ABSENT,
            chance=error_rate,
        )
        return _maybe_edge_case(
            rng,
            make_hdb_record(carpark_id, **fields),
            None,
            "closed",
            chance=error_rate,
        )

    return [generate_record() for _ in range(rng.randrange(8))]


def _generate_bronze_files(rng: Random) -> list[dict]:
    rows = []
    file_names = (
        rng.choice(["s {}+1%20.json", "deep/er/{}", "_{}.retry", "S{}:广.json"]).format(
            n
        )
        for n in count()
    )
    for start, error_rate in ((BRONZE_START, 0.0), (MALFORMED_START, 0.04)):
        for step, zone, source in (
            (s, z, f) for s in range(20) for z in (1, 2, 10) for f in ("lta", "hdb")
        ):
            slot = start + timedelta(
                seconds=600 * step + _maybe_edge_case(rng, 0, 1, 300.5)
            )
            timestamp_variants = [
                slot.timestamp(),
                f"{slot:%Y-%m-%dT%H:%M:%S.%f}Z",
                slot.replace(tzinfo=None).isoformat(),
            ]
            timestamp_variants.append(
                slot.astimezone(timezone(timedelta(hours=-3.5))).isoformat()
            )
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                records = (
                    _generate_lta_records if source == "lta" else _generate_hdb_records
                )(rng, error_rate)
                row = make_snapshot_row(
                    source,
                    slot,
                    records,
                    next(file_names),
                    zone,
                    filed_at=(
                        _maybe_edge_case(rng, slot, slot - timedelta(hours=1))
                        if step > 5
                        else slot
                    ),
                    landed_at=slot
                    + timedelta(
                        seconds=_maybe_edge_case(
                            rng, 9, -0.5, 309, 1200, 1200.001, 9e4, chance=0.3
                        )
                    ),
                    timestamp=_maybe_edge_case(
                        rng,
                        rng.choice(timestamp_variants),
                        "1/1/26",
                        True,
                        None,
                        chance=error_rate,
                    ),
                    pages=_maybe_edge_case(
                        rng, rng.choice([1, "2", -1]), "many", ABSENT, chance=error_rate
                    ),
                    records_count=_maybe_edge_case(rng, len(records), 99),
                    value=_maybe_edge_case(
                        rng, records, None, {}, ABSENT, ABSENT, chance=2 * error_rate
                    ),
                    values=_maybe_edge_case(
                        rng, ABSENT, records, None, chance=10 * error_rate
                    ),
                )
                body = row["body"]
                row["body"] = _maybe_edge_case(
                    rng,
                    _maybe_edge_case(
                        rng,
                        body,
                        f"\n{json.dumps(json.loads(body), indent=2, ensure_ascii=False)}\r\n",
                    ),
                    *(
                        "",
                        "null",
                        "<html>",
                        body[:-9],
                        f"{body} x",
                        body + body,
                        f"{body},{body}",
                        f"[{body}]",
                    ),
                    chance=3 * error_rate,
                )
                rows.append(row)
    folder = "level=bronze/source=lta/year=2025/month=12/day=31/hour=00"
    invalid_keys = [
        f"{folder}/",
        f"{folder}/z1/",
        folder,
        f"{folder}0/a",
        f"old/{folder}/a",
        f"{folder}/a".upper(),
    ]
    invalid_keys += [
        f"{folder}/a".replace(*replacement)
        for replacement in (("=00", "=24"), ("=12", "=11"), ("lta", "ura"))
    ]
    return rows + [
        {**rows[0], "object_key": key, "zone_id": 77} for key in invalid_keys
    ]


def _generate_polls(rng: Random) -> list[tuple[int, datetime]]:
    offsets = [0, 4.000001, 30.5, 599.999999]
    return [
        (zone, BRONZE_START + timedelta(seconds=600 * step + offset))
        for zone in (1, 2, 10)
        for step in range(15)
        for offset in rng.sample(offsets, rng.randint(0, 2))
    ]


def _generate_lta_pages(rng: Random) -> list[dict]:
    rows = []
    for zone, poll_start in _generate_polls(rng):
        empty_page_no = rng.choice([1, 2, 3, 3, 12])
        for page_no in rng.choices(
            range(min(empty_page_no + 2, 11)), k=empty_page_no + 3
        ):
            payload = {
                "value": (
                    []
                    if page_no == empty_page_no
                    else [make_lta_record(), *_generate_lta_records(rng, 0.001)]
                )
            }
            malformed_payloads = [
                {"value": None},
                {"value": {}},
                {"value": "[]"},
                {"fault": 1},
                '{"value": [',
                "[]",
                None,
            ]
            payload = _maybe_edge_case(rng, payload, *malformed_payloads, chance=0.12)
            status = _maybe_edge_case(rng, 200, None, 429, 500, 204, chance=0.1)
            seconds = rng.choice([1, 2, 31.5])
            rows.append(
                make_poll_attempt_row(
                    len(rows),
                    poll_start,
                    payload,
                    status,
                    zone,
                    seconds,
                    page_no=page_no,
                )
            )
    return rows


def _generate_hdb_responses(rng: Random) -> list[dict]:
    rows = []
    for zone, poll_start in _generate_polls(rng):
        for _ in range(rng.randint(1, 5)):
            item = build_json_object(
                carpark_data=_maybe_edge_case(
                    rng,
                    _generate_hdb_records(rng, 0.003),
                    None,
                    {},
                    ABSENT,
                    chance=0.15,
                )
            )
            items = _maybe_edge_case(
                rng,
                [item, {"carpark_data": [1]}],
                [],
                None,
                item,
                [None],
                [[item]],
                ABSENT,
                chance=0.3,
            )
            payload = _maybe_edge_case(
                rng,
                build_json_object(items=items),
                None,
                "[]",
                '{"items": [{',
                chance=0.15,
            )
            status = _maybe_edge_case(rng, 200, None, 429, 429, 503, chance=0.3)
            seconds = rng.choice([1, 2, 30, 40 * rng.random()])
            rows.append(
                make_poll_attempt_row(
                    len(rows), poll_start, payload, status, zone, seconds
                )
            )
    return rows


def _generate_events() -> list[dict]:
    ten_minute_times = [
        f"{BRONZE_START + timedelta(seconds=600 * step + step):%Y-%m-%dT%H:%M:%S}Z"
        for step in range(-3, 24)
    ]
    ten_minute_times += [
        "2026-01-01T08:10:00+08:00",
        "2026-01-01T00:29:59.9",
        "2025-06-01T00:00:00Z",
        "now",
        "",
    ]
    daily_times = [
        "2025-12-31T00:00:00Z",
        "2026-01-01T07:30:00+08:00",
        "2025-12-31T20:15:00-05:00",
        "2026-01-02T03:05:00",
    ]
    daily_times += [
        "2024-03-01T00:00:00Z",
        "2025-13-01T00:00:00Z",
        "2025-02-29T00:00:00Z",
        "2025-07-01",
        "yesterday",
    ]
    events = [
        *(("10m", time) for time in ten_minute_times),
        *(("1d", time) for time in daily_times),
        ("1D", daily_times[0]),
    ]
    return [
        {"event_id": n, "cadence": cadence, "event_time": time}
        for n, (cadence, time) in enumerate(events)
    ]


def _generate_trips(rng: Random) -> list[dict]:
    def generate_target():
        latitude, longitude = rng.choice(list(CARPARK_COORDINATES.values()))
        nearby = (
            latitude - rng.uniform(0, 0.012),
            (longitude + rng.uniform(-0.01, 0.01) + 180) % 360 - 180,
        )
        remote = (rng.uniform(-90, 90), rng.uniform(-180, 180))
        return _maybe_edge_case(
            rng,
            rng.choice([nearby, nearby, remote, (latitude, longitude)]),
            (0.0, -0.0),
            *INVALID_COORDINATES,
        )

    rows = []
    for trip_id in range(300):
        arrival = HISTORY_START + timedelta(
            days=rng.randrange(10, 25), hours=rng.uniform(14.5, 17.5)
        )
        latitude, longitude = generate_target()
        rows.append(
            {
                "trip_id": trip_id,
                "requested_at": HISTORY_START + timedelta(hours=trip_id // 5),
                "target_latitude": latitude,
                "target_longitude": longitude,
                "arrival_time": _maybe_edge_case(rng, arrival, None),
            }
        )
    return rows


def _generate_lookups(rng: Random) -> list[dict]:
    return [
        {
            "lookup_id": lookup_id,
            "carpark_id": _maybe_edge_case(
                rng, rng.choice(list(CARPARK_COORDINATES)), None, "unheard of"
            ),
            "lot_type": _maybe_edge_case(rng, "C", None, "Y", "", chance=0.2),
            "asked_at": HISTORY_START
            + timedelta(
                days=_maybe_edge_case(rng, rng.randrange(23), -400, 4000),
                minutes=10 * rng.randrange(85, 110),
                microseconds=rng.choice([-1, 0, 1]),
            ),
        }
        for lookup_id in range(400)
    ]
