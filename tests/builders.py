"""Builders for small test inputs. All IDs, names and locations in the tests are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotlake.sources.bronze_stores import filter_snapshot_files

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
_ATTEMPT_COLUMNS = {
    "request_id": pa.int64(),
    "zone_id": pa.int64(),
    "poll_start": UTC_TIMESTAMP,
    "received_at": UTC_TIMESTAMP,
}
TABLE_SCHEMAS = {
    "silver_history": {
        "carpark_id": pa.string(),
        "snapshot_timestamp": UTC_TIMESTAMP,
        "lot_type": pa.string(),
        "lots_available": pa.int32(),
        "total_lots": pa.int32(),
        "location_latitude": pa.float64(),
        "location_longitude": pa.float64(),
        "area": pa.string(),
        "development": pa.string(),
        "agency": pa.string(),
        "ingestion_timestamp": UTC_TIMESTAMP,
        "source_filepath": pa.string(),
    },
    "bronze_files": {
        "object_key": pa.string(),
        "zone_id": pa.int64(),
        "landed_at": UTC_TIMESTAMP,
        "body": pa.string(),
    },
    "lta_pages": {
        **_ATTEMPT_COLUMNS,
        "page_no": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
    },
    "hdb_responses": {**_ATTEMPT_COLUMNS, "status": pa.int32(), "body": pa.string()},
    "schedule_events": {
        "event_id": pa.int64(),
        "cadence": pa.string(),
        "event_time": pa.string(),
    },
    "trip_requests": {
        "trip_id": pa.int64(),
        "requested_at": UTC_TIMESTAMP,
        "target_latitude": pa.float64(),
        "target_longitude": pa.float64(),
        "arrival_time": UTC_TIMESTAMP,
    },
    "carpark_lookups": {
        "lookup_id": pa.int64(),
        "carpark_id": pa.string(),
        "lot_type": pa.string(),
        "asked_at": UTC_TIMESTAMP,
    },
}

# Midnight UTC, which is 08:00 on a Monday in local time.
START = datetime(2026, 3, 2, tzinfo=UTC)

# Sentinel for a JSON key that should be omitted.
ABSENT = object()


def at(**offset: float) -> datetime:
    """Return ``START`` plus the given offset."""
    return START + timedelta(**offset)


def interrupt(*_, **__) -> None:
    """Raise ``InterruptedError`` to simulate a job failing at the patched step."""
    raise InterruptedError("stopped")


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_snapshot_files_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return filter_snapshot_files(make_df(spark, "bronze_files", rows))


def add_parquet_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Add one Parquet file to a table directory, as a producer would."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_bronze_files(lake: Path, rows: Iterable[dict]) -> None:
    """Write each ``bronze_files`` row to its own file, as a standalone poller would."""
    for row in rows:
        path = lake / row["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["body"].encode())
        os.utime(path, (row["landed_at"].timestamp(),) * 2)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def silver_row(
    carpark_id: str,
    snapshot_time: datetime,
    lots: int,
    total: int | None = None,
    place=(1.3, 103.8),
    **overrides,
):
    return {
        "carpark_id": carpark_id,
        "snapshot_timestamp": snapshot_time,
        "lot_type": "C",
        "lots_available": lots,
        "total_lots": total,
        "location_latitude": place[0],
        "location_longitude": place[1],
        "agency": "HDB",
        "ingestion_timestamp": snapshot_time.replace(
            hour=0, minute=1, second=0, microsecond=0
        )
        + timedelta(days=1),
        "source_filepath": "file",
        **overrides,
    }


def build_json_object(**members) -> dict:
    return {key: value for key, value in members.items() if value is not ABSENT}


def make_lta_record(carpark_id="A", lots=10, **overrides) -> dict:
    defaults = {
        "Area": "",
        "Development": "Block 1",
        "Location": "1.3 103.8",
        "LotType": "C",
        "Agency": "HDB",
    }
    return build_json_object(
        CarParkID=carpark_id, AvailableLots=lots, **(defaults | overrides)
    )


def make_hdb_entry(lots=5, total=50, lot_type="C") -> dict:
    return build_json_object(lots_available=lots, total_lots=total, lot_type=lot_type)


def make_hdb_record(carpark_id="A", *entries, **overrides) -> dict:
    defaults = {
        "carpark_info": list(entries) or [make_hdb_entry()],
        "update_datetime": "2026-03-02T08:00:00",
    }
    return build_json_object(carpark_number=carpark_id, **(defaults | overrides))


def make_snapshot_row(
    source,
    slot,
    records,
    name=None,
    zone=1,
    filed_at=None,
    landed_at=None,
    body=None,
    **envelope,
) -> dict:
    """Build a ``bronze_files`` row. Extra keyword arguments override envelope fields."""
    defaults = {
        "timestamp": slot.isoformat(),
        "poll_start": (slot + timedelta(seconds=7.25)).isoformat(),
        "poll_end": (slot + timedelta(seconds=8)).isoformat(),
        "pages": 1,
        "records_count": len(records),
        "value": records,
    }
    folder = f"level=bronze/source={source}/{filed_at or slot:year=%Y/month=%m/day=%d/hour=%H}"
    return {
        "object_key": f"{folder}/{name or f'snapshot_{slot.isoformat()}_z{zone}.json'}",
        "zone_id": zone,
        "landed_at": landed_at or slot + timedelta(seconds=9),
        "body": (
            json.dumps(build_json_object(source=source, **(defaults | envelope)))
            if body is None
            else body
        ),
    }


def make_poll_attempt_row(
    request_id: int,
    poll_start: datetime,
    payload,
    status=200,
    zone=1,
    seconds=None,
    **overrides,
) -> dict:
    """Build a poller log row. ``payload`` is serialized as JSON unless it is a string or None."""
    return {
        "request_id": request_id,
        "zone_id": zone,
        "poll_start": poll_start,
        "received_at": poll_start
        + timedelta(seconds=request_id if seconds is None else seconds),
        "status": status,
        "body": (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        ),
        **overrides,
    }


def make_lta_page_row(
    request_id: int, poll_start: datetime, page_no: int, records, **overrides
) -> dict:
    """Build an ``lta_pages`` row whose body contains ``records``."""
    return make_poll_attempt_row(
        request_id, poll_start, {"value": records}, page_no=page_no, **overrides
    )
