"""Validate snapshot files and flatten them to typed records. None of these transformations requires a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    format_string,
    from_json,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from lotlake.bronze.rules import ENVELOPE_SCHEMA, RECORD_SCHEMAS
from lotlake.functions.binding import let, with_columns_once
from lotlake.functions.clock import parse_local_time
from lotlake.functions.geo import parse_location
from lotlake.functions.keys import LakeLayout
from lotlake.functions.plain_json import JsonPattern, list_of
from lotlake.sources.bronze_stores import from_source

_LINEAGE = ["object_key", "precedence", "day", "hour", "snapshot_timestamp"]


@cache
def envelope_members(list_key: str = LakeLayout.list_key) -> Column:
    """Parse the envelope's members from ``body``; null unless the body is a single JSON object."""
    return ENVELOPE_SCHEMA.parse(col("body"), value=list_key)


def build_snapshot_pattern(
    source: str, list_key: str = LakeLayout.list_key
) -> JsonPattern:
    """Build the fast-path pattern for one feed's files, which converts to the typed envelope fields."""
    return ENVELOPE_SCHEMA.plain(
        value=(
            list_key,
            list_of(RECORD_SCHEMAS[source].plain())._replace(convert=array_size),
        )
    )


def parse_snapshots(files: DataFrame, list_key: str = LakeLayout.list_key) -> DataFrame:
    """Parse each snapshot file once, reading its records from ``list_key``, and add:

    * ``verdict``: the first match among ``not_json``, ``bad_envelope``, ``bad_record`` and ``valid``;
    * ``reason``: a human-readable error message for an invalid file;
    * the envelope fields and ``records`` (the record array's length), all null if the envelope is invalid;
    * ``lta`` or ``hdb``: the typed records, depending on the source in the file's key.

    Files that match the fast-path pattern use Spark's JSON reader; the rest use variants. The results are the same.
    """
    preparsed = with_columns_once(
        files,
        plain=coalesce(*(_plain_parts(source, list_key) for source in RECORD_SCHEMAS)),
    )
    members = when(col("plain").isNull(), envelope_members(list_key))
    parsed = with_columns_once(
        preparsed.withColumn("members", members), **_typed_columns()
    )
    return parsed.select(
        *files.columns, *_validation_columns(), "envelope.*", *RECORD_SCHEMAS
    )


def is_valid() -> Column:
    """Return a predicate for parsed snapshots that passed schema validation."""
    return col("verdict") == "valid"


def drop_valid_bodies(snapshots: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid snapshots before they are stored; only the quarantine needs the raw body."""
    return snapshots.withColumn("body", when(~is_valid(), col("body")))


def explode_lta_records(snapshots: DataFrame) -> DataFrame:
    """Explode valid LTA snapshots to one row per record, with its ``position`` and parsed coordinates."""
    return with_coordinates(_explode_records(snapshots, "lta"))


def with_coordinates(records: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` to typed LTA records."""
    latitude, longitude = parse_location(col("location"))
    return records.withColumns({"latitude": latitude, "longitude": longitude})


def explode_hdb_records(snapshots: DataFrame) -> DataFrame:
    """Explode valid HDB snapshots to one row per record, with its ``position``, ``entries`` and ``updated_at``."""
    return _explode_records(snapshots, "hdb").withColumn(
        "updated_at", parse_local_time(col("update_datetime"))
    )


def explode_hdb_entries(snapshots: DataFrame) -> DataFrame:
    """Explode valid HDB snapshots to one row per lot type entry, with its ``entry_position``."""
    entries = explode_hdb_records(snapshots).select(
        "*", posexplode("entries").alias("entry_position", "entry")
    )
    return entries.select("*", "entry.*").drop("entries", "entry")


def _explode_records(snapshots: DataFrame, source: str) -> DataFrame:
    return (
        snapshots.where(from_source(source) & is_valid())
        .select(*_LINEAGE, posexplode(source).alias("position", "record"))
        .select(*_LINEAGE, "position", "record.*")
    )


@cache
def _plain_parts(source: str, list_key: str) -> Column:
    """Parse the envelope and records of a ``source`` file that matches the fast-path pattern; null for other files."""
    body = col("body")
    pattern = build_snapshot_pattern(source, list_key)

    def convert_snapshot(raw: Column) -> Column:
        records = list_of(RECORD_SCHEMAS[source].plain()).convert(raw[list_key])
        record_columns = (
            (records if name == source else lit(None)).alias(name)
            for name in RECORD_SCHEMAS
        )
        return struct(
            lit(True).alias("is_object"),
            pattern.convert(raw).alias("envelope"),
            *record_columns
        )

    return when(
        (col("source") == source) & pattern.matches(body),
        let(from_json(body, pattern.data_type), convert_snapshot),
    )


@cache
def _typed_columns() -> dict[str, Column]:
    members = col("members")
    fast_path = col("plain")
    record_columns = {
        source: when(col("source") == source, schema.read_each(members["value"]))
        for source, schema in RECORD_SCHEMAS.items()
    }
    fallbacks = {
        "is_object": members.isNotNull(),
        "envelope": ENVELOPE_SCHEMA.read(members),
        **record_columns,
    }
    return {
        name: when(fast_path.isNull(), column).otherwise(fast_path[name])
        for name, column in fallbacks.items()
    }


@cache
def _validation_columns() -> tuple[Column, Column]:
    first_invalid = (
        array_position(
            coalesce(*(transform(source, isnull) for source in RECORD_SCHEMAS)), True
        )
        - 1
    )
    checks = [
        ("not_json", ~col("is_object"), lit("not one JSON object")),
        (
            "bad_envelope",
            col("envelope").isNull(),
            lit("the envelope breaks the schema"),
        ),
        (
            "bad_record",
            first_invalid >= 0,
            format_string("record %d breaks the schema", first_invalid),
        ),
    ]
    verdict = coalesce(
        *(when(failed, name) for name, failed, _ in checks), lit("valid")
    )
    reason = coalesce(*(when(failed, message) for _, failed, message in checks))
    return verdict.alias("verdict"), reason.alias("reason")
