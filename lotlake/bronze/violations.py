"""Report rule violations in snapshots, separate valid from invalid records, and detect schema drift."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from lotlake.bronze.rules import (
    ENVELOPE_SCHEMA,
    HDB_ENTRY_SCHEMA,
    HDB_RECORD_SCHEMA,
    RECORD_SCHEMAS,
    Field,
)
from lotlake.bronze.snapshots import (
    envelope_members,
    parse_snapshots,
    with_coordinates,
    drop_valid_bodies,
)
from lotlake.functions.binding import let, with_columns_once
from lotlake.functions.json_values import (
    as_list,
    as_type,
    json_type,
    get_member,
    parse_document,
)
from lotlake.session import stage
from lotlake.sources.bronze_stores import from_source
from lotlake.sources.day_table import DayPartitionedTable, collect_distinct_days

QUARANTINE_SCHEMA = "object_key string, position int, source string, carpark_id string, failed_fields string, json string"
WHOLE_FILE_POSITION = -1

_ENTRIES_FIELD = HDB_RECORD_SCHEMA.field("entries")


def count_rule_violations(files: DataFrame, source: str) -> DataFrame:
    """Count one feed's rule violations by day, field and type, across all files that have a record array."""
    return (
        files.where(from_source(source))
        .select("day", "object_key", inline(_file_violations(source)))
        .groupBy("day", "field", "problem", "object_key")
        .count()
        .groupBy("day", "field", "problem")
        .agg(
            F.sum("count").alias("violations"),
            count("*").alias("files"),
            F.min("object_key").alias("first_key"),
        )
    )


@cache
def _file_violations(source: str) -> Column:
    schema = RECORD_SCHEMAS[source]

    def find_record_violations(record: Column) -> Column:
        record_violations = _field_violations("record", record, schema.fields)
        if _ENTRIES_FIELD not in schema.fields:
            return record_violations
        entries = HDB_ENTRY_SCHEMA.members_of_each(record[_ENTRIES_FIELD.key])
        entry_violations = flatten(
            transform(
                entries,
                lambda entry: _field_violations(
                    "entry", entry, HDB_ENTRY_SCHEMA.fields
                ),
            )
        )
        return concat(record_violations, coalesce(entry_violations, array()))

    return flatten(
        transform(
            schema.members_of_each(envelope_members()["value"]), find_record_violations
        )
    )


def _field_violations(level: str, members: Column, fields: Sequence[Field]) -> Column:
    def build_violation(name: str, problem: Column) -> Column:
        return struct(lit(name).alias("field"), problem.alias("problem"))

    def is_invalid(field: Field) -> Column:
        # Invalid entries are reported under their own keys, so flag the array field only if it has no entries.
        return (
            get_member(members[field.key], "$[0]").isNull()
            if field is _ENTRIES_FIELD
            else field.is_broken(members)
        )

    violations = array(
        *(
            when(is_invalid(field), build_violation(field.key, field.problem(members)))
            for field in fields
        )
    )
    return when(
        members.isNull(), array(build_violation(level, lit("invalid")))
    ).otherwise(array_compact(violations))


def split_records(files: DataFrame, lake_path: str) -> DataFrame:
    """Split records into accepted and quarantined, so one invalid record does not fail the whole file.

    Writes typed tables to ``<lake_path>/level=accepted/source=S`` and rejected records, with their JSON, to
    ``<lake_path>/level=quarantine/kind=record``, overwriting the days in ``files``. Returns the quarantined rows.
    """
    spark = files.sparkSession
    snapshots = stage(drop_valid_bodies(parse_snapshots(files)))
    days = collect_distinct_days(snapshots)
    has_valid_envelope = col("records").isNotNull()

    quarantined = snapshots.where(~has_valid_envelope).select(
        "day",
        "object_key",
        lit(WHOLE_FILE_POSITION).alias("position"),
        "source",
        lit(None).cast("string").alias("carpark_id"),
        lit("envelope").alias("failed_fields"),
        col("body").alias("json"),
    )
    for source in RECORD_SCHEMAS:
        source_snapshots = snapshots.where(from_source(source) & has_valid_envelope)
        accepted = _accepted_records(source_snapshots, source)
        table = DayPartitionedTable(
            spark,
            f"{lake_path}/level=accepted/source={source}",
            accepted.drop("day").schema,
            regroup=False,
        )
        table.replace(accepted, days)
        quarantined = quarantined.unionByName(
            _rejected_records(source_snapshots, source)
        )

    quarantine_table = DayPartitionedTable(
        spark, f"{lake_path}/level=quarantine/kind=record", QUARANTINE_SCHEMA
    )
    quarantine_table.replace(quarantined, days)
    return quarantine_table.read(days)


def _accepted_records(snapshots: DataFrame, source: str) -> DataFrame:
    lineage_columns = ["day", "object_key", "snapshot_timestamp"]
    records = (
        snapshots.select(
            *lineage_columns, posexplode(source).alias("position", "record")
        )
        .where(col("record").isNotNull())
        .select(*lineage_columns, "position", "record.*")
    )
    return with_coordinates(records) if source == "lta" else records


def _rejected_records(snapshots: DataFrame, source: str) -> DataFrame:
    schema = RECORD_SCHEMAS[source]
    rejected = zip_with(
        as_list(envelope_members()["value"]),
        source,
        lambda raw, parsed: when(parsed.isNull(), raw),
    )
    records = (
        snapshots.where(col("verdict") == "bad_record")
        .select(
            "day", "object_key", "source", posexplode(rejected).alias("position", "raw")
        )
        .where(col("raw").isNotNull())
    )
    members = col("members")
    return with_columns_once(records, members=schema.members(col("raw"))).select(
        "day",
        "object_key",
        "position",
        "source",
        schema.field("carpark_id").value(members).alias("carpark_id"),
        when(members.isNull(), "record")
        .otherwise(schema.broken_keys(members))
        .alias("failed_fields"),
        to_json("raw").alias("json"),
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report each key and JSON type found in envelopes, records and entries, and whether the schema declares the key."""
    source = col("source")
    level = col("level")
    name = col("name")
    is_known_key = (
        when(level == "envelope", name.isin(ENVELOPE_SCHEMA.keys))
        .when(level == "entry", name.isin(HDB_ENTRY_SCHEMA.keys))
        .otherwise(
            coalesce(
                *(
                    when(source == feed, name.isin(schema.keys))
                    for feed, schema in RECORD_SCHEMAS.items()
                )
            )
        )
    )
    return (
        files.select(
            "source",
            "day",
            explode(let(parse_document(col("body")), _values_by_level)).alias(
                "level", "values"
            ),
        )
        .select("source", "day", "level", explode("values").alias("value"))
        .select(
            "source",
            "day",
            "level",
            explode(as_type(col("value"), "map<string, variant>")),
        )
        .groupBy(
            "source",
            "level",
            col("key").alias("name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("occurrences"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("known", is_known_key)
    )


def _values_by_level(document: Column) -> Column:
    """Map each nesting level (envelope, record, entry) to its JSON values."""

    def get_entries(record: Column) -> Column:
        return as_list(get_member(record, f"$.{_ENTRIES_FIELD.key}"))

    def build_level_map(records: Column) -> Column:
        entries = when(
            col("source") == "hdb",
            flatten(array_compact(transform(records, get_entries))),
        )
        return create_map(
            lit("envelope"),
            array(document),
            lit("record"),
            records,
            lit("entry"),
            entries,
        )

    return let(as_list(get_member(document, "$.value")), build_level_map)
