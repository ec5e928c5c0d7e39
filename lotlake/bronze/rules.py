"""Snapshot schema definitions, the single source of truth for validation, audits and schema drift reports."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from lotlake.functions.binding import let
from lotlake.functions.json_values import (
    as_choice,
    as_count,
    as_instant,
    as_integer,
    as_text,
    as_type,
    list_length,
    parse_document,
)
from lotlake.functions.plain_json import (
    COUNT,
    INSTANT,
    TEXT,
    JsonPattern,
    list_of,
    object_of,
    one_of,
    or_null,
)
from lotlake.schemas import AGENCIES, LOT_TYPES, LTA_LOT_TYPES, UNKNOWN_LOT_TYPE


@dataclass(frozen=True)
class Field:
    """A field of a JSON object. ``read`` converts its variant to a typed value, or to null if it is invalid.

    An ``optional`` field may be absent or null. A field with a ``default`` may be absent, but not null.
    ``plain`` is the fast-path pattern for the field's common representations, and gives the same values as ``read``.
    """

    key: str
    column: str
    read: Callable[[Column], Column]
    plain: JsonPattern | None = None
    optional: bool = False
    default: str | None = None

    def value(self, members: Column) -> Column:
        """Return the field's typed value, or null if it fails validation."""
        raw = members[self.key]
        return (
            self.read(raw)
            if self.default is None
            else when(raw.isNull(), self.default).otherwise(self.read(raw))
        )

    def is_broken(self, members: Column, value: Column | None = None) -> Column:
        """Return whether the field fails validation. Pass ``value`` if it has already been computed."""
        is_null = (self.value(members) if value is None else value).isNull()
        raw = members[self.key]
        return (
            is_null & raw.isNotNull() & ~is_variant_null(raw)
            if self.optional
            else is_null
        )

    def problem(self, members: Column) -> Column:
        """Classify the field's validation failure as ``absent``, ``null`` or ``invalid``."""
        raw = members[self.key]
        return (
            when(raw.isNull(), "absent")
            .when(is_variant_null(raw), "null")
            .otherwise("invalid")
        )


class ObjectSchema:
    """The schema of a JSON object. Undeclared keys are ignored.

    An object's *members* are a struct with one variant per key, or null if the value is not an object.
    """

    def __init__(self, *fields: Field):
        self.fields = fields
        self.keys = [field.key for field in fields]
        self._members_type = _members_type(self.keys)

    def field(self, column: str) -> Field:
        """Return the field that maps to the given output column."""
        return next(field for field in self.fields if field.column == column)

    def members(self, value: Column) -> Column:
        """Extract the members of a JSON value."""
        return as_type(value, self._members_type)

    def parse(self, text: Column, **key_aliases: str) -> Column:
        """Parse exactly one JSON object into its members. ``key_aliases`` maps schema keys to their names in ``text``."""
        input_type = _members_type([key_aliases.get(key, key) for key in self.keys])
        return parse_document(text, input_type).cast(self._members_type)

    def members_of_each(self, value: Column) -> Column:
        """Extract the members of each element of a JSON array; null if the value is not an array."""
        return as_type(value, f"array<{self._members_type}>")

    def read(self, members: Column) -> Column:
        """Convert the object to a typed struct, or to null if any field fails validation."""

        def validate(parsed: Column) -> Column:
            is_invalid = reduce(
                or_,
                (
                    field.is_broken(members, parsed[field.column])
                    for field in self.fields
                ),
            )
            return when(~is_invalid, parsed)

        return let(
            struct(
                *(field.value(members).alias(field.column) for field in self.fields)
            ),
            validate,
        )

    def read_each(self, value: Column) -> Column:
        """Convert a JSON array to typed structs, replacing each invalid element with null."""
        return transform(self.members_of_each(value), self.read)

    def plain(self, **overrides: tuple[str, JsonPattern]) -> JsonPattern:
        """Build the object's fast-path pattern, which converts to the same result as ``read``.

        ``overrides`` supplies the JSON key and pattern for fields that do not declare a pattern.
        """
        field_patterns = {
            field: overrides.get(field.key, (field.key, field.plain))
            for field in self.fields
        }

        def convert_field(raw: Column, field: Field) -> Column:
            key, pattern = field_patterns[field]
            parsed = pattern.convert(raw[key])
            return (
                parsed
                if field.default is None
                else coalesce(parsed, lit(field.default))
            ).alias(field.column)

        def validate(parsed: Column) -> Column:
            null_checks = (
                parsed[field.column].isNull()
                for field in self.fields
                if not field.optional
            )
            return when(~reduce(or_, null_checks, lit(False)), parsed)

        members = {
            key: or_null(pattern) if field.optional else pattern
            for field, (key, pattern) in field_patterns.items()
        }
        return object_of(
            members,
            lambda raw: let(
                struct(*(convert_field(raw, field) for field in self.fields)), validate
            ),
        )

    def broken_keys(self, members: Column) -> Column:
        """Return the keys that fail validation as a sorted, comma-separated string."""
        fields = sorted(self.fields, key=lambda field: field.key)
        return concat_ws(
            ",", *(when(field.is_broken(members), field.key) for field in fields)
        )


def _members_type(keys: list[str]) -> str:
    return f"struct<{', '.join(f'`{key}` variant' for key in keys)}>"


def _entries(value: Column) -> Column:
    return _entries_if_all_valid(HDB_ENTRY_SCHEMA.read_each(value))


def _entries_pattern() -> JsonPattern:
    list_pattern = list_of(HDB_ENTRY_SCHEMA.plain())
    return list_pattern._replace(
        convert=lambda raw: _entries_if_all_valid(list_pattern.convert(raw))
    )


def _entries_if_all_valid(parsed: Column) -> Column:
    return let(
        parsed,
        lambda entries: when(
            (array_size(entries) > 0) & forall(entries, isnotnull), entries
        ),
    )


# Mappings from the feeds' JSON keys to output columns.
ENVELOPE_SCHEMA = ObjectSchema(
    Field("timestamp", "snapshot_timestamp", as_instant, INSTANT),
    Field("source", "declared_source", as_text, TEXT),
    Field("poll_start", "poll_start", as_instant, INSTANT),
    Field("poll_end", "poll_end", as_instant, INSTANT),
    Field("pages", "pages", as_integer, COUNT),
    Field("records_count", "records_count", as_integer, COUNT),
    Field("value", "records", list_length),
)
LTA_RECORD_SCHEMA = ObjectSchema(
    Field("CarParkID", "carpark_id", as_text, TEXT),
    Field("Area", "area", as_text, TEXT, optional=True),
    Field("Development", "development", as_text, TEXT, optional=True),
    Field("Location", "location", as_text, TEXT),
    Field("AvailableLots", "lots_available", as_count, COUNT),
    Field(
        "LotType",
        "lot_type",
        partial(as_choice, choices=LTA_LOT_TYPES),
        one_of(LTA_LOT_TYPES),
    ),
    Field("Agency", "agency", partial(as_choice, choices=AGENCIES), one_of(AGENCIES)),
)
HDB_ENTRY_SCHEMA = ObjectSchema(
    Field(
        "lot_type",
        "lot_type",
        partial(as_choice, choices=LOT_TYPES),
        one_of(LOT_TYPES),
        default=UNKNOWN_LOT_TYPE,
    ),
    Field("lots_available", "lots_available", as_count, COUNT),
    Field("total_lots", "total_lots", as_count, COUNT),
)
HDB_RECORD_SCHEMA = ObjectSchema(
    Field("carpark_number", "carpark_id", as_text, TEXT),
    Field("update_datetime", "update_datetime", as_text, TEXT),
    Field("carpark_info", "entries", _entries, _entries_pattern()),
)
RECORD_SCHEMAS = {"lta": LTA_RECORD_SCHEMA, "hdb": HDB_RECORD_SCHEMA}
