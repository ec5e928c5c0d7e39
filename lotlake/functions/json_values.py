"""Typed accessors for JSON values stored as variants.

Unlike Spark's JSON reader, a variant distinguishes a missing key from a null, and ``5`` from
``"5"``. Each ``as_*`` function returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    length,
    lit,
    regexp_replace,
    rint,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from lotlake.functions.binding import let
from lotlake.functions.clock import parse_iso

_END_SENTINEL = "end of document"
_PLAIN_INTEGER = r"^[0-9]{1,9}\z"
_LENIENT_INTEGER = r"(?U)^\s*+[+-]?[0-9]++(?:_[0-9]++)*+(?:\.0++)?\s*+\z"
_INTEGER_FORMATTING = r"(?U)\.0+|[_\s]"

# Epoch seconds of the first and last second of the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def as_type(value: Column, data_type: str) -> Column:
    """Cast a variant to a Spark type."""
    return try_variant_get(value, "$", data_type)


def get_member(value: Column, path: str) -> Column:
    """Return the variant at a JSON path such as ``$.items[0]``, or SQL null if the path is missing."""
    return try_variant_get(value, path, "variant")


def parse_document(text: Column, data_type: str = "variant") -> Column:
    """Parse a string containing exactly one JSON value and cast it to ``data_type``.

    The parser ignores trailing content after the first value. To detect it, the input is wrapped in an
    array and must be followed directly by a sentinel.
    """

    def unwrap(items: Column) -> Column:
        is_single_value = (
            as_text(get_member(items, "$[1]")) == _END_SENTINEL
        ) & get_member(items, "$[2]").isNull()
        return when(is_single_value, try_variant_get(items, "$[0]", data_type))

    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))), unwrap
    )


def as_text(value: Column) -> Column:
    """Read a JSON string. Casting via binary rejects other types, which would all cast to string."""
    return as_type(value, "binary").cast("string")


def as_choice(value: Column, choices: tuple[str, ...]) -> Column:
    """Read a JSON string that exactly matches one of ``choices``."""
    return let(as_text(value), lambda text: when(text.isin(*choices), text))


def as_list(value: Column) -> Column:
    """Read a JSON array as an array of variants."""
    return as_type(value, "array<variant>")


def list_length(value: Column) -> Column:
    """Return the length of a JSON array. Casting its elements to binary avoids copying nested objects."""
    return array_size(as_type(value, "array<binary>"))


def as_integer(value: Column) -> Column:
    """Read a 32-bit integer from a whole number, a boolean, or a string like ``" 5 "``, ``"5.0"`` or ``"1_000"``."""

    def convert(text: Column) -> Column:
        normalized = when(
            text.rlike(_LENIENT_INTEGER), regexp_replace(text, _INTEGER_FORMATTING, "")
        )
        number = as_type(value, "double")
        return (
            when(text.rlike(_PLAIN_INTEGER), text.cast("int"))
            .when(as_text(value).isNotNull(), normalized.try_cast("int"))
            .when(number == rint(number), number.try_cast("int"))
        )

    return let(as_type(value, "string"), convert)


def as_count(value: Column) -> Column:
    """Read a non-negative integer."""
    return let(as_integer(value), lambda number: when(number >= 0, number))


def as_instant(value: Column) -> Column:
    """Read a timestamp from an ISO 8601 string or a number of epoch seconds."""
    from_epoch = when(
        as_type(value, "double").between(*_EPOCH_RANGE), as_type(value, "timestamp_ltz")
    )
    return let(
        as_text(value),
        lambda text: when(text.isNull(), from_epoch).otherwise(parse_iso(text)),
    )


def json_type(value: Column) -> Column:
    """Return the original JSON type: string, number, boolean, null, array or object."""

    def to_json_type(spark_type: Column) -> Column:
        return (
            when(spark_type == "STRING", "string")
            .when(spark_type == "BOOLEAN", "boolean")
            .when(spark_type == "VOID", "null")
            .when(spark_type.startswith("ARRAY"), "array")
            .when(spark_type.startswith("OBJECT"), "object")
            .when(spark_type.isNotNull(), "number")
        )

    # Check the first element to avoid inferring the schema of an entire array of records.
    return when(get_member(value, "$[0]").isNotNull(), "array").otherwise(
        let(schema_of_variant(value), to_json_type)
    )


def concat_lists(json_arrays: Column) -> Column:
    """Concatenate serialized JSON arrays into one serialized array. Each input array must be non-empty."""
    elements = transform(json_arrays, lambda text: substring(text, 2, length(text) - 2))
    return concat(lit("["), array_join(elements, ","), lit("]"))
