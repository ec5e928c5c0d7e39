"""Extract raw JSON substrings. Spark's JSON functions reserialize values, which loses precision in long numbers."""

import json
import re
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from lotlake.session import ship_package

FIRST_ELEMENT = 0

_DECODER = json.JSONDecoder(parse_float=str, parse_int=str)
_SEPARATOR = re.compile(r"[ \t\r\n,:]*")


def extract_raw_json(spark: SparkSession, document: Column, *path: str | int) -> Column:
    """Extract the raw JSON at ``path`` from a well-formed document. Each path segment is a key or ``FIRST_ELEMENT``."""
    ship_package(spark)

    @arrow_udf("string")
    def extract_udf(documents: pa.Array) -> pa.Array:
        return _extract_raw_values(documents, path)

    return extract_udf(coalesce(make_valid_utf8(document), lit("")))


def _extract_raw_values(documents: pa.Array, path: Sequence[str | int]) -> pa.Array:
    """Extract values directly into an Arrow buffer, converting only one document at a time to a Python string."""
    data, end_offsets, found = bytearray(), [0], []
    for document in documents:
        text = _extract_raw_value(document.as_py(), path)
        data += (text or "").encode()
        end_offsets.append(len(data))
        found.append(text is not None)
    validity = pa.array(found, pa.bool_()).buffers()[1]
    offsets = pa.array(end_offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.string(), len(found), [validity, offsets, pa.py_buffer(data)]
    )


def _extract_raw_value(text: str, path: Sequence[str | int]) -> str | None:
    try:
        return _resolve_path(text, _skip_separators(text, 0), path)[0]
    except (ValueError, IndexError, RecursionError):
        return None


def _resolve_path(
    text: str, start: int, path: Sequence[str | int]
) -> tuple[str | None, int]:
    """Return the raw JSON at ``path`` within the value at ``start``, and the end offset of that outer value.

    For duplicate keys, the last occurrence is used.
    """
    if not path or text[start] != ("{" if isinstance(path[0], str) else "["):
        _, end = _DECODER.raw_decode(text, start)
        return None if path else text[start:end], end
    result = None
    pos = _skip_separators(text, start + 1)
    for segment in count():
        if text[pos] in "}]":
            return result, pos + 1
        if text[start] == "{":
            segment, pos = _DECODER.raw_decode(text, pos)
        value, pos = _resolve_path(text, _skip_separators(text, pos), path[1:])
        result = value if segment == path[0] else result
        pos = _skip_separators(text, pos)


def _skip_separators(text: str, pos: int) -> int:
    return _SEPARATOR.match(text, pos).end()
