"""Regex patterns that detect JSON conforming strictly to its schema, for fast-path parsing.

Spark's JSON reader is several times cheaper than variants, but cannot distinguish ``5`` from ``"5"``, or a missing key
from a null. A string that matches a ``JsonPattern`` is well-formed and unaffected by these distinctions.
"""

import json
import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import transform

from lotlake.functions.clock import FULL_ISO_FORM

_SPACE = r"[ \t\r\n]*+"
_CHARACTERS = r"[ !#-\[\]-\ud7ff]*+"
_ESCAPE = r'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})'


class JsonPattern(NamedTuple):
    """A regex ``pattern`` for a JSON value, the ``data_type`` to read it as, and a ``convert`` function to apply."""

    pattern: str
    data_type: str = "string"
    convert: Callable[[Column], Column] = lambda value: value

    def matches(self, text: Column) -> Column:
        """Check whether the entire string is a single value matching this pattern."""
        return text.rlike(rf"\A{_SPACE}{self.pattern}{_SPACE}\z")


TEXT = JsonPattern(f'"{_CHARACTERS}(?:{_ESCAPE}{_CHARACTERS})*+"')
COUNT = JsonPattern(
    '(?:0|[1-9][0-9]{0,8}+|"[0-9]{1,9}+")', convert=lambda text: text.cast("int")
)
INSTANT = JsonPattern(
    f'"{FULL_ISO_FORM}"', convert=lambda text: text.try_cast("timestamp_ltz")
)

_SCALAR = rf"(?:{TEXT.pattern}|-?(?:0|[1-9][0-9]{{0,17}}+)(?:\.[0-9]{{1,18}}+)?|true|false|null)"


def one_of(choices: tuple[str, ...]) -> JsonPattern:
    """Build a pattern for a JSON string equal to one of ``choices``."""
    return JsonPattern(f"(?:{'|'.join(map(_quoted, choices))})")


def or_null(spec: JsonPattern) -> JsonPattern:
    """Return a nullable version of the pattern."""
    return spec._replace(pattern=f"(?:{spec.pattern}|null)")


def list_of(item: JsonPattern) -> JsonPattern:
    """Build a pattern for a JSON array of any length."""
    pattern = _delimited_pattern(r"\[", item.pattern, r"\]")
    return JsonPattern(
        pattern,
        f"array<{item.data_type}>",
        lambda items: transform(items, item.convert),
    )


def object_of(
    members: Mapping[str, JsonPattern], convert: Callable[[Column], Column]
) -> JsonPattern:
    """Build a pattern for a JSON object with any subset of ``members``, in any order.

    Unknown keys must have scalar values and are ignored.
    """
    known = {_quoted(key): spec.pattern for key, spec in members.items()}
    unknown_key = f'(?!{"|".join(known)})"{_CHARACTERS}"'
    member = "|".join(
        f"{key}{_SPACE}:{_SPACE}{value}"
        for key, value in (known | {unknown_key: _SCALAR}).items()
    )
    fields = ", ".join(f"`{key}` {spec.data_type}" for key, spec in members.items())
    return JsonPattern(
        _delimited_pattern(r"\{", f"(?:{member})", r"\}"), f"struct<{fields}>", convert
    )


def _quoted(text: str) -> str:
    return re.escape(json.dumps(text, ensure_ascii=False))


def _delimited_pattern(opening: str, item: str, closing: str) -> str:
    """Build a regex for comma-separated items. The possessive quantifier matches any length without recursion."""
    return f"{opening}{_SPACE}(?:{item}{_SPACE}(?:,{_SPACE}(?!{closing})|(?={closing})))*+{closing}"
