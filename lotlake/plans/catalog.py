"""Registry of the predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from lotlake.plans import (
    bronze_reports,
    hot_path,
    landing,
    learned,
    places,
    silver_builds,
    timelines,
    weekly_patterns,
)

_MODULES = (
    landing,
    bronze_reports,
    silver_builds,
    weekly_patterns,
    places,
    timelines,
    learned,
    hot_path,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if getmodule(function) is module and not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of the named query, or None if it has none."""
    return getattr(getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
