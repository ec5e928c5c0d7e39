"""Helpers to evaluate an expensive expression once. The optimizer would otherwise inline it at every reference."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once, so downstream filters do not recompute them."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased_columns))))
