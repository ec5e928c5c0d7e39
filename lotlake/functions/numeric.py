"""Numeric helpers and guards against floating-point error, which varies with the order partitions are summed in."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

COMPARISON_DECIMALS = 9


def round_for_comparison(value: Column | str) -> Column:
    """Round a value to the precision used for ranking."""
    return F.round(value, COMPARISON_DECIMALS)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values whose magnitude is below ``threshold`` with 0."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bigint_array(numbers: list[int]) -> Column:
    """Build an array literal with one JVM call instead of several per element."""
    return expr(f"array({', '.join(map(str, numbers))})").cast("array<bigint>")
