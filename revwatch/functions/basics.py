"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp `value` to the given range. Null maps to `lower_bound`."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`, towards negative infinity."""
    return value - F.pmod(value, F.lit(step))
