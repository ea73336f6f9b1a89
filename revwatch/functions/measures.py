"""Measures that support partial aggregation, so operators can split a group and merge results."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from revwatch.functions.basics import is_true


class Measure(NamedTuple):
    """A per-row value and an aggregate function, such as `sum`, that also merges partial results."""

    combine: Callable[[Column | str], Column]
    value: Column


def count_measure(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching `condition` if given."""
    return Measure(
        F.sum, F.lit(1) if condition is None else is_true(condition).cast("int")
    )
