"""Approximate distinct counts using mergeable, bounded-size HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a sketch, hashing them first so empty strings are counted."""
    value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(value_hash, SKETCH_PRECISION)
