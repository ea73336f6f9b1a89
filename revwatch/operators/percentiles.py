"""Exact per-group percentiles of integer values, for groups of any size.

Uses the nearest-rank method with no interpolation: percentile p of n values is the value at rank
ceiling(p * n / 100) in ascending order. Spark's `percentile` would hold all of a group's values in
one task, whereas this module only sorts histograms of bounded size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwatch.operators.joins import lookup_join
from revwatch.sources.workspace import materialize

BUCKETS_PER_DOUBLING = 64
FAN_OUT = 1 << 18


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _position(percentile: Column | int, row_count: Column) -> Column:
    return _integer_divide(row_count * percentile + 99, 100)


def small_range_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percentile: int, output_col: str
) -> DataFrame:
    """Compute one percentile per group of a non-null, low-cardinality column, such as valid rpm."""
    counts = df.groupBy(*keys, value_col).count()
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(group_window.orderBy(value_col))
    return (
        counts.withColumn(
            "reached",
            cumulative_count
            >= _position(percentile, F.sum("count").over(group_window)),
        )
        .filter("reached")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )


def log_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a log-scale histogram with `size`, `low` and `high` per group and bucket.

    Buckets are about 1% wide, giving at most 8,200 rows per group. Negative values, zero and
    positive values never share a bucket.
    """
    magnitude = F.log2(F.abs(F.col(value_col).cast("double")) + 1)
    bucket = F.signum(value_col) * F.floor(magnitude * BUCKETS_PER_DOUBLING)
    return _histogram(df, keys, value_col, bucket)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    histogram: DataFrame | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compute exact percentiles of the non-null `value_col`, with one row per group and `pct`.

    A `log_histogram`, optionally precomputed by the caller, locates the bucket containing each
    target rank. Each further scan splits only those buckets, `fan_out` ways, until each holds one
    distinct value. A bucket with at most `fan_out` rows or possible values needs only one scan.
    """
    histogram = log_histogram(df, keys, value_col) if histogram is None else histogram
    candidate_buckets = (
        histogram.withColumn("total", F.sum("size").over(Window.partitionBy(*keys)))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .withColumn("position", _position(F.col("pct"), F.col("total")))
    )
    targets = materialize(_select_target_buckets(candidate_buckets, keys))
    is_unresolved = F.col("low") < F.col("high")
    while not targets.filter(is_unresolved).isEmpty():
        bucket_rows = lookup_join(
            df.select(*keys, value_col),
            targets.filter(is_unresolved),
            keys,
            "inner",
            match_nulls=True,
        ).filter(F.col(value_col).between(F.col("low"), F.col("high")))
        span = F.col("high") - F.col("low")
        width = F.when(F.col("size") <= fan_out, 1).otherwise(
            _integer_divide(span, fan_out) + 1
        )
        bucket = _integer_divide(F.col(value_col) - F.col("low"), width)
        sub_buckets = _histogram(
            bucket_rows, [*keys, "pct", "position"], value_col, bucket
        )
        targets = materialize(
            targets.filter(~is_unresolved).unionByName(
                _select_target_buckets(sub_buckets, keys)
            )
        )
    return targets.select(*keys, "pct", F.col("low").alias(value_col))


def _histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    return df.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count("*").alias("size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )


def _select_target_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target rank and make `position` relative to that bucket."""
    window = Window.partitionBy(*keys, "pct").orderBy("low")
    preceding_count = F.sum("size").over(window) - F.col("size")
    return (
        buckets.withColumn("position", F.col("position") - preceding_count)
        .filter(F.col("position").between(1, F.col("size")))
        .select(*keys, "pct", "position", "size", "low", "high")
    )
