"""Detect device clock faults and repair the affected event times.

A faulty clock shifts many readings by the same amount, while delivery delays vary. Readings with
an abnormal lag are therefore grouped into episodes of similar lag and arrival time, and each
episode is classified as a whole. Several devices sharing a car id simply produce several episodes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to, is_true
from revwatch.functions.clock import DAY, SECOND, epoch_micros, from_epoch_micros
from revwatch.operators.joins import lookup_join
from revwatch.schemas import READING_TABLES
from revwatch.sources.tables import read_table, reads_from, replace_table, table_path
from revwatch.sources.workspace import (
    Store,
    materialize_step,
    scratch_path,
    temporary_steps,
)

MAX_NORMAL_LAG = 60 * SECOND
LAG_STEP = SECOND
ARRIVAL_GAP = 300 * SECOND
RESET_LAG = 30 * DAY
SLOW_TIMES = 10
SLOW_SPREAD = 5 * SECOND


def _with_gap_group_id(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_gap: int,
    output_col: str,
    store: Store,
) -> DataFrame:
    """Add a group id per key that increments at each gap over `max_gap` in the sorted values.

    Such a gap can't occur within a bucket of width `max_gap`, so only one row per bucket is sorted.
    """
    bucketed = df.withColumn("bucket", floor_to(F.col(value_col), max_gap))
    window = Window.partitionBy(*keys).orderBy("bucket")
    group_ids = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.min(value_col).alias("low"), F.max(value_col).alias("high"))
        .withColumn("step", F.col("low") - F.lag("high").over(window))
        .select(
            *keys,
            "bucket",
            F.count_if(F.col("step") > max_gap).over(window).alias(output_col),
        )
    )
    return lookup_join(bucketed, store(group_ids), [*keys, "bucket"]).drop("bucket")


def _classify_clock_faults(abnormal_readings: DataFrame, store: Store) -> DataFrame:
    episode_keys = ["car_id", "band", "spell"]
    banded = _with_gap_group_id(
        abnormal_readings, episode_keys[:1], "lag", LAG_STEP, "band", store
    )
    grouped = _with_gap_group_id(
        banded, episode_keys[:2], "received", ARRIVAL_GAP, "spell", store
    )
    min_lag = F.min("lag")
    lag_range = F.max("lag") - F.min("lag")
    has_stable_lag = (F.count_distinct("event_time") >= SLOW_TIMES) & (
        lag_range <= SLOW_SPREAD
    )
    fault = (
        F.when(min_lag < 0, "ahead")
        .when(min_lag > RESET_LAG, "reset")
        .when(has_stable_lag, "slow")
    )
    episode_statuses = grouped.groupBy(*episode_keys).agg(
        fault.otherwise("late").alias("verdict"),
        F.when(fault.isNull(), 0).otherwise(min_lag).alias("offset_us"),
    )
    return lookup_join(grouped, store(episode_statuses), episode_keys).drop(
        "band", "spell", "lag", "received"
    )


def with_clock_status(readings: DataFrame) -> DataFrame:
    """Add the clock status `verdict` and `offset_us`, the correction to add to `event_time`.

    The verdict is `unknown` if the car id or a timestamp is null, and `ok` for a lag of zero to one
    minute. Other readings are classified by episode: `ahead` if the lags are negative, `reset` if
    they exceed 30 days, `slow` if there are at least ten distinct event times and the lags span at
    most five seconds, and otherwise `late`, with a zero offset. The offset of a faulty clock is the
    episode's minimum lag.
    """
    received_us = epoch_micros(F.col("received_at"))
    lag = F.when(
        F.col("car_id").isNotNull(), received_us - epoch_micros(F.col("event_time"))
    )
    is_abnormal = is_true(~lag.between(0, MAX_NORMAL_LAG))
    with temporary_steps(readings.sparkSession) as store:
        abnormal_readings = store(
            readings.filter(is_abnormal).withColumns(
                {"lag": lag, "received": received_us}
            )
        )
        classified = materialize_step(_classify_clock_faults(abnormal_readings, store))
    status = F.when(lag.isNull(), "unknown").otherwise("ok")
    normal_readings = readings.filter(~is_abnormal).withColumns(
        {"verdict": status, "offset_us": F.lit(0)}
    )
    return normal_readings.unionByName(classified)


def find_device_clock_faults(readings: DataFrame) -> DataFrame:
    """Return one row per car, `fault` and `offset_us` (the correction to add to event times)."""
    return (
        with_clock_status(
            readings.select("reading_id", "car_id", "event_time", "received_at")
        )
        .filter(F.col("offset_us") != 0)
        .groupBy("car_id", F.col("verdict").alias("fault"), "offset_us")
        .agg(
            F.count("*").alias("num_readings"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def run_device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cars whose device clock ran ahead, ran slow or was reset, with period and offset."""
    return find_device_clock_faults(read_table(spark, data_dir, "readings"))


def run_repair_event_times(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[str] = READING_TABLES,
    output: str | None = None,
) -> DataFrame:
    """Copy the reading tables to `output` with repaired event times; return a per-row report."""
    output = output or scratch_path(spark, "repaired")
    reports = []
    repaired_time = from_epoch_micros(
        epoch_micros(F.col("event_time")) + F.col("offset_us")
    )
    for name in sources:
        readings = read_table(spark, data_dir, name)
        output_path = table_path(output, name)
        if reads_from(readings, output_path):
            raise ValueError(f"the repaired copy must not replace {output_path}")
        classified = with_clock_status(readings)
        replace_table(
            classified.withColumn("event_time", repaired_time).select(
                *readings.columns
            ),
            output_path,
        )
        report_cols = ("reading_id", "car_id", "event_time", "verdict", "offset_us")
        source = F.lit(name).alias("source")
        reports.append(
            classified.select(
                source, *report_cols, repaired_time.alias("repaired_time")
            )
        )
    return reduce(DataFrame.union, reports)
