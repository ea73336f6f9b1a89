"""Approximate feed statistics: distinct cars and events, signal quantiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.sketches import distinct_sketch
from revwatch.operators.enrichment import with_model_id
from revwatch.sources.tables import read_table, read_tables, replace_table
from revwatch.sources.workspace import scratch_path

WEEK_DAYS = 7
SIGNAL_PERCENTILES = (50, 90, 99)
HEAVY_HITTER_SHARE = 0.01

# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_DISTINCT_COUNT_COLUMNS = {"cars": "car_id", "events": "event_id"}


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and HLL sketches of `cars` and `events` per received date."""
    return readings.groupBy(
        F.col("received_at").cast("date").alias("received_date")
    ).agg(
        F.count("*").alias("num_readings"),
        *(
            distinct_sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def estimate_active_cars(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cars and events per day and trailing week from `daily_sketches` output."""
    day = F.col("received_date")
    is_window_end = day == F.col("week_end")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(in_period, F.col(name)))).alias(
            f"{name}_{period}"
        )
        for period, in_period in (("day", is_window_end), ("week", F.lit(True)))
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketches.withColumn(
            "week_end", F.explode(F.sequence(day, F.date_add(day, WEEK_DAYS - 1)))
        )
        .groupBy("week_end")
        .agg(
            F.sum(F.when(is_window_end, F.col("num_readings"))).alias("num_readings"),
            *estimates,
        )
        .filter(F.col("num_readings").isNotNull())
        .withColumnRenamed("week_end", "received_date")
    )


def approx_signal_quantiles(
    readings: DataFrame, cars: DataFrame, pcts: Sequence[int] = SIGNAL_PERCENTILES
) -> DataFrame:
    """Return one percentile `estimate` per model, sensor (speed or rpm) and `pct`."""
    probabilities = [pct / 100 for pct in pcts]
    sensor_stats = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(sensor).alias("num_values"),
            F.percentile_approx(sensor, probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        for sensor in ("speed", "rpm")
    ]
    return (
        with_model_id(readings, cars)
        .groupBy("model_id")
        .agg(F.array(*sensor_stats).alias("sensors"))
        .select("model_id", F.inline("sensors"), F.lit(list(pcts)).alias("pct"))
        .select(
            "model_id",
            "sensor",
            "num_values",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select("model_id", "sensor", "pct", "num_values", "estimate")
    )


def approx_heavy_cars(
    readings: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the cars that account for at least `share` of the readings with a non-null car id.

    The first pass finds candidates using 2 / `share` counters per task, with no false negatives.
    The second counts those candidates, giving exact results without keeping state for every car.
    """
    car_id = F.col("car_id")
    car_ids = readings.filter(car_id.isNotNull()).select(car_id)
    candidates = car_ids.freqItems(["car_id"], share / 2).first()[0]
    counts = car_ids.groupBy(
        F.when(car_id.isin(candidates), car_id).alias("car_id")
    ).count()
    count_struct = F.struct("car_id", F.col("count").alias("estimated_readings"))
    return (
        counts.agg(
            F.collect_list(count_struct).alias("tallies"),
            F.sum("count").alias("total_readings"),
        )
        .select(F.inline("tallies"), "total_readings")
        .filter(car_id.isNotNull())
        .filter(F.col("estimated_readings") / F.col("total_readings") >= share)
    )


def run_approx_active_cars(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct cars and events per day and week."""
    sketches = daily_sketches(read_table(spark, data_dir, "readings"))
    return estimate_active_cars(
        replace_table(sketches, output or scratch_path(spark, "daily-sketches"))
    )


def run_approx_signal_quantiles(
    spark: SparkSession, data_dir: str, *, pcts: Sequence[int] = SIGNAL_PERCENTILES
) -> DataFrame:
    """Estimate the median and upper percentiles of speed and rpm per model."""
    return approx_signal_quantiles(
        *read_tables(spark, data_dir, "readings", "cars"), pcts
    )


def run_approx_heavy_cars(
    spark: SparkSession, data_dir: str, *, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter car ids, with memory usage independent of fleet size."""
    return approx_heavy_cars(read_table(spark, data_dir, "readings"), share)
