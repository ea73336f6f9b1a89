"""Data quality metrics and distribution drift for the three sensors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.readings import (
    SENSOR_RANGES,
    SENSORS,
    SPEED_BANDS,
    in_speed_band,
    all_sensors_in_range,
)
from revwatch.operators.enrichment import aggregate_by_model
from revwatch.sources.tables import read_table, read_tables


def _sensor_health_metrics(sensor: str) -> Column:
    value, (lower_bound, upper_bound) = F.col(sensor), SENSOR_RANGES[sensor]
    valid_value = F.when(all_sensors_in_range(sensor), value)
    return F.struct(
        F.lit(sensor).alias("sensor"),
        F.count("*").alias("num_readings"),
        F.count_if(value.isNull()).alias("num_null"),
        F.count_if(value < lower_bound).alias("num_below"),
        F.count_if(value > upper_bound).alias("num_above"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(valid_value).alias("valid_mean"),
        F.stddev_pop(valid_value).alias("valid_stddev"),
    )


def sensor_health_profile(readings: DataFrame) -> DataFrame:
    """Profile each sensor independently in one pass, with one row per received date and sensor."""
    return (
        readings.groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(F.array(*map(_sensor_health_metrics, SENSORS)).alias("sensors"))
        .select("received_date", F.inline("sensors"))
    )


def speed_drift(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute each model's total variation distance between daily and all prior speed bands."""
    band_counts = {
        f"band_{start}": F.count_if(in_speed_band(start)) for start in SPEED_BANDS
    }
    daily_counts = aggregate_by_model(
        readings.filter(all_sensors_in_range("speed")),
        cars,
        keys={"received_date": F.col("received_at").cast("date")},
        counts={"num_readings": F.count("*"), **band_counts},
    )
    model_window = Window.partitionBy("model_id").orderBy("received_date")
    prior_days = model_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_count = F.sum("num_readings").over(prior_days)
    share_diffs = [
        F.abs(
            F.col(band) / F.col("num_readings")
            - F.sum(band).over(prior_days) / baseline_count
        )
        for band in band_counts
    ]
    return daily_counts.select(
        "model_id",
        "received_date",
        "num_readings",
        baseline_count.alias("baseline_readings"),
        F.least(sum(share_diffs) / 2, F.lit(1.0)).alias("distance"),
    ).filter(F.col("baseline_readings").isNotNull())


def run_sensor_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and out-of-range counts and valid-value statistics per day and sensor."""
    return sensor_health_profile(read_table(spark, data_dir, "readings"))


def run_speed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each model's daily speed distribution against all prior days."""
    return speed_drift(*read_tables(spark, data_dir, "readings", "cars"))
