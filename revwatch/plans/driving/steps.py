"""Metrics over a car's consecutive readings: harsh speed changes, gear shifts and engine load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to
from revwatch.functions.clock import SECOND
from revwatch.functions.readings import (
    SENSORS,
    is_in_sensor_range,
    all_sensors_in_range,
)
from revwatch.operators.enrichment import aggregate_by_model
from revwatch.operators.tracks import tracks, with_next, with_previous
from revwatch.sources.tables import read_table, read_tables

# Readings further apart than this can't be used to infer what happened between them.
MAX_READING_GAP = 10 * SECOND
HARSH_CHANGE_PER_SECOND = 10
RPM_BAND_WIDTH = 500


def harsh_speed_changes(
    track: DataFrame, limit: float = HARSH_CHANGE_PER_SECOND
) -> DataFrame:
    """Find speed changes of at least `limit` per second between valid speeds 1-10 seconds apart."""
    previous_speed = F.col("previous.speed")
    gap_us = F.col("time_us") - F.col("previous.time_us")
    is_valid = (
        all_sensors_in_range("speed")
        & is_in_sensor_range("speed", previous_speed)
        & (gap_us >= SECOND)
    )
    acceleration = (F.col("speed").cast("long") - previous_speed) * SECOND / gap_us
    return (
        with_previous(track, ["speed"], MAX_READING_GAP)
        .filter(is_valid & (F.abs(acceleration) >= limit))
        .select(
            "reading_id",
            "car_id",
            "event_time",
            previous_speed.alias("previous_speed"),
            "speed",
            acceleration.alias("change_per_second"),
        )
    )


def _valid_previous_value(sensor: str) -> Column:
    value = F.col("previous")[sensor]
    return F.when(is_in_sensor_range(sensor, value), value)


def gear_shift_matrix(track: DataFrame, cars: DataFrame) -> DataFrame:
    """Count shifts and cars per model and gear pair, with the mean pre-shift speed and rpm."""
    shifts = with_previous(track, SENSORS, MAX_READING_GAP).filter(
        all_sensors_in_range("gear") & (_valid_previous_value("gear") != F.col("gear"))
    )
    gear_keys = {"from_gear": F.col("previous.gear"), "to_gear": F.col("gear")}
    aggregations = {"num_shifts": F.count("*"), "num_cars": F.lit(1)}
    for sensor in ("speed", "rpm"):
        aggregations[f"{sensor}_sum"] = F.sum(_valid_previous_value(sensor))
        aggregations[f"{sensor}_count"] = F.count(_valid_previous_value(sensor))
    return aggregate_by_model(shifts, cars, gear_keys, aggregations).select(
        "model_id",
        *gear_keys,
        "num_shifts",
        "num_cars",
        F.try_divide("speed_sum", "speed_count").alias("mean_speed"),
        F.try_divide("rpm_sum", "rpm_count").alias("mean_rpm"),
    )


def engine_load_map(track: DataFrame, cars: DataFrame) -> DataFrame:
    """Sum the time from each reading to the next, grouped by model, gear and rpm band."""
    model_duration_us = F.sum("duration_us").over(Window.partitionBy("model_id"))
    intervals = with_next(track, [], MAX_READING_GAP).filter(F.col("next").isNotNull())
    return aggregate_by_model(
        intervals.filter(all_sensors_in_range("rpm", "gear")),
        cars,
        keys={
            "gear": F.col("gear"),
            "rpm_band": floor_to(F.col("rpm"), RPM_BAND_WIDTH),
        },
        counts={"duration_us": F.sum(F.col("next.time_us") - F.col("time_us"))},
    ).withColumn("time_share", F.col("duration_us") / model_duration_us)


def run_harsh_speed_changes(
    spark: SparkSession, data_dir: str, *, limit: float = HARSH_CHANGE_PER_SECOND
) -> DataFrame:
    """Find harsh braking and acceleration between consecutive readings of a car."""
    return harsh_speed_changes(tracks(read_table(spark, data_dir, "readings")), limit)


def run_gear_shift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's gear shifts and the speed and rpm at which they occur."""
    readings, cars = read_tables(spark, data_dir, "readings", "cars")
    return gear_shift_matrix(tracks(readings), cars)


def run_engine_load_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure engine wear as the time that each model spends in each gear and rpm band."""
    readings, cars = read_tables(spark, data_dir, "readings", "cars")
    return engine_load_map(tracks(readings), cars)
