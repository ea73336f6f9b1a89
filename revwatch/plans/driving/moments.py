"""Point-in-time car state: resampling, pre-alert statistics, and concurrent use of cars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.functions.basics import floor_to
from revwatch.functions.clock import MINUTE, SECOND, from_epoch_micros
from revwatch.functions.measures import Measure, count_measure
from revwatch.functions.readings import SENSORS, all_sensors_in_range
from revwatch.operators.enrichment import get_car_driver_pairs
from revwatch.operators.tracks import (
    deduplicate_by_time,
    filter_trackable_readings,
    build_tracks_with_probes,
    get_time_bucket_width,
    split_skewed_readings,
    aggregate_trailing_window,
    with_next,
)
from revwatch.sources.tables import read_table, read_tables

GRID_SECONDS = 2
HOLD_SECONDS = 10
LEAD_UP_SECONDS = 30


def resample_tracks(
    readings: DataFrame,
    grid_seconds: int = GRID_SECONDS,
    hold_seconds: int = HOLD_SECONDS,
) -> DataFrame:
    """Return each car's latest reading at each grid time, if it is under `hold_seconds` old.

    Only the latest reading at or before a grid time can appear. It is forward-filled until it is
    superseded or expires. Readings are keyed by their first grid time, so deduplication and the
    next-reading lookup share one shuffle and one sort. Skewed readings are deduplicated beforehand
    to avoid overloading a task.
    """
    step_us = grid_seconds * SECOND
    hold_us = hold_seconds * SECOND
    non_skewed, skewed, num_tasks = split_skewed_readings(
        readings, max(get_time_bucket_width(readings.sparkSession), hold_us)
    )
    latest_first = [F.asc("age_us"), F.asc_nulls_last("reading_id")]
    deduplicated = deduplicate_by_time(_align_to_grid(skewed, step_us), latest_first)
    aligned = _align_to_grid(non_skewed, step_us).unionByName(deduplicated)
    first_grid_us = F.col("time_us")
    event_time_us = first_grid_us - F.col("age_us")
    fill_end_us = F.least(event_time_us + hold_us, F.col("next.time_us")) - 1
    return (
        with_next(aligned, [], hold_us, first_by=latest_first, tasks=num_tasks)
        .filter(first_grid_us <= fill_end_us)
        .withColumn(
            "grid", F.explode(F.sequence(first_grid_us, fill_end_us, F.lit(step_us)))
        )
        .select(
            "car_id",
            from_epoch_micros(F.col("grid")).alias("grid_time"),
            "reading_id",
            (F.col("grid") - event_time_us).alias("age_us"),
            *SENSORS,
        )
    )


def _align_to_grid(readings: DataFrame, step_us: int) -> DataFrame:
    """Round `time_us` up to the grid and add `age_us`, the reading's age at that grid time."""
    time_us = F.col("time_us")
    first_grid_us = floor_to(time_us + step_us - 1, step_us)
    return readings.withColumns(
        {"time_us": first_grid_us, "age_us": first_grid_us - time_us}
    )


def alert_lead_up(
    track: DataFrame, rule: AlertRule = STANDARD_RULE, seconds: int = LEAD_UP_SECONDS
) -> DataFrame:
    """For each alert, aggregate the same car's readings over the preceding `seconds`."""
    measures = {
        "prior_readings": count_measure(),
        "prior_alerts": count_measure(rule.matches()),
        "prior_min_speed": Measure(F.min, F.col("speed")),
        "speed_sum": Measure(F.sum, F.col("speed")),
        "speed_count": count_measure(F.col("speed").isNotNull()),
        "prior_max_rpm": Measure(F.max, F.col("rpm")),
    }
    return aggregate_trailing_window(
        track, rule.matches(), seconds * SECOND, measures
    ).select(
        "reading_id",
        "car_id",
        from_epoch_micros(F.col("time_us")).alias("event_time"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("prior_readings", "prior_alerts")
        ),
        "prior_min_speed",
        F.try_divide("speed_sum", "speed_count").alias("prior_mean_speed"),
        "prior_max_rpm",
    )


def driver_in_two_cars(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Find the minutes in which two or more of a driver's cars moved, without a self-join."""
    moving_minutes = (
        filter_trackable_readings(
            readings.filter(all_sensors_in_range("speed") & (F.col("speed") > 0))
        )
        .select("car_id", floor_to(F.col("time_us"), MINUTE).alias("minute"))
        .distinct()
    )
    return (
        moving_minutes.join(get_car_driver_pairs(cars), "car_id")
        .groupBy("driver_id", from_epoch_micros(F.col("minute")).alias("minute_start"))
        .agg(
            F.count("*").alias("num_cars"),
            F.min("car_id").alias("lowest_car_id"),
            F.max("car_id").alias("highest_car_id"),
        )
        .filter(F.col("num_cars") >= 2)
    )


def run_resample_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    grid_seconds: int = GRID_SECONDS,
    hold_seconds: int = HOLD_SECONDS,
) -> DataFrame:
    """Resample each car's readings to a regular time grid, forward-filling short gaps."""
    return resample_tracks(
        read_table(spark, data_dir, "readings"), grid_seconds, hold_seconds
    )


def run_alert_lead_up(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    seconds: int = LEAD_UP_SECONDS,
) -> DataFrame:
    """Summarise how each car was driven just before each of its alerts."""
    track = build_tracks_with_probes(
        read_table(spark, data_dir, "readings"), rule.matches(), seconds * SECOND
    )
    return alert_lead_up(track, rule, seconds)


def run_driver_in_two_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which multiple cars with the same driver were moving."""
    return driver_in_two_cars(*read_tables(spark, data_dir, "readings", "cars"))
