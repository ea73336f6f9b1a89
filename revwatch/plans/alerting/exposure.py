"""Alerts per distance driven, attributed to the driver registered at the time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.operators.tracks import tracks
from revwatch.plans.driving.stretches import drive_summary
from revwatch.plans.fleet.loads import with_registered_driver
from revwatch.sources.tables import read_tables
from revwatch.sources.workspace import materialize


def driver_alerts_per_distance(
    track: DataFrame, snapshots: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Aggregate drives, distance and alerts per driver.

    A drive is attributed to the driver registered at its start, or to a null `driver_id` if there
    is none. Unlike a per-reading rate, this is not diluted by idle time or redelivered readings.
    """
    drives = materialize(drive_summary(track, rule))
    return (
        with_registered_driver(drives, snapshots, "drive_start")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("num_drives"),
            F.sum("num_alerts").alias("num_alerts"),
            F.sum("distance").alias("distance"),
        )
        .withColumn("alerts_per_distance", F.try_divide("num_alerts", "distance"))
    )


def run_driver_alerts_per_distance(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Compute each driver's alerts per distance, using the register snapshot as of each drive."""
    readings, snapshots = read_tables(spark, data_dir, "readings", "car_snapshots")
    return driver_alerts_per_distance(tracks(readings), snapshots, rule)
