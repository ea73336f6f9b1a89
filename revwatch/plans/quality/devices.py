"""Detect car ids shared by multiple devices and separate their readings by device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to, is_true
from revwatch.functions.clock import MINUTE, SECOND, from_epoch_micros
from revwatch.operators.joins import lookup_join
from revwatch.operators.strands import assign_strands
from revwatch.operators.tracks import tracks, with_previous
from revwatch.sources.tables import read_table
from revwatch.sources.workspace import materialize_step, temporary_steps

# One device sends a reading about every two seconds.
READINGS_PER_DEVICE_MINUTE = 30


def shared_car_ids(track: DataFrame) -> DataFrame:
    """Return car ids whose reading count in any minute implies two or more devices.

    The tracks of such ids mix several cars, so their drives and speed changes are unreliable.
    """
    estimated_devices = F.floor(F.count("*") / READINGS_PER_DEVICE_MINUTE + 0.5)
    return (
        track.groupBy("car_id", floor_to(F.col("time_us"), MINUTE).alias("minute"))
        .agg(estimated_devices.alias("devices"))
        .filter(F.col("devices") >= 2)
        .groupBy("car_id")
        .agg(
            F.count("*").alias("shared_minutes"),
            F.max("devices").alias("peak_devices"),
            from_epoch_micros(F.min("minute")).alias("first_minute"),
            from_epoch_micros(F.max("minute")).alias("last_minute"),
        )
    )


def split_shared_tracks(track: DataFrame) -> DataFrame:
    """Assign each reading to a per-device strand, and flag car ids `shared` by multiple devices.

    A single device can't send readings less than a second apart, or more than 31 in a clock minute.
    """
    with temporary_steps(track.sparkSession) as store:
        track = store(track.select("reading_id", "car_id", "time_us", "speed"))
        minute_counts = track.groupBy(
            "car_id", floor_to(F.col("time_us"), MINUTE)
        ).count()
        rate_violations = minute_counts.filter(
            F.col("count") > READINGS_PER_DEVICE_MINUTE + 1
        )
        gap_violations = with_previous(track, [], SECOND - 1).filter(
            F.col("previous").isNotNull()
        )
        car_ids = (
            rate_violations.select("car_id")
            .union(gap_violations.select("car_id"))
            .distinct()
        )
        shared_cars = materialize_step(car_ids.withColumn("shared", F.lit(True)))
        strand_assignments = assign_strands(track)
    return lookup_join(strand_assignments, shared_cars, ["car_id"]).select(
        "reading_id",
        "car_id",
        from_epoch_micros(F.col("time_us")).alias("event_time"),
        is_true(F.col("shared")).alias("shared"),
        "strand_id",
        "strand_readings",
    )


def run_split_shared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each car's track into strands, each holding readings from a single device."""
    return split_shared_tracks(tracks(read_table(spark, data_dir, "readings")))


def run_shared_car_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find car ids used by multiple devices at the same time."""
    return shared_car_ids(tracks(read_table(spark, data_dir, "readings")))
