"""Sessionize car tracks into drives, alert episodes, idle periods and stuck-sensor runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.functions.basics import is_true
from revwatch.functions.clock import HOUR, SECOND
from revwatch.functions.measures import Measure, count_measure
from revwatch.functions.readings import (
    SENSORS,
    is_in_sensor_range,
    all_sensors_in_range,
)
from revwatch.operators.runs import PairExpression, sessionize
from revwatch.operators.tracks import tracks
from revwatch.plans.driving.steps import MAX_READING_GAP
from revwatch.sources.tables import read_table

DRIVE_GAP_SECONDS = 300
EPISODE_GAP_SECONDS = 10
MIN_STUCK_READINGS = 5
IDLE_SECONDS = 10


def _time_gap_us(earlier: Column, later: Column) -> Column:
    return later["time_us"] - earlier["time_us"]


def drives(
    track: DataFrame,
    measures: Mapping[str, Measure],
    steps: Mapping[str, PairExpression] | None = None,
    fields: Sequence[str] = (),
    gap_seconds: int = DRIVE_GAP_SECONDS,
) -> DataFrame:
    """Return one row per drive with the given aggregates. A gap over `gap_seconds` ends a drive."""
    return sessionize(
        track,
        fields=fields,
        continues=lambda earlier, later: _time_gap_us(earlier, later)
        <= gap_seconds * SECOND,
        measures=measures,
        steps=steps,
    ).withColumnsRenamed({"run_start": "drive_start", "run_end": "drive_end"})


def _distance(earlier: Column, later: Column) -> Column:
    has_valid_speeds = is_in_sensor_range(
        "speed", earlier["speed"]
    ) & is_in_sensor_range("speed", later["speed"])
    return F.when(
        has_valid_speeds,
        (earlier["speed"] + later["speed"]) / 2 * _time_gap_us(earlier, later) / HOUR,
    )


def drive_summary(
    track: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    gap_seconds: int = DRIVE_GAP_SECONDS,
) -> DataFrame:
    """Compute per-drive reading and alert counts, max valid speed and trapezoid-rule distance."""
    measures = {
        "num_readings": count_measure(),
        "num_alerts": count_measure(rule.matches()),
        "maximum_speed": Measure(
            F.max, F.when(all_sensors_in_range("speed"), F.col("speed"))
        ),
    }
    return drives(track, measures, {"distance": _distance}, ["speed"], gap_seconds)


def alert_episodes(
    track: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Group alerts into episodes, each ended by a non-alert reading or a gap over `gap_seconds`."""

    def is_same_session(earlier: Column, later: Column) -> Column:
        return (
            earlier["alert"]
            & later["alert"]
            & (_time_gap_us(earlier, later) <= gap_seconds * SECOND)
        )

    return sessionize(
        track.withColumn("alert", is_true(rule.matches())),
        fields=["alert"],
        continues=is_same_session,
        measures={
            "num_alerts": count_measure(F.col("alert")),
            "maximum_speed": Measure(F.max, F.col("speed")),
            "maximum_rpm": Measure(F.max, F.col("rpm")),
        },
        keep=F.col("num_alerts") > 0,
    ).withColumnsRenamed({"run_start": "episode_start", "run_end": "episode_end"})


def find_stuck_sensors(
    track: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs of identical speed, rpm and gear in a moving car, regardless of time gaps."""

    def is_same_session(earlier: Column, later: Column) -> Column:
        same_speed, same_rpm, same_gear = (
            earlier[sensor] == later[sensor] for sensor in SENSORS
        )
        return same_speed & same_rpm & same_gear

    sensor_measures = {sensor: Measure(F.max, F.col(sensor)) for sensor in SENSORS}
    return sessionize(
        track,
        fields=SENSORS,
        continues=is_same_session,
        measures={"num_readings": count_measure(), **sensor_measures},
        keep=(F.col("num_readings") >= min_readings) & (F.col("speed") > 0),
    )


def find_idle_periods(track: DataFrame, min_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Find periods of at least `min_seconds` when a car is stationary with its engine running."""

    def is_same_session(earlier: Column, later: Column) -> Column:
        return (
            earlier["idle"]
            & later["idle"]
            & (_time_gap_us(earlier, later) <= MAX_READING_GAP)
        )

    return sessionize(
        track.withColumn(
            "idle",
            (F.col("speed") == 0) & (F.col("rpm") > 0) & all_sensors_in_range("rpm"),
        ),
        fields=["idle"],
        continues=is_same_session,
        measures={
            "num_readings": count_measure(),
            "maximum_rpm": Measure(F.max, F.col("rpm")),
        },
        steps={"duration_us": _time_gap_us},
        keep=F.col("duration_us") >= max(min_seconds * SECOND, 1),
    ).withColumnsRenamed({"run_start": "idle_start", "run_end": "idle_end"})


def run_drive_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    gap_seconds: int = DRIVE_GAP_SECONDS,
) -> DataFrame:
    """Split each car's readings into drives, with their length, distance, top speed and alerts."""
    return drive_summary(
        tracks(read_table(spark, data_dir, "readings")), rule, gap_seconds
    )


def run_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Group consecutive alerts into episodes, so that each incident is counted once."""
    return alert_episodes(
        tracks(read_table(spark, data_dir, "readings")), rule, gap_seconds
    )


def run_stuck_sensors(
    spark: SparkSession, data_dir: str, *, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find devices whose sensor values were stuck while the car was moving."""
    return find_stuck_sensors(
        tracks(read_table(spark, data_dir, "readings")), min_readings
    )


def run_idle_periods(
    spark: SparkSession, data_dir: str, *, min_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Find the periods in which cars were stationary with their engines running."""
    return find_idle_periods(
        tracks(read_table(spark, data_dir, "readings")), min_seconds
    )
