"""Valid ranges and validation predicates for sensor readings."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of valid values for each sensor.
SENSOR_RANGES = {"speed": (0, 199), "rpm": (0, 7999), "gear": (1, 7)}
SENSORS = tuple(SENSOR_RANGES)
GEARS = range(SENSOR_RANGES["gear"][0], SENSOR_RANGES["gear"][1] + 1)

SPEED_BAND_WIDTH = 20
SPEED_BANDS = range(0, SENSOR_RANGES["speed"][1], SPEED_BAND_WIDTH)


def is_in_sensor_range(sensor: str, value: Column) -> Column:
    """Check whether `value` is within the sensor's valid range."""
    return value.between(*SENSOR_RANGES[sensor])


def all_sensors_in_range(*sensors: str) -> Column:
    """Check whether all the given sensor columns are within their valid ranges."""
    return reduce(
        operator.and_, (is_in_sensor_range(sensor, F.col(sensor)) for sensor in sensors)
    )


def in_speed_band(start: int) -> Column:
    """Check whether `speed` falls in the `SPEED_BANDS` band whose lower bound is `start`."""
    return F.col("speed").between(start, start + SPEED_BAND_WIDTH - 1)


def has_event_id() -> Column:
    """Check whether `event_id` is non-null and non-empty. The result is never null."""
    return F.col("event_id").isNotNull() & (F.col("event_id") != "")
