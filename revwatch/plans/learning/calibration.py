"""Estimate gear ratios by regressing rpm on speed, trimming clutch slip and sensor glitches."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revwatch.functions.readings import SENSORS, all_sensors_in_range
from revwatch.operators.enrichment import with_model_id
from revwatch.sources.tables import read_tables

MAX_FITS = 10
# An outlier's residual exceeds both this many rpm and this many residual standard deviations.
MIN_OUTLIER_RESIDUAL_RPM = 1
OUTLIER_SPREAD_FACTOR = 3

_LINE_FIT_SCHEMA = (
    "num_readings long, num_kept long, num_fits int, slope double, intercept double, "
    "rpm_spread double, mean_speed double, speed_spread double"
)
_EPSILON = 1e-6
_ROUNDING_TOLERANCE = 1e-9

# Pickle this module by value so executors can run the fit without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fit_trimmed_line(
    speed: np.ndarray, rpm: np.ndarray, count: np.ndarray
) -> dict[str, float]:
    """Fit by weighted least squares, permanently dropping outliers between up to `MAX_FITS` fits."""
    num_readings = count.sum()
    for num_fits in range(1, MAX_FITS + 1):
        weight = count / count.sum()
        mean_speed = weight @ speed
        mean_rpm = weight @ rpm
        speed_variance = weight @ (speed - mean_speed) ** 2
        slope = weight @ ((speed - mean_speed) * (rpm - mean_rpm)) / speed_variance
        residual = rpm - mean_rpm - slope * (speed - mean_speed)
        residual_std = np.sqrt(weight @ residual**2)
        outlier_threshold = max(
            MIN_OUTLIER_RESIDUAL_RPM, OUTLIER_SPREAD_FACTOR * residual_std
        )
        is_inlier = np.abs(residual) <= outlier_threshold * (1 + _ROUNDING_TOLERANCE)
        if (
            num_fits == MAX_FITS
            or is_inlier.all()
            or len(np.unique(speed[is_inlier])) < 2
        ):
            break
        speed = speed[is_inlier]
        rpm = rpm[is_inlier]
        count = count[is_inlier]
    return {
        "num_readings": num_readings,
        "num_kept": count.sum(),
        "num_fits": num_fits,
        "slope": slope,
        "intercept": mean_rpm - slope * mean_speed,
        "rpm_spread": residual_std,
        "mean_speed": mean_speed,
        "speed_spread": np.sqrt(speed_variance),
    }


def count_operating_points(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Count valid readings per model, gear, speed and rpm."""
    valid_readings = with_model_id(readings.where(all_sensors_in_range(*SENSORS)), cars)
    return valid_readings.groupBy("model_id", *SENSORS).count()


def fit_lines(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a line to each group of `count_operating_points` rows with at least two distinct speeds.

    A group holds at most 200 x 8000 points however many readings there are, so all its fits run in
    one task, and the readings are scanned once rather than once per fit.
    """
    schema = StructType(
        [*points.select(*keys).schema, *StructType.fromDDL(_LINE_FIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        speed, rpm, count = (
            group[name].to_numpy() for name in ("speed", "rpm", "count")
        )
        if speed.min() == speed.max():
            return arrow_schema.empty_table()
        line = {key: group[key][0].as_py() for key in keys} | _fit_trimmed_line(
            speed, rpm, count
        )
        return pa.Table.from_pylist([line], arrow_schema)

    return points.groupBy(*keys).applyInArrow(fit_group, schema)


def gear_ratio_calibration(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Fit `rpm = intercept + slope * speed` per known model and gear, with fit statistics."""
    points = count_operating_points(readings, cars).where(F.col("model_id").isNotNull())
    coefficients = [
        F.when(F.abs(name) <= _EPSILON, 0.0).otherwise(F.col(name)).alias(name)
        for name in ("slope", "intercept")
    ]
    lines = fit_lines(points, ["model_id", "gear"])
    return lines.select(
        "model_id", "gear", "num_readings", "num_kept", "num_fits", *coefficients
    )


def run_gear_ratio_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's gear ratios, excluding outliers from clutch slip and sensor glitches."""
    return gear_ratio_calibration(*read_tables(spark, data_dir, "readings", "cars"))
