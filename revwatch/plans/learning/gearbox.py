"""Gearbox models that predict rpm from the gear and the gear from rpm.

Within a gear, rpm is linear in speed. A regression line is fitted per gear for each car model and
for the whole fleet. The fleet line is the fallback for unknown car models, and lines fitted on few
readings are shrunk towards it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.alerts import expected_gear
from revwatch.functions.basics import clamp
from revwatch.functions.clock import timestamp_ntz_literal
from revwatch.functions.readings import (
    GEARS,
    SENSOR_RANGES,
    SENSORS,
    all_sensors_in_range,
)
from revwatch.operators.enrichment import with_model_id
from revwatch.operators.joins import lookup_join
from revwatch.plans.learning import HOLDOUT_START
from revwatch.plans.learning.calibration import fit_lines, count_operating_points
from revwatch.sources.tables import read_tables, replace_table
from revwatch.sources.workspace import materialize, scratch_path

# Number of readings at which a car model's line and the fleet line are weighted equally.
EQUAL_WEIGHT_READINGS = 8

# Lower bounds on the spreads, so that a very low-variance fit doesn't rule out all other gears.
_MIN_SPREADS = {"rpm_spread": 25.0, "speed_spread": 10.0}
_LINE_FIELDS = (
    "gear",
    "slope",
    "intercept",
    "rpm_spread",
    "mean_speed",
    "speed_spread",
    "rarity",
)


def fit_gearbox_models(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Fit `lines` for all seven gears, one row per `model_id`. A null id holds the fleet model.

    A gear with no readings in the fleet falls back to the nearest gear's line. A line's `rarity`
    is the factor of `_gear_loss` that doesn't depend on the reading: it increases with the line's
    spreads and decreases with the gear's share of the car model's readings.
    """
    model_id = F.col("model_id")
    gear = F.col("gear")
    line = F.struct(*_LINE_FIELDS, "num_kept")
    points = (
        count_operating_points(readings, cars)
        .withColumn(
            "model_id", F.explode(F.array_distinct(F.array(model_id, F.lit(None))))
        )
        .groupBy("model_id", *SENSORS)
        .agg(F.sum("count").alias("count"))
    )
    gear_share = F.col("num_readings") / F.sum("num_readings").over(
        Window.partitionBy(model_id)
    )
    gear_lines = [
        F.min_by(
            line,
            F.when(
                model_id.isNull() | (gear == target),
                F.struct(F.abs(gear - target), gear),
            ),
        )
        for target in GEARS
    ]
    gearboxes = materialize(
        fit_lines(points, ["model_id", "gear"])
        .withColumns(
            {
                name: F.greatest(name, F.lit(minimum))
                for name, minimum in _MIN_SPREADS.items()
            }
        )
        .withColumn(
            "rarity", F.sqrt(F.col("rpm_spread") * F.col("speed_spread") / gear_share)
        )
        .groupBy(model_id)
        .agg(F.array(*gear_lines).alias("lines"))
    )
    blended_lines = F.zip_with("lines", "fleet", _shrink_to_fleet)
    return gearboxes.withColumn("fleet", _fleet_lines(gearboxes)).select(
        model_id, blended_lines.alias("lines")
    )


def _shrink_to_fleet(own: Column, fleet: Column) -> Column:
    """Shrink a car model's line towards the fleet line.

    The weight uses the squared count because more readings also span a wider range of speeds.
    """
    weight = own["num_kept"] ** 2 / (own["num_kept"] ** 2 + EQUAL_WEIGHT_READINGS**2)
    line = fleet
    for name in _LINE_FIELDS[1:]:
        line = line.withField(name, fleet[name] + weight * (own[name] - fleet[name]))
    return F.when(own.isNull(), fleet).otherwise(
        line.withField("num_kept", own["num_kept"])
    )


def _fleet_lines(gearboxes: DataFrame) -> Column:
    return gearboxes.filter(F.col("model_id").isNull()).select("lines").scalar()


def _with_lines(readings: DataFrame, gearboxes: DataFrame) -> DataFrame:
    joined = lookup_join(readings, gearboxes, ["model_id"])
    return joined.withColumn("lines", F.coalesce("lines", _fleet_lines(gearboxes)))


def _predict_rpm(line: Column) -> Column:
    return line["intercept"] + line["slope"] * F.col("speed")


def _gear_loss(line: Column) -> Column:
    """Return a reading's loss for a gear: the inverse square root of its likelihood.

    Errors are assumed to follow Student's t with three degrees of freedom. Its heavy tails tolerate
    clutch slip, and it can be evaluated without a logarithm.
    """
    rpm_error = (F.col("rpm") - _predict_rpm(line)) / line["rpm_spread"]
    speed_error = (F.col("speed") - line["mean_speed"]) / line["speed_spread"]
    return line["rarity"] * (3 + rpm_error**2) * (3 + speed_error**2)


def with_predicted_rpm(readings: DataFrame, gearboxes: DataFrame) -> DataFrame:
    """Add `predicted_rpm` from `speed`, `model_id` and `gear`. The gear must be valid."""
    predicted = clamp(
        _predict_rpm(F.element_at("lines", F.col("gear"))), *SENSOR_RANGES["rpm"]
    )
    return (
        _with_lines(readings, gearboxes)
        .withColumn("predicted_rpm", predicted)
        .drop("lines")
    )


def with_predicted_gear(readings: DataFrame, gearboxes: DataFrame) -> DataFrame:
    """Add `predicted_gear`, the most likely gear given `speed`, `rpm` and `model_id`.

    Falls back to the expected-gear rule when there are no fitted lines.
    """
    lines = [F.element_at("lines", gear) for gear in GEARS]
    losses = [_gear_loss(line) for line in lines]
    min_loss = F.least(*losses)
    best_gears = [
        F.when(loss == min_loss, line["gear"]) for line, loss in zip(lines, losses)
    ]
    predicted = F.coalesce(
        F.least(*best_gears), clamp(expected_gear(), *SENSOR_RANGES["gear"])
    )
    return (
        _with_lines(readings, gearboxes)
        .withColumn("predicted_gear", predicted)
        .drop("lines")
    )


def _fit_and_prepare_readings(
    spark: SparkSession,
    data_dir: str,
    scoring_filter: Column,
    held_out_from: datetime,
    output: str | None,
) -> tuple[DataFrame, DataFrame]:
    readings, cars = read_tables(spark, data_dir, "readings", "cars")
    readings = readings.withColumn(
        "held_out", F.col("received_at") >= timestamp_ntz_literal(held_out_from)
    )
    gearboxes = fit_gearbox_models(readings.filter(~F.col("held_out")), cars)
    saved_gearboxes = replace_table(
        gearboxes, output or scratch_path(spark, "gearboxes")
    )
    return with_model_id(readings.filter(scoring_filter), cars), saved_gearboxes


def run_gear_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Fit and save gearbox models, and predict each reading's gear from speed, rpm and model id."""
    is_valid = all_sensors_in_range("speed", "rpm")
    predictions = with_predicted_gear(
        *_fit_and_prepare_readings(spark, data_dir, is_valid, held_out_from, output)
    )
    return predictions.select("reading_id", "held_out", "gear", "predicted_gear")


def run_rpm_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Fit and save gearbox models, and return each reading's predicted rpm and residual."""
    is_valid = all_sensors_in_range(*SENSORS)
    predictions = with_predicted_rpm(
        *_fit_and_prepare_readings(spark, data_dir, is_valid, held_out_from, output)
    )
    residual = (F.col("rpm") - F.col("predicted_rpm")).alias("excess_rpm")
    return predictions.select(
        "reading_id", "car_id", "held_out", "rpm", "predicted_rpm", residual
    )
