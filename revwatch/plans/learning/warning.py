"""Predict alerts a few seconds ahead so that the driver can be warned.

Each reading is described by a few binned features. The model is a lookup table of how often an
alert followed each feature combination, counted in one pass. Rates for rare combinations are
smoothed hierarchically towards their coarser parent group, and ultimately the overall rate.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule, expected_gear
from revwatch.functions.basics import clamp, is_true
from revwatch.functions.clock import SECOND, micros_of
from revwatch.functions.readings import SENSORS, all_sensors_in_range
from revwatch.operators.joins import lookup_join
from revwatch.operators.tracks import tracks, with_bounded_window_columns
from revwatch.plans.learning import HOLDOUT_START
from revwatch.sources.tables import read_table, replace_table
from revwatch.sources.workspace import materialize, materialize_step, scratch_path

HORIZON = 10 * SECOND

# Features ordered from coarsest to finest, each with the range that it is clamped to.
FEATURE_RANGES = {
    "hundreds_of_speed": (0, 1),
    "tens_of_speed": (6, 12),
    "thousands_of_rpm": (3, 6),
    "trend": (-1, 1),
    "gear_error": (-1, 1),
    "alerted_lately": (0, 1),
    "upper_half_of_thousand": (0, 1),
}
# Smoothing weight of the parent group's risk, as a pseudo-count of readings.
_PRIOR_WEIGHT = 20
_STEADY_SPEED_CHANGE = 3


def build_labelled_examples(
    track: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return the features and `alert_follows` label of each valid, non-alert reading.

    The features, listed in `FEATURE_RANGES`, use no data later than the reading itself.
    """
    time = F.col("time_us")
    is_alert = is_true(rule.matches())

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy(time)
        return {
            "previous": F.lag(
                F.when(all_sensors_in_range("speed"), F.struct(time, "speed"))
            ).over(ordered_window),
            "last_alert": F.expr("lag(alert_time) IGNORE NULLS").over(ordered_window),
            "next_alert": F.expr("lead(alert_time) IGNORE NULLS").over(ordered_window),
        }

    previous = F.col("previous")
    speed_delta = F.when(
        time - previous["time_us"] <= HORIZON, F.col("speed") - previous["speed"]
    )
    # Offset the values so that any rule's thresholds fall in the same bins as the standard rule's.
    speed = F.col("speed") + (STANDARD_RULE.min_speed - rule.min_speed)
    rpm = F.col("rpm") + (STANDARD_RULE.min_rpm - rule.min_rpm)
    features = {
        "hundreds_of_speed": speed / 100,
        "tens_of_speed": speed / 10,
        "thousands_of_rpm": rpm / 1000,
        "trend": F.when(
            F.abs(speed_delta) > _STEADY_SPEED_CHANGE, F.signum(speed_delta)
        ).otherwise(0),
        "gear_error": F.signum(F.col("gear") - expected_gear()),
        "alerted_lately": is_true(time - F.col("last_alert") <= HORIZON),
        "upper_half_of_thousand": rpm % 1000 >= 500,
    }
    flagged_track = track.withColumn("alert_time", F.when(is_alert, time))
    return (
        with_bounded_window_columns(
            flagged_track, build_window_columns, before=HORIZON, after=HORIZON
        )
        .filter(all_sensors_in_range(*SENSORS) & ~is_alert)
        .select(
            "reading_id",
            "time_us",
            is_true(F.col("next_alert") - time <= HORIZON).alias("alert_follows"),
            *(
                clamp(features[name].cast("int"), *bounds).alias(name)
                for name, bounds in FEATURE_RANGES.items()
            ),
        )
    )


def fit_risk_model(examples: DataFrame) -> DataFrame:
    """Estimate the `risk` of every feature combination, including those absent from `examples`."""
    feature_grid = examples.sparkSession.range(1).drop("id")
    for name, bounds in FEATURE_RANGES.items():
        feature_grid = feature_grid.withColumn(
            name, F.explode(F.sequence(*map(F.lit, bounds)))
        )
    counts = materialize(
        examples.unionByName(feature_grid, allowMissingColumns=True)
        .groupBy(*FEATURE_RANGES)
        .agg(
            F.count("alert_follows").alias("seen"),
            F.count_if("alert_follows").alias("followed"),
        )
    )
    risk = counts.agg((F.sum("followed") + 0.5) / (F.sum("seen") + 1)).scalar()
    for depth in range(1, len(FEATURE_RANGES) + 1):
        window = Window.partitionBy(*list(FEATURE_RANGES)[:depth])
        num_positives = F.sum("followed").over(window)
        num_examples = F.sum("seen").over(window)
        risk = (num_positives + _PRIOR_WEIGHT * risk) / (num_examples + _PRIOR_WEIGHT)
    return counts.select(*FEATURE_RANGES, risk.alias("risk"))


def with_risk(examples: DataFrame, risk_model: DataFrame) -> DataFrame:
    """Add the predicted `risk` to the output of `build_labelled_examples`."""
    return lookup_join(examples, risk_model, list(FEATURE_RANGES))


def run_alert_early_warning(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    held_out_from: datetime = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Fit and save the risk model, and score each reading's risk of an alert within ten seconds."""
    examples = materialize_step(
        build_labelled_examples(tracks(read_table(spark, data_dir, "readings")), rule)
    )
    time = F.col("time_us")
    cutoff = micros_of(held_out_from)
    # Labels within `HORIZON` of the cutoff depend on holdout data; exclude them to avoid leakage.
    risk_model = fit_risk_model(examples.filter(time < cutoff - HORIZON))
    saved_model = replace_table(
        risk_model, output or scratch_path(spark, "alert-risks")
    )
    return with_risk(examples, saved_model).select(
        "reading_id", (time >= cutoff).alias("held_out"), "alert_follows", "risk"
    )
