"""Flag drives that appear to be made by someone other than the car's registered driver.

Each drive is described by a few habit features. Its score is the log-likelihood ratio of those
features under a random driver from the fleet versus the baseline, which is built from the car's
other drives under the same registered driver. Between-driver and within-driver variances are
estimated from the fleet, so a habit that doesn't distinguish drivers contributes nothing.

Every habit observed in a drive is used. Its weight approaches one as the number of observations
grows, and its variance is that of a long drive divided by the weight.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import SPEED_PER_GEAR
from revwatch.functions.clock import SECOND
from revwatch.functions.measures import Measure, count_measure
from revwatch.functions.readings import is_in_sensor_range, all_sensors_in_range
from revwatch.operators.joins import lookup_join
from revwatch.operators.runs import PairExpression
from revwatch.operators.tracks import tracks
from revwatch.plans.driving.steps import HARSH_CHANGE_PER_SECOND, MAX_READING_GAP
from revwatch.plans.driving.stretches import drives
from revwatch.plans.fleet.loads import with_registered_driver
from revwatch.schemas import READING_TABLES
from revwatch.sources.tables import read_table, replace_table
from revwatch.sources.workspace import materialize_step, scratch_path

# Maps each habit to the number of observations at which its weight reaches 0.5.
HABITS = {"shift_point": 3, "cruising_speed": 5, "briskness": 100}
# Flag a drive when the likelihood ratio of a different driver to the usual one exceeds this.
ODDS_THRESHOLD = 20.0

# Below this speed nearly everybody is in first gear, which says nothing about who is driving.
_CRUISING_SPEED = 45
# One gear shift is about as informative of the shift point as this many in-gear readings.
_READINGS_PER_SHIFT = 15
_ASSIGNMENT_KEYS = ("source", "car_id", "driver_id")


def _acceleration(earlier: Column, later: Column) -> Column:
    gap = later["time_us"] - earlier["time_us"]
    speeds_valid = is_in_sensor_range("speed", earlier["speed"]) & is_in_sensor_range(
        "speed", later["speed"]
    )
    acceleration = (later["speed"] - earlier["speed"]) / (gap / SECOND)
    return F.when(speeds_valid & gap.between(SECOND, MAX_READING_GAP), acceleration)


def _speed_change(earlier: Column, later: Column) -> Column:
    change = F.abs(_acceleration(earlier, later))
    return F.when(change > HARSH_CHANGE_PER_SECOND, HARSH_CHANGE_PER_SECOND).otherwise(
        change
    )


def _speed_per_gear_at_shift(earlier: Column, later: Column) -> Column:
    gears_valid = is_in_sensor_range("gear", earlier["gear"]) & is_in_sensor_range(
        "gear", later["gear"]
    )
    gear_delta = F.when(gears_valid, later["gear"] - earlier["gear"])
    is_valid_shift = (F.abs(gear_delta) == 1) & (
        gear_delta * _acceleration(earlier, later) > 0
    )
    speed_sum, gear_sum = (earlier[name] + later[name] for name in ("speed", "gear"))
    return F.when(is_valid_shift, speed_sum / gear_sum)


def _occurrences(pair_expr: PairExpression) -> PairExpression:
    return lambda earlier, later: pair_expr(earlier, later).isNotNull().cast("int")


def extract_drive_habits(track: DataFrame) -> DataFrame:
    """Return one row per drive with its `HABITS` (null if unobserved) and a `_weight` for each.

    `shift_point` is the ratio of observed to expected speed per gear, so late shifts raise it.
    `cruising_speed` is the mean moving speed; `briskness` is the mean absolute change per second.
    """
    speed = F.col("speed")
    is_cruising = all_sensors_in_range("speed", "gear") & (
        F.col("speed") >= _CRUISING_SPEED
    )
    is_moving = all_sensors_in_range("speed") & (speed > 0)
    measures = {
        "num_readings": count_measure(),
        "cruising": count_measure(is_cruising),
        "cruising_sum": Measure(
            F.sum, F.when(is_cruising, speed / F.col("gear")).otherwise(0)
        ),
        "moving": count_measure(is_moving),
        "moving_sum": Measure(F.sum, F.when(is_moving, speed)),
    }
    pair_exprs = {"change_sum": _speed_change, "shift_sum": _speed_per_gear_at_shift}
    pair_exprs |= {
        name.replace("_sum", "s"): _occurrences(expr)
        for name, expr in pair_exprs.items()
    }
    totals = {
        "shift_point": (
            (F.col("shift_sum") + F.col("cruising_sum") / _READINGS_PER_SHIFT)
            / SPEED_PER_GEAR,
            F.col("shifts") + F.col("cruising") / _READINGS_PER_SHIFT,
        ),
        "cruising_speed": (F.col("moving_sum"), F.col("moving")),
        "briskness": (F.col("change_sum"), F.col("changes")),
    }
    return drives(track, measures, pair_exprs, ["speed", "gear"]).select(
        "car_id",
        "drive_start",
        "drive_end",
        "num_readings",
        *(F.try_divide(total, n).alias(name) for name, (total, n) in totals.items()),
        *(
            (n / (n + HABITS[name])).alias(f"{name}_weight")
            for name, (_, n) in totals.items()
        ),
    )


def fit_habit_baselines(habits: DataFrame) -> DataFrame:
    """Compute drive counts and weighted habit moments per `source`, car and registered driver."""

    def weighted_moments(name: str) -> Column:
        value = F.col(name)
        weight = F.col(f"{name}_weight")
        mean = F.try_divide(F.sum(weight * value), F.sum(weight))
        return F.struct(
            F.count(value).alias("count"),
            F.sum(weight).alias("weight"),
            mean.alias("mean"),
            (F.sum(weight * value**2) - F.sum(weight) * mean**2).alias("squares"),
        ).alias(f"usual_{name}")

    registered = habits.filter(F.col("driver_id").isNotNull())
    return registered.groupBy(*_ASSIGNMENT_KEYS).agg(
        F.count("*").alias("drives"), *map(weighted_moments, HABITS)
    )


def _variance_components(name: str) -> Column:
    """Estimate a habit's fleet mean and its variances `within` and `between` drivers."""
    baseline = F.when(F.col(f"usual_{name}.count") > 0, F.col(f"usual_{name}"))
    weight = baseline["weight"]
    total_weight = F.sum(baseline["weight"])
    mean = F.sum(weight * baseline["mean"]) / total_weight
    within_var = F.try_divide(F.sum(baseline["squares"]), F.sum(baseline["count"] - 1))
    between_ss = F.sum(weight * baseline["mean"] ** 2) - total_weight * mean**2
    excess_ss = between_ss - (F.count(baseline) - 1) * within_var
    between_var = F.when(
        F.count(baseline) > 1,
        excess_ss / (total_weight - F.sum(weight**2) / total_weight),
    )
    components = F.struct(
        mean.alias("mean"), within_var.alias("within"), between_var.alias("between")
    )
    return components.alias(f"fleet_{name}")


def _log_odds(name: str, learned: bool) -> Column:
    """Return a habit's log odds of a different driver under a two-level normal model, or null."""
    value = F.col(name)
    weight = F.col(f"{name}_weight")
    baseline = F.col(f"usual_{name}")
    fleet = F.col(f"fleet_{name}")
    between_var = fleet["between"]
    within_var = F.greatest(fleet["within"], fleet["between"] / 1000)
    excluded_weight = weight * int(learned)
    baseline_weight = baseline["weight"] - excluded_weight
    baseline_mean = (
        baseline["mean"] * baseline["weight"] - value * excluded_weight
    ) / baseline_weight
    reliability = between_var / (between_var + within_var / baseline_weight)
    posterior_mean = fleet["mean"] + reliability * (baseline_mean - fleet["mean"])

    def log_density(mean: Column, mean_var: Column) -> Column:
        variance = mean_var + within_var / weight
        return -(F.log(variance) + (value - mean) ** 2 / variance) / 2

    log_ratio = log_density(fleet["mean"], between_var) - log_density(
        posterior_mean, (1 - reliability) * between_var
    )
    is_comparable = (weight > 0) & (baseline["count"] > int(learned))
    return F.when(is_comparable & (between_var > 0), log_ratio)


def score_drives(
    habits: DataFrame,
    baselines: DataFrame,
    odds: float = ODDS_THRESHOLD,
    *,
    learned: bool = False,
) -> DataFrame:
    """Add `other_drives`, `score` and `other_driver` to habits with a `source` and `driver_id`.

    Set `learned` if `baselines` was fitted on these drives. Each drive is then left out of its own
    baseline to avoid leakage. The score and flag are null if there is no registered driver, or if
    no habit is observed in both this drive and another one in its baseline.
    """
    fleet_stats = materialize_step(
        baselines.groupBy("source").agg(*map(_variance_components, HABITS))
    )
    habit_scores = F.array_compact(
        F.array(*(_log_odds(name, learned) for name in HABITS))
    )
    null_score = F.lit(None).cast("double")
    score = F.aggregate(habit_scores, null_score, lambda acc, x: F.coalesce(acc + x, x))
    other_drives = F.coalesce(F.col("drives") - int(learned), F.lit(0))
    return (
        lookup_join(
            lookup_join(habits, baselines, _ASSIGNMENT_KEYS), fleet_stats, ["source"]
        )
        .select(
            *habits.columns, other_drives.alias("other_drives"), score.alias("score")
        )
        .withColumn("other_driver", F.col("score") > math.log(odds))
    )


def run_driver_change_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[str] = READING_TABLES,
    odds: float = ODDS_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Fit and save each car's habit baselines, and flag drives likely made by a different driver.

    Each table in `sources` is fitted and scored independently.
    """
    per_source = (
        extract_drive_habits(tracks(read_table(spark, data_dir, name))).withColumn(
            "source", F.lit(name)
        )
        for name in sources
    )
    combined = materialize_step(reduce(DataFrame.union, per_source))
    snapshots = read_table(spark, data_dir, "car_snapshots")
    habits = materialize_step(
        with_registered_driver(combined, snapshots, "drive_start")
    )
    baselines = replace_table(
        fit_habit_baselines(habits), output or scratch_path(spark, "usual-habits")
    )
    return score_drives(habits, baselines, odds, learned=True)
