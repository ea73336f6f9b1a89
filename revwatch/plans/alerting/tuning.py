"""Analyses for tuning the alert rule's conditions, thresholds and expected gear."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.alerts import (
    STANDARD_RULE,
    AlertRule,
    expected_gear,
    wrong_gear,
)
from revwatch.functions.readings import all_sensors_in_range
from revwatch.operators.enrichment import aggregate_by_model, with_model_id
from revwatch.operators.joins import lookup_join
from revwatch.operators.percentiles import small_range_percentile
from revwatch.sources.tables import read_table, read_tables
from revwatch.sources.workspace import materialize

SPEED_LIMITS = (100, 110, 120, 130, 140, 150, 160)
RPM_LIMITS = (5000, 5500, 6000, 6500, 7000)
OUTLIER_PERCENTILE = 99


def alert_condition_overlap(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Count readings and cars per combination of true, false and null conditions (at most 27)."""
    combinations = readings.groupBy(
        rule.fast().alias("fast"),
        rule.high_rpm().alias("high_rpm"),
        wrong_gear().alias("wrong_gear"),
    ).agg(
        F.count("*").alias("num_readings"), F.count_distinct("car_id").alias("num_cars")
    )
    total = readings.agg(F.count("*")).scalar()
    return combinations.withColumn("share", F.col("num_readings") / total)


def alert_threshold_sweep(
    readings: DataFrame,
    speed_limits: Sequence[int] = SPEED_LIMITS,
    rpm_limits: Sequence[int] = RPM_LIMITS,
) -> DataFrame:
    """Count alerts and affected cars for every pair of speed and rpm thresholds.

    Each pair is one counter in a single pass, so the shuffle holds one row per car and task.
    """
    pairs = product(speed_limits, rpm_limits)
    rules = {f"rule_{index}": AlertRule(*pair) for index, pair in enumerate(pairs)}
    loosest_rule = AlertRule(min(speed_limits), min(rpm_limits))
    counts = [
        F.count_if(rule.fast() & rule.high_rpm()).alias(name)
        for name, rule in rules.items()
    ]
    per_car = readings.filter(loosest_rule.matches()).groupBy("car_id").agg(*counts)
    outcomes = [
        F.struct(
            F.lit(rule.min_speed).alias("min_speed"),
            F.lit(rule.min_rpm).alias("min_rpm"),
            F.coalesce(F.sum(name), F.lit(0)).alias("num_alerts"),
            F.count(F.when(F.col(name) > 0, F.col("car_id"))).alias("num_cars"),
        )
        for name, rule in rules.items()
    ]
    return per_car.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def gear_mismatch_matrix(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute the distribution of actual gears for each model and expected gear."""
    group_total = F.sum("num_readings").over(
        Window.partitionBy("model_id", "expected_gear")
    )
    return aggregate_by_model(
        readings.dropna(subset=["speed", "gear"]),
        cars,
        keys={"expected_gear": expected_gear(), "gear": F.col("gear")},
        counts={
            "num_readings": F.count("*"),
            "rpm_sum": F.sum("rpm"),
            "rpm_count": F.count("rpm"),
        },
    ).select(
        "model_id",
        "expected_gear",
        "gear",
        "num_readings",
        (F.col("num_readings") / group_total).alias("share"),
        F.try_divide("rpm_sum", "rpm_count").alias("mean_rpm"),
    )


def model_rpm_limits(readings: DataFrame, cars: DataFrame, pct: int) -> DataFrame:
    """Compute `rpm_limit`, an exact percentile of in-range rpm, per `model_id` (including null)."""
    valid_readings = with_model_id(readings.filter(all_sensors_in_range("rpm")), cars)
    return small_range_percentile(valid_readings, ["model_id"], "rpm", pct, "rpm_limit")


def model_rpm_outliers(
    readings: DataFrame, cars: DataFrame, pct: int = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return readings whose rpm is in the valid range but exceeds their model's `rpm_limit`."""
    limits = materialize(model_rpm_limits(readings, cars, pct))
    # The minimum limit is pushed down to the scan, filtering out most readings before the joins.
    min_limit = limits.agg(F.min("rpm_limit")).first()[0]
    candidates = with_model_id(
        readings.filter(
            all_sensors_in_range("rpm") & (F.col("rpm") > F.lit(min_limit))
        ),
        cars,
    )
    return (
        lookup_join(candidates, limits, ["model_id"], "inner", match_nulls=True)
        .filter(F.col("rpm") > F.col("rpm_limit"))
        .select("reading_id", "car_id", "model_id", "rpm", "rpm_limit")
    )


def run_alert_condition_overlap(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Report how the three alert conditions overlap, to show what a looser rule would flag."""
    return alert_condition_overlap(read_table(spark, data_dir, "readings"), rule)


def run_alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    speed_limits: Sequence[int] = SPEED_LIMITS,
    rpm_limits: Sequence[int] = RPM_LIMITS,
) -> DataFrame:
    """Count alerts and affected cars for a grid of speed and rpm thresholds."""
    return alert_threshold_sweep(
        read_table(spark, data_dir, "readings"), speed_limits, rpm_limits
    )


def run_gear_mismatch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual gear per model, to show where the rule does not fit a gearbox."""
    return gear_mismatch_matrix(*read_tables(spark, data_dir, "readings", "cars"))


def run_model_rpm_outliers(
    spark: SparkSession, data_dir: str, *, pct: int = OUTLIER_PERCENTILE
) -> DataFrame:
    """Flag readings whose rpm is an outlier for their model."""
    return model_rpm_outliers(*read_tables(spark, data_dir, "readings", "cars"), pct)
