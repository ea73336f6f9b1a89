"""Detect anomalous combinations of speed and rpm for each car model and gear."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.readings import SENSORS, all_sensors_in_range
from revwatch.operators.enrichment import with_model_id
from revwatch.operators.joins import lookup_join
from revwatch.sources.tables import read_tables, replace_table
from revwatch.sources.workspace import scratch_path

# 0.1% of bivariate normal samples exceed this squared Mahalanobis distance.
ANOMALY_THRESHOLD = 13.8

# Added to both variances to keep the covariance matrix invertible for constant groups.
_RIDGE = 1
_GROUP_KEYS = ("model_id", "gear")


def fit_speed_rpm_distributions(readings: DataFrame) -> DataFrame:
    """Compute the mean and covariance matrix of speed and rpm for each `model_id` and `gear`."""
    return readings.groupBy(*_GROUP_KEYS).agg(
        F.avg("speed").alias("mean_speed"),
        F.avg("rpm").alias("mean_rpm"),
        (F.var_pop("speed") + _RIDGE).alias("speed_variance"),
        (F.var_pop("rpm") + _RIDGE).alias("rpm_variance"),
        F.covar_pop("speed", "rpm").alias("covariance"),
    )


def with_anomaly_score(
    readings: DataFrame, distributions: DataFrame, limit: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add `score`, the squared Mahalanobis distance, and `anomalous`; null for an unseen group."""
    speed_diff = F.col("speed") - F.col("mean_speed")
    rpm_diff = F.col("rpm") - F.col("mean_rpm")
    speed_var = F.col("speed_variance")
    cov = F.col("covariance")
    rpm_var = F.col("rpm_variance")
    score = (
        rpm_var * speed_diff * speed_diff
        - 2 * cov * speed_diff * rpm_diff
        + speed_var * rpm_diff * rpm_diff
    ) / (speed_var * rpm_var - cov * cov)
    return (
        lookup_join(readings, distributions, _GROUP_KEYS, match_nulls=True)
        .select(*readings.columns, score.alias("score"))
        .withColumn("anomalous", F.col("score") > limit)
    )


def run_reading_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: float = ANOMALY_THRESHOLD,
    output: str | None = None
) -> DataFrame:
    """Fit and store speed and rpm distributions per model and gear, then score valid readings."""
    readings, cars = read_tables(spark, data_dir, "readings", "cars")
    valid_readings = with_model_id(
        readings.filter(all_sensors_in_range(*SENSORS)), cars
    )
    distributions = replace_table(
        fit_speed_rpm_distributions(valid_readings),
        output or scratch_path(spark, "pairings"),
    )
    scored = with_anomaly_score(valid_readings, distributions, limit)
    return scored.select("reading_id", *_GROUP_KEYS, "score", "anomalous")
