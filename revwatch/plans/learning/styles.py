"""Cluster cars into driving styles using k-means on speed, rpm and gear usage."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import wrong_gear
from revwatch.functions.readings import SENSORS, all_sensors_in_range
from revwatch.sources.tables import read_table, replace_table
from revwatch.sources.workspace import materialize, scratch_path

NUM_STYLES = 4
FEATURES = ("mean_speed", "mean_rpm", "wrong_gear_share")
STYLE_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)

_CARS_PER_PARTITION = 250_000


def extract_style_features(readings: DataFrame) -> DataFrame:
    """Compute the `FEATURES` of each car from its valid readings."""
    valid_readings = readings.filter(
        F.col("car_id").isNotNull() & all_sensors_in_range(*SENSORS)
    )
    return valid_readings.groupBy("car_id").agg(
        F.avg("speed").alias("mean_speed"),
        F.avg("rpm").alias("mean_rpm"),
        F.avg(wrong_gear().cast("int")).alias("wrong_gear_share"),
    )


def _standardise_features(
    means: Sequence[float], scales: Sequence[float]
) -> list[Column]:
    return [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the centroid nearest to the point."""
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids)
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_style_clusters(features: DataFrame, styles: int = NUM_STYLES) -> DataFrame:
    """Fit k-means and return one row of scaling parameters and centroids, ordered by mean speed."""
    num_cars, means, stddevs = features.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    spark = features.sparkSession
    if not num_cars:
        return spark.createDataFrame([], STYLE_MODEL_SCHEMA)
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    point = _standardise_features(means, scales)
    # Seeded initialisation depends on partitioning and row order. Fix both so that it is
    # reproducible on any Spark cluster.
    training = (
        features.repartition(math.ceil(num_cars / _CARS_PER_PARTITION), "car_id")
        .sortWithinPartitions("car_id")
        .select(array_to_vector(F.array(*point)).alias("features"))
    )
    # Only the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=styles, seed=1, initSteps=styles, maxIter=100, tol=0.01, solver="row"
    )
    model = k_means.fit(training)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    cluster_speeds = (
        features.groupBy(_nearest_centroid(point, centroids).alias("number"))
        .avg("mean_speed")
        .collect()
    )
    sorted_centroids = [
        centroids[cluster - 1]
        for cluster, _ in sorted(cluster_speeds, key=lambda row: row[::-1])
    ]
    return spark.range(1).select(
        F.lit(means).alias("means"),
        F.lit(scales).alias("scales"),
        F.lit(sorted_centroids).alias("centres"),
    )


def with_style_cluster(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add `cluster` to the output of `extract_style_features`; null if the model is empty."""
    model_row = model.first()
    if model_row is None:
        return features.withColumn("cluster", F.lit(None).cast("int"))
    point = _standardise_features(model_row.means, model_row.scales)
    return features.withColumn("cluster", _nearest_centroid(point, model_row.centres))


def run_driving_style_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    styles: int = NUM_STYLES,
    output: str | None = None,
) -> DataFrame:
    """Fit and save the driving style model, and assign each car to a cluster."""
    features = materialize(
        extract_style_features(read_table(spark, data_dir, "readings"))
    )
    model = replace_table(
        fit_style_clusters(features, styles), output or scratch_path(spark, "styles")
    )
    return with_style_cluster(features, model)
