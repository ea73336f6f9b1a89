"""Pools of cars connected by shared drivers, where alerts can't be attributed to one driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.operators.components import connected_components
from revwatch.operators.joins import lookup_join
from revwatch.sources.tables import read_table
from revwatch.sources.workspace import materialize


def driver_car_pools(register: DataFrame) -> DataFrame:
    """Return each car with its pool's id (the lowest car id), car count and driver count.

    Each driver is represented by their lowest car id. This connects a driver's n cars with n edges
    instead of all pairs, and avoids collisions between driver ids and car ids.
    """
    car_driver_pairs = materialize(register.select("car_id", "driver_id").distinct())
    assigned_cars = car_driver_pairs.filter(F.col("driver_id").isNotNull())
    representatives = assigned_cars.groupBy("driver_id").agg(
        F.min("car_id").alias("target")
    )
    edges = lookup_join(
        assigned_cars, representatives, ["driver_id"]
    ).withColumnRenamed("car_id", "source")
    components = connected_components(edges).withColumnRenamed("node", "car_id")
    members = materialize(
        car_driver_pairs.select("car_id")
        .unionByName(
            representatives.withColumnRenamed("target", "car_id"),
            allowMissingColumns=True,
        )
        .unionByName(components, allowMissingColumns=True)
        .groupBy("car_id")
        .agg(
            F.coalesce(F.max("component"), F.col("car_id")).alias("component"),
            F.count("driver_id").alias("drivers"),
        )
    )
    pools = members.groupBy("component").agg(
        F.min("car_id").alias("pool_id"),
        F.count("*").alias("pool_cars"),
        F.sum("drivers").alias("pool_drivers"),
    )
    return lookup_join(members, pools, ["component"]).drop("component", "drivers")


def run_driver_car_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pools of cars transitively connected by shared drivers across all loads."""
    return driver_car_pools(read_table(spark, data_dir, "car_snapshots"))
