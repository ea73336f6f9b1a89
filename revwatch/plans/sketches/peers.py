"""Find cars with similar usage profiles, as a fair baseline for each car's alert rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.readings import (
    GEARS,
    SPEED_BANDS,
    in_speed_band,
    all_sensors_in_range,
)
from revwatch.operators.neighbours import APPROXIMATION_FACTOR, nearest_neighbours
from revwatch.sources.tables import read_table

NUM_PEERS = 5


def build_usage_profiles(readings: DataFrame) -> DataFrame:
    """Build each car's `profile` vector: its share of readings in ten speed bands and seven gears."""
    conditions = [
        *map(in_speed_band, SPEED_BANDS),
        *(F.col("gear") == gear for gear in GEARS),
    ]
    shares = [F.count_if(condition) / F.count("*") for condition in conditions]
    valid_readings = readings.filter(
        F.col("car_id").isNotNull() & all_sensors_in_range("speed", "gear")
    )
    return valid_readings.groupBy("car_id").agg(F.array(*shares).alias("profile"))


def approx_peer_cars(
    readings: DataFrame, peers: int = NUM_PEERS, slack: float = APPROXIMATION_FACTOR
) -> DataFrame:
    """Find k = `peers` neighbours per car, within `slack` times the true k-th nearest distance."""
    neighbours = nearest_neighbours(
        build_usage_profiles(readings).toDF("id", "vector"), peers, slack
    )
    return neighbours.withColumnsRenamed({"id": "car_id", "neighbour": "peer_car_id"})


def run_approx_peer_cars(
    spark: SparkSession,
    data_dir: str,
    *,
    peers: int = NUM_PEERS,
    slack: float = APPROXIMATION_FACTOR
) -> DataFrame:
    """Find each car's approximate nearest neighbours by usage profile."""
    return approx_peer_cars(read_table(spark, data_dir, "readings"), peers, slack)
