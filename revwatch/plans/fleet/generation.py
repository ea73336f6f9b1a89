"""Generate fleets and load-test traffic of any size, reproducible by seed on any cluster."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.clock import SECOND, from_epoch_micros, micros_of
from revwatch.functions.draws import seeded_integer, seeded_uuid
from revwatch.functions.readings import SENSOR_RANGES
from revwatch.operators.messages import READING_FIELDS, encode, payload_fields
from revwatch.session import shuffle_partitions
from revwatch.sources.tables import read_table, replace_table
from revwatch.sources.topics import MessageFolder, Topic
from revwatch.sources.workspace import scratch_path

DEFAULT_SEED = 42
STARTER_FLEET_SIZE = 20
READING_PERIOD_SECONDS = 2.0

# Inclusive value ranges for generated cars.
CAR_IDS = (1_000_000, 9_999_999)
CAR_ATTRIBUTES = {
    "driver_id": (100_000_000, 999_999_999),
    "model_id": (1, 7),
    "color_id": (1, 7),
}

# Coprime with the number of car ids, so stepping by it visits each id once.
_CAR_ID_STRIDE = 5_562_307
_EXPANSION_CHUNK = 1_000
_GENERATED_PAYLOAD = (
    "event_id string, event_time string, car_id long, speed int, rpm int, gear int"
)


def generate_fleet(
    spark: SparkSession, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate `size` cars numbered from 0. Ids are unique until all seven-digit ids are used."""
    car_no, (min_id, max_id) = F.col("car_no"), CAR_IDS
    num_ids = max_id - min_id + 1
    offset = seeded_integer(seed, "car_id", [], 0, num_ids - 1)
    return (
        spark.range(size)
        .toDF("car_no")
        .withColumn(
            "car_id", (car_no % num_ids * _CAR_ID_STRIDE + offset) % num_ids + min_id
        )
        .withColumns(_random_integer_columns(seed, [car_no], CAR_ATTRIBUTES, "long"))
    )


def devices(cars: DataFrame) -> DataFrame:
    """Return one device per row of `cars`; `copy` indexes the rows that share a `car_id`."""
    copy_ranges = cars.groupBy("car_id").agg(
        F.lit(0).alias("first"), (F.count("*") - 1).alias("last")
    )
    return _explode_ranges(copy_ranges, "copy")


def generate_readings(
    devices_df: DataFrame,
    ticks: range,
    start: datetime,
    period_seconds: float = READING_PERIOD_SECONDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one reading per device for each of the consecutive `ticks`, offset from `start`."""
    tick_ranges = devices_df.withColumns(
        {"first": F.lit(ticks.start), "last": F.lit(ticks.stop - 1)}
    )
    key_cols = [F.col("car_id"), F.col("copy"), F.col("tick")]
    time_us = F.col("tick") * round(period_seconds * SECOND) + micros_of(start)
    return (
        _explode_ranges(tick_ranges, "tick")
        .withColumn("event_id", seeded_uuid(seed, [*key_cols, time_us]))
        .withColumn("event_time", from_epoch_micros(time_us))
        .withColumns(_random_integer_columns(seed, key_cols, SENSOR_RANGES, "int"))
        .select(*READING_FIELDS)
    )


def _random_integer_columns(
    seed: int,
    key_cols: Sequence[Column],
    ranges: Mapping[str, tuple[int, int]],
    data_type: str,
) -> dict[str, Column]:
    return {
        name: seeded_integer(seed, name, key_cols, *ranges[name]).cast(data_type)
        for name in ranges
    }


def _explode_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Explode each inclusive `first` to `last` range, splitting long ranges across partitions."""
    first = F.col("first").cast("long")
    last = F.col("last").cast("long")
    chunks = (
        ranges.filter(first <= last)
        .withColumn(
            "first", F.explode(F.sequence(first, last, F.lit(_EXPANSION_CHUNK)))
        )
        .repartition(shuffle_partitions(ranges.sparkSession), *ranges.columns)
    )
    chunk_values = F.sequence(first, F.least(first + _EXPANSION_CHUNK - 1, last))
    return chunks.withColumn(output_col, F.explode(chunk_values)).drop("first", "last")


def create_fleet(
    spark: SparkSession,
    output: str,
    *,
    size: int = STARTER_FLEET_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite the table at `output` with a random fleet of the given size."""
    return replace_table(generate_fleet(spark, size, seed), output)


def run_generate_fleet(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write a random fleet with the same row count as the current register."""
    size = read_table(spark, data_dir, "cars").count()
    return create_fleet(
        spark, output or scratch_path(spark, "fleet"), size=size, seed=seed
    )


def run_generate_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 3, 1),
    ticks: int = 30,
    period_seconds: float = READING_PERIOD_SECONDS,
    seed: int = DEFAULT_SEED,
    sink: Topic | None = None,
) -> DataFrame:
    """Publish random readings for every registered car to a topic and return its contents."""
    sink = sink or MessageFolder(scratch_path(spark, "generated-readings"))
    devices_df = devices(read_table(spark, data_dir, "cars"))
    readings = generate_readings(devices_df, range(ticks), start, period_seconds, seed)
    sink.publish(encode(readings, READING_FIELDS))
    return sink.read(spark).select(payload_fields(_GENERATED_PAYLOAD))
