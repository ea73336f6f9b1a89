"""Enrich readings with driver, brand, model, colour and expected gear.

All lookups are left joins, so unmatched readings get nulls and are never dropped. A car listed
twice in the `cars` table has its readings duplicated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import expected_gear
from revwatch.operators.joins import lookup_join
from revwatch.schemas import TABLES
from revwatch.sources.tables import read_table, reads_from, replace_table, table_path
from revwatch.sources.workspace import materialize

CAR_DETAILS = ("driver_id", "brand_name", "model_name", "color_name")


def with_model(cars: DataFrame, car_models: DataFrame) -> DataFrame:
    """Add `brand_name` and `model_name`. Spark broadcasts `car_models` if it is small."""
    model_names = car_models.withColumnsRenamed(
        {"car_brand": "brand_name", "car_model": "model_name"}
    )
    return cars.join(model_names, "model_id", "left")


def with_color(cars: DataFrame, car_colors: DataFrame) -> DataFrame:
    """Add `color_name`. Spark broadcasts `car_colors` if it is small."""
    return cars.join(car_colors, "color_id", "left")


def with_car(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Left join readings on `car_id` to a car table of any size."""
    return lookup_join(readings, cars, ["car_id"])


@dataclass(frozen=True)
class Dimensions:
    """The `cars` dimension table and its model and colour lookup tables."""

    cars: DataFrame
    car_models: DataFrame
    car_colors: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Dimensions":
        return cls(
            *(read_table(spark, data_dir, name) for name in cls.__dataclass_fields__)
        )

    def store(self, data_dir: str) -> "Dimensions":
        """Overwrite the three tables in `data_dir` and return them reloaded.

        Safe to call even if the tables were read from `data_dir`.
        """
        for name, table in vars(self).items():
            path = table_path(data_dir, name)
            df = materialize(table) if reads_from(table, path) else table
            replace_table(df.to(TABLES[name]), path)
        return Dimensions.read(self.cars.sparkSession, data_dir)

    def named_cars(self) -> DataFrame:
        """Return `cars` with brand, model and colour names added."""
        joined = with_color(with_model(self.cars, self.car_models), self.car_colors)
        return joined.select(
            *TABLES["cars"].fieldNames(), "brand_name", "model_name", "color_name"
        )

    def car_details(self) -> DataFrame:
        """Return `car_id` and the enrichment columns for each row of `cars`.

        Names are resolved once per car, so the much larger readings table needs only one join and
        is never joined on the low-cardinality, skewed model and colour ids.
        """
        details = self.named_cars().withColumn(
            "driver_id", F.col("driver_id").cast("string")
        )
        return details.select("car_id", *CAR_DETAILS)


def enrich(readings: DataFrame, car_details: DataFrame) -> DataFrame:
    """Add the `Dimensions.car_details` columns and `expected_gear` to each reading."""
    return with_car(readings, car_details).withColumn("expected_gear", expected_gear())


def get_model_per_car(cars: DataFrame) -> DataFrame:
    """Return the lowest `model_id` per car, so that statistics count each reading only once."""
    return cars.groupBy("car_id").agg(F.min("model_id").alias("model_id"))


def with_model_id(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Add `model_id` from `get_model_per_car` to each reading; null for an unknown car."""
    return with_car(readings, get_model_per_car(cars))


def aggregate_by_model(
    df: DataFrame,
    cars: DataFrame,
    keys: Mapping[str, Column],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute the additive aggregates in `counts`, grouped by `model_id` and `keys`.

    Rows are pre-aggregated per car, which keeps the join with `cars` small and free of hot keys.
    """
    return (
        df.groupBy("car_id", *(key.alias(name) for name, key in keys.items()))
        .agg(*(agg_expr.alias(name) for name, agg_expr in counts.items()))
        .join(get_model_per_car(cars), "car_id", "left")
        .groupBy("model_id", *keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def get_car_driver_pairs(cars: DataFrame) -> DataFrame:
    """Return the distinct (`car_id`, `driver_id`) pairs, excluding null drivers."""
    return (
        cars.filter(F.col("driver_id").isNotNull())
        .select("car_id", "driver_id")
        .distinct()
    )
