"""Publish the car, model and colour dimension tables used for enrichment."""

from pyspark.sql import DataFrame, SparkSession

from revwatch.operators.enrichment import Dimensions
from revwatch.plans.fleet.generation import (
    DEFAULT_SEED,
    STARTER_FLEET_SIZE,
    generate_fleet,
)
from revwatch.schemas import CAR_COLORS, CAR_MODELS
from revwatch.sources.workspace import scratch_path

# Brands and models for a generated fleet, ordered by id (1 to 7).
STARTER_MODELS = (
    ("Mazda", "3"),
    ("Mazda", "6"),
    ("Toyota", "Corolla"),
    ("Hyundai", "i20"),
    ("Kia", "Sportage"),
    ("Kia", "Rio"),
    ("Kia", "Picanto"),
)
# Colours for a generated fleet, ordered by id (1 to 7).
STARTER_COLORS = ("Black", "Red", "Gray", "White", "Green", "Blue", "Pink")


def starter_models(spark: SparkSession) -> DataFrame:
    """Build the model dimension table for a generated fleet."""
    rows = [(model_id, *names) for model_id, names in enumerate(STARTER_MODELS, 1)]
    return spark.createDataFrame(rows, CAR_MODELS).coalesce(1)


def starter_colors(spark: SparkSession) -> DataFrame:
    """Build the colour dimension table for a generated fleet."""
    return spark.createDataFrame(
        list(enumerate(STARTER_COLORS, 1)), CAR_COLORS
    ).coalesce(1)


def create_dimensions(
    spark: SparkSession,
    output: str,
    *,
    size: int = STARTER_FLEET_SIZE,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a generated fleet with its models and colours, for deployments without a register."""
    fleet = generate_fleet(spark, size, seed)
    dimensions = Dimensions(fleet, starter_models(spark), starter_colors(spark))
    return dimensions.store(output).named_cars()


def run_build_dimensions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the three dimension tables and return every car with its enrichment attributes."""
    output = output or scratch_path(spark, "dimensions")
    return Dimensions.read(spark, data_dir).store(output).named_cars()
