"""Integrity and coverage checks for the car register and lookup tables used in enrichment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import expected_gear
from revwatch.operators.enrichment import CAR_DETAILS, Dimensions, with_car
from revwatch.operators.joins import lookup_join
from revwatch.operators.messages import decode
from revwatch.sources.tables import read_table, read_tables
from revwatch.sources.workspace import materialize


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def dimension_integrity(dimensions: Dimensions) -> DataFrame:
    """Return one row per car and integrity problem in its register rows.

    A model or colour counts as known if its id is in the lookup table, even if its name is null.
    """
    models = dimensions.car_models.select("model_id", F.lit(True).alias("known_model"))
    colors = dimensions.car_colors.select("color_id", F.lit(True).alias("known_color"))
    problems = {
        "repeated_row": F.max("count") > 1,
        "conflicting_rows": F.count("*") > 1,
        "no_driver": F.bool_or(F.col("driver_id").isNull()),
        "unknown_model": F.bool_or(F.col("known_model").isNull()),
        "unknown_color": F.bool_or(F.col("known_color").isNull()),
    }
    return (
        dimensions.cars.groupBy("car_id", "driver_id", "model_id", "color_id")
        .count()
        .join(models, "model_id", "left")
        .join(colors, "color_id", "left")
        .groupBy("car_id")
        .agg(
            _matching_condition_names(problems).alias("problems"),
            F.sum("count").alias("car_rows"),
        )
        .select("car_id", F.explode("problems").alias("problem"), "car_rows")
    )


def lookup_coverage(readings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count each lookup's misses and the rows that enrichment would produce, per arrival date.

    Both sides are pre-aggregated to counts per car, so the enriched rows are never built.
    """
    null_checks = {
        "no_driver": "driver_id",
        "no_brand": "brand_name",
        "no_color": "color_name",
    }
    per_car = (
        dimensions.car_details()
        .groupBy("car_id")
        .agg(
            F.count("*").alias("enriched_rows"),
            *(
                F.count_if(F.col(field).isNull()).alias(metric)
                for metric, field in null_checks.items()
            ),
        )
    )
    has_id = F.col("car_id").isNotNull()
    is_registered = F.col("enriched_rows").isNotNull()
    per_reading = {
        "num_readings": F.lit(1),
        "no_car_id": (~has_id).cast("int"),
        "unknown_car": (has_id & ~is_registered).cast("int"),
        **{
            name: F.coalesce(name, F.lit(1)) for name in ("enriched_rows", *null_checks)
        },
    }
    return (
        readings.groupBy(
            "car_id", F.col("received_at").cast("date").alias("received_date")
        )
        .count()
        .join(per_car, "car_id", "left")
        .groupBy("received_date")
        .agg(
            *(
                F.sum(F.col("count") * value).alias(name)
                for name, value in per_reading.items()
            )
        )
    )


def fleet_activity_audit(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Classify each car id in either table as `active`, `unregistered` or `silent`.

    Each row includes the car's reading count and its first and last arrival times.
    """
    reading_rows = readings.select(
        "car_id", "received_at", F.lit(True).alias("is_reading")
    )
    register_rows = cars.select("car_id", F.lit(False).alias("is_reading"))
    status = (
        F.when(F.bool_and("is_reading"), "unregistered")
        .when(F.bool_or("is_reading"), "active")
        .otherwise("silent")
    )
    return (
        reading_rows.unionByName(register_rows, allowMissingColumns=True)
        .filter(F.col("car_id").isNotNull())
        .groupBy("car_id")
        .agg(
            status.alias("status"),
            F.count_if("is_reading").alias("num_readings"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def stale_enrichment_audit(
    enriched_messages: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return one row per message and enriched field that matches none of the car's register rows.

    Messages are first compared with one reference row per car. Only the few mismatched fields are
    then checked against the alternative values of cars that have multiple rows.
    """
    details = materialize(dimensions.car_details())
    reference_rows = details.groupBy("car_id").agg(
        F.min(F.struct(*CAR_DETAILS)).alias("fresh")
    )
    reference_values = {name: F.col("fresh")[name] for name in CAR_DETAILS}

    def explode_mismatches(expected: Mapping[str, Column]) -> Column:
        entries = [
            F.when(
                ~F.col(name).eqNullSafe(value),
                F.struct(
                    F.lit(name).alias("field_name"),
                    F.col(name).cast("string").alias("carried_value"),
                ),
            )
            for name, value in expected.items()
        ]
        return F.inline(F.array_compact(F.array(*entries)))

    decoded = decode(
        enriched_messages, ["car_id", "speed", *CAR_DETAILS, "expected_gear"]
    )
    mismatches = with_car(decoded, reference_rows).select(
        "message_id",
        "car_id",
        explode_mismatches(reference_values | {"expected_gear": expected_gear()}),
    )
    alternatives = with_car(details, reference_rows).select(
        "car_id", explode_mismatches(reference_values)
    )
    allowed_values = alternatives.distinct().withColumn("excused", F.lit(True))
    return (
        lookup_join(mismatches, allowed_values, alternatives.columns, match_nulls=True)
        .filter(F.col("excused").isNull())
        .select("message_id", "field_name", "carried_value")
    )


def run_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cars whose register rows would cause join fan-out or null enriched fields."""
    return dimension_integrity(Dimensions.read(spark, data_dir))


def run_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that enrichment cannot resolve, by day and lookup."""
    readings = read_table(spark, data_dir, "readings")
    return lookup_coverage(readings, Dimensions.read(spark, data_dir))


def run_fleet_activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars that report without being registered, and registered cars that never report."""
    return fleet_activity_audit(*read_tables(spark, data_dir, "readings", "cars"))


def run_stale_enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enriched messages that disagree with the lookup tables or the expected-gear rule."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return stale_enrichment_audit(messages, Dimensions.read(spark, data_dir))
