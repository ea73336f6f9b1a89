"""Upsert loads into the register, soft-deleting retired cars so old readings still resolve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.plans.fleet.loads import ATTRIBUTES, deduplicate_register
from revwatch.sources.incremental import BATCH, KeyedTable
from revwatch.sources.tables import read_table
from revwatch.sources.workspace import scratch_path


def register_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the register keyed by car. `outcome` is the last change: inserted, updated or retired."""
    schema = "car_id long, driver_id long, model_id long, color_id long, outcome string"
    return KeyedTable(spark, path, schema, ["car_id"])


def get_latest_load(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest `loaded_at`."""
    return snapshots.filter(
        F.col("loaded_at") == snapshots.agg(F.max("loaded_at")).scalar()
    )


def merge_load(register: KeyedTable, load: DataFrame, batch: int) -> None:
    """Merge a full load into the register, upserting only the cars that changed.

    Cars missing from the load are marked retired and keep their old values. A retired car that
    reappears is marked updated.
    """
    existing = register.read(before=batch).select(
        "car_id",
        F.struct(*ATTRIBUTES).alias("old"),
        (F.col("outcome") == "retired").alias("retired"),
    )
    incoming = deduplicate_register(load, "car_id").select(
        "car_id", F.struct(*ATTRIBUTES).alias("new")
    )
    old = F.col("old")
    new = F.col("new")
    is_retired = F.col("retired")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), F.when(~is_retired, "retired"))
        .when(is_retired | (old != new), "updated")
    )
    changes = (
        existing.join(incoming, "car_id", "full")
        .select("car_id", F.coalesce(new, old).alias("car"), outcome.alias("outcome"))
        .filter(F.col("outcome").isNotNull())
    )
    register.upsert(changes.select("car_id", "car.*", "outcome"), batch)


def run_fleet_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the latest load into the register and return each car with its merge outcome."""
    register = register_table(spark, output or scratch_path(spark, "register"))
    if register.is_new():
        merge_load(register, read_table(spark, data_dir, "cars"), batch=0)
    batch = register.latest() + 1
    merge_load(
        register, get_latest_load(read_table(spark, data_dir, "car_snapshots")), batch
    )
    is_changed_or_retired = (F.col(BATCH) == batch) | (F.col("outcome") == "retired")
    outcome = F.when(is_changed_or_retired, F.col("outcome")).otherwise("kept")
    return register.read().withColumn("outcome", outcome).drop(BATCH)
