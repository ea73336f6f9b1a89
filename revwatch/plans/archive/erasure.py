"""Erase the stored readings of drivers who have left the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.operators.joins import lookup_join
from revwatch.plans.fleet.loads import with_load_as_of
from revwatch.plans.fleet.register import get_latest_load
from revwatch.schemas import READINGS
from revwatch.sources.tables import (
    is_committed,
    read_table_at,
    read_table,
    replace_table,
)
from revwatch.sources.workspace import scratch_path, temporary_steps

_DAY = "received_date"
_ASSIGNMENT_KEYS = ("car_id", "loaded_at")


def find_departed_driver_assignments(snapshots: DataFrame) -> DataFrame:
    """Return the (`car_id`, `loaded_at`) pairs whose driver is absent from the latest snapshot."""
    active = get_latest_load(snapshots).select("driver_id").distinct()
    departed = (
        snapshots.select("driver_id").distinct().join(active, "driver_id", "left_anti")
    )
    return (
        lookup_join(snapshots, departed, ["driver_id"], "inner")
        .select(*_ASSIGNMENT_KEYS)
        .distinct()
    )


def erase_departed_drivers(path: str, snapshots: DataFrame) -> DataFrame:
    """Delete departed drivers' readings from a table partitioned by `received_date`, and return it.

    A reading is deleted if the snapshot as of `received_at` lists a departed driver for its car.
    Only affected partitions are rewritten, and the operation is idempotent.
    """
    spark = snapshots.sparkSession
    schema = f"{READINGS.toDDL()}, {_DAY} date"
    with temporary_steps(spark) as materialize_temp:
        assignments = materialize_temp(
            find_departed_driver_assignments(snapshots).withColumn(
                "departed", F.lit(True)
            )
        )
        readings = with_load_as_of(
            read_table_at(spark, path, schema), snapshots, "received_at"
        )
        flagged = lookup_join(readings, assignments, _ASSIGNMENT_KEYS)
        is_retained = F.col("departed").isNull()
        per_day = flagged.groupBy(_DAY).agg(
            F.bool_or(is_retained), F.bool_and(is_retained).alias("untouched")
        )
        has_rows_by_day = dict(
            per_day.filter(~F.col("untouched")).drop("untouched").collect()
        )
        retained = flagged.filter(
            is_retained & F.col(_DAY).isin(*has_rows_by_day)
        ).select(*READINGS.names, _DAY)
        if any(has_rows_by_day.values()):
            writer = retained.hint("rebalance", _DAY).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(path, mode="overwrite", partitionBy=_DAY)
    # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
    for day in (day for day, has_rows in has_rows_by_day.items() if not has_rows):
        replace_table(
            spark.createDataFrame([], READINGS).limit(0), f"{path}/{_DAY}={day}"
        )
    return read_table_at(spark, path, schema)


def run_erase_departed_drivers(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Erase departed drivers' readings from the table by arrival date, creating it if needed."""
    table = table or scratch_path(spark, "readings-by-arrival")
    if not is_committed(spark, table):
        readings = read_table(spark, data_dir, "readings")
        replace_table(
            readings.withColumn(_DAY, F.col("received_at").cast("date")), table, _DAY
        )
    return erase_departed_drivers(table, read_table(spark, data_dir, "car_snapshots"))
