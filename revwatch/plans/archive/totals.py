"""Running totals per car, updated incrementally without rescanning the history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.functions.clock import timestamp_ntz_literal
from revwatch.functions.measures import Measure, count_measure
from revwatch.sources.incremental import BATCH, KeyedTable
from revwatch.sources.tables import read_table
from revwatch.sources.workspace import scratch_path


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the totals table keyed by car. Mean speed is stored as an additive sum and count."""
    schema = (
        "car_id long, num_readings long, num_alerts long, maximum_speed int, speed_sum long, "
        "speed_count long, last_event timestamp_ntz, last_received timestamp_ntz, first_batch long"
    )
    return KeyedTable(spark, path, schema, ["car_id"])


def merge_increment(
    totals: KeyedTable, readings: DataFrame, batch: int, rule: AlertRule = STANDARD_RULE
) -> None:
    """Merge newly arrived readings into the totals. Each batch number is applied only once."""
    measures = {
        "num_readings": count_measure(),
        "num_alerts": count_measure(rule.matches()),
        "maximum_speed": Measure(F.max, F.col("speed")),
        "speed_sum": Measure(F.sum, F.col("speed")),
        "speed_count": count_measure(F.col("speed").isNotNull()),
        "last_event": Measure(F.max, F.col("event_time")),
        "last_received": Measure(F.max, F.col("received_at")),
        "first_batch": Measure(F.min, F.lit(batch).cast("long")),
    }
    increment = readings.filter(F.col("car_id").isNotNull()).select(
        "car_id",
        F.lit(batch).alias(BATCH),
        *(measure.value.alias(name) for name, measure in measures.items()),
    )
    changes = (
        increment.unionByName(totals.read(before=batch))
        .groupBy("car_id")
        .agg(
            F.max(BATCH).alias(BATCH),
            *(combine(name).alias(name) for name, (combine, _) in measures.items()),
        )
        .filter(F.col(BATCH) == batch)
    )
    totals.upsert(changes, batch)


def car_totals(totals: KeyedTable) -> DataFrame:
    """Return each car's totals and whether the latest batch inserted, updated or kept its row."""
    latest_batch = totals.latest()
    outcome = (
        F.when(F.col(BATCH) < latest_batch, "kept")
        .when(F.col("first_batch") < latest_batch, "updated")
        .otherwise("inserted")
    )
    return totals.read().select(
        "car_id",
        "num_readings",
        "num_alerts",
        "maximum_speed",
        F.try_divide("speed_sum", "speed_count").alias("mean_speed"),
        "last_event",
        outcome.alias("outcome"),
    )


def run_car_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    increment_from: datetime = datetime(2024, 2, 28),
    increment_until: datetime | None = None,
    rule: AlertRule = STANDARD_RULE,
    output: str | None = None,
) -> DataFrame:
    """Merge the readings received in a period into each car's stored totals.

    A new table is first backfilled from all earlier readings. Only readings after the table's high
    watermark (its latest arrival time) are merged, so periods may overlap, grow or be rerun. A
    period that would skip readings raises `ValueError`. `readings` must grow in arrival order.
    """
    totals = totals_table(spark, output or scratch_path(spark, "car-totals"))
    received_at = F.col("received_at")
    readings = read_table(spark, data_dir, "readings").filter(
        F.col("car_id").isNotNull()
    )
    if increment_until:
        readings = readings.filter(received_at < timestamp_ntz_literal(increment_until))
    is_history = received_at < timestamp_ntz_literal(increment_from)
    if totals.is_new():
        merge_increment(totals, readings.filter(is_history), 0, rule)
    watermark = totals.read().agg(F.max("last_received")).first()[0]
    unprocessed = (
        readings.filter(received_at > timestamp_ntz_literal(watermark))
        if watermark
        else readings
    )
    earliest = unprocessed.agg(F.min(received_at)).first()[0]
    if earliest and earliest < increment_from:
        raise ValueError(
            f"the period would skip the readings received from {earliest} on"
        )
    if earliest or totals.latest() == 0:
        merge_increment(totals, unprocessed, totals.latest() + 1, rule)
    return car_totals(totals)
