"""Upsert overlapping and replayed messages into an archive with one row per event id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.readings import SENSORS, has_event_id
from revwatch.operators.messages import READING_FIELDS, decode_typed
from revwatch.sources.incremental import BATCH, KeyedTable
from revwatch.sources.tables import read_table
from revwatch.sources.workspace import scratch_path


def event_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Return the archive keyed by event id. `outcome` is a row's last change: inserted or updated."""
    schema = (
        "event_id string, event_time timestamp_ntz, car_id long, speed int, rpm int, gear int, "
        "received_at timestamp_ntz, outcome string"
    )
    return KeyedTable(spark, path, schema, ["event_id"])


def merge_readings(archive: KeyedTable, readings: DataFrame, batch: int) -> None:
    """Upsert the latest reading per event id, if it is new or arrived after the archived row.

    Readings without an event id are skipped. Only ids and arrival times are read from the archive.
    """
    row = F.struct("received_at", "reading_id", "event_time", "car_id", *SENSORS)
    latest = (
        readings.filter(has_event_id()).groupBy("event_id").agg(F.max(row).alias("row"))
    )
    stored = archive.read(before=batch).select(
        "event_id", F.col("received_at").alias("stored_at")
    )
    is_new = F.col("stored_at").isNull()
    changes = (
        latest.join(stored, "event_id", "left")
        .filter(is_new | (F.col("row.received_at") > F.col("stored_at")))
        .withColumn("outcome", F.when(is_new, "inserted").otherwise("updated"))
        .select("event_id", "row.*", "outcome")
    )
    archive.upsert(changes, batch)


def merge_messages(archive: KeyedTable, sensor_messages: DataFrame, batch: int) -> None:
    """Decode raw sensor messages and upsert them with `merge_readings`."""
    decoded = decode_typed(sensor_messages, READING_FIELDS)
    merge_readings(
        archive, decoded.withColumnRenamed("message_id", "reading_id"), batch
    )


def run_merge_topic_into_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert sensor messages into the archived readings, and return each event's merge outcome."""
    archive = event_archive(spark, output or scratch_path(spark, "event-archive"))
    if archive.is_new():
        merge_readings(archive, read_table(spark, data_dir, "readings"), batch=0)
    batch = archive.latest() + 1
    merge_messages(archive, read_table(spark, data_dir, "sensor_messages"), batch)
    outcome = F.when(F.col(BATCH) == batch, F.col("outcome")).otherwise("kept")
    return archive.read().withColumn("outcome", outcome).drop(BATCH)
