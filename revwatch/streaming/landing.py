"""Persist streams to typed tables so the data remains available beyond topic retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.clock import parse_payload_timestamp
from revwatch.functions.readings import SENSORS, has_event_id, all_sensors_in_range
from revwatch.operators.messages import (
    ENRICHED_FIELDS,
    READING_FIELDS,
    decode,
    decode_typed,
    is_single_json_object,
)
from revwatch.sources.incremental import BatchLog
from revwatch.sources.tables import read_table_at
from revwatch.sources.topics import Source
from revwatch.sources.workspace import cached, scratch_path
from revwatch.streaming.replay import deliveries
from revwatch.streaming.runner import (
    BACKLOG,
    Queries,
    start_foreach_batch,
    start_table_sink,
    await_queries,
)

LANDING_TRIGGER_INTERVAL = "1 minute"

_TYPED_READING_SCHEMA = "event_id string, event_time timestamp_ntz, car_id int, speed int, rpm int, gear int"
LANDED_ALERTS_SCHEMA = (
    f"message_id long, received_date date, {_TYPED_READING_SCHEMA}, driver_id string, "
    "brand_name string, model_name string, color_name string, expected_gear int"
)


def valid_readings_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the table of typed readings from messages that passed validation."""
    return BatchLog(
        spark,
        path,
        f"message_id long, received_at timestamp_ntz, {_TYPED_READING_SCHEMA}",
    )


def quarantine_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the table of invalid messages, each with its raw payload and rejection reason."""
    schema = (
        "message_id long, received_at timestamp_ntz, payload string, verdict string"
    )
    return BatchLog(spark, path, schema)


def validate_messages(sensor_messages: DataFrame) -> DataFrame:
    """Decode sensor messages and set `verdict` to the first failed validation check, or `ok`."""
    payload = F.col("payload")
    is_corrupt = F.col("corrupt")
    event_time = parse_payload_timestamp(F.col("event_time"))
    is_incomplete = F.greatest(
        ~has_event_id(), *(F.col(name).isNull() for name in READING_FIELDS)
    )
    validation_status = (
        F.when(payload.isNull() | payload.rlike(r"\A\s*\z"), "empty")
        .when(~is_single_json_object(payload), "not_object")
        .when(is_corrupt, "mistyped")
        .when(is_incomplete, "missing_field")
        .when(event_time.isNull(), "bad_time")
        .when(~all_sensors_in_range(*SENSORS), "out_of_range")
        .otherwise("ok")
    )
    decoded = decode(sensor_messages, READING_FIELDS, flag_corrupt=True)
    return decoded.withColumns({"verdict": validation_status, "event_time": event_time})


def start_quarantine(
    spark: SparkSession,
    source: Source,
    table: str,
    quarantine: str,
    checkpoint: str,
    *,
    cadence: str = LANDING_TRIGGER_INTERVAL,
) -> Queries:
    """Write valid sensor readings and quarantine invalid messages with their rejection reason."""
    accepted = valid_readings_table(spark, table)
    rejected = quarantine_table(spark, quarantine)

    def route_messages(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            accepted.append(batch_df.filter(F.col("verdict") == "ok"), batch_id)
            rejected.append(batch_df.filter(F.col("verdict") != "ok"), batch_id)

    validated = validate_messages(source.stream(spark))
    pruned = validated.withColumn(
        "payload", F.when(F.col("verdict") != "ok", F.col("payload"))
    )
    return start_foreach_batch(
        pruned, route_messages, checkpoint, cadence, [accepted, rejected]
    )


def start_alert_landing(
    spark: SparkSession,
    source: Source,
    table: str,
    checkpoint: str,
    *,
    cadence: str = LANDING_TRIGGER_INTERVAL,
) -> Queries:
    """Decode every alert message and append it to a table partitioned by `received_date`."""
    alerts = decode_typed(source.stream(spark), ENRICHED_FIELDS).select(
        "message_id",
        F.col("received_at").cast("date").alias("received_date"),
        *ENRICHED_FIELDS,
    )
    return start_table_sink(
        alerts, table, checkpoint, cadence, folder_per="received_date"
    )


def run_stream_quarantine(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Validate the recorded sensor messages and return their statuses from both output tables."""
    work_dir = scratch_path(spark, "quarantine")
    table = f"{work_dir}/readings"
    quarantine = f"{work_dir}/rejected"
    checkpoint = f"{work_dir}/checkpoint"
    for source in deliveries(spark, data_dir, "sensor_messages", delivery_size):
        await_queries(
            start_quarantine(
                spark, source, table, quarantine, checkpoint, cadence=BACKLOG
            )
        )
    accepted = (
        valid_readings_table(spark, table).read().withColumn("verdict", F.lit("ok"))
    )
    rejected = quarantine_table(spark, quarantine).read()
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "message_id", "verdict"
    )


def run_stream_land_alerts(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Write the recorded alert messages to the landing table and return its contents."""
    work_dir = scratch_path(spark, "alert-landing")
    table = f"{work_dir}/alerts"
    checkpoint = f"{work_dir}/checkpoint"
    for source in deliveries(spark, data_dir, "alert_messages", delivery_size):
        await_queries(
            start_alert_landing(spark, source, table, checkpoint, cadence=BACKLOG)
        )
    return read_table_at(spark, table, LANDED_ALERTS_SCHEMA)
