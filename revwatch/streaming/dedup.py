"""Deduplicate redelivered alerts in the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.readings import has_event_id
from revwatch.operators.messages import ENRICHED_FIELDS, payload_fields
from revwatch.sources.topics import MessageFolder, Source, Topic
from revwatch.sources.workspace import scratch_path
from revwatch.streaming.replay import ordered_deliveries
from revwatch.streaming.runner import (
    BACKLOG,
    CONTINUOUS,
    Queries,
    publish_batch,
    await_queries,
)
from revwatch.streaming.timeliness import TOLERANCE_SECONDS, TimelyMessages

_DEDUPLICATED_READING_SCHEMA = (
    "message_id long, event_id string, event_time string, car_id int, "
    "speed int, rpm int, gear int, received_at string"
)
_TIME_COLUMNS = ("event_time", "received_at")


def deduplicate_by_first_arrival(on_time_records: DataFrame) -> DataFrame:
    """Keep the first on-time record to arrive for each event ID and time. Requires update mode.

    `dropDuplicates` would keep an arbitrary row within a micro-batch and send all duplicates to
    one task. An aggregation keeps the earliest and combines duplicates before the shuffle. A group
    is new when all its rows share one micro-batch timestamp, which is stable across batch replays.
    """
    value_fields = [name for name in ENRICHED_FIELDS if name != "event_id"]
    return (
        on_time_records.withColumn("processed_at", F.current_timestamp())
        .groupBy(
            "event_id",
            "instant",
            F.when(~has_event_id(), F.col("message_id")).alias("alone"),
        )
        .agg(
            F.min(F.struct("received_at", "message_id", *value_fields)).alias("first"),
            (F.min("processed_at") == F.max("processed_at")).alias("is_new"),
        )
        .filter("is_new")
        .select("event_id", "first.*")
    )


def start_alert_dedup(
    spark: SparkSession,
    source: Source,
    sink: Topic,
    side_table: str,
    checkpoint: str,
    *,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    cadence: str = CONTINUOUS,
) -> Queries:
    """Deduplicate on-time alerts and publish them to `sink`.

    Messages outside the time tolerance or behind the watermark go to `side_table`. Output messages
    are standard alerts plus their original `message_id` and `received_at`. An event ID is evicted
    from state once no on-time message can duplicate it.
    """
    on_time = TimelyMessages(source.stream(spark), side_table, tolerance_seconds)
    fields = [name for name in ENRICHED_FIELDS if name != "event_time"]
    deduplicated = (
        deduplicate_by_first_arrival(on_time.records(fields))
        .withColumns({name: F.col(name).cast("string") for name in _TIME_COLUMNS})
        .select(
            F.to_json(F.struct(*ENRICHED_FIELDS, "message_id", "received_at")).alias(
                "payload"
            )
        )
    )

    def publish_alerts(batch_df: DataFrame, batch_id: int) -> None:
        publish_batch(batch_df, batch_id, sink)

    return on_time.launch(
        deduplicated,
        publish_alerts,
        checkpoint,
        cadence,
        closing=lambda event_time: event_time,
    )


def run_stream_dedup_alerts(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Deduplicate the recorded alerts and return the published readings."""
    work_dir = scratch_path(spark, "alert-dedup")
    sink = MessageFolder(f"{work_dir}/alerts")
    paths = (f"{work_dir}/set-aside", f"{work_dir}/checkpoint")
    for source in ordered_deliveries(spark, data_dir, "alert_messages", delivery_size):
        await_queries(start_alert_dedup(spark, source, sink, *paths, cadence=BACKLOG))
    deduplicated = sink.read(spark).select(payload_fields(_DEDUPLICATED_READING_SCHEMA))
    return deduplicated.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in _TIME_COLUMNS}
    )
