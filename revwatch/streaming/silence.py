"""Detect when a car stops reporting and when it resumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to
from revwatch.functions.clock import SECOND, epoch_micros, from_epoch_micros
from revwatch.operators.messages import decode
from revwatch.sources.incremental import KeyedTable
from revwatch.sources.topics import Source
from revwatch.sources.workspace import cached, scratch_path
from revwatch.streaming.replay import ordered_deliveries
from revwatch.streaming.runner import (
    BACKLOG,
    Queries,
    start_foreach_batch,
    await_queries,
)

SILENCE_SECONDS = 300


def silence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table with one row per silence. `heard_again` is null while it is ongoing."""
    schema = "car_id int, last_heard timestamp_ntz, heard_again timestamp_ntz"
    return KeyedTable(spark, path, schema, ["car_id", "last_heard"])


def _aggregate_activity_periods(messages: DataFrame, timeout_us: int) -> DataFrame:
    """Return each car's `first` and `last` arrival per time bucket too short to hold a silence."""
    arrival_us = epoch_micros(F.col("received_at"))
    return (
        decode(messages, ["car_id"])
        .groupBy("car_id", floor_to(arrival_us, timeout_us))
        .agg(F.min(arrival_us).alias("first"), F.max(arrival_us).alias("last"))
        .select("car_id", "first", "last")
    )


def _detect_silences(
    activity: DataFrame, state: DataFrame, now: int, timeout_us: int
) -> DataFrame:
    """Order each car's last-seen state and new activity, and flag rows followed by a silence.

    Cars in `state` are included only if they have new activity or have just timed out.
    """
    newly_overdue = ~F.col("recorded") & (now - F.col("last") > timeout_us)
    active_cars = state.filter(~newly_overdue).join(activity, "car_id", "left_semi")
    timeline = (
        state.filter(newly_overdue)
        .unionByName(active_cars)
        .unionByName(
            activity.filter(F.col("car_id").isNotNull()), allowMissingColumns=True
        )
    )
    car_window = Window.partitionBy("car_id").orderBy(F.asc_nulls_first("first"))
    exceeds_timeout = F.coalesce("next", F.lit(now)) - F.col("last") > timeout_us
    return timeline.withColumns(
        {
            "next": F.lead("first").over(car_window),
            "last": F.max("last").over(car_window),
        }
    ).withColumn("recorded", F.coalesce("recorded", F.lit(False)) | exceeds_timeout)


def start_silence_watch(
    spark: SparkSession,
    source: Source,
    table: str,
    checkpoint: str,
    *,
    silence_seconds: int = SILENCE_SECONDS,
    cadence: str = "1 minute",
) -> Queries:
    """Record each silence once it exceeds `silence_seconds`, and close it when the car resumes.

    The job uses stream time: the latest `received_at` of any message. Each micro-batch is
    pre-aggregated to a few rows per car before it is joined with the state table, which holds each
    car's last-seen time.
    """
    timeout_us = silence_seconds * SECOND
    silences = silence_table(spark, table)
    schema = "car_id int, last long, recorded boolean"
    state_table = KeyedTable(spark, f"{checkpoint}/last-heard", schema, ["car_id"])

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_activity_periods(messages, timeout_us)) as activity:
            now = activity.agg(F.max("last")).first()[0]
            if now is None:
                return
            with cached(
                _detect_silences(
                    activity, state_table.read(before=batch_id), now, timeout_us
                )
            ) as timeline:
                updates = timeline.filter("recorded").select(
                    "car_id",
                    from_epoch_micros(F.col("last")).alias("last_heard"),
                    from_epoch_micros(F.col("next")).alias("heard_again"),
                )
                silences.upsert(updates, batch_id)
                state_table.upsert(timeline.filter(F.col("next").isNull()), batch_id)

    tables = [silences, state_table]
    return start_foreach_batch(
        source.stream(spark), process_batch, f"{checkpoint}/query", cadence, tables
    )


def run_stream_car_silence(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Find every silence of more than five minutes in the recorded sensor messages."""
    work_dir = scratch_path(spark, "silence")
    table = f"{work_dir}/silences"
    checkpoint = f"{work_dir}/checkpoint"
    for source in ordered_deliveries(spark, data_dir, "sensor_messages", delivery_size):
        await_queries(
            start_silence_watch(spark, source, table, checkpoint, cadence=BACKLOG)
        )
    return silence_table(spark, table).current()
