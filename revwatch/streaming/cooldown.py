"""Throttle the alert stream to at most one notification per car per cooldown period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.clock import SECOND, epoch_micros, from_epoch_micros
from revwatch.operators.joins import lookup_join
from revwatch.operators.messages import decode
from revwatch.operators.throttle import throttled
from revwatch.sources.incremental import BATCH, BatchLog, KeyedTable
from revwatch.sources.topics import Source
from revwatch.sources.workspace import cached, scratch_path
from revwatch.streaming.replay import ordered_deliveries
from revwatch.streaming.runner import (
    BACKLOG,
    Queries,
    start_foreach_batch,
    await_queries,
)

COOLDOWN_SECONDS = 60


def notification_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the table of notifications, each with the count of alerts suppressed since the last."""
    schema = "message_id long, car_id int, notified_at timestamp_ntz, held_back long"
    return BatchLog(spark, path, schema)


def _aggregate_alerts_by_time(
    alerts: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return one row per car and timestamp, with its alert count and lowest `message_id`.

    Each car's period in `previous_state` is included as one row representing the alerts already
    counted in it. Out-of-order alerts from before that period's start are also assigned to it.
    """
    period_starts = previous_state.select(
        "car_id", F.col("time_us").alias("open_since")
    )
    new_alerts = lookup_join(alerts, period_starts, ["car_id"]).select(
        "car_id",
        F.greatest("time_us", "open_since").alias("time_us"),
        "message_id",
        F.lit(1).alias("alerts"),
    )
    # Only state rows have a batch ID. Their notification was already sent, so message_id is null.
    return (
        new_alerts.unionByName(previous_state, allowMissingColumns=True)
        .groupBy("car_id", "time_us")
        .agg(
            F.when(F.count(BATCH) == 0, F.min("message_id")).alias("message_id"),
            F.sum("alerts").alias("alerts"),
        )
    )


def _aggregate_cooldown_periods(throttled_alerts: DataFrame) -> DataFrame:
    """Aggregate throttled alerts into one row per car and cooldown period."""
    car_window = Window.partitionBy("car_id").orderBy("time_us")
    return (
        throttled_alerts.groupBy("car_id", "passed_us")
        .agg(
            F.min_by("message_id", "time_us").alias("message_id"),
            F.sum("alerts").alias("alerts"),
        )
        .withColumnRenamed("passed_us", "time_us")
        .withColumns(
            {
                "notified_at": from_epoch_micros(F.col("time_us")),
                "held_back": F.lag("alerts", default=1).over(car_window) - 1,
                "is_latest": F.lead("time_us").over(car_window).isNull(),
            }
        )
    )


def start_alert_cooldown(
    spark: SparkSession,
    source: Source,
    table: str,
    checkpoint: str,
    *,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    cadence: str = "10 seconds",
) -> Queries:
    """Emit a notification for each alert outside its car's cooldown, and count suppressed alerts.

    State is a table of each car's latest period. A per-key stateful function would process all
    alerts for a hot key in one task; here they are first reduced to one row per period.
    """
    notifications = notification_table(spark, table)
    schema = "car_id int, time_us long, alerts long"
    state_table = KeyedTable(spark, f"{checkpoint}/latest-periods", schema, ["car_id"])
    cooldown_us = cooldown_seconds * SECOND

    def write_notifications(alerts: DataFrame, batch_id: int) -> None:
        car_ids = alerts.select("car_id").distinct()
        with (
            cached(alerts),
            cached(
                state_table.read(before=batch_id).join(car_ids, "car_id", "left_semi")
            ) as state,
            throttled(
                _aggregate_alerts_by_time(alerts, state), cooldown_us
            ) as throttled_alerts,
            cached(_aggregate_cooldown_periods(throttled_alerts)) as periods,
        ):
            notifications.append(
                periods.filter(F.col("message_id").isNotNull()), batch_id
            )
            state_table.upsert(periods.filter("is_latest"), batch_id)

    alerts = (
        decode(source.stream(spark), ["car_id"])
        .filter(F.col("car_id").isNotNull())
        .select(
            "car_id", "message_id", epoch_micros(F.col("received_at")).alias("time_us")
        )
    )
    return start_foreach_batch(
        alerts,
        write_notifications,
        f"{checkpoint}/query",
        cadence,
        [notifications, state_table],
    )


def run_stream_alert_cooldown(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Replay the recorded alerts and return at most one notification per car per minute."""
    work_dir = scratch_path(spark, "cooldown")
    table = f"{work_dir}/notifications"
    checkpoint = f"{work_dir}/checkpoint"
    for source in ordered_deliveries(spark, data_dir, "alert_messages", delivery_size):
        await_queries(
            start_alert_cooldown(spark, source, table, checkpoint, cadence=BACKLOG)
        )
    return notification_table(spark, table).read().drop(BATCH)
