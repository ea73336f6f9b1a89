"""Live metric tables: alert rates, distinct alerting cars and drivers, and latest car state.

Each is a streaming aggregation with partial aggregation before the shuffle, so a hot key (a car
or brand) reaches the state store as one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import RULE_FIELDS, STANDARD_RULE, AlertRule
from revwatch.functions.basics import is_true
from revwatch.functions.clock import ntz_to_instant
from revwatch.functions.readings import SENSORS
from revwatch.functions.sketches import distinct_sketch
from revwatch.operators.messages import decode, decode_typed
from revwatch.operators.summary import flatten_window
from revwatch.sources.incremental import KeyedTable
from revwatch.sources.topics import Source
from revwatch.sources.workspace import scratch_path
from revwatch.streaming.replay import deliveries, ordered_deliveries
from revwatch.streaming.runner import BACKLOG, Queries, start_upsert_sink, await_queries
from revwatch.streaming.timeliness import (
    TOLERANCE_SECONDS,
    TimelyMessages,
    first_window_end,
    is_timely,
)

GAUGE_TRIGGER_INTERVAL = "1 minute"

_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"


def alert_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert rate table, with one row per sliding window and brand."""
    schema = f"{_WINDOW_SCHEMA}, brand_name string, num_readings long, num_alerts long, alert_rate double"
    return KeyedTable(spark, path, schema, ["window_start", "brand_name"])


def alerting_cars_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alerting cars table, with one row per ingestion-time window."""
    schema = (
        f"{_WINDOW_SCHEMA}, num_of_rows long, approx_cars long, approx_drivers long"
    )
    return KeyedTable(spark, path, schema, ["window_start"])


def car_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the latest state table, with one row per car."""
    schema = (
        "car_id int, message_id long, event_time timestamp_ntz, speed int, rpm int, gear int, "
        "driver_id string, alerting boolean"
    )
    return KeyedTable(spark, path, schema, ["car_id"])


def start_sliding_alert_rate(
    spark: SparkSession,
    source: Source,
    table: str,
    side_table: str,
    checkpoint: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    window: str = "5 minutes",
    slide: str = "1 minute",
    tolerance_seconds: int = TOLERANCE_SECONDS,
    cadence: str = GAUGE_TRIGGER_INTERVAL,
) -> Queries:
    """Maintain the alert rate of on-time enriched messages per brand and sliding window.

    Messages outside the time tolerance, or too late for any of their windows, go to `side_table`.
    """
    on_time = TimelyMessages(source.stream(spark), side_table, tolerance_seconds)
    rates = (
        on_time.records(["brand_name", *RULE_FIELDS])
        .groupBy(F.window("instant", window, slide), "brand_name")
        .agg(
            F.count("*").alias("num_readings"),
            F.count_if(rule.matches_enriched()).alias("num_alerts"),
        )
        .withColumn("alert_rate", F.col("num_alerts") / F.col("num_readings"))
    )
    target = alert_rate_table(spark, table)
    window_end_fn = first_window_end(window, slide)
    return on_time.launch(
        flatten_window(rates),
        target.upsert,
        checkpoint,
        cadence,
        closing=window_end_fn,
        tables=[target],
    )


def start_alerting_cars(
    spark: SparkSession,
    source: Source,
    table: str,
    checkpoint: str,
    *,
    window: str = "10 minutes",
    cadence: str = GAUGE_TRIGGER_INTERVAL,
) -> Queries:
    """Estimate distinct alerting cars and drivers per window using fixed-size HLL sketches."""
    distinct_counts = (
        decode(source.stream(spark), ["car_id", "driver_id"])
        .withColumn("instant", ntz_to_instant(F.col("received_at")))
        .groupBy(F.window("instant", window))
        .agg(
            F.count("*").alias("num_of_rows"),
            F.hll_sketch_estimate(distinct_sketch("car_id")).alias("approx_cars"),
            F.hll_sketch_estimate(distinct_sketch("driver_id")).alias("approx_drivers"),
        )
    )
    target = alerting_cars_table(spark, table)
    return start_upsert_sink(
        flatten_window(distinct_counts), target, checkpoint, cadence
    )


def start_car_state(
    spark: SparkSession,
    source: Source,
    table: str,
    checkpoint: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    cadence: str = GAUGE_TRIGGER_INTERVAL,
) -> Queries:
    """Upsert each car's latest on-time enriched message by event time, in any arrival order."""
    is_alerting = is_true(rule.matches_enriched()).alias("alerting")
    state = F.struct("event_time", "message_id", *SENSORS, "driver_id", is_alerting)
    latest_state = (
        decode_typed(
            source.stream(spark), ["event_time", "car_id", "driver_id", *RULE_FIELDS]
        )
        .filter(is_timely(tolerance_seconds) & F.col("car_id").isNotNull())
        .groupBy("car_id")
        .agg(F.max(state).alias("state"))
        .select("car_id", "state.*")
    )
    return start_upsert_sink(
        latest_state, car_state_table(spark, table), checkpoint, cadence
    )


def run_stream_sliding_alert_rate(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Return the five-minute sliding alert rate per brand for the recorded enriched messages."""
    work_dir = scratch_path(spark, "alert-rate")
    paths = f"{work_dir}/rates", f"{work_dir}/set-aside", f"{work_dir}/checkpoint"
    for source in ordered_deliveries(
        spark, data_dir, "enriched_messages", delivery_size
    ):
        await_queries(start_sliding_alert_rate(spark, source, *paths, cadence=BACKLOG))
    return alert_rate_table(spark, f"{work_dir}/rates").current()


def run_stream_approx_alerting_cars(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Estimate distinct cars and drivers per ten-minute window of the recorded alerts."""
    work_dir = scratch_path(spark, "alerting-cars")
    table = f"{work_dir}/windows"
    checkpoint = f"{work_dir}/checkpoint"
    for source in deliveries(spark, data_dir, "alert_messages", delivery_size):
        await_queries(
            start_alerting_cars(spark, source, table, checkpoint, cadence=BACKLOG)
        )
    return alerting_cars_table(spark, table).current()


def run_stream_latest_car_state(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Return the latest known state of every car in the recorded enriched messages."""
    work_dir = scratch_path(spark, "car-state")
    table = f"{work_dir}/cars"
    checkpoint = f"{work_dir}/checkpoint"
    for source in deliveries(spark, data_dir, "enriched_messages", delivery_size):
        await_queries(
            start_car_state(spark, source, table, checkpoint, cadence=BACKLOG)
        )
    return car_state_table(spark, table).current()
