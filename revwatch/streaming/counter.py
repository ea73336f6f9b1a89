"""Streaming counter job that maintains a table of windowed alert summaries."""

from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.clock import ntz_to_instant, micros_of
from revwatch.functions.readings import SENSORS
from revwatch.operators.messages import decode, decode_typed
from revwatch.operators.summary import (
    COUNTED_COLORS,
    SUMMARY_WINDOW,
    grand_total,
    summarize_alerts,
    summary_schema,
)
from revwatch.sources.incremental import BATCH, KeyedTable
from revwatch.sources.topics import Source, recording
from revwatch.sources.workspace import cached, scratch_path
from revwatch.streaming.replay import (
    deliveries,
    split_deliveries_at,
    ordered_deliveries,
)
from revwatch.streaming.runner import (
    BACKLOG,
    Queries,
    start_foreach_batch,
    start_upsert_sink,
    await_queries,
)
from revwatch.streaming.timeliness import (
    TOLERANCE_SECONDS,
    TimelyMessages,
    first_window_end,
    add_watermark,
)

COUNTER_TRIGGER_INTERVAL = "1 minute"
DELIVERY_BOUNDARIES = (datetime(2024, 3, 1, 23, 0, 30), datetime(2024, 3, 2, 0, 55, 30))

_COUNTED_FIELDS = ("color_name", *SENSORS)


class Clock(StrEnum):
    """The timestamp used to assign a message to a window."""

    WALL = "wall"  # Processing time: one timestamp per micro-batch
    RECEIVED = "received"  # Broker ingestion time
    EVENT = "event"  # Event time; messages with an unparseable timestamp are excluded


def summary_table(
    spark: SparkSession,
    path: str,
    colors: Sequence[str] = COUNTED_COLORS,
    keep_log: bool = False,
) -> KeyedTable:
    """Return the counter's output table, with one row per window."""
    return KeyedTable(
        spark, path, summary_schema(colors), ["window_start"], keep_log=keep_log
    )


def print_windows(windows: DataFrame) -> None:
    """Print all rows ordered by window start, fetching one partition at a time."""
    widths = [
        max(len(name), 19 if "timestamp" in dtype else 0)
        for name, dtype in windows.dtypes
    ]

    def format_row(values: Sequence) -> str:
        cells = ("NULL" if value is None else str(value) for value in values)
        return "|" + "|".join(map(str.ljust, cells, widths)) + "|"

    for index, row in enumerate(windows.orderBy("window_start").toLocalIterator()):
        if index == 0:
            print(format_row(windows.columns))
        print(format_row(row))


def decode_with_timestamp(messages: DataFrame, clock: Clock) -> DataFrame:
    """Decode alert messages and add an `instant` column with the timestamp selected by `clock`.

    Processing time is monotonic, so a watermark evicts its old windows. With ingestion or event
    time, any window can still be updated, so each retains one small row of state.
    """
    if clock == Clock.WALL:
        return add_watermark(decode(messages, _COUNTED_FIELDS), F.current_timestamp())
    if clock == Clock.RECEIVED:
        alerts = decode(messages, _COUNTED_FIELDS)
        return alerts.withColumn("instant", ntz_to_instant(F.col("received_at")))
    alerts = decode_typed(messages, ["event_time", *_COUNTED_FIELDS])
    return alerts.withColumn("instant", ntz_to_instant(F.col("event_time")))


def start_counter(
    spark: SparkSession,
    source: Source,
    table: str,
    checkpoint: str,
    *,
    clock: Clock = Clock.WALL,
    window: str = SUMMARY_WINDOW,
    colors: Sequence[str] = COUNTED_COLORS,
    console: bool = True,
    keep_log: bool = False,
    cadence: str = COUNTER_TRIGGER_INTERVAL,
) -> Queries:
    """Aggregate alerts per window, then upsert and optionally print each trigger's updates.

    With `keep_log`, the table also keeps a changelog of every emitted row.
    """
    summary = summary_table(spark, table, colors, keep_log)
    updates = summarize_alerts(
        decode_with_timestamp(source.stream(spark), clock), "instant", window, colors
    )
    if not console:
        return start_upsert_sink(updates, summary, checkpoint, cadence)

    def upsert_and_print(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            summary.upsert(batch_df, batch_id)
            print_windows(batch_df)

    return start_foreach_batch(
        updates, upsert_and_print, checkpoint, cadence, [summary]
    )


def start_event_time_summary(
    spark: SparkSession,
    source: Source,
    table: str,
    side_table: str,
    checkpoint: str,
    *,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    window: str = SUMMARY_WINDOW,
    colors: Sequence[str] = COUNTED_COLORS,
    cadence: str = COUNTER_TRIGGER_INTERVAL,
) -> Queries:
    """Aggregate on-time alerts in watermarked event-time windows; send the rest to `side_table`."""
    on_time = TimelyMessages(source.stream(spark), side_table, tolerance_seconds)
    updates = summarize_alerts(
        on_time.records(_COUNTED_FIELDS), "instant", window, colors
    )
    summary = summary_table(spark, table, colors)
    window_end_fn = first_window_end(window)
    return on_time.launch(
        updates,
        summary.upsert,
        checkpoint,
        cadence,
        closing=window_end_fn,
        tables=[summary],
    )


def _count_backlog(
    spark: SparkSession,
    source: Source,
    work_dir: str,
    clock: Clock,
    keep_log: bool = False,
) -> None:
    paths = f"{work_dir}/summary", f"{work_dir}/checkpoint"
    options = {"clock": clock, "console": clock == Clock.WALL, "keep_log": keep_log}
    await_queries(start_counter(spark, source, *paths, **options, cadence=BACKLOG))


def run_stream_alert_counter(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Count recorded alerts per minute of ingestion time and return each window's final values."""
    work_dir = scratch_path(spark, "counter")
    for source in deliveries(spark, data_dir, "alert_messages", delivery_size):
        _count_backlog(spark, source, work_dir, Clock.RECEIVED)
    return summary_table(spark, f"{work_dir}/summary").current()


def run_stream_alert_counter_live(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Count recorded alerts by processing time, print the updates and return the grand total."""
    work_dir = scratch_path(spark, "live-counter")
    for source in deliveries(spark, data_dir, "alert_messages", delivery_size):
        _count_backlog(spark, source, work_dir, Clock.WALL)
    return grand_total(summary_table(spark, f"{work_dir}/summary").current())


def run_stream_counter_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    boundaries: Sequence[datetime] = DELIVERY_BOUNDARIES,
) -> DataFrame:
    """Restart the counter at each ingestion-time boundary and return the updates per delivery."""
    work_dir = scratch_path(spark, "counter-updates")
    changelog = summary_table(spark, f"{work_dir}/summary").changes
    alerts = recording(data_dir, "alert_messages")
    emitted = []
    for delivery, source in enumerate(
        split_deliveries_at(spark, alerts, [*map(micros_of, boundaries)]), 1
    ):
        previous_batch_id = changelog.latest()
        _count_backlog(spark, source, work_dir, Clock.EVENT, keep_log=True)
        updates = changelog.read(changelog.batches(after=previous_batch_id)).drop(BATCH)
        emitted.append(updates.select(F.lit(delivery).alias("delivery"), "*"))
    return reduce(DataFrame.unionByName, emitted)


def run_stream_event_time_summary(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Aggregate the recorded on-time alerts into one-minute event-time windows."""
    work_dir = scratch_path(spark, "event-time-summary")
    paths = f"{work_dir}/summary", f"{work_dir}/set-aside", f"{work_dir}/checkpoint"
    for source in ordered_deliveries(spark, data_dir, "alert_messages", delivery_size):
        await_queries(start_event_time_summary(spark, source, *paths, cadence=BACKLOG))
    return summary_table(spark, f"{work_dir}/summary").current()
