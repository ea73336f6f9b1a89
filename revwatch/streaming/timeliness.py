"""Bound device clock skew so that event-time jobs can evict their state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.basics import is_true
from revwatch.functions.clock import ntz_to_instant, seconds_interval
from revwatch.operators.messages import decode_typed
from revwatch.sources.incremental import BatchLog, KeyedTable
from revwatch.sources.workspace import cached
from revwatch.streaming.runner import (
    BatchWriter,
    Queries,
    get_late_event_watermark,
    start_foreach_batch,
)

TOLERANCE_SECONDS = 600

DISORDER_SETTING = "spark.revwatch.disorderSeconds"
DEFAULT_DISORDER_SECONDS = 30

WindowEndFn = Callable[[Column], Column]


def get_allowed_disorder_seconds(spark: SparkSession) -> int:
    """Return the allowed lag between a topic's partitions. It is added to every watermark delay."""
    return int(spark.conf.get(DISORDER_SETTING, str(DEFAULT_DISORDER_SECONDS)))


def is_timely(tolerance_seconds: int) -> Column:
    """Check whether `event_time` is valid and within the tolerance either side of `received_at`."""
    lag = F.col("received_at") - F.col("event_time")
    return is_true(F.abs(lag) <= seconds_interval(tolerance_seconds))


def add_watermark(
    df: DataFrame, instant: Column, delay_seconds: int = 0, name: str = "instant"
) -> DataFrame:
    """Add a watermarked timestamp column for use in windows and joins."""
    delay = f"{delay_seconds + get_allowed_disorder_seconds(df.sparkSession)} seconds"
    return df.withColumn(name, instant).withWatermark(name, delay)


def first_window_end(window: str, slide: str | None = None) -> WindowEndFn:
    """Return a function mapping an instant to its earliest tumbling or sliding window's end."""
    if slide is None:
        return lambda instant: F.window(instant, window)["end"]
    duration = F.expr(f"INTERVAL '{window}'")
    return lambda instant: F.window(instant - duration, slide)["end"] + duration


def rejected_messages_log(spark: SparkSession, path: str) -> BatchLog:
    """Return an event-time job's dead-letter log: raw rejected messages, each with a `reason`.

    An `untimely` message has no plausible event time. An `overtaken` message is timely, but was
    read so late that the job had already evicted the state for it, or for one of its windows.
    """
    schema = "message_id long, received_at timestamp_ntz, payload string, reason string"
    return BatchLog(spark, path, schema)


@dataclass(frozen=True)
class TimelyMessages:
    """Input stream of an event-time job. Rejected messages are logged in `side_table`."""

    messages: DataFrame
    side_table: str
    tolerance_seconds: int = TOLERANCE_SECONDS

    def records(self, fields: Sequence[str]) -> DataFrame:
        """Return the decoded timely messages, with a watermarked `instant` from `event_time`.

        The latest event can be one tolerance ahead of the broker's clock and the next one equally
        far behind it. A watermark delay of twice the tolerance thus drops nothing read in order.
        """
        decoded = decode_typed(self.messages, ["event_time", *fields])
        timely = decoded.filter(is_timely(self.tolerance_seconds))
        return add_watermark(
            timely, ntz_to_instant(F.col("event_time")), 2 * self.tolerance_seconds
        )

    def launch(
        self,
        results: DataFrame,
        batch_writer: BatchWriter,
        checkpoint: str,
        cadence: str,
        *,
        closing: WindowEndFn,
        tables: Sequence[BatchLog | KeyedTable] = (),
        mode: str = "update",
    ) -> Queries:
        """Run `start_foreach_batch` on an aggregation of `records`, and log the rejected messages.

        `closing` returns the watermark at which the state for an instant is evicted. Both outputs
        belong to one query, so they share their micro-batches and their watermark.
        """
        spark = results.sparkSession
        rejected_log = rejected_messages_log(spark, self.side_table)
        is_result = F.col("result").isNotNull()
        is_untimely = ~is_timely(self.tolerance_seconds)
        # Fall back to the epoch because a time window drops rows with a null timestamp.
        instant = F.coalesce(
            ntz_to_instant(F.col("event_time")), F.timestamp_millis(F.lit(0))
        )

        def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
            is_late = closing(instant) <= get_late_event_watermark(
                spark, checkpoint, batch_id
            )
            reason = F.when(is_untimely, "untimely").when(is_late, "overtaken")
            classified = batch_df.withColumn("reason", reason)
            with cached(
                classified.filter(is_result | F.col("reason").isNotNull())
            ) as outputs:
                batch_writer(outputs.filter(is_result).select("result.*"), batch_id)
                rejected_log.append(outputs.filter(~is_result), batch_id)

        combined = results.select(F.struct("*").alias("result")).unionByName(
            decode_typed(self.messages, ["event_time"]), allowMissingColumns=True
        )
        return start_foreach_batch(
            combined, write_outputs, checkpoint, cadence, [*tables, rejected_log], mode
        )
