"""Generate continuous synthetic load for the sensor topic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.clock import EPOCH
from revwatch.operators.messages import READING_FIELDS, encode
from revwatch.plans.fleet.generation import (
    DEFAULT_SEED,
    READING_PERIOD_SECONDS,
    devices,
    generate_readings,
)
from revwatch.sources.topics import Topic
from revwatch.sources.workspace import materialize
from revwatch.streaming.runner import Queries, start_foreach_batch, publish_batch


def start_generation(
    spark: SparkSession,
    cars: str,
    sink: Topic,
    checkpoint: str,
    *,
    start: datetime | None = None,
    period_seconds: float = READING_PERIOD_SECONDS,
    seed: int = DEFAULT_SEED,
    cadence: str | None = None,
) -> Queries:
    """Publish one random reading per row of the table at `cars` every period, until stopped.

    Each micro-batch is one tick and matches the batch generator's readings for that tick. A
    restarted job resumes at the next tick. `start` defaults to the job's original start time,
    which is stored in the checkpoint. Ticks are emitted in real time unless `cadence` is set.
    """
    devices_df = materialize(devices(spark.read.parquet(cars)))
    now_ms = int(datetime.now(UTC).timestamp() * 1000)
    ticks = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1, startTimestamp=now_ms, advanceMillisPerBatch=0
    )

    def publish_readings(tick_df: DataFrame, batch_id: int) -> None:
        tick_index, original_start_us = tick_df.select(
            "value", F.unix_micros("timestamp")
        ).first()
        start_time = start or EPOCH + timedelta(microseconds=original_start_us)
        tick_range = range(tick_index, tick_index + 1)
        readings = generate_readings(
            devices_df, tick_range, start_time, period_seconds, seed
        )
        publish_batch(encode(readings, READING_FIELDS), batch_id, sink)

    default_cadence = f"{round(period_seconds * 1000)} milliseconds"
    return start_foreach_batch(
        ticks, publish_readings, checkpoint, cadence or default_cadence
    )
