"""Replay recorded topics to a streaming job in incremental chunks, called deliveries.

Each function yields the source once per delivery, with more messages available each time. The
caller runs its job after each delivery, resuming from the same checkpoint.

A recording's files are unordered. For jobs that depend on arrival order, a large recording is first
range-partitioned by `received_at` into deliveries, which are then moved into the source directory
one at a time.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.clock import epoch_micros
from revwatch.sources import files
from revwatch.sources.topics import Recording, recording
from revwatch.sources.workspace import scratch_path

# The default size of a micro-batch.
BYTES_PER_CORE = 128 << 20
MESSAGES_PER_CORE = 500_000

_FEW_DELIVERIES = 8


def deliveries(
    spark: SparkSession, data_dir: str, topic: str, size: int | None = None
) -> Iterator[Recording]:
    """Return deliveries for order-independent jobs. Without `size`, read the recording in place."""
    if size:
        return ordered_deliveries(spark, data_dir, topic, size)
    batch_bytes = BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return iter([recording(data_dir, topic, maxBytesPerTrigger=str(batch_bytes))])


def ordered_deliveries(
    spark: SparkSession, data_dir: str, topic: str, size: int | None = None
) -> Iterator[Recording]:
    """Return deliveries of about `size` messages each, in arrival order."""
    return (source for (source,) in aligned_deliveries(spark, data_dir, [topic], size))


def aligned_deliveries(
    spark: SparkSession, data_dir: str, topics: Sequence[str], size: int | None = None
) -> Iterator[tuple[Recording, ...]]:
    """Like `ordered_deliveries`, but split several topics at the same time boundaries."""
    size = size or MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
    recordings = [recording(data_dir, topic) for topic in topics]
    arrivals = reduce(
        DataFrame.union, (_with_arrival(source.read(spark)) for source in recordings)
    )
    n_parts = math.ceil(arrivals.count() / size)
    quantiles = [part / n_parts for part in range(1, n_parts)]
    boundaries = (
        sorted(set(arrivals.approxQuantile("arrival", quantiles, 0.05 / n_parts)))
        if quantiles
        else []
    )
    return zip(
        *(split_deliveries_at(spark, source, boundaries) for source in recordings)
    )


def split_deliveries_at(
    spark: SparkSession, source: Recording, boundaries: Sequence[float]
) -> Iterator[Recording]:
    """Yield `len(boundaries) + 1` deliveries, starting a new one at each boundary.

    Boundaries are arrival times in epoch microseconds, in ascending order.
    """
    if not boundaries:
        yield source
        return
    work_dir = scratch_path(spark, "replay")
    splits = [-math.inf, *boundaries, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="arrival", outputCol="delivery")
    bucketed = bucketizer.transform(_with_arrival(source.read(spark)))
    bucketed = bucketed.withColumn("delivery", F.col("delivery").cast("int")).drop(
        "arrival"
    )
    if len(boundaries) > _FEW_DELIVERIES:
        # Avoid small files: write at most one per delivery and core, not one per delivery and task.
        salt = F.pmod(
            F.xxhash64("message_id"), F.lit(spark.sparkContext.defaultParallelism)
        )
        bucketed = bucketed.repartition("delivery", salt)
    bucketed.write.partitionBy("delivery").parquet(f"{work_dir}/waiting")
    files.make_folder(spark, f"{work_dir}/delivered")
    for delivery in range(len(boundaries) + 1):
        staging_path = f"{work_dir}/waiting/delivery={delivery}"
        if files.exists(spark, staging_path):
            files.move(spark, staging_path, f"{work_dir}/delivered/{delivery}")
        yield Recording(f"{work_dir}/delivered")


def _with_arrival(messages: DataFrame) -> DataFrame:
    return messages.withColumn("arrival", epoch_micros(F.col("received_at")))
