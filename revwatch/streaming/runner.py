"""Start streaming queries with a checkpoint and a trigger, and await their termination."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revwatch.session import (
    SHUFFLE_PARTITIONS,
    runs_locally,
    setting,
    shuffle_partitions,
)
from revwatch.sources import files
from revwatch.sources.incremental import BatchLog, KeyedTable
from revwatch.sources.topics import Topic

# A cadence is a trigger interval, such as "1 minute", or one of these constants.
CONTINUOUS = "0 seconds"  # start each micro-batch as soon as the previous one finishes
BACKLOG = "backlog"  # process all available data, then stop

Queries = list[StreamingQuery]
BatchWriter = Callable[[DataFrame, int], object]


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, cadence: str
) -> Queries:
    trigger = (
        {"availableNow": True} if cadence == BACKLOG else {"processingTime": cadence}
    )
    n_partitions = shuffle_partitions(spark)
    if runs_locally(spark):
        # Each state partition writes files in every micro-batch; one per core is enough locally.
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    with setting(spark, SHUFFLE_PARTITIONS, str(n_partitions)):
        return [
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        ]


def start_topic_sink(
    messages: DataFrame, sink: Topic, checkpoint: str, cadence: str
) -> Queries:
    """Write an append-only stream of payloads to a topic."""
    return _start_query(
        messages.sparkSession, sink.writer(messages), checkpoint, cadence
    )


def start_table_sink(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    cadence: str,
    folder_per: str | None = None,
) -> Queries:
    """Append a stream to a Parquet table exactly once, optionally partitioned by `folder_per`."""
    writer = stream.writeStream.format("parquet").option("path", table)
    writer = writer.partitionBy(folder_per) if folder_per else writer
    return _start_query(stream.sparkSession, writer, checkpoint, cadence)


def start_foreach_batch(
    stream: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    cadence: str,
    tables: Sequence[BatchLog | KeyedTable] = (),
    mode: str = "update",
) -> Queries:
    """Call `batch_writer` with each micro-batch's new or updated rows and its batch id.

    Raises `ValueError` if the checkpoint is new but any of `tables` already holds batches: batch
    ids would restart from zero, so new batches would be mistaken for replays.
    """
    if not files.list_names(stream.sparkSession, f"{checkpoint}/offsets"):
        for table in tables:
            if table.latest() >= 0:
                raise ValueError(
                    f"{table.path} was not written with the checkpoint {checkpoint}"
                )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if tables and all(table.has(batch_id) for table in tables):
            materialize_batch(batch_df)
        else:
            batch_writer(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, cadence)


def start_upsert_sink(
    changes: DataFrame, table: KeyedTable, checkpoint: str, cadence: str
) -> Queries:
    """Upsert the latest values of a streaming aggregation into a table."""
    return start_foreach_batch(changes, table.upsert, checkpoint, cadence, [table])


def publish_batch(messages: DataFrame, batch_id: int, sink: Topic) -> None:
    """Publish a micro-batch with an idempotency key that is stable across replays."""
    query_id = messages.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if not sink.publish(messages, once=f"{query_id}-{batch_id}"):
        materialize_batch(messages)


def materialize_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already stored, so that its state is updated."""
    batch_df.write.format("noop").mode("overwrite").save()


def has_committed_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Check whether the query with this checkpoint has committed a micro-batch."""
    return bool(files.list_names(spark, f"{checkpoint}/commits"))


def get_late_event_watermark(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> Column:
    """Return a micro-batch's cutoff for late rows, which is the previous batch's watermark.

    It is read from the checkpoint because a query's progress reports don't survive a restart.
    """
    if batch_id == 0:
        return F.timestamp_millis(F.lit(0))
    _, metadata, *_ = files.read_bytes(
        spark, f"{checkpoint}/offsets/{batch_id - 1}"
    ).splitlines()
    return F.timestamp_millis(F.lit(json.loads(metadata)["batchWatermarkMs"]))


def await_queries(queries: Queries) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
