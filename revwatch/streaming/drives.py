"""Group the live sensor stream into drives using session windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.clock import seconds_interval
from revwatch.plans.driving.stretches import DRIVE_GAP_SECONDS
from revwatch.session import setting
from revwatch.sources.incremental import BATCH, BatchLog
from revwatch.sources.topics import Source
from revwatch.sources.workspace import scratch_path
from revwatch.streaming.replay import ordered_deliveries
from revwatch.streaming.runner import (
    BACKLOG,
    Queries,
    has_committed_batch,
    await_queries,
)
from revwatch.streaming.timeliness import TOLERANCE_SECONDS, TimelyMessages

DRIVES_SCHEMA = (
    "car_id int, drive_start timestamp_ntz, drive_end timestamp_ntz, num_messages long, "
    "maximum_speed int, maximum_rpm int"
)

# Merge each task's readings into sessions before the shuffle to limit skew from high-volume cars.
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def drive_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the drive table, with one row per completed drive."""
    return BatchLog(spark, path, DRIVES_SCHEMA)


def start_drives(
    spark: SparkSession,
    source: Source,
    table: str,
    side_table: str,
    checkpoint: str,
    *,
    gap_seconds: int = DRIVE_GAP_SECONDS,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    cadence: str = "1 minute",
) -> Queries:
    """Append each drive to a table once no on-time message can extend it or merge it with another.

    Messages outside the time tolerance or behind the watermark go to `side_table`. A message behind
    the watermark may still be counted if it is read together with a later one from the same drive.
    """
    on_time = TimelyMessages(source.stream(spark), side_table, tolerance_seconds)
    completed_drives = (
        on_time.records(["car_id", "speed", "rpm"])
        .filter(F.col("car_id").isNotNull())
        .groupBy("car_id", F.session_window("instant", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("drive_start"),
            F.max("event_time").alias("drive_end"),
            F.count("*").alias("num_messages"),
            F.max("speed").alias("maximum_speed"),
            F.max("rpm").alias("maximum_rpm"),
        )
        .drop("session_window")
    )

    def get_session_end(event_time: Column) -> Column:
        return event_time + seconds_interval(gap_seconds)

    drives = drive_table(spark, table)
    options = {"closing": get_session_end, "tables": [drives], "mode": "append"}
    with setting(spark, _MERGE_BEFORE_SHUFFLE, "true"):
        return on_time.launch(
            completed_drives, drives.append, checkpoint, cadence, **options
        )


def read_all_drives(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Return a stopped job's completed drives plus the partial results of its open drives.

    Open drives are read from the state store without modifying it, so the job can resume later.
    """
    completed_drives = drive_table(spark, table).read().drop(BATCH)
    if not has_committed_batch(spark, checkpoint):
        return completed_drives
    state = spark.read.format("statestore").load(checkpoint)
    # A state row holds the grouping columns followed by the aggregates, in order but unnamed.
    open_drives = state.select(F.inline(F.array("value"))).drop("session_window")
    column_types = [
        [dtype for _, dtype in df.dtypes] for df in (open_drives, completed_drives)
    ]
    if open_drives.columns[0] != "car_id" or column_types[0] != column_types[1]:
        raise ValueError(
            f"{checkpoint} holds no drives in the known layout: {open_drives.dtypes}"
        )
    return completed_drives.union(open_drives)


def run_stream_drives(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Group the recorded sensor messages into drives, including those still open at the end."""
    work_dir = scratch_path(spark, "drives")
    table = f"{work_dir}/drives"
    side_table = f"{work_dir}/set-aside"
    checkpoint = f"{work_dir}/checkpoint"
    for source in ordered_deliveries(spark, data_dir, "sensor_messages", delivery_size):
        await_queries(
            start_drives(spark, source, table, side_table, checkpoint, cadence=BACKLOG)
        )
    return read_all_drives(spark, table, checkpoint)
