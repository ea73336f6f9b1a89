"""Time-ordered operations per car that never shuffle all of a car's readings to one task.

One car id can hold a third of all readings, so no window here is partitioned by car alone. Data is
partitioned by car and time bucket. A track has at most one reading per microsecond, so the bucket
width bounds the partition size regardless of table size.

All functions expect `car_id` and `time_us`, the time in microseconds since the Unix epoch.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to
from revwatch.functions.clock import MINUTE, SECOND, epoch_micros, from_epoch_micros
from revwatch.functions.measures import Measure
from revwatch.functions.readings import SENSORS
from revwatch.session import shuffle_partitions

MAX_SLICE_WIDTH = 2 * MINUTE
MIN_SLICE_WIDTH = 20 * SECOND

# For a hot-key car at peak traffic, the widest bucket holds about 1/N of a week's rows.
_PARTITIONS_FOR_MAX_SLICE_WIDTH = 250

# A partition is skewed if its row count exceeds this multiple of the mean.
_SKEW_FACTOR = 1.25
# Roughly 1 MB of shuffled readings, matching Spark's own minimum partition size.
_MIN_ROWS_PER_TASK = 25_000


def get_time_bucket_width(spark: SparkSession) -> int:
    """Return a width that trades fewer overlap rows (wide) against balanced partitions (narrow)."""
    balanced_width = (
        MAX_SLICE_WIDTH * _PARTITIONS_FOR_MAX_SLICE_WIDTH // shuffle_partitions(spark)
    )
    return min(max(balanced_width, MIN_SLICE_WIDTH), MAX_SLICE_WIDTH)


def filter_trackable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `car_id` and `event_time`, and add `time_us`."""
    trackable = readings.filter(
        F.col("car_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return trackable.withColumn("time_us", epoch_micros(F.col("event_time")))


def split_skewed_readings(
    readings: DataFrame, width: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split trackable readings by skew ahead of a shuffle by car and time bucket of `width`.

    Returns the balanced readings, the skewed readings, and a task count for the shuffle. Skewed
    readings, such as a burst of duplicates, would overload their partitions, so pre-aggregate them.
    A car's time bucket is never split. This call eagerly scans car ids and times, and collects one
    count per partition.
    """
    num_partitions = shuffle_partitions(readings.sparkSession)
    bucket_start = F.window("event_time", f"{width} microseconds")["start"]
    partition_id = F.pmod(F.hash("car_id", bucket_start), F.lit(num_partitions))
    df = filter_trackable_readings(readings).withColumn("_partition", partition_id)
    sizes = dict(df.groupBy("_partition").count().collect())
    total_rows = sum(sizes.values())
    threshold = max(_SKEW_FACTOR * total_rows / num_partitions, _MIN_ROWS_PER_TASK)
    is_skewed = F.col("_partition").isin(
        [index for index, size in sizes.items() if size > threshold]
    )
    # Spark would size tasks by compressed bytes, and a car's co-located readings compress well.
    # Tasks also sort the duplicates they later drop, so more tasks are needed to keep each small.
    tasks = min(2 * num_partitions, total_rows // _MIN_ROWS_PER_TASK + 1)
    return (
        df.filter(~is_skewed).drop("_partition"),
        df.filter(is_skewed).drop("_partition"),
        tasks,
    )


def tracks(
    readings: DataFrame, period: Column | None = None, tasks: int | None = None
) -> DataFrame:
    """Deduplicate readings by car and `event_time`, keeping the lowest `reading_id`.

    By default this uses a hash aggregate, which collapses bursts of duplicates before the shuffle.

    With `period`, such as a reading's minute, the result keeps all columns, is partitioned by car
    and period, and is sorted by time. Later operations per car and period need no further shuffle.
    Duplicates are dropped only after the shuffle, so use `split_skewed_readings` first to separate
    skewed readings and choose `tasks`.
    """
    if period is not None:
        return _deduplicate_readings(filter_trackable_readings(readings), period, tasks)
    sensor_aggs = [F.min_by(sensor, "reading_id").alias(sensor) for sensor in SENSORS]
    return (
        filter_trackable_readings(readings)
        .groupBy("car_id", "time_us")
        .agg(F.min("reading_id").alias("reading_id"), *sensor_aggs)
        .withColumn("event_time", from_epoch_micros(F.col("time_us")))
    )


def _deduplicate_readings(
    readings: DataFrame, period: Column, tasks: int | None
) -> DataFrame:
    deduped = _deduplicate_and_sort(
        readings, [F.asc_nulls_last("reading_id")], ["car_id", period], tasks
    )
    # Match `min_by` in the aggregate path: null the sensor values when `reading_id` is null.
    has_id = F.col("reading_id").isNotNull()
    return deduped.withColumns(
        {sensor: F.when(has_id, F.col(sensor)) for sensor in SENSORS}
    )


def deduplicate_by_time(
    df: DataFrame,
    order_by: Sequence[Column],
    keys: Sequence[Column | str] = ("car_id",),
) -> DataFrame:
    """Deduplicate by `keys` and `time_us`, keeping the first row according to `order_by`."""
    rank = F.row_number().over(Window.partitionBy(*keys, "time_us").orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def _deduplicate_and_sort(
    df: DataFrame,
    order_by: Sequence[Column],
    keys: Sequence[Column | str],
    tasks: int | None,
) -> DataFrame:
    """Repartition by `keys`, sort partitions by `keys` and time, and apply `deduplicate_by_time`."""
    partitioned = df.repartition(tasks or shuffle_partitions(df.sparkSession), *keys)
    return deduplicate_by_time(
        partitioned.sortWithinPartitions(*keys, "time_us", *order_by), order_by, keys
    )


def with_bounded_window_columns(
    track: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    width: int | None = None,
    keys: Sequence[str] = ("car_id",),
    first_by: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add window columns that look at most `before` microseconds back and `after` ahead.

    Each time bucket is padded with the overlapping rows of adjacent buckets. `build_columns`
    receives the bucket's unordered window and must ignore rows outside those bounds.

    With `first_by`, rows sharing a timestamp are deduplicated, keeping the first in that order.
    Duplicates are dropped only after the shuffle, so use `split_skewed_readings` first to separate
    skewed readings and choose `tasks`.
    """
    width = max(width or get_time_bucket_width(track.sparkSession), before + after)
    time = F.col("time_us")
    own_bucket = floor_to(time, width)
    buckets = F.sequence(
        floor_to(time - after, width), floor_to(time + before, width), F.lit(width)
    )
    df = track.withColumn("_slice", F.explode(buckets))
    if first_by:
        df = _deduplicate_and_sort(df, first_by, [*keys, "_slice"], tasks)
    return (
        df.withColumns(dict(build_columns(Window.partitionBy(*keys, "_slice"))))
        .filter(F.col("_slice") == own_bucket)
        .drop("_slice")
    )


def with_previous(track: DataFrame, fields: Sequence[str], max_gap: int) -> DataFrame:
    """Add `previous`: the preceding row's time and `fields`, if it is at most `max_gap` earlier."""
    return _with_adjacent_row(track, "previous", F.lag, fields, before=max_gap)


def with_next(
    track: DataFrame,
    fields: Sequence[str],
    max_gap: int,
    *,
    first_by: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add `next`: the following row's time and `fields`, if it is at most `max_gap` later.

    `first_by` and `tasks` control deduplication by timestamp, as in `with_bounded_window_columns`.
    """
    return _with_adjacent_row(
        track, "next", F.lead, fields, after=max_gap, first_by=first_by, tasks=tasks
    )


def _with_adjacent_row(
    track: DataFrame,
    name: str,
    offset_fn: Callable[[Column], Column],
    fields: Sequence[str],
    before: int = 0,
    after: int = 0,
    first_by: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: offset_fn(F.struct("time_us", *fields)).over(
                window.orderBy("time_us")
            )
        }

    df = with_bounded_window_columns(
        track, build_columns, before=before, after=after, first_by=first_by, tasks=tasks
    )
    is_in_range = (F.col(f"{name}.time_us") - F.col("time_us")).between(-before, after)
    return df.withColumn(name, F.when(is_in_range, F.col(name)))


def build_tracks_with_probes(
    readings: DataFrame, is_anchor: Column, length: int
) -> DataFrame:
    """Build tracks with the probe rows and partitioning that `aggregate_trailing_window` needs.

    Pass the same `is_anchor` and `length` to both. A single shuffle then deduplicates the readings
    and co-locates each block.
    """
    balanced, skewed, tasks = split_skewed_readings(readings, length)
    df = balanced.unionByName(tracks(skewed), allowMissingColumns=True)
    return tracks(
        _with_probes(df, is_anchor), floor_to(_position(length), length), tasks
    )


def aggregate_trailing_window(
    track: DataFrame, is_anchor: Column, length: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate `measures` over the `length` microseconds before each reading matching `is_anchor`.

    A sliding frame would recompute the aggregate for every row, which is quadratic on a dense
    track. With time split into blocks of `length`, the window is a suffix of one block plus a
    prefix of the next, and both are running aggregates. A probe row with null measures in the
    earlier block captures the suffix.

    A track from `build_tracks_with_probes` already has probe rows and is not shuffled again.
    """
    is_probe = F.col("_probe")
    track_with_probes = (
        track if "_probe" in track.columns else _with_probes(track, is_anchor)
    )
    df = track_with_probes.select(
        "reading_id",
        "car_id",
        "time_us",
        "_probe",
        is_anchor.alias("_anchor"),
        _position(length).alias("_position"),
        *(
            F.when(~is_probe, measure.value).alias(name)
            for name, measure in measures.items()
        ),
    )
    df = df.withColumn("_block", floor_to(F.col("_position"), length))
    window = Window.partitionBy("car_id", "_block")
    prefix = window.orderBy("time_us").rowsBetween(Window.unboundedPreceding, -1)
    suffix = window.orderBy(F.desc("_position"), "_probe").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Evaluate the prefix first, since `build_tracks_with_probes` already sorts in that order.
    partial_aggs = {
        name: F.when(~is_probe, combine(name).over(prefix)).otherwise(
            combine(name).over(suffix)
        )
        for name, (combine, _) in measures.items()
    }
    final_aggs = [combine(name).alias(name) for name, (combine, _) in measures.items()]
    return (
        df.withColumns(partial_aggs)
        .filter("_anchor")
        .groupBy("reading_id", "car_id", "time_us")
        # A probe row is orphaned if its reading was dropped as a duplicate.
        .agg(*final_aggs, F.bool_or(~is_probe).alias("_on_track"))
        .filter("_on_track")
        .drop("_on_track")
    )


def _with_probes(df: DataFrame, is_anchor: Column) -> DataFrame:
    probe_flags = F.when(is_anchor, F.lit([False, True])).otherwise(F.lit([False]))
    return df.withColumn("_probe", F.explode(probe_flags))


def _position(length: int) -> Column:
    time = F.col("time_us")
    return F.when(F.col("_probe"), time - length).otherwise(time)
