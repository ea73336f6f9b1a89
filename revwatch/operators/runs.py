"""Sessionize track readings into maximal runs of any length, without windowing over a whole car."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to, is_true
from revwatch.functions.clock import from_epoch_micros
from revwatch.functions.measures import Measure
from revwatch.operators.tracks import get_time_bucket_width

# An expression over two consecutive readings, each a struct of `time_us` and the named fields.
PairExpression = Callable[[Column, Column], Column]


def sessionize(
    track: DataFrame,
    *,
    fields: Sequence[str],
    continues: PairExpression,
    measures: Mapping[str, Measure],
    steps: Mapping[str, PairExpression] | None = None,
    keep: Column | None = None,
    width: int | None = None,
) -> DataFrame:
    """Return one row per run with `car_id`, `run_start`, `run_end`, the measures and step totals.

    A reading extends the previous reading's run when `continues` is true for the pair. `steps` are
    summed over the consecutive pairs within each run. `keep` filters the completed runs.

    Run segments are first computed within each time bucket. Only a bucket's first and last segments
    can continue in another, so the per-car merge handles at most two rows per bucket.
    """
    steps, width = steps or {}, width or get_time_bucket_width(track.sparkSession)
    fields = ("time_us", *fields)
    readings = _assign_segment_ids(track, fields, continues, measures, steps, width)
    aggregations = {
        "_opens_slice": F.bool_or("_opens_slice"),
        "_at_edge": F.bool_or("_at_edge"),
        **{name: combine(name) for name, (combine, _) in measures.items()},
        **{name: F.sum(name) for name in steps},
    }
    if keep is None:
        runs = _merge_segments(
            _aggregate_all_segments(readings, aggregations, fields),
            continues,
            measures,
            steps,
        )
    else:
        segments = _aggregate_selected_segments(readings, aggregations, keep)
        runs = _merge_segments(segments, continues, measures, steps).filter(keep)
    return runs.select("car_id", "run_start", "run_end", *measures, *steps)


def _assign_segment_ids(
    track: DataFrame,
    fields: Sequence[str],
    continues: PairExpression,
    measures: Mapping[str, Measure],
    steps: Mapping[str, PairExpression],
    width: int,
) -> DataFrame:
    """Label each reading with its segment ID and its contribution to the measures and steps."""
    window = Window.partitionBy("car_id", "_slice").orderBy("time_us")
    reading = F.struct(*fields)
    previous = F.col("_before")
    is_bucket_start = F.col("_opens_slice")
    # Lag fields individually; lagging the whole struct would duplicate every field in the sort.
    lagged = F.struct(*(F.lag(name).over(window).alias(name) for name in fields))
    return (
        track.withColumn("_slice", floor_to(F.col("time_us"), width))
        .withColumn("_before", lagged)
        .withColumn("_opens_slice", previous["time_us"].isNull())
        .withColumn("_joined", ~is_bucket_start & is_true(continues(previous, reading)))
        .withColumns(
            {"_piece": _run_number(window), "_goes_on": F.lead("_joined").over(window)}
        )
        .select(
            "car_id",
            "_slice",
            "_piece",
            "_opens_slice",
            "_joined",
            "_goes_on",
            (is_bucket_start | F.col("_goes_on").isNull()).alias("_at_edge"),
            reading.alias("_reading"),
            *(value.alias(name) for name, (_, value) in measures.items()),
            *(
                _step_within_run(step, previous, reading).alias(name)
                for name, step in steps.items()
            ),
        )
    )


def _aggregate_all_segments(
    readings: DataFrame, aggregations: Mapping[str, Column], fields: Sequence[str]
) -> DataFrame:
    reading = F.col("_reading")
    time = F.col("_reading.time_us")
    return readings.groupBy("car_id", "_slice", "_piece").agg(
        F.struct(*(F.min_by(reading[name], time).alias(name) for name in fields)).alias(
            "_first"
        ),
        F.struct(*(F.max_by(reading[name], time).alias(name) for name in fields)).alias(
            "_last"
        ),
        *(agg.alias(name) for name, agg in aggregations.items()),
    )


def _aggregate_selected_segments(
    readings: DataFrame, aggregations: Mapping[str, Column], keep: Column
) -> DataFrame:
    """Aggregate the segments that touch a time bucket boundary or satisfy `keep`.

    There can be as many discarded segments as readings. A `groupBy` would hold them all in hash
    tables, so a window aggregates and filters one segment at a time. Single-reading segments need
    no aggregation and are filtered before the window.
    """
    continues_run = F.col("_joined")
    should_keep = F.col("_at_edge") | keep
    segment_window = (
        Window.partitionBy("car_id", "_slice", "_piece")
        .orderBy("_reading.time_us")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    aggregations = {"_last": F.last("_reading"), **aggregations}
    return (
        readings.filter(continues_run | F.col("_goes_on") | should_keep)
        .withColumns(
            {name: agg.over(segment_window) for name, agg in aggregations.items()}
        )
        .filter(~continues_run & should_keep)
        .select(
            "car_id",
            "_slice",
            "_piece",
            F.col("_reading").alias("_first"),
            *aggregations,
        )
    )


def _merge_segments(
    segments: DataFrame,
    continues: PairExpression,
    measures: Mapping[str, Measure],
    steps: Mapping[str, PairExpression],
) -> DataFrame:
    # Interior segments are already complete runs and stay partitioned by time bucket. A car's
    # boundary segments all get a null `_lane`, so they share one window partition.
    window = Window.partitionBy("car_id", "_lane").orderBy("_slice", "_piece")
    first = F.col("_first")
    previous = F.col("_before")
    linked = (
        segments.withColumn("_lane", F.when(~F.col("_at_edge"), F.col("_slice")))
        .withColumn("_before", F.lag("_last").over(window))
        .withColumn(
            "_joined", F.col("_opens_slice") & is_true(continues(previous, first))
        )
        .withColumn("_run", _run_number(window))
    )
    return linked.groupBy("car_id", "_lane", "_run").agg(
        from_epoch_micros(F.min("_first.time_us")).alias("run_start"),
        from_epoch_micros(F.max("_last.time_us")).alias("run_end"),
        *(combine(name).alias(name) for name, (combine, _) in measures.items()),
        *(
            F.sum(F.col(name) + _step_within_run(step, previous, first)).alias(name)
            for name, step in steps.items()
        ),
    )


def _run_number(window: WindowSpec) -> Column:
    return F.count_if(~F.col("_joined")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _step_within_run(step: PairExpression, previous: Column, reading: Column) -> Column:
    return F.coalesce(F.when(F.col("_joined"), step(previous, reading)), F.lit(0))
