"""Throttle each car's events to one per cooldown period, without scanning them in a single task.

An event is emitted if it occurs at least `wait` after the last emitted event. This looks sequential,
but each event has a fixed successor: the first event at least `wait` later. An event with no other in
the preceding `wait` is always emitted, as is every event reachable from it through successor links.
Pointer doubling finds these in a number of iterations logarithmic in the longest chain, and needs
none if all events fall within one cooldown period.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from revwatch.functions.basics import floor_to, is_true
from revwatch.operators.tracks import with_bounded_window_columns
from revwatch.sources.workspace import cached, temporary_steps


@contextmanager
def throttled(events: DataFrame, wait: int) -> Iterator[DataFrame]:
    """Add `passed_us`, the `time_us` of the latest emitted event at or before each event.

    `events` must be unique on (`car_id`, `time_us`). Consume the result inside the `with` block,
    since cached and stored intermediate results are released on exit.
    """
    spark = events.sparkSession
    with temporary_steps(spark) as store, cached(events), cached(
        _build_successor_links(events, wait)
    ) as links:
        while not links.filter(F.col("passes") & F.col("jump").isNotNull()).isEmpty():
            links = store(_double_pointers(links))
        yield _with_last_emitted(events, links, wait)


def _with_last_emitted(events: DataFrame, links: DataFrame, wait: int) -> DataFrame:
    time = F.col("time_us")
    emitted_time = F.col("passed_us")
    cooldowns = links.filter("passes").select(
        "car_id",
        time.alias("passed_us"),
        F.explode(F.array(floor_to(time, wait), floor_to(time + wait, wait))).alias(
            "_period"
        ),
    )
    return (
        events.withColumn("_period", floor_to(time, wait))
        .join(cooldowns, ["car_id", "_period"])
        .filter(time.between(emitted_time, emitted_time + wait - 1))
        .drop("_period")
    )


def _build_successor_links(events: DataFrame, wait: int) -> DataFrame:
    """Flag always-emitted events in `passes` and link each event to its successor, if unflagged."""
    time = F.col("time_us")
    prev_time = F.col("before")
    next_time = F.col("after")
    # Add a probe row at the end of each event's cooldown to look up the events on either side.
    is_event = time == F.col("origin")
    events_and_probes = (
        events.select("car_id", "time_us", time.alias("origin"))
        .withColumn("time_us", F.explode(F.array(time, time + wait)))
        .withColumn("event_us", F.when(is_event, time))
    )

    def get_adjacent_event_times(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy(time, is_event)
        return {
            "before": F.expr("lag(event_us) IGNORE NULLS").over(ordered_window),
            "after": F.expr("lead(event_us) IGNORE NULLS").over(ordered_window),
        }

    return _merged(
        with_bounded_window_columns(
            events_and_probes,
            get_adjacent_event_times,
            before=wait,
            after=wait,
            width=4 * wait,
        ).select(
            "car_id",
            F.col("origin").alias("time_us"),
            F.when(~is_event & (next_time - prev_time < wait), next_time).alias("jump"),
            (is_event & ~is_true(time - prev_time < wait)).alias("passes"),
        )
    )


def _double_pointers(links: DataFrame) -> DataFrame:
    """Mark each emitted event's `jump` target as emitted and double every pointer's hop count."""
    targets = links.select(
        "car_id", F.col("time_us").alias("jump"), F.col("jump").alias("further")
    )
    doubled_links = links.join(targets, ["car_id", "jump"], "left").select(
        "car_id", "time_us", F.col("further").alias("jump"), "passes"
    )
    emitted_targets = links.filter(F.col("passes") & F.col("jump").isNotNull()).select(
        "car_id", F.col("jump").alias("time_us"), "passes"
    )
    return _merged(doubled_links.unionByName(emitted_targets, allowMissingColumns=True))


def _merged(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("passes") | F.col("jump").isNotNull())
        .groupBy("car_id", "time_us")
        .agg(F.max("jump").alias("jump"), F.bool_or("passes").alias("passes"))
    )
