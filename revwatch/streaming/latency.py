"""Monitor the detection job's alert latency by joining its input stream with its output stream.

Spark's stream-stream join waits for the slower stream, so it would emit nothing while detection is
down, and it drops rows behind its watermark. Instead, each micro-batch is joined with a state table
of the messages that can still match. Each topic has its own clock: its latest arrival time so far.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import RULE_FIELDS, STANDARD_RULE, AlertRule
from revwatch.functions.basics import floor_to, is_true
from revwatch.functions.clock import SECOND, epoch_micros, from_epoch_micros
from revwatch.functions.readings import has_event_id
from revwatch.operators.joins import salted_join
from revwatch.operators.messages import decode
from revwatch.sources.incremental import BATCH, BatchLog
from revwatch.sources.topics import Source
from revwatch.sources.workspace import cached, scratch_path
from revwatch.streaming.replay import aligned_deliveries
from revwatch.streaming.runner import (
    BACKLOG,
    Queries,
    start_foreach_batch,
    await_queries,
)
from revwatch.streaming.timeliness import get_allowed_disorder_seconds

DEADLINE_SECONDS = 120

_DUE, _SENT = "due", "sent"


def latency_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of matches and misses (null alert ID). A later match supersedes a miss."""
    schema = "enriched_message_id long, alert_message_id long, event_id string, latency_us long"
    return BatchLog(spark, path, schema)


def late_alerts_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of late `due` and `sent` alerts whose match may already have been evicted."""
    schema = "side string, message_id long, event_id string, received_at timestamp_ntz"
    return BatchLog(spark, path, schema)


def _state_log(spark: SparkSession, checkpoint: str) -> BatchLog:
    """Return the log of per-batch state. A row with a null message ID stores its side's clock."""
    schema = (
        "side string, message_id long, event_id string, time_us long, reported boolean"
    )
    return BatchLog(spark, f"{checkpoint}/held", schema)


def _read_state(log: BatchLog, before: float = float("inf")) -> DataFrame:
    batch_id = log.latest(before)
    return log.read([batch_id] if batch_id >= 0 else []).drop(BATCH)


def read_buffered_messages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the due and sent alerts buffered for future matching in this checkpoint."""
    return _read_state(_state_log(spark, checkpoint)).filter(
        F.col("message_id").isNotNull()
    )


def _normalise_arrivals(messages: DataFrame, side: str, is_alert: Column) -> DataFrame:
    return messages.select(
        F.lit(side).alias("side"),
        *(
            F.when(is_alert, F.col(name)).alias(name)
            for name in ("message_id", "event_id")
        ),
        epoch_micros(F.col("received_at")).alias("time_us"),
        F.lit(False).alias("reported"),
    )


def _max_time_per_side(df: DataFrame) -> DataFrame:
    return df.groupBy("side").agg(F.max("time_us").alias("time_us"))


def _filter_side(df: DataFrame, side: str) -> DataFrame:
    return df.filter((F.col("side") == side) & F.col("message_id").isNotNull())


def _behind(clock: int | None, threshold_us: int) -> Column:
    return is_true(F.col("time_us") + threshold_us < F.lit(clock).cast("long"))


def _join_new_matches(df: DataFrame, deadline_us: int) -> DataFrame:
    """Return matches with at least one new row. Skewed IDs are bucketed by time, then salted."""
    time = F.col("time_us")
    keys = ["event_id", "period", "is_new"]
    with_event_id = df.filter(has_event_id())
    due = _filter_side(with_event_id, _DUE).withColumn(
        "period", floor_to(time, deadline_us + 1)
    )
    periods = F.array(
        *(floor_to(ts, deadline_us + 1) for ts in (time - deadline_us, time))
    )
    sent = (
        _filter_side(with_event_id, _SENT)
        .withColumn("period", F.explode(F.array_distinct(periods)))
        # Buffered sent alerts join only new due alerts; new sent alerts also join buffered ones.
        .withColumn(
            "is_new",
            F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))),
        )
        .select(
            *keys, F.col("message_id").alias("alert_message_id"), time.alias("sent_us")
        )
    )
    latency = (F.col("sent_us") - time).alias("latency_us")
    return (
        salted_join(due, sent, keys, "inner")
        .select("message_id", "alert_message_id", "event_id", latency)
        .filter(F.col("latency_us").between(0, deadline_us))
    )


@dataclass(frozen=True)
class _LatencyMonitor:
    """Match alerts in each micro-batch. The deadline and allowed disorder are in microseconds."""

    latencies: BatchLog
    overtaken: BatchLog
    held: BatchLog
    deadline: int
    disorder: int

    def advance(self, arrivals: DataFrame, batch_id: int) -> None:
        state = _read_state(self.held, before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        with cached(
            state.unionByName(arrivals.withColumn("is_new", F.lit(True)))
        ) as df:
            self.overtaken.append(
                self._overtaken(df, dict(_max_time_per_side(state).collect())), batch_id
            )
            clocks = dict(_max_time_per_side(df).collect())
            is_overdue = _behind(clocks.get(_DUE), self.deadline) | self._is_closed(
                clocks
            )
            with cached(_join_new_matches(df, self.deadline)) as matches:
                matched_ids = matches.select(
                    "message_id", F.lit(True).alias("matched")
                ).distinct()
                due = (
                    _filter_side(df, _DUE)
                    .join(matched_ids, "message_id", "left")
                    .fillna(False)
                )
                misses = due.filter(is_overdue & ~F.col("matched") & ~F.col("reported"))
                results = matches.unionByName(misses, allowMissingColumns=True)
                results = results.withColumnRenamed("message_id", "enriched_message_id")
                self.latencies.append(results, batch_id)
                due = due.withColumn(
                    "reported", F.col("reported") | F.col("matched") | is_overdue
                )
                self.held.append(self._still_needed(df, due, clocks), batch_id)
        self.held.expire(before=self.held.latest(before=batch_id))

    def _overtaken(self, df: DataFrame, clocks: dict[str, int]) -> DataFrame:
        new_df = df.filter("is_new").withColumn(
            "received_at", from_epoch_micros(F.col("time_us"))
        )
        due, sent = (
            _filter_side(new_df, side).filter(_behind(clocks.get(side), self.disorder))
            for side in (_DUE, _SENT)
        )
        return due.union(sent)

    def _is_closed(self, clocks: dict[str, int]) -> Column:
        """Return whether a due alert can no longer match any future sent alert."""
        return (
            _behind(clocks.get(_SENT), self.deadline + self.disorder) | ~has_event_id()
        )

    def _still_needed(
        self, df: DataFrame, due: DataFrame, clocks: dict[str, int]
    ) -> DataFrame:
        open_due = due.filter(~self._is_closed(clocks)).drop("matched")
        sent = _filter_side(df, _SENT).filter(
            has_event_id() & ~_behind(clocks.get(_DUE), self.disorder)
        )
        alerts = open_due.unionByName(sent)
        return alerts.unionByName(
            _max_time_per_side(df), allowMissingColumns=True
        ).hint("rebalance")


def start_alert_latency(
    spark: SparkSession,
    enriched: Source,
    alerts: Source,
    table: str,
    overtaken_table: str,
    checkpoint: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    deadline_seconds: int = DEADLINE_SECONDS,
    disorder_seconds: int | None = None,
    cadence: str = "1 minute",
) -> Queries:
    """Record how long each due alert took to reach the alert topic, or that it missed the deadline.

    A miss is recorded once the enriched topic has advanced past the deadline, even if the alert
    topic is idle. A message is evicted from state once the other topic has advanced
    `disorder_seconds` (default: the session setting) past its latest possible match time. A message
    that arrives further out of order than that is still joined with the buffered messages, and is
    also logged as late in `overtaken_table`.
    """
    disorder = (
        get_allowed_disorder_seconds(spark)
        if disorder_seconds is None
        else disorder_seconds
    )
    logs = latency_log(spark, table), late_alerts_log(spark, overtaken_table)
    state_log = _state_log(spark, checkpoint)
    monitor = _LatencyMonitor(
        *logs, state_log, deadline_seconds * SECOND, disorder * SECOND
    )
    readings = decode(enriched.stream(spark), ["event_id", *RULE_FIELDS])
    due = _normalise_arrivals(readings, _DUE, rule.matches_enriched())
    arrivals = due.union(
        _normalise_arrivals(
            decode(alerts.stream(spark), ["event_id"]), _SENT, F.lit(True)
        )
    )
    return start_foreach_batch(
        arrivals, monitor.advance, f"{checkpoint}/query", cadence, [*logs, state_log]
    )


def read_reported_latencies(spark: SparkSession, table: str) -> DataFrame:
    """Return all recorded matches, plus the misses that no match has superseded."""
    log = latency_log(spark, table).read().drop(BATCH)
    is_match = F.col("latency_us").isNotNull()
    misses = log.filter(~is_match).join(
        log.filter(is_match), "enriched_message_id", "left_anti"
    )
    return log.filter(is_match).unionByName(misses)


def read_all_latencies(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Return a stopped job's reported latencies, plus a miss for each due alert still pending."""
    pending = _filter_side(read_buffered_messages(spark, checkpoint), _DUE).filter(
        ~F.col("reported")
    )
    misses = pending.select(
        F.col("message_id").alias("enriched_message_id"), "event_id"
    )
    return read_reported_latencies(spark, table).unionByName(
        misses, allowMissingColumns=True
    )


def run_stream_alert_latency(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Replay and join the enriched and alert topics, and return each alert's latency or a miss."""
    work_dir = scratch_path(spark, "alert-latency")
    table = f"{work_dir}/latencies"
    checkpoint = f"{work_dir}/checkpoint"
    paths = table, f"{work_dir}/overtaken", checkpoint
    topics = ["enriched_messages", "alert_messages"]
    for sources in aligned_deliveries(spark, data_dir, topics, delivery_size):
        await_queries(start_alert_latency(spark, *sources, *paths, cadence=BACKLOG))
    return read_all_latencies(spark, table, checkpoint)
