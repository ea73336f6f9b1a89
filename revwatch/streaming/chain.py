"""Run enrichment, detection and counting as three streaming jobs connected only by topics."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.operators.enrichment import Dimensions
from revwatch.sources.topics import MessageFolder, Source, Topic
from revwatch.sources.workspace import scratch_path
from revwatch.streaming.counter import (
    COUNTER_TRIGGER_INTERVAL,
    Clock,
    start_counter,
    summary_table,
)
from revwatch.streaming.detection import start_detection
from revwatch.streaming.enrichment import start_enrichment
from revwatch.streaming.replay import deliveries
from revwatch.streaming.runner import BACKLOG, CONTINUOUS, Queries, await_queries


def start_chain(
    spark: SparkSession,
    source: Source,
    lookups: str,
    work_dir: str,
    *,
    enriched: Topic | None = None,
    alerts: Topic | None = None,
    rule: AlertRule = STANDARD_RULE,
    clock: Clock = Clock.WALL,
    console: bool = True,
    cadence: str | None = None,
) -> Queries:
    """Snapshot the lookup tables, then start the enrichment, detection and counter jobs.

    `work_dir` holds the lookup snapshot, the `summary` table, one checkpoint per job and, unless
    they are provided, the two topics. Without `cadence`, each job uses its default trigger. In
    backlog mode the jobs run sequentially, so each one sees the full output of the previous one.
    """
    lookup_dir = f"{work_dir}/lookups"
    checkpoint_dir = f"{work_dir}/checkpoints"
    enriched = enriched or MessageFolder(f"{work_dir}/enriched")
    alerts = alerts or MessageFolder(f"{work_dir}/alerts")
    Dimensions.read(spark, lookups).store(lookup_dir)
    jobs = (
        partial(
            start_enrichment,
            spark,
            source,
            lookup_dir,
            enriched,
            f"{checkpoint_dir}/enrichment",
        ),
        partial(
            start_detection,
            spark,
            enriched,
            alerts,
            f"{checkpoint_dir}/detection",
            rule=rule,
        ),
        partial(
            start_counter,
            spark,
            alerts,
            f"{work_dir}/summary",
            f"{checkpoint_dir}/counter",
            clock=clock,
            console=console,
        ),
    )
    queries = []
    with ExitStack() as on_failure:
        for start_job, default_cadence in zip(
            jobs, (CONTINUOUS, CONTINUOUS, COUNTER_TRIGGER_INTERVAL)
        ):
            queries += start_job(cadence=cadence or default_cadence)
            on_failure.callback(queries[-1].stop)
            if cadence == BACKLOG:
                await_queries(queries)
        on_failure.pop_all()
    return queries


def run_stream_alert_chain(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Replay recorded sensor messages through all three jobs and return the event-time summary."""
    work_dir = scratch_path(spark, "chain")
    for source in deliveries(spark, data_dir, "sensor_messages", delivery_size):
        start_chain(
            spark,
            source,
            data_dir,
            work_dir,
            clock=Clock.EVENT,
            console=False,
            cadence=BACKLOG,
        )
    return summary_table(spark, f"{work_dir}/summary").current()
