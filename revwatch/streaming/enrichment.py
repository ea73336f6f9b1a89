"""Streaming job that enriches sensor messages with car details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import expected_gear
from revwatch.functions.clock import epoch_micros
from revwatch.operators.enrichment import Dimensions
from revwatch.operators.joins import MaterializedLookup
from revwatch.operators.messages import ENRICHED_FIELDS, READING_FIELDS, decode, encode
from revwatch.plans.fleet.register import get_latest_load
from revwatch.sources.incremental import BATCH, BatchLog
from revwatch.sources.tables import read_table, replace_table, table_path
from revwatch.sources.topics import MessageFolder, Source, Topic, recording
from revwatch.sources.workspace import scratch_path
from revwatch.streaming.replay import deliveries, split_deliveries_at
from revwatch.streaming.runner import (
    BACKLOG,
    CONTINUOUS,
    Queries,
    start_foreach_batch,
    publish_batch,
    await_queries,
)


def attribution_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the attribution table: one row per message and car, with the fleet version used."""
    schema = (
        "message_id long, fleet_version int, event_id string, car_id int, "
        "driver_id string, brand_name string, model_name string, color_name string"
    )
    return BatchLog(spark, path, schema)


def _load_car_lookup(spark: SparkSession, lookups: str) -> MaterializedLookup:
    # Materialize the lookups so that overwriting the source tables can't break a running job.
    return MaterializedLookup(Dimensions.read(spark, lookups).car_details(), "car_id")


def _stream_readings(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    return decode(source.stream(spark), fields).select("message_id", *fields)


def start_enrichment(
    spark: SparkSession,
    source: Source,
    lookups: str,
    sink: Topic,
    checkpoint: str,
    *,
    cadence: str = CONTINUOUS,
) -> Queries:
    """Add driver, brand, model, colour and expected gear to each sensor message and publish it.

    `lookups` is the directory containing the three lookup tables. They are read once at startup;
    restart the job from its checkpoint to pick up changes.
    """
    car_lookup = _load_car_lookup(spark, lookups)

    def enrich_and_publish(readings: DataFrame, batch_id: int) -> None:
        with car_lookup.joined_to(readings) as joined:
            enriched = joined.withColumn("expected_gear", expected_gear())
            publish_batch(encode(enriched, ENRICHED_FIELDS), batch_id, sink)

    sink.prepare(spark)
    return start_foreach_batch(
        _stream_readings(spark, source, *READING_FIELDS),
        enrich_and_publish,
        checkpoint,
        cadence,
    )


def start_attribution(
    spark: SparkSession,
    source: Source,
    lookups: str,
    table: str,
    checkpoint: str,
    *,
    fleet_version: int,
    cadence: str = CONTINUOUS,
) -> Queries:
    """Enrich messages and append them to a table, tagged with the fleet version used."""
    car_lookup = _load_car_lookup(spark, lookups)
    attributions = attribution_table(spark, table)

    def write_attributions(readings: DataFrame, batch_id: int) -> None:
        with car_lookup.joined_to(readings) as joined:
            attributions.append(
                joined.withColumn("fleet_version", F.lit(fleet_version)), batch_id
            )

    readings = _stream_readings(spark, source, "event_id", "car_id")
    return start_foreach_batch(
        readings, write_attributions, checkpoint, cadence, [attributions]
    )


def run_stream_enrichment(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Enrich the recorded sensor messages and return the decoded output messages."""
    work_dir = scratch_path(spark, "enrichment")
    sink = MessageFolder(f"{work_dir}/enriched")
    checkpoint = f"{work_dir}/checkpoint"
    for source in deliveries(spark, data_dir, "sensor_messages", delivery_size):
        await_queries(
            start_enrichment(spark, source, data_dir, sink, checkpoint, cadence=BACKLOG)
        )
    return decode(sink.read(spark), ENRICHED_FIELDS).select(*ENRICHED_FIELDS)


def run_stream_enrichment_fleet_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop enrichment at the latest snapshot's load time, overwrite `cars` with it, and resume."""
    work_dir = scratch_path(spark, "fleet-reload")
    lookups = f"{work_dir}/lookups"
    table = f"{work_dir}/attributions"
    checkpoint = f"{work_dir}/checkpoint"
    Dimensions.read(spark, data_dir).store(lookups)
    snapshots = read_table(spark, data_dir, "car_snapshots")
    reloaded_at = snapshots.agg(epoch_micros(F.max("loaded_at"))).first()[0]
    boundaries = [] if reloaded_at is None else [reloaded_at]
    sources = split_deliveries_at(
        spark, recording(data_dir, "sensor_messages"), boundaries
    )
    for version, source in enumerate(sources, 1):
        if version > 1:
            replace_table(
                get_latest_load(snapshots).drop("loaded_at"),
                table_path(lookups, "cars"),
            )
        await_queries(
            start_attribution(
                spark,
                source,
                lookups,
                table,
                checkpoint,
                fleet_version=version,
                cadence=BACKLOG,
            )
        )
    return attribution_table(spark, table).read().drop(BATCH)
