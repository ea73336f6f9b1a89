"""Encode stored readings as messages, and decode recorded messages into typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revwatch.operators.messages import ENRICHED_FIELDS, READING_FIELDS, decode, encode
from revwatch.plans.backfill.alerts import run_enrich_readings
from revwatch.sources.tables import read_table
from revwatch.sources.topics import MessageFolder, Topic
from revwatch.sources.workspace import scratch_path


def _publish(df: DataFrame, fields: Sequence[str], sink: Topic | None) -> DataFrame:
    sink = sink or MessageFolder(scratch_path(df.sparkSession, "messages"))
    sink.publish(encode(df, fields))
    return sink.read(df.sparkSession).select("payload")


def _decode_all(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    return decode(messages, fields, flag_corrupt=True).select(
        "message_id", *fields, "corrupt"
    )


def run_publish_readings(
    spark: SparkSession, data_dir: str, *, sink: Topic | None = None
) -> DataFrame:
    """Publish the stored readings to a sensor topic and return all payloads in the topic."""
    return _publish(read_table(spark, data_dir, "readings"), READING_FIELDS, sink)


def run_replay_enriched(
    spark: SparkSession, data_dir: str, *, sink: Topic | None = None
) -> DataFrame:
    """Rebuild the enriched topic from the stored readings, and return its payloads."""
    return _publish(run_enrich_readings(spark, data_dir), ENRICHED_FIELDS, sink)


def run_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode sensor messages into typed readings, flagging schema violations as corrupt."""
    return _decode_all(read_table(spark, data_dir, "sensor_messages"), READING_FIELDS)


def run_decode_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode enriched messages into typed rows, flagging schema violations as corrupt."""
    return _decode_all(
        read_table(spark, data_dir, "enriched_messages"), ENRICHED_FIELDS
    )
