"""Streaming alert detection using either a fixed rule or per-model rpm limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule, wrong_gear
from revwatch.functions.readings import SENSORS
from revwatch.operators.enrichment import get_model_per_car
from revwatch.operators.joins import MaterializedLookup
from revwatch.operators.messages import ENRICHED_FIELDS, decode, encode, payload_fields
from revwatch.plans.alerting.tuning import model_rpm_limits
from revwatch.sources.tables import (
    read_table_at,
    read_table,
    read_tables,
    replace_table,
)
from revwatch.sources.topics import MessageFolder, Source, Topic
from revwatch.sources.workspace import scratch_path
from revwatch.streaming.replay import deliveries
from revwatch.streaming.runner import (
    BACKLOG,
    CONTINUOUS,
    Queries,
    start_foreach_batch,
    start_topic_sink,
    publish_batch,
    await_queries,
)

RPM_LIMIT_PERCENTILE = 90
RPM_LIMITS_SCHEMA = "model_id long, rpm_limit int"
ADAPTIVE_ALERT_PAYLOAD = "message_id long, car_id int, model_id long, speed int, rpm int, gear int, rpm_limit int"


def start_detection(
    spark: SparkSession,
    source: Source,
    sink: Topic,
    checkpoint: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    cadence: str = CONTINUOUS,
) -> Queries:
    """Publish the enriched messages that combine high speed, high rpm and the wrong gear."""
    alerts = decode(source.stream(spark), ENRICHED_FIELDS).filter(
        rule.matches_enriched()
    )
    return start_topic_sink(encode(alerts, ENRICHED_FIELDS), sink, checkpoint, cadence)


def start_adaptive_detection(
    spark: SparkSession,
    source: Source,
    lookups: str,
    limits_path: str,
    sink: Topic,
    checkpoint: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    cadence: str = CONTINUOUS,
) -> Queries:
    """Detect alerts in sensor messages using the per-model rpm limits stored at `limits_path`.

    Unknown cars and models without history fall back to `rule.min_rpm`.
    """
    models = get_model_per_car(read_table(spark, lookups, "cars"))
    car_limits = models.join(
        read_table_at(spark, limits_path, RPM_LIMITS_SCHEMA), "model_id", "left"
    )
    limit_lookup = MaterializedLookup(car_limits, "car_id")
    record = F.struct("message_id", "car_id", "model_id", *SENSORS, "rpm_limit")

    def publish_alerts(candidates: DataFrame, batch_id: int) -> None:
        with limit_lookup.joined_to(candidates) as joined:
            alerts = joined.fillna({"rpm_limit": rule.min_rpm}).filter(
                "rpm >= rpm_limit"
            )
            publish_batch(
                alerts.select(F.to_json(record).alias("payload")), batch_id, sink
            )

    readings = decode(source.stream(spark), ["car_id", *SENSORS]).drop(
        "received_at", "payload"
    )
    sink.prepare(spark)
    return start_foreach_batch(
        readings.filter(rule.fast() & wrong_gear()), publish_alerts, checkpoint, cadence
    )


def run_model_rpm_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    pct: int = RPM_LIMIT_PERCENTILE,
    output: str | None = None,
) -> DataFrame:
    """Write each model's rpm limit for adaptive detection: a percentile of its valid readings."""
    limits = model_rpm_limits(*read_tables(spark, data_dir, "readings", "cars"), pct)
    known_model_limits = limits.filter(F.col("model_id").isNotNull())
    return replace_table(
        known_model_limits, output or scratch_path(spark, "rpm-limits")
    )


def run_stream_alert_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    delivery_size: int | None = None,
) -> DataFrame:
    """Run detection on the recorded enriched messages and return the decoded alerts."""
    work_dir = scratch_path(spark, "detection")
    sink = MessageFolder(f"{work_dir}/alerts")
    checkpoint = f"{work_dir}/checkpoint"
    for source in deliveries(spark, data_dir, "enriched_messages", delivery_size):
        await_queries(
            start_detection(spark, source, sink, checkpoint, rule=rule, cadence=BACKLOG)
        )
    return decode(sink.read(spark), ENRICHED_FIELDS).select(*ENRICHED_FIELDS)


def run_stream_adaptive_alerts(
    spark: SparkSession, data_dir: str, *, delivery_size: int | None = None
) -> DataFrame:
    """Compute per-model rpm limits and use them to detect alerts in recorded sensor messages."""
    work_dir = scratch_path(spark, "adaptive-detection")
    limits_path = f"{work_dir}/limits"
    sink = MessageFolder(f"{work_dir}/alerts")
    run_model_rpm_limits(spark, data_dir, output=limits_path)
    for source in deliveries(spark, data_dir, "sensor_messages", delivery_size):
        await_queries(
            start_adaptive_detection(
                spark,
                source,
                data_dir,
                limits_path,
                sink,
                f"{work_dir}/checkpoint",
                cadence=BACKLOG,
            )
        )
    return sink.read(spark).select(payload_fields(ADAPTIVE_ALERT_PAYLOAD))
