"""Audit whether alerts are delivered and counted exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import RULE_FIELDS, STANDARD_RULE, AlertRule
from revwatch.functions.readings import has_event_id
from revwatch.operators.enrichment import with_car
from revwatch.operators.messages import decode
from revwatch.sources.tables import read_tables


def alert_delivery_audit(
    enriched_messages: DataFrame,
    alert_messages: DataFrame,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Reconcile expected (`due`) and `delivered` alerts per event id in the enriched topic."""
    source_events = decode(enriched_messages, ["event_id", *RULE_FIELDS]).select(
        "event_id",
        rule.matches_enriched().alias("is_due"),
        F.lit(False).alias("is_delivery"),
    )
    deliveries = decode(alert_messages, ["event_id"]).select(
        "event_id", F.lit(False).alias("is_due"), F.lit(True).alias("is_delivery")
    )
    expected = F.col("due")
    delivered = F.col("delivered")
    status = (
        F.when(delivered == expected, "ok")
        .when(delivered < expected, "missing")
        .when(expected == 0, "spurious")
        .otherwise("repeated")
    )
    return (
        source_events.unionByName(deliveries)
        .filter(has_event_id())
        .groupBy("event_id")
        .agg(
            F.count_if("is_due").alias("due"),
            F.count_if("is_delivery").alias("delivered"),
            F.bool_and("is_delivery").alias("never_enriched"),
        )
        .filter(~F.col("never_enriched") & (expected + delivered > 0))
        .select("event_id", expected, delivered, status.alias("status"))
    )


def alert_inflation(
    readings: DataFrame, cars: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Count per day the distinct alerts, the alert readings and the alerts after join fan-out."""
    alerts = with_car(readings.filter(rule.matches()), cars.groupBy("car_id").count())
    num_distinct_ids = F.count_distinct(F.when(has_event_id(), F.col("event_id")))
    return alerts.groupBy(F.col("event_time").cast("date").alias("event_date")).agg(
        (num_distinct_ids + F.count_if(~has_event_id())).alias("distinct_alerts"),
        F.count("*").alias("alert_readings"),
        F.sum(F.coalesce("count", F.lit(1))).alias("counted_alerts"),
    )


def run_alert_delivery_audit(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Audit the alert topic for missing, duplicate and spurious alerts."""
    topics = read_tables(spark, data_dir, "enriched_messages", "alert_messages")
    return alert_delivery_audit(*topics, rule)


def run_alert_inflation(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Report how much redelivered readings and duplicate car ids inflate daily alert counts."""
    return alert_inflation(*read_tables(spark, data_dir, "readings", "cars"), rule)
