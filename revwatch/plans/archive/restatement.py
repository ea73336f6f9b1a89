"""A stored alert table whose daily partitions can be recomputed with different thresholds."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.functions.clock import timestamp_ntz_literal
from revwatch.functions.readings import SENSORS
from revwatch.sources.tables import (
    is_committed,
    read_table_at,
    read_table,
    replace_table,
)
from revwatch.sources.workspace import scratch_path


def _select_alerts_with_date(readings: DataFrame, rule: AlertRule) -> DataFrame:
    return readings.filter(rule.matches() & F.col("event_time").isNotNull()).select(
        "reading_id",
        F.col("event_time").cast("date").alias("event_date"),
        "car_id",
        *SENSORS,
        F.lit(rule.min_speed).alias("min_speed"),
        F.lit(rule.min_rpm).alias("min_rpm"),
    )


def store_alerts(
    readings: DataFrame, path: str, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Write all alerts with the thresholds they met, partitioned by `event_date`."""
    return replace_table(
        _select_alerts_with_date(readings, rule), path, folder_per="event_date"
    )


def restate_day(
    readings: DataFrame, path: str, day: date, rule: AlertRule
) -> DataFrame:
    """Overwrite one day's partition of the alert table, and return the whole table.

    The partition path is written directly. A dynamic partition overwrite would leave stale alerts
    in place if the day has no new ones.
    """
    start, end = (
        timestamp_ntz_literal(datetime.combine(day, bound))
        for bound in (time.min, time.max)
    )
    alerts = _select_alerts_with_date(
        readings.filter(F.col("event_time").between(start, end)), rule
    )
    replace_table(
        alerts.drop("event_date").hint("rebalance"), f"{path}/event_date={day:%Y-%m-%d}"
    )
    return read_table_at(readings.sparkSession, path, alerts.schema)


def run_restate_alert_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2024, 2, 27),
    rule: AlertRule = AlertRule(min_speed=110, min_rpm=6500),
    table: str | None = None,
) -> DataFrame:
    """Recompute one day of the alert table with new thresholds, creating the table if needed."""
    readings = read_table(spark, data_dir, "readings")
    table = table or scratch_path(spark, "alerts-by-day")
    if not is_committed(spark, table):
        store_alerts(readings, table)
    return restate_day(readings, table, day, rule)
