"""Detect per-minute spikes in fleet-wide alerts relative to the previous hour."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.functions.basics import floor_to
from revwatch.functions.clock import DAY, HOUR, MINUTE, epoch_micros, from_epoch_micros
from revwatch.operators.tracks import with_bounded_window_columns
from revwatch.sources.tables import read_table

MIN_ALERTS = 10
SPIKE_FACTOR = 3


def alert_spikes(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    min_alerts: int = MIN_ALERTS,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Return minutes with at least `min_alerts` and over `factor` times the previous hour's mean."""
    per_minute = (
        readings.filter(rule.matches() & F.col("event_time").isNotNull())
        .groupBy(floor_to(epoch_micros(F.col("event_time")), MINUTE).alias("time_us"))
        .agg(
            F.count("*").alias("num_alerts"),
            F.count_distinct("car_id").alias("num_cars"),
        )
    )

    def sum_previous_hour(day_window: WindowSpec) -> dict[str, Column]:
        hour_window = day_window.orderBy("time_us").rangeBetween(-HOUR, -1)
        return {
            "previous_hour_alerts": F.coalesce(
                F.sum("num_alerts").over(hour_window), F.lit(0)
            )
        }

    alerts = F.col("num_alerts")
    previous_alerts = F.col("previous_hour_alerts")
    return (
        with_bounded_window_columns(
            per_minute, sum_previous_hour, before=HOUR, width=DAY, keys=()
        )
        .filter(
            (alerts >= min_alerts)
            & (alerts * (HOUR // MINUTE) > previous_alerts * factor)
        )
        .withColumn("window_start", from_epoch_micros(F.col("time_us")))
        .select("window_start", alerts, previous_alerts, "num_cars")
    )


def run_alert_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    min_alerts: int = MIN_ALERTS,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Find the minutes in which fleet-wide alerts spiked relative to the previous hour."""
    return alert_spikes(
        read_table(spark, data_dir, "readings"), rule, min_alerts, factor
    )
