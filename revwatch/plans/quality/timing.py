"""Ingestion lag, and the trade-off between watermark delay and dropped late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.functions.basics import floor_to
from revwatch.functions.clock import HOUR, SECOND, epoch_micros, from_epoch_micros
from revwatch.functions.measures import Measure
from revwatch.operators.percentiles import exact_percentiles, log_histogram
from revwatch.operators.prefix import with_running_total
from revwatch.sources.tables import read_table
from revwatch.sources.workspace import materialize

LAG_PERCENTILES = (50, 95, 99)
DELAYS_SECONDS = (0, 2, 10, 60, 600, 3600, 86400)

_ARRIVAL_BLOCK = 10 * SECOND


def _with_epoch_times(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("event_time").isNotNull()).withColumns(
        {
            "taken": epoch_micros(F.col("event_time")),
            "received": epoch_micros(F.col("received_at")),
        }
    )


def ingest_lag_profile(
    readings: DataFrame, pcts: Sequence[int] = LAG_PERCENTILES
) -> DataFrame:
    """Return exact percentiles of `received_at - event_time` in microseconds, per arrival hour."""
    lags = _with_epoch_times(readings).select(
        floor_to(F.col("received"), HOUR).alias("hour"),
        (F.col("received") - F.col("taken")).alias("lag"),
    )
    histogram = materialize(log_histogram(lags, ["hour"], "lag"))
    percentiles = exact_percentiles(lags, ["hour"], "lag", pcts, histogram)
    return (
        histogram.unionByName(percentiles, allowMissingColumns=True)
        .groupBy(from_epoch_micros(F.col("hour")).alias("hour_start"))
        .agg(
            F.sum("size").alias("num_readings"),
            F.sum(F.when(F.col("high") < 0, F.col("size")).otherwise(0)).alias(
                "num_ahead"
            ),
            *(
                F.max(F.when(F.col("pct") == p, F.col("lag"))).alias(f"lag_p{p}")
                for p in pcts
            ),
            F.max("high").alias("lag_max"),
        )
    )


def lateness_budget(
    readings: DataFrame,
    delays_seconds: Sequence[int] = DELAYS_SECONDS,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Count the readings and alerts that each watermark delay would drop.

    Lateness is measured against the maximum `event_time` received strictly before a reading.
    Future-dated readings are excluded because they would advance the watermark prematurely.
    """
    valid_readings = _with_epoch_times(
        readings.filter(F.col("event_time") <= F.col("received_at"))
    )
    arrivals = valid_readings.groupBy("received", "taken").agg(
        F.count("*").alias("readings"), F.count_if(rule.matches()).alias("alerts")
    )
    # Break arrival-time ties by event time so that simultaneous arrivals never make each other late.
    with_max_event_time = with_running_total(
        arrivals,
        "front",
        Measure(F.max, F.col("taken")),
        order=F.struct("received", "taken"),
        block=floor_to(F.col("received"), _ARRIVAL_BLOCK),
    )

    def sum_counts(column: str, delay: int | None = None) -> Column:
        include = (
            F.lit(True)
            if delay is None
            else F.col("front") - F.col("taken") > delay * SECOND
        )
        return F.coalesce(F.sum(F.when(include, F.col(column))), F.lit(0))

    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            sum_counts("readings").alias("num_readings"),
            sum_counts("readings", delay).alias("late_readings"),
            sum_counts("alerts", delay).alias("late_alerts"),
        )
        for delay in delays_seconds
    ]
    return with_max_event_time.agg(F.array(*delay_metrics).alias("losses")).select(
        F.inline("losses")
    )


def run_ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the lag between event time and arrival time."""
    return ingest_lag_profile(read_table(spark, data_dir, "readings"))


def run_lateness_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_seconds: Sequence[int] = DELAYS_SECONDS,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Count the readings and alerts that each watermark delay would drop as late data."""
    return lateness_budget(
        read_table(spark, data_dir, "readings"), delays_seconds, rule
    )
