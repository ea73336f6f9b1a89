"""The three streaming stages as batch jobs over stored readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.operators.enrichment import Dimensions, enrich, with_car, with_color
from revwatch.operators.summary import COUNTED_COLORS, SUMMARY_WINDOW, summarize_alerts
from revwatch.sources.tables import read_table, read_tables


def enrich_readings(readings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich stored readings with the same fields that the enrichment job adds."""
    return enrich(readings.drop("received_at"), dimensions.car_details())


def detect_alerts(
    readings: DataFrame, dimensions: Dimensions, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return enriched alerts. The rule needs no lookup, so it is applied before the join."""
    return enrich_readings(readings.filter(rule.matches()), dimensions)


def alert_report(
    readings: DataFrame,
    cars: DataFrame,
    car_colors: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    window: str = SUMMARY_WINDOW,
    colors: Sequence[str] = COUNTED_COLORS,
) -> DataFrame:
    """Summarize alerts by `event_time` window.

    As in the streaming jobs, an alert counts once per register row of its car. Duplicate register
    rows are pre-aggregated into a weight to avoid join fan-out.
    """
    alerts = readings.filter(rule.matches() & F.col("event_time").isNotNull())
    color_counts = with_color(cars, car_colors).groupBy("car_id", "color_name").count()
    weight = F.coalesce("count", F.lit(1))
    return summarize_alerts(
        with_car(alerts, color_counts), "event_time", window, colors, weight
    )


def run_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all stored readings as the streaming job would."""
    readings = read_table(spark, data_dir, "readings")
    return enrich_readings(readings, Dimensions.read(spark, data_dir))


def run_detect_alerts(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """List every alert in the stored readings with its driver, brand, model and colour."""
    readings = read_table(spark, data_dir, "readings")
    return detect_alerts(readings, Dimensions.read(spark, data_dir), rule)


def run_alert_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    window: str = SUMMARY_WINDOW,
    colors: Sequence[str] = COUNTED_COLORS,
) -> DataFrame:
    """Report alert totals, counts by colour and peak values per window for the stored readings."""
    tables = read_tables(spark, data_dir, "readings", "cars", "car_colors")
    return alert_report(*tables, rule, window, colors)
