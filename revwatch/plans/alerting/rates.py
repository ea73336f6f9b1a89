"""Alert rates and counts by model, colour, driver and car."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule, wrong_gear
from revwatch.functions.measures import Measure
from revwatch.functions.readings import SENSORS
from revwatch.operators.enrichment import get_car_driver_pairs, with_color, with_model
from revwatch.operators.joins import lookup_join
from revwatch.operators.prefix import with_running_total
from revwatch.operators.tracks import filter_trackable_readings
from revwatch.sources.tables import read_table, read_tables
from revwatch.sources.workspace import materialize

TOP_CARS = 10

_RATE_BLOCKS = 1 << 16


def _alert_rate() -> Column:
    return F.col("num_alerts") / F.col("num_readings")


def _count_per_register_row(
    readings: DataFrame, register: DataFrame, rule: AlertRule, *keys: str
) -> DataFrame:
    """Count readings and alerts per car, `keys` and `register` row, matching enrichment's fan-out.

    Both sides are pre-aggregated before the join, so a hot-key car collapses to a single row.
    """
    counts = readings.groupBy("car_id", *keys).agg(
        F.count("*").alias("num_readings"),
        F.count_if(rule.matches()).alias("num_alerts"),
    )
    weight = F.coalesce("count", F.lit(1))
    return counts.join(
        register.groupBy(*register.columns).count(), "car_id", "left"
    ).withColumns(
        {name: F.col(name) * weight for name in ("num_readings", "num_alerts")}
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def alert_rate_rollup(
    readings: DataFrame,
    cars: DataFrame,
    car_models: DataFrame,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Roll up alert rates to `model`, `brand` and `fleet` grain. Null names form their own groups."""
    group_cols = ("brand_name", "model_name")
    register = with_model(cars, car_models).select("car_id", *group_cols)
    grain = (
        F.when(F.grouping("brand_name") == 1, "fleet")
        .when(F.grouping("model_name") == 1, "brand")
        .otherwise("model")
    )
    return (
        _count_per_register_row(readings, register, rule)
        .rollup(*group_cols)
        .agg(
            grain.alias("grain"),
            *_sum_columns("num_readings", "num_alerts"),
            F.count_distinct("car_id").alias("num_cars"),
        )
        .select("grain", *group_cols, "num_readings", "num_alerts", "num_cars")
        .withColumn("alert_rate", _alert_rate())
    )


def alert_rate_by_color(
    readings: DataFrame,
    cars: DataFrame,
    car_colors: DataFrame,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Compute each colour's daily alert rate and its share of that day's alerts."""
    timestamped = readings.filter(F.col("event_time").isNotNull())
    dated = timestamped.withColumn("event_date", F.col("event_time").cast("date"))
    register = with_color(cars, car_colors).select("car_id", "color_name")
    daily_alerts = F.sum("num_alerts").over(Window.partitionBy("event_date"))
    return (
        _count_per_register_row(dated, register, rule, "event_date")
        .groupBy("event_date", "color_name")
        .agg(*_sum_columns("num_readings", "num_alerts"))
        .withColumn("alert_rate", _alert_rate())
        .withColumn("share_of_alerts", F.try_divide("num_alerts", daily_alerts))
    )


def driver_scorecard(
    readings: DataFrame, cars: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Compute per-driver counts over complete readings, and a `risk_rank` by alert rate.

    Ties share a rank. It is a running count over distinct rates, avoiding a global sort of drivers.
    """
    conditions = {
        "num_readings": F.lit(True),
        "num_fast": rule.fast(),
        "num_high_rpm": rule.high_rpm(),
        "num_wrong_gear": wrong_gear(),
        "num_alerts": rule.matches(),
    }
    per_car = materialize(
        readings.dropna(subset=list(SENSORS))
        .groupBy("car_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    drivers = materialize(
        lookup_join(get_car_driver_pairs(cars), per_car, ["car_id"], "inner")
        .groupBy("driver_id")
        .agg(F.count("*").alias("num_cars"), *_sum_columns(*conditions))
        .withColumn("alert_rate", _alert_rate())
    )
    negated_rate = -F.col("alert_rate")
    ranks = with_running_total(
        drivers.groupBy("alert_rate").count(),
        "riskier",
        Measure(F.sum, F.col("count")),
        order=negated_rate,
        block=F.floor(negated_rate * _RATE_BLOCKS),
    ).select("alert_rate", (F.coalesce("riskier", F.lit(0)) + 1).alias("risk_rank"))
    return lookup_join(drivers, materialize(ranks), ["alert_rate"])


def top_alert_cars_daily(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE, top: int = TOP_CARS
) -> DataFrame:
    """Return each day's `top` cars by alert count, with their worst alert by speed, then rpm.

    Spark limits each task's rows to the `top` per day before shuffling them for the ranking.
    """
    severity = F.struct("speed", "rpm", F.bitwise_not("reading_id"))
    detail_cols = ("reading_id", *SENSORS)
    worst_alert = F.max_by(F.struct(*detail_cols), severity)
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("num_alerts"), "car_id"
    )
    return (
        filter_trackable_readings(readings.filter(rule.matches()))
        .groupBy(F.col("event_time").cast("date").alias("event_date"), "car_id")
        .agg(F.count("*").alias("num_alerts"), worst_alert.alias("worst"))
        .select(
            "event_date",
            F.row_number().over(rank_window).alias("place"),
            "car_id",
            "num_alerts",
            *(F.col("worst")[name].alias(f"worst_{name}") for name in detail_cols),
        )
        .filter(F.col("place") <= top)
    )


def run_alert_rate_rollup(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Compute alerts per reading for each model, each brand and the whole fleet."""
    return alert_rate_rollup(
        *read_tables(spark, data_dir, "readings", "cars", "car_models"), rule
    )


def run_alert_rate_by_color(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Compute daily alert counts and alerts per reading for each colour."""
    tables = read_tables(spark, data_dir, "readings", "cars", "car_colors")
    return alert_rate_by_color(*tables, rule)


def run_driver_scorecard(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Rank all drivers by alert rate, with counts for each of the three alert conditions."""
    return driver_scorecard(*read_tables(spark, data_dir, "readings", "cars"), rule)


def run_top_alert_cars_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    top: int = TOP_CARS,
) -> DataFrame:
    """Return the cars with the most alerts per day, with details of each car's worst alert."""
    return top_alert_cars_daily(read_table(spark, data_dir, "readings"), rule, top)
