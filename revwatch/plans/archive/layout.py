"""Rewrite the stored readings: deduplicate, partition by day, or downsample."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.alerts import STANDARD_RULE, AlertRule
from revwatch.functions.basics import floor_to
from revwatch.functions.clock import MINUTE, from_epoch_micros
from revwatch.functions.readings import SENSORS, has_event_id
from revwatch.operators.tracks import split_skewed_readings, tracks
from revwatch.schemas import READINGS
from revwatch.session import setting
from revwatch.sources.tables import read_table, replace_table
from revwatch.sources.workspace import scratch_path

_SORT_AGGREGATE_SETTING = "spark.sql.execution.replaceHashWithSortAgg"


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Keep the first arrival per event id, count its `deliveries` and flag `conflicting` ones.

    Readings without an event id are all kept. Each forms its own group, which avoids a hot key.
    """
    payload_cols = ("event_time", "car_id", *SENSORS)
    payload = F.struct(*payload_cols)
    return (
        readings.groupBy(
            "event_id", F.when(~has_event_id(), F.col("reading_id")).alias("alone")
        )
        .agg(
            F.min(F.struct("received_at", "reading_id", *payload_cols)).alias("first"),
            F.count("*").alias("deliveries"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .select("event_id", "first.*", "deliveries", "conflicting")
        .select(*READINGS.fieldNames(), "deliveries", "conflicting")
    )


def archive_by_day(readings: DataFrame, path: str) -> DataFrame:
    """Write the readings partitioned by `event_date`, and return the stored table."""
    dated = readings.withColumn("event_date", F.col("event_time").cast("date"))
    return replace_table(dated, path, folder_per="event_date")


def control_totals(archive: DataFrame) -> DataFrame:
    """Compute daily counts, time ranges and sums to reconcile an archive with its source."""
    return archive.groupBy("event_date").agg(
        F.count("*").alias("num_readings"),
        F.count_distinct("car_id").alias("num_cars"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.sum("speed").alias("speed_sum"),
        F.sum("rpm").alias("rpm_sum"),
    )


def downsample_readings(track: DataFrame, rule: AlertRule = STANDARD_RULE) -> DataFrame:
    """Aggregate to one row per car and minute. `main_gear` is the mode, taking the lowest on ties."""
    speed_time = F.when(F.col("speed").isNotNull(), F.col("time_us"))
    per_minute = track.groupBy("car_id", _minute_bucket().alias("minute_start")).agg(
        F.count("*").alias("num_readings"),
        F.count_if(rule.matches()).alias("num_alerts"),
        F.min_by("speed", speed_time).alias("first_speed"),
        F.max_by("speed", speed_time).alias("last_speed"),
        F.max("speed").alias("maximum_speed"),
        F.avg("speed").alias("mean_speed"),
        F.avg("rpm").alias("mean_rpm"),
        F.mode("gear", deterministic=True).alias("main_gear"),
    )
    return per_minute.withColumn(
        "minute_start", from_epoch_micros(F.col("minute_start"))
    )


def _minute_bucket() -> Column:
    return floor_to(F.col("time_us"), MINUTE)


def run_dedup_readings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the deduplicated readings, flagging events whose duplicates conflict."""
    deduped = dedup_readings(read_table(spark, data_dir, "readings"))
    return replace_table(deduped, output or scratch_path(spark, "unique-readings"))


def run_archive_by_day(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the readings partitioned by day, and return control totals for the output."""
    output = output or scratch_path(spark, "readings-by-day")
    return control_totals(
        archive_by_day(read_table(spark, data_dir, "readings"), output)
    )


def run_downsample_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = STANDARD_RULE,
    output: str | None = None,
) -> DataFrame:
    """Write one row per car and minute, partitioned by day, for long-term retention."""
    balanced, skewed, tasks = split_skewed_readings(
        read_table(spark, data_dir, "readings"), MINUTE
    )
    balanced_per_minute = downsample_readings(
        tracks(balanced, _minute_bucket(), tasks), rule
    )
    # Skewed minutes are spread across tasks instead, and combined from partial aggregates.
    per_minute = balanced_per_minute.unionByName(
        downsample_readings(tracks(skewed), rule)
    )
    dated = per_minute.withColumn("event_date", F.col("minute_start").cast("date"))
    output = output or scratch_path(spark, "readings-by-minute")
    # The balanced track is already sorted. Without this, Spark would buffer and sort it again.
    with setting(spark, _SORT_AGGREGATE_SETTING, "true"):
        return replace_table(dated, output, folder_per="event_date").drop("event_date")
