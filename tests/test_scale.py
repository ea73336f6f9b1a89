"""Query plan tests for predicate pushdown, broadcast joins and skew handling."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from revwatch.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from revwatch.operators.messages import decode, encode
from revwatch.operators.tracks import tracks, with_previous
from revwatch.plans.alerting.rates import run_top_alert_cars_daily
from revwatch.plans.backfill.alerts import run_alert_report, run_enrich_readings
from revwatch.plans.driving.stretches import find_stuck_sensors
from revwatch.plans.quality.timing import run_lateness_budget
from revwatch.schemas import READINGS
from revwatch.session import setting
from revwatch.sources.topics import MessageFolder
from revwatch.streaming.enrichment import start_enrichment
from tests.awkward import write_tables
from tests.compare import assert_same_rows, create_df, get_query_plan


@pytest.fixture
def twelve_partitions(spark):
    with (
        setting(spark, "spark.sql.shuffle.partitions", "12"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def max_partition_share(df) -> float:
    partitions = df.withColumn("partition", F.spark_partition_id()).toPandas()[
        "partition"
    ]
    return partitions.value_counts(normalize=True).max()


def max_hash_aggregate_groups(node) -> int:
    """Return the largest output row count of any hash aggregate in an executed plan."""
    children = node.children()
    is_hash_aggregate = "HashAggregate" in node.nodeName()
    num_groups = (
        node.metrics().apply("numOutputRows").value() if is_hash_aggregate else 0
    )
    return max(
        [
            num_groups,
            *(
                max_hash_aggregate_groups(children.apply(n))
                for n in range(children.size())
            ),
        ]
    )


def test_alert_report_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(run_alert_report(spark, small_dir))
    assert (
        "GreaterThanOrEqual(speed,120)" in plan
        and "GreaterThanOrEqual(rpm,6000)" in plan
    )
    assert "event_id" not in plan and "Python" not in plan


def test_enrichment_with_small_lookup_avoids_shuffle(spark, small_dir):
    assert "hashpartitioning" not in get_query_plan(
        run_enrich_readings(spark, small_dir)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_enrichment_does_not_broadcast_above_threshold(spark, small_dir):
    assert "Broadcast" not in get_query_plan(run_enrich_readings(spark, small_dir))


@pytest.mark.usefixtures("no_broadcast", "twelve_partitions")
def test_stream_salts_new_hot_keys_without_shuffling_full_lookup(spark, tmp_path):
    lookup_dir = write_tables(
        tmp_path, cars=[(car, car + 1, 1, 1) for car in range(3000)]
    )
    max_shares, shuffle_inputs = [], []

    class SpyMessageFolder(MessageFolder):
        def publish(self, messages, once=None):
            max_shares.append(max_partition_share(messages))
            shuffle_inputs.extend(
                re.findall(r"Exchange\nInput .*", get_query_plan(messages))
            )
            return super().publish(messages, once)

    source = MessageFolder(f"{tmp_path}/sensors")
    sink = SpyMessageFolder(f"{tmp_path}/enriched")
    source.prepare(spark)
    (query,) = start_enrichment(spark, source, lookup_dir, sink, f"{tmp_path}/state")
    try:
        for hot_car_id in (7, 8):
            cars_df = spark.range(0, 4000, 1, 1).selectExpr(
                f"if(id % 5 > 0, {hot_car_id}, id) AS car_id"
            )
            source.publish(encode(cars_df, ["car_id"]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert len(max_shares) == 2 and max(max_shares) < 0.45
    # The only lookup rows that get shuffled are the salted copies for the hot keys.
    assert shuffle_inputs and all(
        "_salt" in columns for columns in shuffle_inputs if "driver_id" in columns
    )
    enriched_df = decode(sink.read(spark), ["car_id", "driver_id"])
    assert (
        enriched_df.where("driver_id <=> if(car_id < 3000, car_id + 1, NULL)").count()
        == 8000
    )


@pytest.mark.usefixtures("no_broadcast")
def test_filter_is_pushed_down_through_salted_join(spark, small_dir):
    high_rpm_df = run_enrich_readings(spark, small_dir).where("rpm > 7000")
    assert "GreaterThan(rpm,7000)" in get_query_plan(high_rpm_df)


def test_lateness_budget_avoids_join(spark, small_dir):
    plan = get_query_plan(run_lateness_budget(spark, small_dir))
    assert "Join" not in plan and "ExistingRDD" not in plan


def test_daily_ranking_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        run_top_alert_cars_daily(spark, small_dir)
    )


def test_fits_broadcast_considers_row_size_and_count(spark):
    small_df = spark.range(10)
    long_text = F.repeat(F.lit("x"), 500)
    with setting(spark, BROADCAST_LIMIT_SETTING, "2kb"):
        assert fits_broadcast(small_df)
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(small_df.withColumn("name", long_text))
        assert not fits_broadcast(
            small_df.withColumn("names", F.array(F.struct(long_text)))
        )


@pytest.mark.usefixtures("no_broadcast", "twelve_partitions")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    join_key = F.when(F.col("id") % 5 > 0, F.lit(hot_key)).otherwise(F.col("id") % 997)
    facts_df = spark.range(0, 24_000, numPartitions=24).select(join_key.alias("key"))
    lookup_df = spark.range(1000).select(
        (F.col("id") % 900).alias("key"), F.col("id").alias("value")
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"])
    assert max_partition_share(joined_df) < 0.35
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))


@pytest.mark.usefixtures("twelve_partitions")
def test_single_car_track_is_distributed_across_partitions(spark):
    start = datetime(2024, 1, 1)
    rows = [
        (n, None, start + timedelta(seconds=2 * n), 1, 50, 3000, 2, start)
        for n in range(6000)
    ]
    lagged_df = with_previous(
        tracks(create_df(spark, rows, READINGS)), ["speed"], 10_000_000
    )
    assert max_partition_share(lagged_df) < 0.2
    assert lagged_df.where("previous IS NULL").count() == 1


@pytest.mark.parametrize("repeats", [1, 2, 4])
def test_stuck_sensors_excludes_short_runs_from_hash_aggregates(spark, repeats):
    track_df = spark.range(6000).selectExpr(
        "1L AS car_id",
        "id * 100000 AS time_us",
        "50 AS speed",
        f"int(if(id BETWEEN 1196 AND 1203, 9000, id DIV {repeats})) AS rpm",
        "2 AS gear",
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        stuck_df = find_stuck_sensors(track_df)
        assert [(run.num_readings, run.rpm) for run in stuck_df.collect()] == [
            (8, 9000)
        ]
        # The track spans five time buckets, each with two boundaries.
        assert (
            max_hash_aggregate_groups(stuck_df._jdf.queryExecution().executedPlan())
            <= 10
        )
