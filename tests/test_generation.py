"""Tests for generated fleets and readings: value ranges, distributions and reproducibility."""

import json
import math
import time
from collections import Counter
from datetime import datetime

from revwatch.operators.messages import READING_FIELDS, encode
from revwatch.plans.fleet.dimensions import create_dimensions
from revwatch.plans.fleet.generation import (
    devices,
    generate_fleet,
    generate_readings,
    run_generate_fleet,
    run_generate_readings,
)
from revwatch.session import setting
from revwatch.sources.topics import MessageFolder
from revwatch.streaming.generation import start_generation
from tests.awkward import write_tables
from tests.compare import run_query, collect_sorted_rows

UUID_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def test_fleet_values_are_in_range_and_uniformly_distributed(spark):
    size = 20_000
    fleet_pdf = generate_fleet(spark, size).toPandas()
    assert sorted(fleet_pdf.car_no) == list(range(size))
    assert fleet_pdf.driver_id.between(100_000_000, 999_999_999).all()
    pair_counts = Counter(zip(fleet_pdf.model_id, fleet_pdf.color_id))
    assert set(pair_counts) == {
        (model, color) for model in range(1, 8) for color in range(1, 8)
    }
    assert all(
        abs(count - size / 49) <= 3 + math.sqrt(size) for count in pair_counts.values()
    )


def test_car_ids_are_unique_until_id_range_is_exhausted(spark):
    ids = generate_fleet(spark, 9_000_000).select("car_id").toPandas().car_id
    assert (ids.min(), ids.max(), ids.is_unique) == (1_000_000, 9_999_999, True)


def test_fleet_depends_on_seed_but_not_on_partitioning(spark, small_dir):
    baseline = collect_sorted_rows(run_generate_fleet(spark, small_dir))
    assert [(len(baseline),)] == run_query(small_dir, "SELECT count(*) FROM cars")
    with setting(spark, "spark.sql.leafNodeDefaultParallelism", "1"):
        assert (
            collect_sorted_rows(generate_fleet(spark, len(baseline), seed=42))
            == baseline
        )
    assert not set(
        collect_sorted_rows(generate_fleet(spark, len(baseline), seed=43))
    ) & set(baseline)


def test_created_dimensions_have_referential_integrity(spark, tmp_path):
    cars_pdf = create_dimensions(spark, str(tmp_path), size=200).toPandas()
    assert len(cars_pdf) == 200 and cars_pdf.notna().all(axis=None)
    assert cars_pdf.color_name.nunique() == cars_pdf.model_name.nunique() == 7


def test_generates_one_reading_per_car_row_per_tick(spark, tmp_path):
    cars = [(1, 1, 1, 1)] * 1001 + [(2, None, None, None)]
    readings_pdf = run_generate_readings(
        spark, write_tables(tmp_path, cars=cars)
    ).toPandas()
    ticks = [f"2024-03-01 00:00:{second:02}" for second in range(0, 60, 2)]
    assert Counter(zip(readings_pdf.car_id, readings_pdf.event_time)) == {
        (car_id, tick): count for car_id, count in ((1, 1001), (2, 1)) for tick in ticks
    }
    assert (
        readings_pdf.event_id.is_unique
        and readings_pdf.event_id.str.fullmatch(UUID_PATTERN).all()
    )
    assert set(readings_pdf.speed) == set(range(200)) and set(readings_pdf.gear) == set(
        range(1, 8)
    )
    assert readings_pdf.rpm.between(0, 7999).all()
    over_threshold_count = (
        (readings_pdf.speed >= 120) & (readings_pdf.rpm >= 6000)
    ).sum()
    assert abs(over_threshold_count - len(readings_pdf) / 10) <= 2 * math.sqrt(
        len(readings_pdf)
    )


def generate_in_two_runs(spark, base_dir, **options) -> MessageFolder:
    cars_path = (
        write_tables(base_dir, cars=[(1, 1, 1, 1), (1, 1, 1, 1), (2, 2, 2, 2)])
        + "/cars.parquet"
    )
    sink = MessageFolder(f"{base_dir}/sensors")
    checkpoint = f"{base_dir}/checkpoint"
    for _ in range(2):
        (query,) = start_generation(
            spark, cars_path, sink, checkpoint, cadence="1 hour", **options
        )
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        query.stop()
        assert query.exception() is None
    return sink


def test_stream_resumes_at_next_tick_and_matches_batch_output(spark, tmp_path):
    start = datetime(2024, 3, 1)
    sink = generate_in_two_runs(spark, tmp_path, start=start)
    payloads = collect_sorted_rows(sink.read(spark).select("payload"))
    devices_df = devices(spark.read.parquet(f"{tmp_path}/cars.parquet"))
    batch_df = generate_readings(devices_df, range(len(payloads) // 3), start)
    assert len(payloads) >= 6 and payloads == collect_sorted_rows(
        encode(batch_df, READING_FIELDS)
    )


def test_default_start_time_is_preserved_across_restarts(spark, tmp_path):
    rows = generate_in_two_runs(spark, tmp_path, period_seconds=7).read(spark).collect()
    times = sorted(
        {datetime.fromisoformat(json.loads(row.payload)["event_time"]) for row in rows}
    )
    assert (times[1] - times[0]).total_seconds() == 7
