"""Tests for device fault and idle detection, using synthetic readings and hand-computed results."""

import random
from datetime import datetime, timedelta

import pytest

from revwatch.functions.clock import DAY, HOUR, SECOND
from revwatch.plans.alerting.exposure import run_driver_alerts_per_distance
from revwatch.plans.driving.stretches import run_idle_periods
from revwatch.plans.quality.clocks import (
    run_device_clock_faults,
    run_repair_event_times,
)
from revwatch.plans.quality.devices import run_shared_car_ids, run_split_shared_tracks
from revwatch.sources.tables import read_table
from revwatch.streaming.detection import run_model_rpm_limits
from tests.awkward import write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows

NOON = datetime(2024, 1, 1, 12)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_reading(
    received_seconds, lag_seconds=0, car=1, speed=50, rpm=3000, gear=2
) -> tuple:
    return (
        None,
        at(received_seconds - lag_seconds),
        car,
        speed,
        rpm,
        gear,
        at(received_seconds),
    )


def write_data_dir(tmp_path, readings, **tables) -> str:
    return write_tables(
        tmp_path, readings=[(n, *row) for n, row in enumerate(readings)], **tables
    )


def test_clock_offsets_are_detected_and_repaired_per_device_for_shared_car_id(
    spark, tmp_path
):
    readings = [make_reading(2 * n, lag) for lag in (-3600, -7200) for n in range(3)]
    readings += [make_reading(2 * n, 900, car=2) for n in range(10)]
    readings += [make_reading(2 * n, 900, car=3) for n in range(9)]
    readings += [
        make_reading(0, 31 * 86_400, car=4),
        make_reading(0, 60, car=5),
        make_reading(0, -9, car=None),
    ]
    data_dir = write_data_dir(tmp_path, readings)
    assert collect_sorted_rows(run_device_clock_faults(spark, data_dir)) == [
        (1, "ahead", -2 * HOUR, 3, at(0), at(4)),
        (1, "ahead", -HOUR, 3, at(0), at(4)),
        (2, "slow", 900 * SECOND, 10, at(0), at(18)),
        (4, "reset", 31 * DAY, 1, at(0), at(0)),
    ]

    run_repair_event_times(
        spark, data_dir, sources=["readings"], output=f"{tmp_path}/repaired"
    )
    repaired = read_table(spark, f"{tmp_path}/repaired", "readings").collect()
    lags = {
        (row.car_id, (row.received_at - row.event_time).total_seconds())
        for row in repaired
    }
    assert len(repaired) == len(readings)
    assert lags == {(1, 0), (2, 0), (3, 900), (4, 0), (5, 60), (None, -9)}
    with pytest.raises(ValueError, match="must not replace"):
        run_repair_event_times(spark, data_dir, output=data_dir)


def test_shared_car_id_is_detected_and_split_by_device(spark, tmp_path):
    slow_readings = [make_reading(2 * n, speed=30) for n in range(150)]
    fast_readings = [make_reading(60.01 + 2 * n, speed=120) for n in range(60)]
    unshared_readings = [
        make_reading(2 * n, car=2) for n in range(150) if n not in (7, 8, 9, 10)
    ]
    data_dir = write_data_dir(
        tmp_path, [*slow_readings, *fast_readings, *unshared_readings]
    )
    assert collect_sorted_rows(run_shared_car_ids(spark, data_dir)) == [
        (1, 2, 2, at(60), at(120))
    ]
    tracks_df = (
        run_split_shared_tracks(spark, data_dir)
        .drop("reading_id", "event_time")
        .distinct()
    )
    assert collect_sorted_rows(tracks_df) == [
        (1, True, 0, 150),
        (1, True, 150, 60),
        (2, False, 210, 146),
    ]


def test_dense_track_split_matches_pairwise_reference(spark, tmp_path):
    rng = random.Random(1)
    speeds = (None, -(2**31), *range(0, 60, 5))
    times = [2 * rng.randrange(50, 70) + rng.randrange(90) / 1000 for _ in range(1500)]
    data_dir = write_data_dir(
        tmp_path, [make_reading(time, speed=rng.choice(speeds)) for time in times]
    )
    tracks_df = run_split_shared_tracks(spark, data_dir)
    assert_matches_sql(tracks_df, "split_shared_tracks", data_dir, min_rows=900)


def test_idle_period_requires_ten_seconds_with_engine_running(spark, tmp_path):
    rpm_by_time = {0: 800, 5: 950, 10: 800, 12: 0, 14: 800, 23: 800, 34: 800}
    data_dir = write_data_dir(
        tmp_path,
        [make_reading(time, speed=0, rpm=rpm) for time, rpm in rpm_by_time.items()],
    )
    assert collect_sorted_rows(run_idle_periods(spark, data_dir)) == [
        (1, at(0), at(10), 3, 950, 10 * SECOND)
    ]


def test_drive_is_attributed_to_driver_registered_at_drive_start(spark, tmp_path):
    readings = [make_reading(0, speed=120, rpm=7000), make_reading(60, speed=120)]
    readings += [make_reading(1000, speed=30), make_reading(1120, speed=150)]
    snapshots = [(1, 10, 1, 1, at(0)), (1, 20, 1, 1, at(30))]
    data_dir = write_data_dir(tmp_path, readings, car_snapshots=snapshots)
    actual = collect_sorted_rows(run_driver_alerts_per_distance(spark, data_dir))
    assert actual == [(10, 1, 1, 2.0, 0.5), (20, 1, 0, 3.0, 0.0)]


def test_model_rpm_limit_is_90th_percentile_of_valid_values(spark, tmp_path):
    readings = [
        make_reading(0, rpm=rpm) for rpm in (*range(100, 1100, 100), 9000, None)
    ]
    cars = [(1, 1, 5, 1), (1, 1, 6, 1)]
    data_dir = write_data_dir(tmp_path, [*readings, make_reading(0, car=9)], cars=cars)
    assert collect_sorted_rows(run_model_rpm_limits(spark, data_dir)) == [(5, 900)]
