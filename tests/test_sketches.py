"""Tests that approximate jobs match exact results within their stated error bounds."""

from datetime import datetime

import numpy as np
import pytest

from revwatch.plans.sketches.membership import run_approx_already_archived
from revwatch.plans.sketches.peers import run_approx_peer_cars
from revwatch.plans.sketches.traffic import (
    approx_heavy_cars,
    run_approx_active_cars,
    run_approx_heavy_cars,
    run_approx_signal_quantiles,
)
from revwatch.streaming.gauges import run_stream_approx_alerting_cars
from tests.awkward import write_tables
from tests.compare import run_query, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(
    actual: list[tuple], expected: list[tuple], num_exact_cols: int
) -> None:
    assert [row[:num_exact_cols] for row in actual] == [
        row[:num_exact_cols] for row in expected
    ]
    for estimates, counts in zip(actual, expected):
        assert estimates[num_exact_cols:] == pytest.approx(
            counts[num_exact_cols:], rel=0.05, abs=2
        )


def test_active_car_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT day, count(*) FILTER (own),
               count(DISTINCT car_id) FILTER (own), count(DISTINCT event_id) FILTER (own),
               count(DISTINCT car_id), count(DISTINCT event_id)
        FROM (SELECT *, received_at::DATE = day AS own
              FROM (SELECT DISTINCT received_at::DATE AS day FROM readings)
              JOIN readings ON received_at::DATE BETWEEN day - 6 AND day)
        GROUP BY day ORDER BY day"""
    assert_close_counts(
        collect_sorted_rows(run_approx_active_cars(spark, data_dir)),
        run_query(data_dir, exact_sql),
        2,
    )


def test_alerting_car_counts_are_within_tolerance_across_batches(spark, data_dir):
    exact_sql = """
        SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS start, start + INTERVAL 10 MINUTE,
               count(*), count(DISTINCT car_id), count(DISTINCT driver_id)
        FROM alert_records GROUP BY start ORDER BY start"""
    actual = collect_sorted_rows(
        run_stream_approx_alerting_cars(spark, data_dir, delivery_size=500)
    )
    assert_close_counts(actual, run_query(data_dir, exact_sql, "alert_records"), 3)


def test_signal_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups_sql = """
        SELECT model_id, sensor, list(v)
        FROM readings_with_model UNPIVOT (v FOR sensor IN (speed, rpm)) GROUP BY ALL"""
    values = {
        row[:2]: np.array(row[2])
        for row in run_query(data_dir, groups_sql, "readings_with_model")
    }
    actual = collect_sorted_rows(run_approx_signal_quantiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (*group, pct) for group in values for pct in (50, 90, 99)
    }
    for model, sensor, pct, size, estimate in actual:
        group = values[model, sensor]
        assert size == len(group)
        assert 100 * (group < estimate).sum() <= (pct + 1) * size
        assert 100 * (group <= estimate).sum() >= (pct - 1) * size


def test_all_null_sensor_has_no_quantiles(spark, tmp_path):
    reading = 1, None, None, None, 80, None, 3, datetime(2024, 1, 1)
    data_dir = write_tables(tmp_path, readings=[reading])
    quantiles_df = run_approx_signal_quantiles(spark, data_dir, pcts=[50])
    assert collect_sorted_rows(quantiles_df) == [(None, "speed", 50, 1, 80)]


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT car_id, count(*) AS n, (SELECT count(car_id) FROM readings) AS total
        FROM readings WHERE car_id IS NOT NULL GROUP BY car_id HAVING 100 * n >= total ORDER BY 1"""
    assert collect_sorted_rows(run_approx_heavy_cars(spark, data_dir)) == run_query(
        data_dir, exact_sql
    )


def test_heavy_hitter_at_threshold_is_found_among_many_rare_keys(spark):
    readings_df = spark.range(200_000).selectExpr("if(id % 100 = 0, -1, id) AS car_id")
    assert collect_sorted_rows(approx_heavy_cars(readings_df)) == [(-1, 2000, 200_000)]


def test_archive_membership_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    exact_sql = """
        SELECT event_id, count(*), event_id IN (SELECT event_id FROM readings WHERE event_id <> '')
        FROM sensor_records WHERE event_id <> '' GROUP BY event_id ORDER BY event_id"""
    expected = run_query(data_dir, exact_sql, "sensor_records")
    actual = collect_sorted_rows(
        run_approx_already_archived(spark, data_dir, output=str(tmp_path))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    is_archived, maybe_archived = (
        np.array([row[2] for row in rows]) for rows in (expected, actual)
    )
    assert is_archived.any() and maybe_archived[is_archived].all()
    assert maybe_archived[~is_archived].sum() <= (~is_archived).sum() / 100 + 5
    ((num_ids,),) = run_query(data_dir, "SELECT count(DISTINCT event_id) FROM readings")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.parquet"))
        < 3 * num_ids + 4096
    )


def test_peer_cars_are_approximate_nearest_neighbors(spark, data_dir):
    usage_sql = """
        SELECT car_id, list(speed // 20), list(gear - 1) FROM readings
        WHERE car_id IS NOT NULL AND speed BETWEEN 0 AND 199 AND gear BETWEEN 1 AND 7
        GROUP BY ALL"""
    profiles = {
        car: np.r_[np.bincount(bands, minlength=10), np.bincount(gears, minlength=7)]
        / len(bands)
        for car, bands, gears in run_query(data_dir, usage_sql)
    }
    actual = collect_sorted_rows(run_approx_peer_cars(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (car, n) for car in sorted(profiles) for n in range(1, 6)
    ]
    profile_matrix = np.array(list(profiles.values()))
    for car, _, peer, distance in actual:
        assert peer != car
        assert distance == pytest.approx(np.linalg.norm(profiles[car] - profiles[peer]))
        assert (
            distance
            <= 1.1 * np.sort(np.linalg.norm(profile_matrix - profiles[car], axis=1))[5]
            + 1e-6
        )
