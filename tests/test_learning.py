"""Tests for ML models, using brute-force references, held-out rows and injected anomalies."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from revwatch.plans.learning.calibration import run_gear_ratio_calibration
from revwatch.plans.learning.drivers import score_drives, run_driver_change_detection
from revwatch.plans.learning.gearbox import (
    run_gear_classifier,
    run_rpm_regression,
    with_predicted_gear,
    with_predicted_rpm,
)
from revwatch.plans.learning.styles import (
    FEATURES,
    run_driving_style_clusters,
    with_style_cluster,
)
from revwatch.plans.learning.warning import run_alert_early_warning
from revwatch.session import setting
from revwatch.sources.tables import read_table
from tests.awkward import write_tables
from tests.compare import create_df, run_query, collect_sorted_rows

VALID_READING_FILTER = (
    "speed BETWEEN 0 AND 199 AND rpm BETWEEN 0 AND 7999 AND gear BETWEEN 1 AND 7"
)
TRAINING_DAY = datetime(2024, 2, 26)
HELD_OUT_DAY = datetime(2024, 2, 28)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def refit_row_by_row(speed: np.ndarray, rpm: np.ndarray, iteration: int = 1) -> tuple:
    coefficients = np.polyfit(speed, rpm, 1)
    residuals = np.abs(rpm - np.polyval(coefficients, speed))
    is_outlier = (residuals > 1 + 1e-7) & (
        residuals > 3 * np.sqrt(np.mean(residuals**2)) + 1e-7
    )
    if iteration == 10 or not is_outlier.any() or len(set(speed[~is_outlier])) < 2:
        return len(speed), iteration, *coefficients
    return refit_row_by_row(speed[~is_outlier], rpm[~is_outlier], iteration + 1)


def test_calibration_matches_row_level_refit(spark, data_dir):
    groups_sql = f"""
        SELECT model_id, gear, list(speed), list(rpm) FROM readings_with_model
        WHERE {VALID_READING_FILTER} AND model_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT speed) > 1 ORDER BY ALL"""
    expected = [
        (model_id, gear, len(speed), *refit_row_by_row(np.array(speed), np.array(rpm)))
        for model_id, gear, speed, rpm in run_query(
            data_dir, groups_sql, "readings_with_model"
        )
    ]
    actual = collect_sorted_rows(run_gear_ratio_calibration(spark, data_dir))
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-6)


def test_gear_classifier_halves_errors_of_rule_based_baseline(spark, sample_dir):
    speeds_df = read_table(spark, sample_dir, "readings").select("reading_id", "speed")
    scored_pdf = (
        run_gear_classifier(spark, sample_dir).join(speeds_df, "reading_id").toPandas()
    )
    assert scored_pdf.predicted_gear.between(1, 7).all()
    test_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.gear.between(1, 7)]
    baseline_gear = ((test_pdf.speed + 15) // 30).clip(1, 7)
    assert (test_pdf.predicted_gear != test_pdf.gear).sum() <= (
        baseline_gear != test_pdf.gear
    ).sum() / 2


def test_rpm_regression_outperforms_mean_baseline(spark, sample_dir):
    scored_pdf = run_rpm_regression(spark, sample_dir).toPandas()
    assert [(len(scored_pdf),)] == run_query(
        sample_dir, f"SELECT count(*) FROM readings WHERE {VALID_READING_FILTER}"
    )
    train_pdf = scored_pdf[~scored_pdf.held_out]
    test_pdf = scored_pdf[scored_pdf.held_out]
    assert np.isfinite(scored_pdf.predicted_rpm).all()
    assert (
        test_pdf.excess_rpm.abs().mean()
        <= 0.4 * (test_pdf.rpm - train_pdf.rpm.mean()).abs().mean()
    )


def test_saved_gearbox_model_scores_new_readings_and_ignores_held_out_rows(
    spark, tmp_path
):
    points = [
        (speed, 800 + 100 // gear * speed, gear)
        for gear in (1, 2)
        for speed in range(60)
    ]
    rows = [(*point, TRAINING_DAY) for point in points] + [
        (40, 7999, 1, HELD_OUT_DAY)
    ] * 500
    readings = [(n, None, None, 1, *row) for n, row in enumerate(rows)]
    data_dir = write_tables(tmp_path, readings=readings, cars=[(1, 1, 1, 1)])
    run_rpm_regression(spark, data_dir, output=f"{tmp_path}/model")
    model_df = spark.read.parquet(f"{tmp_path}/model")

    new_readings = [(None, 40, 4800, 1), (1, 40, 2800, 2), (99, 40, 2800, 7)]
    new_readings = create_df(
        spark, new_readings, "model_id long, speed int, rpm int, gear int"
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(with_predicted_gear(new_readings, model_df))
    ] == [1, 2, 2]
    predicted_rpms = [
        row[-1]
        for row in collect_sorted_rows(with_predicted_rpm(new_readings, model_df))
    ]
    assert predicted_rpms == pytest.approx([4800, 2800, 2800])


def test_small_sample_regression_shrinks_toward_fleet_fit(spark, tmp_path):
    common = [(1, speed, 1000 + 50 * speed) for speed in range(100)] * 5
    rare = [(2, speed, 2000 + 50 * speed) for speed in range(10, 90, 10)]
    readings = [
        (n, None, None, *row, 1, TRAINING_DAY) for n, row in enumerate([*common, *rare])
    ]
    data_dir = write_tables(
        tmp_path, readings=readings, cars=[(1, 1, 1, 1), (2, 2, 2, 1)]
    )
    scored_pdf = run_rpm_regression(spark, data_dir).where("car_id = 2").toPandas()
    assert scored_pdf.excess_rpm.tolist() == pytest.approx([500] * 8)


def test_models_predict_with_empty_training_set(spark, tmp_path):
    reading = 1, None, HELD_OUT_DAY, 1, 90, 4000, 3, HELD_OUT_DAY
    data_dir = write_tables(tmp_path, readings=[reading])
    assert run_gear_classifier(spark, data_dir).first().predicted_gear == 3
    assert np.isfinite(run_rpm_regression(spark, data_dir).first().predicted_rpm)
    assert 0 <= run_alert_early_warning(spark, data_dir).first().risk <= 1


def test_early_warning_labels(spark, awkward_dir):
    labels_sql = f"""
        SELECT reading_id, event_time >= TIMESTAMP '2024-02-28', EXISTS (
            SELECT 1 FROM tracks later WHERE later.car_id = now.car_id AND later.is_alert
            AND later.event_time BETWEEN now.event_time AND now.event_time + INTERVAL 10 SECOND)
        FROM tracks now WHERE {VALID_READING_FILTER} AND NOT is_alert ORDER BY reading_id"""
    actual_df = run_alert_early_warning(spark, awkward_dir).drop("risk")
    assert collect_sorted_rows(actual_df) == run_query(
        awkward_dir, labels_sql, "tracks"
    )


def test_early_warning_outperforms_constant_and_speed_only_baselines(spark, sample_dir):
    speeds_df = read_table(spark, sample_dir, "readings").select("reading_id", "speed")
    scored_pdf = (
        run_alert_early_warning(spark, sample_dir)
        .join(speeds_df, "reading_id")
        .toPandas()
    )
    test_pdf = scored_pdf[scored_pdf.held_out]
    base_rate = scored_pdf[~scored_pdf.held_out].alert_follows.mean()
    assert scored_pdf.risk.between(0, 1).all()
    assert sum((test_pdf.risk - test_pdf.alert_follows) ** 2) < sum(
        (base_rate - test_pdf.alert_follows) ** 2
    )
    assert roc_auc(test_pdf.risk, test_pdf.alert_follows) >= roc_auc(
        test_pdf.speed, test_pdf.alert_follows
    )


def test_risk_score_has_no_leakage_from_future_readings(spark, small_dir, tmp_path):
    past_readings = run_query(
        small_dir, "SELECT * FROM readings WHERE event_time < '2024-02-29 07:00:20'"
    )
    partial_scores_df = run_alert_early_warning(
        spark, write_tables(tmp_path, readings=past_readings)
    )
    full_scores_df = run_alert_early_warning(spark, small_dir)
    risks = set(collect_sorted_rows(partial_scores_df.select("reading_id", "risk")))
    assert risks < set(collect_sorted_rows(full_scores_df.select("reading_id", "risk")))


def test_style_clusters_are_compact_ordered_and_reproducible(
    spark, sample_dir, tmp_path
):
    result_df = run_driving_style_clusters(spark, sample_dir, output=str(tmp_path))
    cars_pdf = result_df.toPandas()
    features = cars_pdf[list(FEATURES)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(cars_pdf.cluster).mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4]
        and centroids.mean_speed.is_monotonic_increasing
    )
    squared_distances = ((z_scores.values[:, None] - centroids.values[None]) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == cars_pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[cars_pdf.index, cars_pdf.cluster - 1].sum()
        <= (z_scores.values**2).sum() / 2
    )

    assignments = collect_sorted_rows(result_df.select("car_id", "cluster"))
    predicted_df = with_style_cluster(
        result_df.drop("cluster"), spark.read.parquet(str(tmp_path))
    )
    assert collect_sorted_rows(predicted_df.select("car_id", "cluster")) == assignments
    with setting(spark, "spark.sql.shuffle.partitions", "7"):
        rerun_df = run_driving_style_clusters(spark, sample_dir)
    assert collect_sorted_rows(rerun_df.select("car_id", "cluster")) == assignments


@pytest.mark.parametrize("speeds", [[50, 50], [90, 50, 50], [*[10] * 30, 11, 12, 199]])
def test_few_distinct_feature_vectors_each_get_own_cluster(spark, tmp_path, speeds):
    readings = [
        (n, None, None, n, speed, 3000, 1, TRAINING_DAY)
        for n, speed in enumerate(speeds)
    ]
    clusters_df = run_driving_style_clusters(
        spark, write_tables(tmp_path, readings=readings)
    )
    expected = [
        (car_id, sorted(set(speeds)).index(speed) + 1)
        for car_id, speed in enumerate(speeds)
    ]
    assert collect_sorted_rows(clusters_df.select("car_id", "cluster")) == expected


def test_flags_only_unregistered_driver_changes(spark, tmp_path):
    rng = random.Random(1)
    readings = []
    snapshots = []
    lent_car_id, sold_car_id = 0, 1
    for car_id in range(40):
        for day in range(6):
            midnight = TRAINING_DAY + timedelta(days=day)
            is_sold = car_id == sold_car_id and day >= 3
            speed_per_gear = (
                38 if is_sold or (car_id, day) == (lent_car_id, 4) else 24 + car_id / 3
            )
            snapshots.append((car_id, 999 if is_sold else 100 + car_id, 1, 1, midnight))
            for second in range(0, 80, 2):
                event_time = midnight + timedelta(hours=7, seconds=second)
                speed = rng.randrange(45, 160)
                gear = round(speed / speed_per_gear)
                readings.append(
                    (
                        len(readings),
                        None,
                        event_time,
                        car_id,
                        speed,
                        4000,
                        gear,
                        event_time,
                    )
                )
    data_dir = write_tables(tmp_path, readings=readings, car_snapshots=snapshots)
    drives_df = run_driver_change_detection(spark, data_dir, output=f"{tmp_path}/model")
    assert drives_df.where("score IS NOT NULL").count() == 240
    flagged_df = drives_df.where("other_driver").select("car_id", "drive_start")
    assert collect_sorted_rows(flagged_df) == [
        (lent_car_id, TRAINING_DAY + timedelta(days=4, hours=7))
    ]

    # The anomalous drive is also flagged when scored as a new drive for a different car.
    new_drive_df = drives_df.where("other_driver").drop(
        "other_drives", "score", "other_driver"
    )
    model_df = spark.read.parquet(f"{tmp_path}/model")
    reassigned_df = new_drive_df.replace(
        {0: 2, 100: 102}, subset=["car_id", "driver_id"]
    )
    scored_df = score_drives(reassigned_df, model_df)
    assert collect_sorted_rows(
        scored_df.select("car_id", "other_drives", "other_driver")
    ) == [(2, 6, True)]


def test_every_drive_is_reported_and_few_are_flagged(spark, data_dir):
    drives_df = run_driver_change_detection(spark, data_dir, sources=["readings"])
    drives_sql = "SELECT car_id, drive_start, drive_end FROM drive_summary ORDER BY ALL"
    actual = collect_sorted_rows(
        drives_df.select("car_id", "drive_start", "drive_end", "other_driver", "score")
    )
    assert [row[:3] for row in actual] == run_query(
        data_dir, drives_sql, "drive_summary"
    )
    assert all((flag is None) == (score is None) for *_, flag, score in actual)
    assert sum(row[3] is True for row in actual) <= len(actual) / 20


def test_detects_logged_drives_swapped_between_drivers(spark, sample_dir, tmp_path):
    options = {"sources": ["logger_readings"], "output": str(tmp_path)}
    drives_df = run_driver_change_detection(spark, sample_dir, **options)
    original_pdf = drives_df.where("other_drives > 0").toPandas()
    assert (
        original_pdf.score.notna().mean() > 0.98
        and original_pdf[original_pdf.num_readings < 8].score.notna().mean() > 0.8
    )
    assert original_pdf.other_driver.dropna().mean() < 0.04

    model_df = spark.read.parquet(str(tmp_path))
    car_driver_pairs = F.lit(
        [
            list(row)
            for row in collect_sorted_rows(model_df.select("car_id", "driver_id"))
        ]
    )
    target_pair = car_driver_pairs[
        F.pmod(F.hash("drive_start"), F.size(car_driver_pairs))
    ]
    features_df = drives_df.drop("other_drives", "score", "other_driver")
    swapped_df = features_df.where(target_pair[1] != F.col("driver_id"))
    scored_df = score_drives(
        swapped_df.withColumns({"car_id": target_pair[0], "driver_id": target_pair[1]}),
        model_df,
    )
    swapped_pdf = scored_df.toPandas().dropna(subset="score")
    labeled_pdf = pd.concat(
        [original_pdf.dropna(subset="score"), swapped_pdf], keys=[False, True]
    ).reset_index()
    assert (
        swapped_pdf.other_driver.mean() > 0.25
        and roc_auc(labeled_pdf.score, labeled_pdf.level_0) > 0.8
    )
