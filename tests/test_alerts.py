"""Tests for enrichment, the alert rule and the alert summary, using hand-computed cases."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from revwatch.functions.alerts import AlertRule, expected_gear
from revwatch.operators.enrichment import Dimensions
from revwatch.operators.summary import summary_schema
from revwatch.plans.backfill.alerts import alert_report, detect_alerts, enrich_readings
from revwatch.plans.fleet.dimensions import starter_colors, starter_models
from revwatch.schemas import CARS, READINGS
from tests.compare import create_df, collect_sorted_rows

NOON = datetime(2024, 1, 1, 12)
BLACK_MAZDA = 1
WHITE_COROLLA = 2
ORPHAN = 3
UNKNOWN = 9


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def dimensions(spark):
    cars = [(BLACK_MAZDA, 101, 1, 1), (WHITE_COROLLA, 102, 3, 4), (ORPHAN, 103, 99, 99)]
    return Dimensions(
        create_df(spark, cars, CARS), starter_models(spark), starter_colors(spark)
    )


@pytest.fixture(scope="module")
def readings(spark):
    cases = [
        ("on both limits", 0, BLACK_MAZDA, 120, 6000, 3),
        ("just too slow", 10, BLACK_MAZDA, 119, 7000, 1),
        ("revs just too low", 20, BLACK_MAZDA, 150, 5999, 1),
        ("half goes up to the gear", 30, BLACK_MAZDA, 135, 7000, 5),
        ("end of a window", 59.999999, WHITE_COROLLA, 199, 7999, 1),
        ("start of a window", 60, ORPHAN, 165, 6500, 7),
        ("unknown car", 70, UNKNOWN, 130, 6100, 2),
        ("no speed", 80, BLACK_MAZDA, None, 7000, 1),
        ("no gear", 90, BLACK_MAZDA, 150, 7000, None),
    ]
    rows = [
        (n, name, at(seconds), *rest, NOON)
        for n, (name, seconds, *rest) in enumerate(cases)
    ]
    return create_df(spark, rows, READINGS)


def test_expected_gear_rounds_half_away_from_zero(spark):
    speeds = [*range(-300, 301), 2**31 - 1, -(2**31)]
    actual_df = create_df(spark, zip(speeds), "speed int").select(
        "speed", expected_gear()
    )
    expected = [
        (speed, int((Decimal(speed) / 30).quantize(1, ROUND_HALF_UP)))
        for speed in speeds
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_alert_requires_all_three_conditions_but_no_dimension_match(
    readings, dimensions
):
    alerts_df = detect_alerts(readings, dimensions)
    assert collect_sorted_rows(
        alerts_df.select("event_id", *alerts_df.columns[-5:])
    ) == [
        ("end of a window", "102", "Toyota", "Corolla", "White", 7),
        ("on both limits", "101", "Mazda", "3", "Black", 4),
        ("start of a window", "103", None, None, None, 6),
        ("unknown car", None, None, None, None, 4),
    ]


def test_duplicate_car_id_fans_out_enrichment_join(readings, dimensions):
    cars_df = dimensions.cars.union(dimensions.cars.filter(f"car_id = {WHITE_COROLLA}"))
    dimensions_with_duplicate = Dimensions(
        cars_df, dimensions.car_models, dimensions.car_colors
    )
    assert enrich_readings(readings, dimensions).count() == 9
    assert enrich_readings(readings, dimensions_with_duplicate).count() == 10


def test_windows_include_start_and_exclude_end(readings, dimensions):
    assert collect_sorted_rows(
        alert_report(readings, dimensions.cars, dimensions.car_colors)
    ) == [
        (at(0), at(60), 2, 1, 1, 0, 199, 3, 7999),
        (at(60), at(120), 2, 0, 0, 0, 165, 7, 6500),
    ]


def test_thresholds_window_and_colors_are_configurable(readings, dimensions):
    tables = readings, dimensions.cars, dimensions.car_colors
    report_df = alert_report(
        *tables, AlertRule(119, 5999), "1 hour", ["Black", "Silver Mist"]
    )
    assert report_df.columns[3:5] == ["num_of_black", "num_of_silver_mist"]
    assert collect_sorted_rows(report_df) == [(at(0), at(3600), 6, 3, 0, 199, 7, 7999)]


@pytest.mark.parametrize("colors", [["Black", "black"], ["Rows"]])
def test_summary_schema_rejects_duplicate_column_names(colors):
    with pytest.raises(ValueError, match="distinct column names"):
        summary_schema(colors)
