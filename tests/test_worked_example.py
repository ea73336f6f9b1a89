"""Check each job's output against hand-computed results for seven synthetic readings."""

import json
from datetime import datetime, timedelta

import pytest

from revwatch import catalog
from revwatch.functions.clock import SECOND
from revwatch.operators.messages import READING_FIELDS
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows


def at(seconds: float) -> datetime:
    return datetime(2024, 1, 1, 12) + timedelta(seconds=seconds)


DAY = at(0).date()
FIRST_LOAD = at(-100)
SECOND_LOAD = at(3)

# Readings 2, 3, 5 and 6 are alerts; 5 duplicates 2. The cars table has car 2 twice and omits car 7.
READINGS = [
    (1, "a", at(0), 1, 90, 3000, 3, at(1)),
    (2, "b", at(2), 1, 120, 6000, 3, at(3)),
    (3, "c", at(4), 1, 150, 7000, 3, at(5)),
    (4, "d", at(6), 1, 150, 4000, 5, at(7)),
    (5, "b", at(2), 1, 120, 6000, 3, at(20)),
    (6, "e", at(30), 2, 180, 6500, 2, at(31)),
    (7, "f", at(400), 7, 30, 2000, 1, at(399)),
]
SUMMARY = [(at(0), at(60), 5, 3, 2, 0, 180, 3, 7000)]

# Each key is a job name, optionally followed by the columns to compare (default: all columns).
EXPECTED = {
    "alert_condition_overlap": [
        (False, False, False, 2, 2, 2 / 7),
        (True, False, False, 1, 1, 1 / 7),
        (True, True, True, 4, 2, 4 / 7),
    ],
    "alert_delivery_audit": [
        ("b", 2, 1, "missing"),
        ("c", 1, 1, "ok"),
        ("d", 0, 1, "spurious"),
        ("e", 1, 2, "repeated"),
    ],
    "alert_episodes": [
        (1, at(2), at(4), 2, 150, 7000),
        (2, at(30), at(30), 1, 180, 6500),
    ],
    "alert_inflation": [(DAY, 3, 4, 5)],
    "alert_lead_up": [
        (2, 1, at(2), 1, 0, 90, 90, 3000),
        (3, 1, at(4), 2, 1, 90, 105, 6000),
        (6, 2, at(30), 0, 0, None, None, None),
    ],
    "alert_rate_by_color": [
        (DAY, None, 1, 0, 0, 0),
        (DAY, "Black", 5, 3, 0.6, 0.6),
        (DAY, "White", 2, 2, 1, 0.4),
    ],
    "alert_report": SUMMARY,
    "archive_by_day": [(DAY, 7, 3, at(0), at(400), 840, 34_500)],
    "car_totals_upsert": [
        (1, 5, 3, 150, 126, at(6), "kept"),
        (2, 1, 1, 180, 180, at(30), "kept"),
        (7, 1, 0, 30, 30, at(400), "kept"),
    ],
    "decode_enriched message_id expected_gear": [*enumerate([3, 4, 5, 5, 4, 6, 1], 1)],
    "dedup_readings reading_id deliveries": [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 1),
        (6, 1),
        (7, 1),
    ],
    "dimension_integrity": [
        (2, "repeated_row", 2),
        (3, "no_driver", 1),
        (3, "unknown_model", 1),
    ],
    "downsample_readings": [
        (1, at(0), 4, 2, 90, 150, 150, 127.5, 5000, 3),
        (2, at(0), 1, 1, 180, 180, 180, 180, 6500, 2),
        (7, at(360), 1, 0, 30, 30, 30, 30, 2000, 1),
    ],
    "drive_summary": [
        (1, at(0), at(6), 4, 2, 150, pytest.approx((105 + 135 + 150) * 2 / 3600)),
        (2, at(30), at(30), 1, 1, 180, 0),
        (7, at(400), at(400), 1, 0, 30, 0),
    ],
    "driver_car_pools": [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 0)],
    "driver_in_two_cars": [(10, at(0), 2, 1, 2)],
    "driver_scorecard": [(10, 2, 6, 5, 4, 4, 4, 4 / 6, 1)],
    "engine_load_map": [(1, 3, band, 2 * SECOND, 1 / 3) for band in (3000, 6000, 7000)],
    "enrich_as_of reading_id driver_id": [
        *enumerate(["10", "10", "20", "20", "10", None, None], 1)
    ],
    "fleet_activity_audit": [
        (1, "active", 5, at(1), at(20)),
        (2, "active", 1, at(31), at(31)),
        (3, "silent", 0, None, None),
        (7, "unregistered", 1, at(399), at(399)),
    ],
    "fleet_history": [
        (1, 1, 10, 1, 1, FIRST_LOAD, SECOND_LOAD),
        (1, 2, 20, 1, 1, SECOND_LOAD, None),
        (2, 1, 20, 2, 2, FIRST_LOAD, SECOND_LOAD),
        (3, 1, None, 9, 1, SECOND_LOAD, None),
    ],
    "fleet_load_changes car_id change_type": [
        (1, "changed"),
        (2, "removed"),
        (3, "added"),
    ],
    "gear_mismatch_matrix": [
        (None, 1, 1, 1, 1, 2000),
        (1, 3, 3, 1, 1, 3000),
        (1, 4, 3, 2, 1, 6000),
        (1, 5, 3, 1, 0.5, 7000),
        (1, 5, 5, 1, 0.5, 4000),
        (2, 6, 2, 1, 1, 6500),
    ],
    "gear_shift_matrix": [(1, 3, 5, 1, 1, 150, 7000)],
    "harsh_speed_changes": [(2, 1, at(2), 90, 120, 15), (3, 1, at(4), 120, 150, 15)],
    "ingest_lag_profile": [(at(0), 7, 1, SECOND, *[18 * SECOND] * 3)],
    "lateness_budget": [
        *((delay, 6, 1, 1) for delay in (0, 2)),
        *((delay, 6, 0, 0) for delay in (10, 60, 600, 3600, 86_400)),
    ],
    "lookup_coverage": [(DAY, 7, 0, 1, 8, 1, 1, 1)],
    "resample_tracks reading_id age_us": [
        *((reading_id, 0) for reading_id in (1, 2, 3)),
        *(
            (reading_id, age * SECOND)
            for reading_id in (4, 6, 7)
            for age in range(0, 10, 2)
        ),
    ],
    "stream_alert_chain": SUMMARY,
    "stream_latest_car_state car_id message_id alerting": [
        (1, 4, False),
        (2, 6, True),
        (7, 7, False),
    ],
    "top_alert_cars_daily": [
        (DAY, 1, 1, 3, 3, 150, 7000, 3),
        (DAY, 2, 2, 1, 6, 180, 6500, 2),
    ],
}


def messages(readings: list[tuple]) -> list[tuple]:
    rows = []
    for message_id, (_, *values, received_at) in enumerate(readings, 1):
        payload = dict(zip(READING_FIELDS, values))
        payload["expected_gear"] = payload["speed"] // 30
        rows.append((message_id, received_at, json.dumps(payload, default=str)))
    return rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    first_snapshot = [(1, 10, 1, 1), (2, 20, 2, 2)]
    second_snapshot = [(1, 20, 1, 1), (3, None, 9, 1)]
    snapshots = {FIRST_LOAD: first_snapshot, SECOND_LOAD: second_snapshot}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        cars=[(1, 10, 1, 1), (2, 10, 2, 2), (2, 10, 2, 2), (3, None, 9, 1)],
        car_models=[(1, "Alder", "A"), (2, "Birch", "B")],
        car_colors=[(1, "Black"), (2, "White")],
        car_snapshots=[
            (*car, loaded_at) for loaded_at, cars in snapshots.items() for car in cars
        ],
        readings=READINGS,
        sensor_messages=messages(READINGS),
        enriched_messages=messages(READINGS),
        alert_messages=messages(
            [READINGS[reading_id - 1] for reading_id in (2, 3, 4, 6, 6)]
        ),
    )


@pytest.mark.parametrize("case", EXPECTED)
def test_job_output_matches_expected_rows(spark, data_dir, case):
    job_name, *columns = case.split()
    assert (
        collect_sorted_rows(
            catalog.get_batch_jobs()[job_name](spark, data_dir).select(columns or "*")
        )
        == EXPECTED[case]
    )
