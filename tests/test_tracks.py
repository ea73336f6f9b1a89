"""Tests for jobs that build and consume tracks in a single shuffle. All readings are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from revwatch import catalog
from revwatch.functions.basics import floor_to
from revwatch.functions.clock import MINUTE, SECOND, micros_of
from revwatch.operators.tracks import split_skewed_readings, tracks
from revwatch.plans.archive import layout
from revwatch.plans.driving.moments import resample_tracks
from revwatch.schemas import READINGS
from revwatch.session import setting
from tests.awkward import write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

JOBS = catalog.get_batch_jobs()
SINGLE_SHUFFLE_JOBS = ["alert_lead_up", "downsample_readings", "resample_tracks"]

# The readings span the Unix epoch, covering both negative and positive timestamps.
START = datetime(1969, 12, 31, 23, 58)
CALM, ALERT = (50, 3000, 2), (150, 7000, 2)


def make_reading(
    reading_id: int | None, car: int | None, seconds: float | None, values=CALM
) -> tuple:
    event_time = None if seconds is None else START + timedelta(seconds=seconds)
    return reading_id, None, event_time, car, *values, START


BASELINE_READINGS = [
    make_reading(n, n // 120, n % 120 * 2, CALM if n % 20 else ALERT)
    for n in range(3600)
]
SAME_TIMESTAMP_READINGS = [
    make_reading(10_000 + n, 1, 61, ALERT) for n in range(26_000)
]
DENSE_READINGS = [
    make_reading(10_000 + n, 1, 89 + n / 1000, CALM if n % 50 else ALERT)
    for n in range(32_000)
]
EDGE_CASE_READINGS = [
    make_reading(-1, None, 1, ALERT),
    make_reading(-2, 1, None, ALERT),
    make_reading(-3, 1, 59.999999, (None, None, None)),
    # Conflicting duplicates: only the second pair is an alert after deduplication.
    *(make_reading(-4, 1, 63, ALERT), make_reading(-5, 1, 63)),
    *(make_reading(-6, 1, 90), make_reading(-7, 1, 90, ALERT)),
    # An exact duplicate row, plus the same ID at a different timestamp.
    *(make_reading(-8, 1, seconds, ALERT) for seconds in (119, 119, 121)),
]


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by all Exchange nodes in an executed plan."""
    children = node.children()
    is_exchange = node.nodeName() == "Exchange"
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if is_exchange else 0
    )
    return records_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.fixture
def executed_plan(spark, tmp_path, monkeypatch):
    """Provide a job runner that returns the executed plan of the job's table, or else its result."""
    plans = []

    def capture_plan(df, path=None, folder_per=None):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan())
        return df

    def run_job(name: str, readings: list[tuple]):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            capture_plan(JOBS[name](spark, write_tables(tmp_path, readings=readings)))
        return plans[0]

    monkeypatch.setattr(layout, "replace_table", capture_plan)
    return run_job


@pytest.mark.parametrize("flood", [[], SAME_TIMESTAMP_READINGS], ids=["even", "flood"])
@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS)
def test_shuffles_readings_once_and_deduplicates_hot_key_first(
    executed_plan, name, flood
):
    # Readings in the same partition as the hot key (one of three partitions) are shuffled twice.
    max_shuffle_ratio = 1.7 if flood else 1.2
    assert count_shuffled_rows(
        executed_plan(name, BASELINE_READINGS + flood)
    ) < max_shuffle_ratio * len(BASELINE_READINGS)


@pytest.mark.parametrize(
    "crowd",
    [[], SAME_TIMESTAMP_READINGS, DENSE_READINGS],
    ids=["even", "flood", "dense"],
)
@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS)
def test_handles_nulls_and_duplicates_with_and_without_skew(
    spark, tmp_path, name, crowd
):
    data_dir = write_tables(
        tmp_path, readings=BASELINE_READINGS + EDGE_CASE_READINGS + crowd
    )
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir, min_rows=100)


def test_partitioning_by_period_preserves_tracks_with_null_ids(spark):
    null_id_readings = [
        make_reading(None, 1, 63, ALERT),
        make_reading(None, 1, 64, ALERT),
    ]
    readings_df = create_df(spark, null_id_readings + EDGE_CASE_READINGS, READINGS)
    expected_df = tracks(readings_df)
    by_minute_df = tracks(readings_df, floor_to(F.col("time_us"), MINUTE))
    assert_same_rows(by_minute_df.select(*expected_df.columns), expected_df)


def test_splits_off_only_skewed_partitions_and_keeps_minutes_intact(spark):
    assert split_skewed_readings(create_df(spark, BASELINE_READINGS, READINGS), MINUTE)[
        1
    ].isEmpty()
    *split_dfs, _ = split_skewed_readings(
        create_df(spark, BASELINE_READINGS + SAME_TIMESTAMP_READINGS, READINGS), MINUTE
    )
    minute = floor_to(F.col("time_us"), MINUTE)
    balanced_keys, skewed_keys = (
        collect_sorted_rows(df.select("car_id", minute)) for df in split_dfs
    )
    assert (
        len(balanced_keys) + len(skewed_keys)
        == len(BASELINE_READINGS + SAME_TIMESTAMP_READINGS)
        and len(balanced_keys) > len(BASELINE_READINGS) / 2
    )
    assert (1, -MINUTE) in skewed_keys and set(balanced_keys).isdisjoint(skewed_keys)


def test_task_count_scales_with_input_size(spark):
    input_dfs = [
        create_df(spark, rows, READINGS)
        for rows in (
            [],
            BASELINE_READINGS,
            DENSE_READINGS,
            DENSE_READINGS + SAME_TIMESTAMP_READINGS,
        )
    ]
    assert [
        split_skewed_readings(readings_df, MINUTE)[2] for readings_df in input_dfs
    ] == [1, 1, 2, 3]


@pytest.mark.parametrize(
    ("name", "sorts"), [("alert_lead_up", 2), ("resample_tracks", 1)]
)
def test_deduplication_adds_no_extra_sort(executed_plan, name, sorts):
    assert executed_plan(name, BASELINE_READINGS).toString().count("Sort [") == sorts


def test_minute_aggregation_reuses_deduplication_shuffle_and_sort(executed_plan):
    plan = executed_plan("downsample_readings", BASELINE_READINGS).toString()
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


@pytest.mark.parametrize(("grid", "hold"), [(7, 10), (10, 3), (60, 200)])
def test_resamples_on_grids_misaligned_with_time_slices_or_hold_duration(
    spark, grid, hold
):
    offsets = (0, 0.5, 8, 113, 119, 119.5, 120, 121, 121, 238.5, 239, 246, 700)
    readings = [make_reading(n, 1, offset) for n, offset in enumerate(offsets)]
    expected_samples = {}
    for reading_id, _, event_time, *_ in sorted(
        readings, key=lambda row: (row[2], -row[0])
    ):
        for grid_time_us in range(-20 * grid * SECOND, 1000 * SECOND, grid * SECOND):
            if 0 <= (age_us := grid_time_us - micros_of(event_time)) < hold * SECOND:
                expected_samples[grid_time_us] = reading_id, age_us
    resampled_df = resample_tracks(create_df(spark, readings, READINGS), grid, hold)
    assert collect_sorted_rows(resampled_df.select("reading_id", "age_us")) == sorted(
        expected_samples.values()
    )
