"""Tests for all batch jobs, against their reference SQL and on empty tables."""

import inspect

import pytest

from revwatch import catalog
from revwatch.session import SHUFFLE_PARTITIONS, setting
from revwatch.specs import has_sql
from tests.compare import assert_matches_sql

JOBS = catalog.get_batch_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

# Jobs that return a fixed grid or a grand total even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "alert_threshold_sweep": 35,
    "lateness_budget": 7,
    "stream_alert_counter_live": 1,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    # The sample is too sparse to contain a full minute of readings from two devices sharing a
    # car ID. The edge-case tables cover that scenario.
    min_rows = int(name != "shared_car_ids")
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir, min_rows)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_large_scale_paths_match_sql_on_edge_case_tables(spark, awkward_dir, name):
    """Force salted shuffle joins for lookups, and restart streams between input batches."""
    accepts_delivery_size = "delivery_size" in inspect.signature(JOBS[name]).parameters
    options = {"delivery_size": 250} if accepts_delivery_size else {}
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, **options), name, awkward_dir, min_rows=1
    )


@pytest.mark.parametrize(
    "name", ["drive_summary", "engine_load_map", "harsh_speed_changes"]
)
def test_matches_sql_with_many_shuffle_partitions(spark, awkward_dir, name):
    with setting(spark, SHUFFLE_PARTITIONS, "1400"):
        assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
