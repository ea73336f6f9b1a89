"""Table storage tests for overwrites, upserts, restatements and idempotency."""

from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from revwatch.functions.alerts import AlertRule
from revwatch.plans.archive.erasure import run_erase_departed_drivers
from revwatch.plans.archive.events import event_archive, run_merge_topic_into_archive
from revwatch.plans.archive.layout import run_archive_by_day, run_downsample_readings
from revwatch.plans.archive.restatement import restate_day, store_alerts
from revwatch.plans.archive.totals import run_car_totals_upsert
from revwatch.plans.fleet.dimensions import run_build_dimensions
from revwatch.plans.fleet.register import merge_load, register_table
from revwatch.schemas import CARS, READINGS
from revwatch.sources import files
from revwatch.sources.incremental import BatchLog, KeyedTable
from revwatch.sources.tables import read_table, replace_table
from revwatch.sources.workspace import scratch_path, shared_folder, temporary_steps
from tests.awkward import write_tables
from tests.compare import assert_same_rows, create_df, run_query, collect_sorted_rows

KEY_VALUE_SCHEMA = "key int, value string"


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "job")
    second = scratch_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_read_table_widens_int32_ids(spark, tmp_path):
    int32_df = create_df(spark, [(1, "Red")], "color_id int, color_name string")
    int32_df.write.parquet(f"{tmp_path}/car_colors.parquet")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "car_colors")) == [
        (1, "Red")
    ]


@pytest.mark.parametrize("name", ["notes.txt", "readings.parquet"])
def test_replace_table_rejects_non_table_directory(spark, tmp_path, name):
    (tmp_path / name).touch()
    with pytest.raises(ValueError, match="is not a table"):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


def test_uncommitted_batch_is_ignored_then_overwritten(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    create_df(spark, [(1, "torn")], KEY_VALUE_SCHEMA).write.options(
        **no_marker_options
    ).parquet(f"{tmp_path}/batch=0")
    assert collect_sorted_rows(log.read()) == []
    log.append(create_df(spark, [(1, "whole")], KEY_VALUE_SCHEMA), 0)
    log.append(create_df(spark, [(1, "replayed")], KEY_VALUE_SCHEMA), 0)
    assert collect_sorted_rows(log.read()) == [(1, "whole", 0)]


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3, keep_log=True
    )
    batches = [[1, None], [1, 2], [], [3], [None, 2], [2], [4]]
    expected_states = [{}]
    for batch_id, keys in enumerate(batches):
        table.upsert(
            create_df(spark, [(key, f"v{batch_id}") for key in keys], KEY_VALUE_SCHEMA),
            batch_id,
        )
        expected_states.append(
            expected_states[-1] | {key: (f"v{batch_id}", batch_id) for key in keys}
        )
    assert table.snapshots.batches() == [2, 5]
    for before_batch, expected in enumerate(expected_states):
        assert {
            key: tuple(values) for key, *values in table.read(before_batch).collect()
        } == expected


def test_py4j_calls_per_batch_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    empty_df = create_df(spark, [], KEY_VALUE_SCHEMA)
    call_counts = {}
    for num_batches in (10, 5000):
        for folder in [
            *(f"changes/batch={n}" for n in range(num_batches)),
            f"snapshots/batch={num_batches - 5}",
        ]:
            (tmp_path / str(num_batches) / folder).mkdir(parents=True)
            (tmp_path / str(num_batches) / folder / "_SUCCESS").touch()
        KeyedTable(
            spark,
            f"{tmp_path}/{num_batches}",
            KEY_VALUE_SCHEMA,
            ["key"],
            snapshot_every=1,
        ).upsert(empty_df, num_batches)
        with monkeypatch.context() as patched:
            patched.setattr(
                client, "send_command", spy := Mock(wraps=client.send_command)
            )
            reopened_table = KeyedTable(
                spark, f"{tmp_path}/{num_batches}", KEY_VALUE_SCHEMA, ["key"]
            )
            reopened_table.upsert(empty_df, num_batches + 1)
            reopened_table.read()
        call_counts[num_batches] = sum(
            call.args[0].startswith("c\n") for call in spy.call_args_list
        )
    assert 0 < call_counts[5000] <= call_counts[10]


@pytest.mark.parametrize("keep_log", [False, True])
def test_writer_expires_only_its_own_superseded_batches(spark, tmp_path, keep_log):
    previous_writer = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        snapshot_every=2,
        keep_log=keep_log,
    )
    for batch_id in range(6):
        (table if batch_id else previous_writer).upsert(
            create_df(spark, [(batch_id, "v")], KEY_VALUE_SCHEMA), batch_id
        )
    assert table.changes.batches() == (list(range(6)) if keep_log else [0, 4, 5])
    assert table.snapshots.batches() == ([1, 3, 5] if keep_log else [3, 5])
    assert (table.read(before=5).count(), table.current().count()) == (5, 6)


def test_corrupt_marker_falls_back_to_directory_listing(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    log.append(create_df(spark, [(1, "v")], KEY_VALUE_SCHEMA), 7)
    (tmp_path / "_newest").write_text("[")
    assert (log.latest(), log.batches()) == (7, [7])


def test_cleanup_removes_intermediate_data_and_keeps_existing_directory(
    spark, tmp_path
):
    with temporary_steps(spark) as materialize:
        temp_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert temp_file.exists()
    files.make_folder_with_cleanup(spark, str(tmp_path))()
    assert tmp_path.exists() and not temp_file.parent.parent.exists()


def test_upsert_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), 5)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), 4)


@pytest.mark.parametrize(
    "job", [run_build_dimensions, run_archive_by_day, run_car_totals_upsert]
)
def test_job_is_idempotent(spark, small_dir, tmp_path, job):
    first_run = collect_sorted_rows(job(spark, small_dir, output=str(tmp_path)))
    assert collect_sorted_rows(job(spark, small_dir, output=str(tmp_path))) == first_run


def test_daily_increments_with_repeated_day_match_full_load(spark, small_dir, tmp_path):
    for day in (27, 28, 27, 29):
        start = datetime(2024, 2, day)
        period = {"increment_from": start, "increment_until": start + timedelta(days=1)}
        totals_df = run_car_totals_upsert(
            spark, small_dir, output=str(tmp_path), **period
        )
    assert_same_rows(
        totals_df.drop("outcome"),
        run_car_totals_upsert(spark, small_dir).drop("outcome"),
    )


@pytest.mark.parametrize(
    "periods",
    [
        [(28, None), (29, None)],
        [(27, 28), (27, 29), (27, None)],
        [(26, 28), (25, None)],
    ],
)
def test_overlapping_and_extended_periods_match_full_load(
    spark, small_dir, tmp_path, periods
):
    for days in periods:
        start, end = (day and datetime(2024, 2, day) for day in days)
        period = {"increment_from": start, "increment_until": end}
        totals_df = run_car_totals_upsert(
            spark, small_dir, output=str(tmp_path), **period
        )
    expected_sql = "SELECT car_id, count(*) FROM readings WHERE car_id NOTNULL GROUP BY 1 ORDER BY 1"
    assert collect_sorted_rows(totals_df.select("car_id", "num_readings")) == run_query(
        small_dir, expected_sql
    )


def test_incremental_load_rejects_period_that_skips_readings(
    spark, small_dir, tmp_path
):
    period = {
        "increment_from": datetime(2024, 2, 25),
        "increment_until": datetime(2024, 2, 26),
    }
    run_car_totals_upsert(spark, small_dir, output=str(tmp_path), **period)
    with pytest.raises(ValueError, match="skip the readings received from 2024-02-26"):
        run_car_totals_upsert(spark, small_dir, output=str(tmp_path))


@pytest.mark.parametrize("job", [run_archive_by_day, run_downsample_readings])
def test_output_is_partitioned_by_event_date(spark, tmp_path, job):
    times = [
        datetime(2024, 2, 26, 23, 59, 59),
        datetime(2024, 2, 27),
        datetime(2024, 2, 27, 9),
    ]
    readings = [(n, None, time, 1, 50, 3000, 2, time) for n, time in enumerate(times)]
    job(spark, write_tables(tmp_path, readings=readings), output=f"{tmp_path}/days")
    partitions = {file.parent.name for file in get_parquet_mtimes(tmp_path / "days")}
    assert partitions == {"event_date=2024-02-26", "event_date=2024-02-27"}


def test_erasure_rewrites_only_partitions_with_departed_drivers(spark, tmp_path):
    first_date = datetime(2024, 2, 25)
    second_date = datetime(2024, 2, 27)
    snapshots = [
        (1, 10, 1, 1, first_date),
        (2, 20, 1, 1, first_date),
        (1, 20, 1, 1, second_date),
    ]
    arrivals = [(1, 24), (1, 25), (1, 26), (2, 26), (None, 26), (1, 27)]
    readings = [
        (n, None, None, car, 1, 1, 1, datetime(2024, 2, day))
        for n, (car, day) in enumerate(arrivals)
    ]
    table_path, mtimes_by_run = tmp_path / "table", []
    for snapshot_rows in (snapshots[:2], snapshots, snapshots):
        data_dir = write_tables(
            tmp_path, readings=readings, car_snapshots=snapshot_rows
        )
        remaining_df = run_erase_departed_drivers(
            spark, data_dir, table=str(table_path)
        )
        mtimes_by_run.append(get_parquet_mtimes(table_path))
    assert collect_sorted_rows(remaining_df.select("reading_id")) == [
        (0,),
        (3,),
        (4,),
        (5,),
    ]
    assert sum(pq.read_metadata(file).num_rows for file in mtimes_by_run[1]) == 4
    unchanged_files = mtimes_by_run[0].items() & mtimes_by_run[1].items()
    assert {file.parent.name[-2:] for file, _ in unchanged_files} == {"24", "27"}
    assert mtimes_by_run[1] == mtimes_by_run[2]


def test_lookup_tables_can_be_rebuilt_in_place(spark, small_dir, tmp_path):
    lookup_dir = f"{tmp_path}/lookup tables"
    cars = collect_sorted_rows(
        run_build_dimensions(spark, small_dir, output=lookup_dir)
    )
    assert (
        collect_sorted_rows(run_build_dimensions(spark, lookup_dir, output=lookup_dir))
        == cars
    )


def test_archive_merge_is_idempotent(spark, small_dir, tmp_path):
    first_run = collect_sorted_rows(
        run_merge_topic_into_archive(spark, small_dir, output=str(tmp_path))
    )
    second_run = collect_sorted_rows(
        run_merge_topic_into_archive(spark, small_dir, output=str(tmp_path))
    )
    assert second_run == [(*reading, "kept") for *reading, _ in first_run]
    assert event_archive(spark, str(tmp_path)).changes.read([2]).isEmpty()


def test_missing_car_is_retired_once_and_can_be_reactivated(spark, tmp_path):
    register = register_table(spark, str(tmp_path))
    active_car = (1, None, 1, 1)
    removed_car = (2, 20, 2, 2)
    for batch_id, snapshot in enumerate(
        [
            [active_car, removed_car],
            [active_car],
            [active_car],
            [active_car, removed_car],
        ]
    ):
        merge_load(register, create_df(spark, snapshot, CARS), batch_id)
    assert collect_sorted_rows(
        register.changes.read().select("batch", "car_id", "driver_id", "outcome")
    ) == [
        (0, 1, None, "inserted"),
        (0, 2, 20, "inserted"),
        (1, 2, 20, "retired"),
        (3, 2, 20, "updated"),
    ]


def test_restate_day_overwrites_only_target_partition_even_with_no_alerts(
    spark, tmp_path
):
    times = [datetime(2024, 2, day) for day in (26, 27, 28)]
    rows = [(n, None, time, 1, 130, 6100, 1, time) for n, time in enumerate(times)]
    readings_df = create_df(spark, rows, READINGS)
    store_alerts(readings_df, str(tmp_path))
    other_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(tmp_path).items()
        if "02-27" not in str(file)
    }
    for _ in range(2):
        restated_df = restate_day(
            readings_df, str(tmp_path), date(2024, 2, 27), AlertRule(min_rpm=7000)
        )
        assert collect_sorted_rows(restated_df.select("reading_id")) == [(0,), (2,)]
    assert (
        len(other_mtimes) == 2
        and other_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )
