"""Tests for CLI argument parsing and job dispatch."""

from datetime import datetime

import pytest

from revwatch import catalog
from revwatch.cli import build_parser, execute
from revwatch.sources.topics import KafkaTopic
from revwatch.streaming.counter import Clock, summary_table
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def parser():
    return build_parser()


def test_counter_defaults_to_wall_clock_console_output_and_one_minute_trigger(parser):
    args = parser.parse_args(
        "start counter kafka://a:9092/alerts /table /state".split()
    )
    assert args.source == KafkaTopic("a:9092", "alerts")
    assert (args.clock, args.console, args.cadence) == (Clock.WALL, True, "1 minute")


def test_every_job_shows_its_docstring_in_help(parser, capsys):
    jobs_by_command = {
        "run": catalog.get_batch_jobs(),
        "start": catalog.get_streaming_jobs(),
        "create": catalog.get_table_creators(),
    }
    for command, jobs in jobs_by_command.items():
        for name, job in jobs.items():
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, name, "--help"])
            assert job.__doc__.split()[0] in capsys.readouterr().out


def test_parses_list_and_datetime_arguments(parser):
    command = "run stream_counter_updates /data --cuts 2024-03-01T10:00 2024-03-02"
    cutoffs = parser.parse_args(command.split()).cuts
    assert cutoffs == [datetime(2024, 3, 1, 10), datetime(2024, 3, 2)]


def test_result_is_saved_and_printed(spark, parser, small_dir, tmp_path, capsys):
    options = [
        "--window=1 day",
        "--colors=Teal",
        "--min-speed=150",
        f"--save={tmp_path}",
    ]
    execute(spark, parser.parse_args(["run", "alert_report", small_dir, *options]))
    assert "num_of_teal" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).toPandas().maximum_speed.min() >= 150


def test_end_to_end_pipeline_produces_summary(spark, parser, tmp_path):
    for command in (
        f"create dimensions {tmp_path}/lookups",
        f"run generate_readings {tmp_path}/lookups --sink {tmp_path}/sensors --show 0",
        f"start chain {tmp_path}/sensors {tmp_path}/lookups {tmp_path}/work --cadence backlog",
    ):
        execute(spark, parser.parse_args(command.split()))
    alerts_df = spark.read.json(f"{tmp_path}/sensors").where(
        "speed >= 120 AND rpm >= 6000 AND gear <> round(speed / 30)"
    )
    summary_df = summary_table(spark, f"{tmp_path}/work/summary").current()
    assert collect_sorted_rows(summary_df.select("num_of_rows")) == [
        (alerts_df.count(),)
    ]
