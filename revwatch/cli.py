"""Command-line interface: `revwatch run|start|create NAME ...`.

Each job's CLI arguments are derived from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from enum import EnumType
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from revwatch import catalog
from revwatch.functions.alerts import AlertRule
from revwatch.session import build_session
from revwatch.sources.tables import replace_table
from revwatch.sources.topics import Source, Topic, open_source, open_topic
from revwatch.streaming.runner import await_queries

_CONVERTERS = {
    Source: open_source,
    Topic: open_topic,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Help text for parameters shared across jobs.
_HELP = {
    "data_dir": "a folder with one NAME.parquet per table",
    "lookups": "a data folder with the register and its lookup tables",
    "source": "kafka://host:port/topic, a message folder, or a recording ending in .parquet",
    "sink": "kafka://host:port/topic or a message folder",
    "table": "the folder of the job's table",
    "output": "where to store the job's table or model",
    "checkpoint": "a folder for the job's progress; give the same one to resume",
    "cadence": "the time between triggers, or 'backlog' to process what is there and stop",
    "delivery_size": "replay the recording in deliveries of about this many messages",
}


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _get_argument_kwargs(annotation) -> dict:
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return _get_argument_kwargs(get_args(annotation)[0]) | {"nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(annotation, EnumType):
        return {"type": annotation, "choices": list(annotation)}
    return {"type": _CONVERTERS.get(annotation, annotation)}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = _HELP.get(name, "") + (
        "" if default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        flag, default=default, help=help_text, **_get_argument_kwargs(annotation)
    )


def _add_job(subparsers, name: str, function: Callable, returns_rows: bool) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in _get_job_parameters(function):
        if parameter.annotation is AlertRule:
            for field_name, value in dataclasses.asdict(parameter.default).items():
                _add_option(parser, field_name, int, value)
        elif parameter.default is parameter.empty:
            argument_kwargs = _get_argument_kwargs(parameter.annotation)
            parser.add_argument(
                parameter.name, help=_HELP.get(parameter.name), **argument_kwargs
            )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    if returns_rows:
        parser.add_argument(
            "--save", metavar="PATH", help="store the result as a Parquet table"
        )
        parser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )


def _build_base_parser(program: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def build_batch_parser(
    program: str, description: str, jobs: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each of the given `run_*` functions."""
    parser = _build_base_parser(program, description)
    parser.set_defaults(command="run")
    job_subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for job in jobs:
        _add_job(
            job_subparsers, job.__name__.removeprefix("run_"), job, returns_rows=True
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each job in the catalog."""
    parser = _build_base_parser("revwatch", "Vehicle telemetry on Spark.")
    command_subparsers = parser.add_subparsers(dest="command", required=True)
    for command, help_text, jobs in (
        ("run", "run a job over the tables of a data folder", catalog.get_batch_jobs()),
        (
            "start",
            "start a streaming job and keep it running",
            catalog.get_streaming_jobs(),
        ),
        ("create", "store generated tables", catalog.get_table_creators()),
    ):
        command_parser = command_subparsers.add_parser(command, help=help_text)
        job_subparsers = command_parser.add_subparsers(required=True, metavar="NAME")
        for name, job in jobs.items():
            _add_job(job_subparsers, name, job, returns_rows=command != "start")
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command. Streaming jobs block until they terminate."""
    job_kwargs = {
        parameter.name: (
            AlertRule(args.min_speed, args.min_rpm)
            if parameter.annotation is AlertRule
            else getattr(args, parameter.name)
        )
        for parameter in _get_job_parameters(args.function)
    }
    result = args.function(spark, **job_kwargs)
    if args.command == "start":
        await_queries(result)
        return
    if args.save:
        result = replace_table(result, args.save)
    if args.show:
        result.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig()
    logging.getLogger("revwatch").setLevel(logging.INFO)
    spark_conf = dict(pair.split("=", 1) for pair in args.conf)
    with build_session(args.function.__name__, args.master, spark_conf) as spark:
        execute(spark, args)
